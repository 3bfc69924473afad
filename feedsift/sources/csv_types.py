"""Infer column types for CSV records by scanning every cell.

Each cell maps to a bitmask of the types that can represent it. Masks are merged with a bitwise AND,
which is commutative and associative, so files with conflicting types give the same result regardless
of read order or partitioning. Each column gets the first type that remains in its mask.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import quoted

INFERRED_TYPES = ("boolean", "bigint", "double", "string")

# Column metadata key that stores the exact header name.
HEADER_NAME_KEY = "header_name"

_BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def compatible_types_mask(cell: Column) -> Column:
    """Return a bitmask with bit `n` set if the untrimmed cell parses as `INFERRED_TYPES[n]`.

    Numeric values must be in range and finite.
    """
    type_checks = (
        cell.rlike(_BOOLEAN_PATTERN),
        cell.rlike(_INTEGER_PATTERN) & cell.try_cast("bigint").isNotNull(),
        cell.rlike(_DECIMAL_PATTERN) & (F.abs(cell.try_cast("double")) < float("inf")),
        F.lit(True),
    )
    return sum(
        F.when(is_compatible, 1 << bit).otherwise(0)
        for bit, is_compatible in enumerate(type_checks)
    )


def infer_types(
    records_df: DataFrame,
    cells_column: str,
    n_columns: int,
    text_columns: Collection[int] = (),
) -> list[str]:
    """Infer a type for each position in the `cells_column` array. `text_columns` and all-null columns are strings."""
    cells_df = records_df.select(F.posexplode(cells_column).alias("at", "cell"))
    inferable_df = cells_df.filter(
        F.col("cell").isNotNull() & ~F.col("at").isin(*text_columns)
    )
    masks_by_position = dict(
        inferable_df.groupBy("at")
        .agg(F.bit_and(compatible_types_mask(F.col("cell"))))
        .collect()
    )

    def resolve_type(mask: int) -> str:
        return next(
            (name for bit, name in enumerate(INFERRED_TYPES) if mask >> bit & 1),
            "string",
        )

    return [resolve_type(masks_by_position.get(pos, 0)) for pos in range(n_columns)]


def unpivot_typed_cells(records_df: DataFrame) -> DataFrame:
    """Unpivot `CsvFolder.typed_records` to one row per non-null cell.

    Each row has `column_name`, `column_type`, and one `<type>_value` column per type.
    """
    fields = [field for field in records_df.schema if HEADER_NAME_KEY in field.metadata]

    def unpivot_type(data_type: str) -> DataFrame:
        matching_fields = [
            field for field in fields if field.dataType.simpleString() == data_type
        ]
        names = F.from_json(
            F.lit(
                json.dumps(
                    [field.metadata[HEADER_NAME_KEY] for field in matching_fields]
                )
            ),
            "array<string>",
        )
        values = F.expr(
            f"array({', '.join(quoted(field.name) for field in matching_fields)})"
        ).cast(f"array<{data_type}>")
        cells_df = records_df.select(
            "_path", "_row_no", F.posexplode(values).alias("at", "value")
        ).dropna(subset="value")
        value_columns = {
            f"{name}_value": (
                F.col("value") if name == data_type else F.lit(None).cast(name)
            )
            for name in INFERRED_TYPES
        }
        metadata_columns = {
            "column_name": F.get(names, "at"),
            "column_type": F.lit(data_type),
        }
        return cells_df.withColumns(metadata_columns | value_columns).drop(
            "at", "value"
        )

    return reduce(DataFrame.union, map(unpivot_type, INFERRED_TYPES))
