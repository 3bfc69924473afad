"""Run vectorized code on the executors over size-bounded chunks, without splitting individual texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedsift.functions.columns import named, unique_column_name
from feedsift.sources.shipping import ship_library

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Intermediate arrays use tens of bytes per byte of text. This chunk size keeps them close to CPU cache size.
_CHUNK_BYTES = 2**19
_ROW_BYTES = 256

# Each task holds several off-heap copies of an Arrow batch, and Spark's default batch size is large.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * _CHUNK_BYTES


def _configure_session(spark: SparkSession) -> None:
    """Ship the library to the executors and set a small Arrow batch size unless one is already configured."""
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))


def to_valid_utf8(column: str) -> Column:
    """Cast a column to string for use in tasks, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(named(column).cast("string"))


def _byte_lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return np.zeros(len(values), np.int64)
    if pa.types.is_list(values.type):
        return (
            values.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            * values.type.value_type.byte_width
        )
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about `_CHUNK_BYTES` over strings, lists or structs. Values are never split."""
    sizes = _byte_lengths(values) + _ROW_BYTES
    chunk_ids = (np.cumsum(sizes) - sizes) // _CHUNK_BYTES
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(
        values: np.ndarray | pa.Array | list, data_type: pa.DataType
    ) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )


def with_batch_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute_fn: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema`, which `compute_fn` computes from `inputs` with one result per row.

    Pass the largest input first, since it determines the chunk boundaries. Only the inputs are
    serialized to Python, and there is no shuffle. Existing columns with the same names are replaced.
    """
    _configure_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(*arrays: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(
                compute_fn(*(array[chunk] for array in arrays)), arrow_schema
            )
            for chunk in chunk_slices(arrays[0])
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF nondeterministic, or Catalyst would evaluate it again for a filter on its result.
    result_struct = F.arrow_udf(apply, spark_schema).asNondeterministic()(*inputs)
    temp_column = unique_column_name(df.columns, "_measures")
    output_columns = {name: F.col(temp_column)[name] for name in spark_schema.names}
    return (
        df.withColumn(temp_column, result_struct)
        .withColumns(output_columns)
        .drop(temp_column)
    )


def map_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `partition_fn` to the Arrow batches of each partition and return a DataFrame with `schema`."""
    _configure_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in partition_fn(batches)
        ),
        spark_schema,
    )


def iter_batch_chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    return (batch[chunk] for batch in batches for chunk in chunk_slices(batch[column]))
