"""Per-token lexicon lookups, using an inlined literal or a join depending on lexicon size."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from feedsift.functions.columns import let
from feedsift.operators.joins import lookup_join
from feedsift.settings import INLINE_ENTRIES
from feedsift.sources.scratch import ROW_ID, materialize_with_ids

_MAX_ENTRY_BYTES = 512
_MAX_INLINE_BYTES = 12 * 2**20
_ENTRIES_PER_BUCKET = 3
# For small, membership-only lexicons, a plain `isin` is the fastest lookup.
_MAX_SET_LITERALS = 500


def _collect_if_small(entries_df: DataFrame) -> list[dict] | None:
    """Collect the entries, or return None if they exceed `INLINE_ENTRIES` or the per-entry or total size limit."""
    limit = INLINE_ENTRIES.of(entries_df.sparkSession)
    entry_json = F.to_json(F.struct("key", "value"))
    bounded_df = entries_df.select(
        F.when(F.octet_length(entry_json) <= _MAX_ENTRY_BYTES, entry_json)
    )
    collected = [row[0] for row in bounded_df.take(limit + 1)]
    if len(collected) > limit or None in collected:
        return None
    payload = f"[{','.join(collected)}]".encode()
    return json.loads(payload) if len(payload) <= _MAX_INLINE_BYTES else None


def _to_dense_array(matches: Column, size: Column) -> Column:
    """Expand sorted, sparse `(at, value)` matches into a null-padded array of length `size`."""

    def build_padding(prev_match_index: Column, end_pos: Column) -> Column:
        return F.array_repeat(
            F.lit(None),
            end_pos - F.zeroifnull(F.get(matches, prev_match_index)["at"] + 1),
        )

    segments = F.transform(
        matches,
        lambda match, i: F.concat(
            build_padding(i - 1, match["at"]), F.array(match["value"])
        ),
    )
    return F.concat(F.flatten(segments), build_padding(F.size(matches) - 1, size))


class Lexicon:
    """A lookup table of non-null `(key, value)` rows with string keys.

    A lexicon within the size limits is inlined into the query plan as a literal, so lookups need
    no explode or shuffle. A larger lexicon falls back to a join, which produces the same
    results.

    Keys must be unique unless `many` is set, in which case each key maps to an array of all its values.
    """

    def __init__(self, entries_df: DataFrame, many: bool = False) -> None:
        self.table = (
            entries_df.groupBy("key").agg(F.collect_list("value").alias("value"))
            if many
            else entries_df
        )
        self.inline: dict[str, object] | None = None
        collected = _collect_if_small(entries_df)
        if collected is not None:
            values_by_key: dict[str, list] = {}
            for entry in collected:
                values_by_key.setdefault(entry["key"], []).append(entry["value"])
            self.inline = {
                key: values if many else values[0]
                for key, values in values_by_key.items()
            }

    def map(
        self,
        df: DataFrame,
        output_col: str,
        items: Column,
        func: Callable[[Column, Column], Column] = lambda _, value: value,
        key: Callable[[Column], Column] = lambda item: item,
    ) -> DataFrame:
        """Set `output_col` to the array of `func(item, value)` for each element of `items`.

        `value` is the lookup result for `key(item)`, or null if absent. `func` should reference it only once.
        """
        if self.inline is not None:
            return df.withColumn(
                output_col,
                F.transform(items, lambda item: func(item, self._probe(key(item)))),
            )
        results = F.zip_with("_items", "_values", lambda item, value: func(item, value))
        return (
            self._joined(df, items, key)
            .withColumn(output_col, results)
            .drop("_items", "_values")
        )

    def apply(
        self,
        df: DataFrame,
        output_col: str,
        items: Column,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Set `output_col` to `combine(items, values)`, for results that depend on neighbouring items."""
        if self.inline is not None:

            def lookup_and_combine(bound_items: Column) -> Column:
                return let(
                    F.transform(bound_items, lambda item: self._probe(item)),
                    lambda values: combine(bound_items, values),
                )

            return df.withColumn(output_col, let(items, lookup_and_combine))
        result = let(F.col("_values"), lambda values: combine(F.col("_items"), values))
        return (
            self._joined(df, items, lambda item: item)
            .withColumn(output_col, result)
            .drop("_items", "_values")
        )

    @cached_property
    def _buckets(self) -> tuple[Column, int]:
        """Hash-bucket the entries into small map literals by CRC32, because Spark map lookups are linear scans."""
        buckets: list[dict] = [
            {} for _ in range(len(self.inline) // _ENTRIES_PER_BUCKET + 1)
        ]
        for word, value in self.inline.items():
            buckets[zlib.crc32(word.encode()) % len(buckets)][word] = value
        schema = ArrayType(MapType(StringType(), self.table.schema["value"].dataType))
        return F.from_json(
            F.lit(json.dumps(buckets, separators=(",", ":"))), schema
        ), len(buckets)

    def _probe(self, key: Column) -> Column:
        if 0 < len(self.inline) <= _MAX_SET_LITERALS and all(
            value is True for value in self.inline.values()
        ):
            return F.when(key.isin(*self.inline), True)
        buckets, n_buckets = self._buckets
        return F.get(buckets, (F.crc32(key.cast("binary")) % n_buckets).cast("int"))[
            key
        ]

    def _joined(
        self, df: DataFrame, items: Column, key: Callable[[Column], Column]
    ) -> DataFrame:
        """Add `_items` and look up their `_values` with a join. Only matches are shuffled back to their source row."""
        df = materialize_with_ids(df.withColumn("_items", items))
        exploded_df = df.select(
            ROW_ID, F.posexplode("_items").alias("at", "item")
        ).withColumn("key", key(F.col("item")))
        matches_df = (
            lookup_join(exploded_df, self.table, "key", "inner")
            .groupBy(ROW_ID)
            .agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("_hits"))
        )
        values = let(
            F.coalesce("_hits", F.array()),
            lambda matches: _to_dense_array(matches, F.size("_items")),
        )
        return (
            df.join(matches_df, ROW_ID, "left")
            .withColumn("_values", values)
            .drop(ROW_ID, "_hits")
        )
