"""Skew-resistant joins against lookup tables with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from feedsift.settings import BROADCAST_BYTES
from feedsift.sources.scratch import materialize, materialize_with_metrics

_ROW_OVERHEAD_BYTES = 32
_HOT_KEY_THRESHOLD = 0.001
_HOT_KEY_SAMPLE_FRACTION = 0.05
_BLOOM_FILTER_WORDS = 2**20


def _estimate_row_bytes(schema: StructType) -> Column:
    total = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            total += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            total += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return total


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread their rows across all partitions.

    Sampling is only used to detect hot keys (at most `1 / _HOT_KEY_THRESHOLD`) and does not affect the
    result. The salt comes from the input partition ID, so even identical rows are spread. If given,
    `keys_like` is sampled instead of `rows`; it should have similar keys and be cheaper to read.
    """
    key_hash = F.xxhash64(*keys)
    sample_df = (
        (keys_like or rows)
        .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .select(key_hash.alias("key"))
    )
    is_hot_key = key_hash.isin(
        sample_df.stat.freqItems(["key"], _HOT_KEY_THRESHOLD).first()[0] or []
    )
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn(
        "_salt", F.when(is_hot_key, F.spark_partition_id() % n_salts).otherwise(0)
    )
    replicated_df = table.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot_key, n_salts - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _apply_bloom_filter(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key is not in `table` without shuffling them, regardless of the table's size.

    Each key in the table sets one of 67 million bits, and only this bitmap is broadcast. With a
    million keys, the false positive rate is about 1 in 70.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(_BLOOM_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.xxhash64(key).bitwiseAND(63).cast("int")
    )
    bitmap = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        "semi",
    )


class LookupTable:
    """A table with few rows per key, materialized and sized once for reuse across joins.

    Uses a broadcast join if its estimated size is within `BROADCAST_BYTES`, and a salted shuffle join
    otherwise. Additional `metrics` are aggregated in the same pass and exposed as `measured`.
    """

    def __init__(self, table: DataFrame, *metrics: Column) -> None:
        self.rows, size_bytes, *self.measured = materialize_with_metrics(
            table, F.sum(_estimate_row_bytes(table.schema)), *metrics
        )
        self._is_small = size_bytes <= BROADCAST_BYTES.of(table.sparkSession)

    def join_to(
        self,
        rows: DataFrame,
        on: str | Sequence[str],
        how: str = "left",
        names: Sequence[str] = (),
        costly: bool = False,
        keys_like: DataFrame | None = None,
    ) -> DataFrame:
        """Join `rows` to this table on keys of the same name and type. `names` renames the table's columns first.

        Hot key detection needs an extra scan of `rows`; set `costly` to materialize them and avoid
        recomputation. For wide rows, pass `keys_like` instead; see `salted_join`.
        """
        keys = [on] if isinstance(on, str) else list(on)
        table = self.rows.toDF(*names) if names else self.rows
        if self._is_small:
            return rows.join(F.broadcast(table), keys, how)
        return salted_join(
            materialize(rows) if costly else rows, table, keys, how, keys_like
        )

    def prefilter(self, rows: DataFrame, on: str) -> DataFrame:
        """Drop unmatched rows if the table can be broadcast, to reduce work before an inner join."""
        return rows.join(F.broadcast(self.rows), on, "semi") if self._is_small else rows

    def matching(self, rows: DataFrame, on: str) -> DataFrame:
        """Semi-join `rows` to this table. For a large table, a Bloom filter drops most unmatched rows pre-shuffle."""
        return self.join_to(
            rows if self._is_small else _apply_bloom_filter(rows, self.rows, on),
            on,
            "semi",
        )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    costly: bool = False,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a single-use lookup table; see `LookupTable`."""
    return LookupTable(table).join_to(rows, on, how, costly=costly)
