"""Skew-resistant running totals, row numbering and top-N that avoid processing a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsift.functions.columns import named
from feedsift.settings import BLOCK_ROWS
from feedsift.sources.scratch import materialize

_TOP_N_MERGE_BUCKETS = 512


def pinned(rows: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown so that an expensive column is evaluated once, at this point in the plan.

    Catalyst pushes a filter on a computed column down to the scan by inlining its expression, so it is
    evaluated twice, and before any repartitioning. Filters on a generator's output are not pushed down.
    """
    return rows.withColumn(column, F.explode(F.array(named(column))))


def force_repartition(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition small but compute-heavy data that adaptive execution would coalesce into a single task."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_partitions, *partition_cols)


def uniform(hash_col: Column) -> Column:
    """Scale a 64-bit hash to the range 0 to 1, preserving order."""
    return hash_col / 2.0**64 + 0.5


def hash_block(hash_col: Column) -> Column:
    """Bucket a 64-bit hash into one of 16,384 equal ranges, for use as the `block_id` of rows ordered by it."""
    return F.shiftright(hash_col, 50)


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Column,
    block_id: Column,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    group_attributes: DataFrame | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows of each group, excluding the current row.

    `block_id` splits a group into blocks of bounded size and must be non-decreasing in `order_by`.
    Each block is scanned independently, starting from the aggregates of the preceding blocks, so a
    task processes either one block or one summary row per block. `rows` is read twice.

    `group_attributes` must have at most one row per group. Its columns are joined to the rows along
    with the block aggregates, which avoids a skewed join.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_specs = [(name, F.sum, value) for name, value in sums.items()]
    agg_specs += [(name, F.max, value) for name, value in maxima.items()]
    block_keys = [*group_cols, "_block"]
    # A nullable join key would add a null filter to only one of the two scans, preventing shuffle reuse.
    rows = rows.withColumn("_block", F.zeroifnull(block_id))

    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        rows.groupBy(block_keys)
        .agg(*(agg_fn(value).alias(name) for name, agg_fn, value in agg_specs))
        .select(
            *block_keys,
            *(
                agg_fn(name).over(preceding_blocks).alias(f"_carried_{name}")
                for name, agg_fn, _ in agg_specs
            ),
        )
    )
    if group_attributes is not None:
        block_offsets = block_offsets.join(group_attributes, list(group_cols), "left")

    preceding_rows = (
        Window.partitionBy(block_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_cols = {
        name: F.zeroifnull(F.sum(value).over(preceding_rows))
        + F.zeroifnull(f"_carried_{name}")
        for name, value in sums.items()
    } | {
        name: F.greatest(F.max(value).over(preceding_rows), f"_carried_{name}")
        for name, value in maxima.items()
    }
    # The window already requires shuffling the rows by block, so the join does not shuffle them again.
    joined = rows.join(block_offsets.hint("shuffle_hash"), block_keys)
    return joined.withColumns(running_cols).drop(
        "_block", *(f"_carried_{name}" for name in running_cols)
    )


def with_global_running_sums(
    rows: DataFrame, order_by: Column, sums: Mapping[str, Column]
) -> DataFrame:
    """Apply `with_running_aggregates` globally by a unique `order_by`, using range partitions as blocks."""
    partitioned = materialize(
        materialize(rows)
        .repartitionByRange(order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    return with_running_aggregates(
        partitioned, [], order_by, F.col("_range"), sums
    ).drop("_range")


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based rank in `rank_col`.

    A partial top-N is first computed per bucket of input partitions, so the final ranking processes
    a bounded number of rows per group regardless of the group's size.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        ranked = candidates.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked.filter(F.col(rank_col) <= limit)

    partial_top_n = take_top_n(
        rows.withColumn("_list", F.spark_partition_id() % _TOP_N_MERGE_BUCKETS),
        *group_cols,
        "_list",
    )
    return take_top_n(partial_top_n.drop("_list", rank_col), *group_cols)


def limit_by_key(
    rows: DataFrame, key: str, limit: int, rank_col: str = "row_no"
) -> DataFrame:
    """Return the `limit` rows with the lowest unique `key`, numbered from 1. A limit of 0 keeps all rows."""
    if limit < 0:
        raise ValueError(f"The limit must not be negative, got {limit}.")
    if 0 < limit <= BLOCK_ROWS.of(rows.sparkSession):
        return top_n_per_group(rows, [], [named(key)], limit, rank_col).withColumn(
            rank_col, F.col(rank_col).cast("long")
        )
    numbered = with_global_running_sums(
        rows, named(key), {rank_col: F.lit(1)}
    ).withColumn(rank_col, F.col(rank_col) + 1)
    return numbered.filter(F.col(rank_col) <= limit) if limit else numbered


def get_latest_records(
    rows: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str | Column],
    *aggregates: Column,
) -> DataFrame:
    """Deduplicate by `key_cols`, keeping the row with the highest `version_cols`. Pre-aggregates before the shuffle."""
    payload = F.struct(*(named(name) for name in rows.columns if name not in key_cols))
    grouped = rows.groupBy(*key_cols).agg(
        F.max_by(payload, F.struct(*version_cols)).alias("_newest"), *aggregates
    )
    return grouped.select(*key_cols, "_newest.*", *grouped.columns[len(key_cols) + 1 :])
