"""Finds all nested LCP intervals of a suffix array (Abouelhoda et al., 2004) using DataFrame operations.

An interval is a maximal range of the array whose suffixes have a longest common prefix of `depth` symbols.
It is found by scanning outwards from one of its members until the LCP drops below that depth.
Each scan cursor ascends a tree of block summaries, then descends into the block containing the boundary.
Any range therefore takes a logarithmic number of steps, and no task sees more than one block of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import let, floor_div
from feedsift.llm.suffix_array import compute_lcp
from feedsift.settings import BLOCK_ROWS
from feedsift.sources.scratch import Workspace

_MAX_ENTRIES_PER_BLOCK = 128


def distinct_suffixes(
    suffixes: DataFrame, sort_key: Column, work: Workspace
) -> DataFrame:
    """Return one row per `rank` with its `n_suffixes`, `first` suffix, and `lcp` and `next_lcp` with the adjacent ranks.

    `sort_key` orders the suffixes and must be a struct with a `pos` field. `own_lcp` is the LCP of equal suffixes.
    """
    distinct = work.store(
        suffixes.groupBy("rank", "ranks", "length").agg(
            F.count("*").alias("n_suffixes"), F.min(sort_key).alias("first")
        )
    )
    lcps = compute_lcp(distinct.withColumn("pos", F.col("first.pos")), suffixes, work)
    derived_columns = {
        "next": F.col("rank") + F.col("n_suffixes"),
        "own_lcp": F.when(F.col("n_suffixes") > 1, F.col("length")),
    }
    joined = distinct.withColumns(derived_columns).join(lcps, "rank", "left")
    joined = joined.join(lcps.toDF("next", "next_lcp"), "next", "left")
    return work.store(
        joined.drop("next", "length").fillna(0, ["lcp", "next_lcp", "own_lcp"])
    )


def _select_interval_representatives(
    distinct: DataFrame, suffixes: DataFrame
) -> DataFrame:
    """Return one representative `rank` and the `depth` for each interval.

    A prefix is identified by the ranks of its first and last `2**k` symbols (Karp, Miller and Rosenberg,
    1972), so an interval produced by many adjacent pairs is deduplicated before the scan starts.
    """
    depths = distinct.withColumn("depth", F.explode(F.array("lcp", "own_lcp"))).filter(
        "depth > 0"
    )
    k = F.length(F.bin("depth")) - 1
    tail_pos = (
        F.col("first.pos") + F.col("depth") - F.call_function("shiftleft", F.lit(1), k)
    )
    heads = depths.select(
        "rank", "depth", F.col("ranks")[k].alias("head"), tail_pos.alias("pos")
    )
    by_prefix = heads.join(suffixes.select("pos", "ranks"), "pos").groupBy(
        "depth", "head", F.col("ranks")[k]
    )
    return by_prefix.agg(F.min("rank").alias("rank")).select("rank", "depth")


def _explode_directions(df: DataFrame, last_rank: int) -> DataFrame:
    """Emit each row once per scan direction, with an `index` that increases in that direction."""
    index = F.when(F.col("forwards"), F.col("rank")).otherwise(
        last_rank - F.col("rank")
    )
    return df.withColumn("forwards", F.explode(F.lit([True, False]))).withColumn(
        "index", index
    )


def _build_block_levels(
    distinct: DataFrame, last_rank: int, fanout: int, work: Workspace
) -> list[DataFrame]:
    """Build the `entries` of each `block` per tree level. A cursor passes an entry if its minimum LCP, `gate`, is >= the depth."""
    entry_lcp = F.when(F.col("forwards"), F.col("lcp")).otherwise(F.col("next_lcp"))
    entries = _explode_directions(distinct, last_rank).withColumn("gate", entry_lcp)
    levels = []
    while not levels or fanout ** len(levels) <= last_rank:
        blocks = entries.groupBy(
            "forwards", floor_div(F.col("index"), fanout).alias("block")
        ).agg(
            F.collect_list(F.struct("index", "gate", "first", "n_suffixes")).alias(
                "entries"
            ),
            F.min("gate").alias("gate"),
            F.min("first").alias("first"),
            F.sum("n_suffixes").alias("n_suffixes"),
        )
        levels.append(work.store(blocks))
        entries = levels[-1].withColumnRenamed("block", "index")
    return levels


def _scan_blocks(cursors: DataFrame, blocks: DataFrame, fanout: int) -> DataFrame:
    """Advance each cursor from its `index` to the end of its block, or to the first boundary entry, recorded as `stop`."""

    def boundary_or_null(entry: Column) -> Column:
        is_boundary = (entry["index"] >= F.col("index")) & (
            entry["gate"] < F.col("depth")
        )
        return F.when(
            is_boundary,
            F.struct(entry["index"].alias("index"), entry["gate"].alias("gate")),
        )

    def scan_until(stop: Column) -> Column:
        end = F.coalesce(stop["index"], (F.col("block") + 1) * fanout)
        scanned_entries = F.filter(
            "entries",
            lambda entry: (entry["index"] >= F.col("index")) & (entry["index"] < end),
        )
        return F.struct(stop.alias("stop"), scanned_entries.alias("passed"))

    with_block = cursors.withColumn("block", floor_div(F.col("index"), fanout))
    joined = with_block.join(
        blocks.select("forwards", "block", "entries").hint("merge"),
        ["forwards", "block"],
        "left",
    )
    scanned = joined.withColumn(
        "step", let(F.array_min(F.transform("entries", boundary_or_null)), scan_until)
    )
    n_scanned = F.aggregate(
        "step.passed.n_suffixes", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    updates = {
        "first": F.least("first", F.array_min("step.passed.first")),
        "n_copies": F.col("n_copies") + F.zeroifnull(n_scanned),
        "stop": F.col("step.stop"),
    }
    return scanned.withColumns(updates).drop("entries", "step")


def find_lcp_intervals(
    distinct: DataFrame, suffixes: DataFrame, work: Workspace
) -> DataFrame:
    """Return the `depth`, `n_copies`, `first` suffix and parent depth (`outer_depth`) of each interval in `distinct_suffixes`."""
    fanout = min(_MAX_ENTRIES_PER_BLOCK, max(BLOCK_ROWS.of(distinct.sparkSession), 2))
    last_rank = distinct.agg(F.max("rank")).first()[0] or 0
    levels = _build_block_levels(distinct, last_rank, fanout, work)

    representatives = _select_interval_representatives(distinct, suffixes).join(
        distinct.select("rank", "first", "n_suffixes"), "rank"
    )
    initial_state = {
        "index": F.col("index") + 1,
        "n_copies": F.when(F.col("forwards"), F.col("n_suffixes")).otherwise(0),
    }
    ascending = (
        _explode_directions(representatives, last_rank)
        .withColumns(initial_state)
        .drop("n_suffixes")
    )
    stopped_by_level = []
    for blocks in levels:
        cursors = work.store(_scan_blocks(ascending, blocks, fanout))
        stopped_by_level.append(cursors.filter("stop IS NOT NULL"))
        ascending = cursors.filter("stop IS NULL").withColumn(
            "index", F.col("block") + 1
        )
    stopped = stopped_by_level.pop()
    for blocks in reversed(levels[:-1]):
        descending = stopped.withColumn("index", F.col("stop.index") * fanout)
        stopped = _scan_blocks(descending, blocks, fanout).unionByName(
            stopped_by_level.pop()
        )
    return (
        stopped.unionByName(ascending)
        .groupBy("rank", "depth")
        .agg(
            F.sum("n_copies").alias("n_copies"),
            F.min("first").alias("first"),
            F.zeroifnull(F.max("stop.gate")).alias("outer_depth"),
        )
        .drop("rank")
    )
