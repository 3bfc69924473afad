"""Suffix array and longest common prefix (LCP) construction by prefix doubling, using DataFrame operations.

The input is concatenated symbol sequences, one row per `pos`, with a gap in the positions after
each sequence. A symbol that occurs only once cannot be part of a repeat, so it terminates a suffix
just like a gap and starts no suffix of its own. No step collects a whole sequence, or all suffixes
with a common prefix, into one task, and nothing is broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import floor_div
from feedsift.operators.joins import salted_join
from feedsift.operators.ordering import hash_block, with_running_aggregates
from feedsift.settings import BLOCK_ROWS
from feedsift.sources.scratch import Workspace


def _rank_by_symbol(symbols: DataFrame) -> DataFrame:
    repeated = symbols.groupBy("symbol").count().filter("count > 1")
    ranks = with_running_aggregates(
        repeated,
        [],
        F.col("symbol"),
        hash_block(F.col("symbol.high")),
        sums={"rank": F.col("count")},
    )
    ranked = salted_join(
        symbols, ranks.withColumnRenamed("count", "n_uses"), ["symbol"], "inner"
    ).drop("symbol")
    return ranked.withColumns(
        {"ranks": F.array("rank"), "length": F.lit(1), "is_open": F.lit(True)}
    )


def _with_next_rank(
    unresolved: DataFrame, successors: DataFrame, step: int
) -> DataFrame:
    """Join each suffix to the one `step` positions later, adding its rank, length and state as `next`, `more` and `is_open`."""
    shifted = successors.toDF("pos", "next", "more", "is_open").withColumn(
        "pos", F.col("pos") - step
    )
    return (
        unresolved.drop("is_open")
        .join(shifted, "pos", "left")
        .fillna({"next": -1, "more": 0, "is_open": False})
    )


def _rank_by_pair(pairs: DataFrame) -> DataFrame:
    """Split each bucket of equal ranks by `next`, doubling the prefix length that the ranks cover."""
    block = floor_div(F.col("next"), BLOCK_ROWS.of(pairs.sparkSession))
    buckets = pairs.groupBy("rank", "next").count()
    offsets = with_running_aggregates(
        buckets, ["rank"], F.col("next"), block, sums={"offset": F.col("count")}
    )
    new_rank = F.col("rank") + F.col("offset")
    updates = {
        "rank": new_rank,
        "ranks": F.array_append("ranks", new_rank),
        "length": F.col("length") + F.col("more"),
        "is_open": F.col("is_open") & (F.col("count") > 1),
    }
    joined = salted_join(pairs, offsets, ["rank", "next"], "inner")
    return joined.withColumns(updates).drop("next", "more", "count", "offset")


def sort_suffixes(symbols: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign each suffix a `rank`: the number of suffixes that sort before it. Equal suffixes share a rank.

    `symbol` is a struct whose first field, `high`, is a 64-bit hash. `ranks[k]` is the rank by the
    first `2**k` symbols, and `length` is the number of symbols used to resolve the final rank; for
    equal suffixes this is their full length. `n_uses` is the frequency of the first symbol. Other
    columns pass through.

    A suffix is resolved once it is alone in its bucket or has ended. It is not sorted again, and once
    an iteration does not need its rank, no later one will (Dementiev et al., 2008). Each iteration
    therefore processes less data, and the iteration count is logarithmic in the longest repeat.
    """
    current = workspace.store(_rank_by_symbol(symbols))
    resolved = []
    step = 1
    successors = current.select("pos", "rank", "length", "is_open")
    while not current.filter("is_open").isEmpty():
        resolved.append(current.filter("NOT is_open"))
        pairs = workspace.store(
            _with_next_rank(current.filter("is_open"), successors, step)
        )
        still_referenced = pairs.filter("next >= 0 AND NOT is_open").select(
            F.col("pos") + step, "next", "more", "is_open"
        )
        current = workspace.store(_rank_by_pair(pairs))
        step = 2 * step
        successors = current.select(successors.columns).union(still_referenced)
    return workspace.store(
        reduce(DataFrame.unionByName, resolved, current).drop("is_open")
    )


def compute_lcp(
    distinct_suffixes: DataFrame, suffixes: DataFrame, workspace: Workspace
) -> DataFrame:
    """For each `rank` except the first, compute `lcp`, the length of its common prefix with the previous rank.

    `distinct_suffixes` has one row per rank, with `n_suffixes`, `ranks` and the `pos` of one such suffix.
    Two suffixes that match in `k` of their `ranks` share at least `2**(k - 1)` and fewer than `2**k`
    symbols. Skipping those symbols and comparing again yields one bit of the result per iteration.
    """
    previous = distinct_suffixes.select(
        F.col("rank") + F.col("n_suffixes"), "pos", "ranks"
    ).toDF("rank", "other", "other_ranks")
    pairs = (
        distinct_suffixes.select("rank", "pos", "ranks")
        .join(previous, "rank")
        .withColumn("lcp", F.lit(0))
    )
    resolved = []
    ranks_by_pos = suffixes.select("pos", "ranks")
    while True:
        rank_matches = F.zip_with(
            "ranks", "other_ranks", lambda left, right: left == right
        )
        n_matches = F.zeroifnull(
            F.array_size(F.filter(rank_matches, lambda is_match: is_match))
        )
        skip_length = F.floor(F.pow(F.lit(2), n_matches - 1)).cast("int")
        advanced_columns = (
            (F.col(name) + skip_length).alias(name) for name in ("lcp", "pos", "other")
        )
        pairs = workspace.store(
            pairs.select("rank", *advanced_columns, (n_matches > 1).alias("is_open"))
        )
        resolved.append(pairs.filter("NOT is_open").select("rank", "lcp"))
        if pairs.filter("is_open").isEmpty():
            return reduce(DataFrame.union, resolved)
        pairs = pairs.filter("is_open").join(ranks_by_pos, "pos", "left")
        pairs = pairs.join(ranks_by_pos.toDF("other", "other_ranks"), "other", "left")
