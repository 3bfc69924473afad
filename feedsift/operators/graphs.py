"""Iterative graph algorithms, checkpointed so that losing an executor recomputes only a few iterations."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.operators.joins import LookupTable
from feedsift.settings import BLOCK_ROWS
from feedsift.sources.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
    write_and_read,
)

# A checkpoint inherits its plan's size estimate, whose digit count doubles with every self-join.
# Writing the table and reading it back resets the estimate to the actual size.
_PASSES_PER_TABLE = 8

_ITERATIONS_PER_CHECKPOINT = 4
_POOL_NODE = "pool"


def _truncate_lineage(df: DataFrame, iteration: int) -> DataFrame:
    return (
        df
        if iteration % _PASSES_PER_TABLE
        else write_and_read(df, new_scratch_path(df.sparkSession, "links"))
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow `parent` edges to find the `root` and `depth` of each unique `node`.

    Each parent must be null or an existing node. Root and depth are null if the path leads to a cycle.

    Uses pointer jumping, so the number of iterations is logarithmic in the depth. Each iteration resolves
    at least one node while any unresolved path leads to a root; the remaining nodes lead to cycles.
    """
    node, is_unresolved = F.col("node"), F.col("open")
    children = edges.filter(F.col("parent").isNotNull()).select(
        node, "parent", F.lit(1).cast("long"), F.lit(True)
    )
    state = LookupTable(
        children.toDF("node", "top", "depth", "open"), F.count_if(is_unresolved)
    )
    for iteration in count(1):
        # Roots are excluded from the state, so a node whose `top` has no join match has reached its root.
        joined = state.join_to(
            state.rows, "top", names=["top", "next", "further", "still_open"]
        )
        depth = F.col("depth") + F.zeroifnull("further")
        updated = joined.select(
            node, F.coalesce("next", "top"), depth, F.col("still_open").eqNullSafe(True)
        )
        prev_unresolved = state.measured
        state = LookupTable(
            _truncate_lineage(updated.toDF(*state.rows.columns), iteration),
            F.count_if(is_unresolved),
        )
        if state.measured in ([0], prev_unresolved):
            break
    roots = edges.filter(F.col("parent").isNull()).select(
        node, node.alias("root"), F.lit(0).alias("depth")
    )
    return roots.union(
        state.rows.select(
            node,
            F.when(~is_unresolved, F.col("top")),
            F.when(~is_unresolved, F.col("depth")),
        )
    )


def traverse_paths(edges: DataFrame) -> DataFrame:
    """Return the nodes reachable from the `is_start` nodes, each with its `offset` along its path.

    `edges` has one row per `node`, with the `next` node, which need not exist, and the positive
    `length` of that edge. Paths must be disjoint. A path ends when it cycles back on itself.

    Uses pointer jumping: each iteration extends the paths with a jump table and then doubles the
    jumps, so the number of iterations is logarithmic in the length of the longest path.
    """
    jumps = LookupTable(
        edges.filter(F.col("next").isNotNull()).select("node", "next", "length")
    )
    visited, n_visited = materialize_with_count(
        edges.filter("is_start").select("node", F.lit(0).cast("long").alias("offset"))
    )
    for iteration in count(1):
        successors = visited.join(jumps.rows, "node").select(
            "next", F.col("offset") + F.col("length")
        )
        prev_n_visited = n_visited
        visited, n_visited = materialize_with_count(
            _truncate_lineage(
                visited.union(successors)
                .groupBy("node")
                .agg(F.min("offset").alias("offset")),
                iteration,
            )
        )
        if n_visited == prev_n_visited:
            break
        doubled_jumps = jumps.join_to(
            jumps.rows, "next", "inner", names=["next", "beyond", "extra"]
        )
        doubled_jumps = doubled_jumps.select(
            "node",
            F.col("beyond").alias("next"),
            (F.col("length") + F.col("extra")).alias("length"),
        )
        jumps = LookupTable(_truncate_lineage(doubled_jumps, iteration))
    return visited


def _build_pooled_edges(
    edges: DataFrame, nodes: LookupTable, n_nodes: int
) -> DataFrame:
    """Add an edge from the pool node to every node, and assign each edge to a `shard` of its `sender`.

    `receiver` is the `target`, or the pool node if the target is dangling (has no outgoing edges).
    `shards` is the receiver's shard count.
    """
    shard_size = BLOCK_ROWS.of(edges.sparkSession)

    def get_pooled_id(endpoint: str) -> Column:
        return F.when(
            F.col(f"{endpoint}_degree") > 0, F.concat(F.lit("node "), F.col(endpoint))
        ).otherwise(_POOL_NODE)

    def get_out_degree(endpoint: str) -> Column:
        return F.coalesce(F.nullifzero(f"{endpoint}_degree"), F.lit(n_nodes))

    joined = edges
    for endpoint in ("source", "target"):
        joined = nodes.join_to(
            joined,
            endpoint,
            names=[endpoint, f"{endpoint}_degree"],
            costly=joined is not edges,
        )
    return joined.unionByName(
        nodes.rows.toDF("target", "target_degree"), allowMissingColumns=True
    ).select(
        get_pooled_id("source").alias("sender"),
        F.pmod(
            F.xxhash64("target"), F.ceil(get_out_degree("source") / shard_size)
        ).alias("shard"),
        get_out_degree("source").alias("degree"),
        "target",
        get_pooled_id("target").alias("receiver"),
        F.ceil(get_out_degree("target") / shard_size).alias("shards"),
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run one or more PageRank iterations over `(source, target)` edges; return `node`, `n_incoming` and `score`.

    Edges are deduplicated. Dangling nodes (no outgoing edges) distribute their score over all nodes.
    They are lumped into one pool node until the last iteration (Ipsen and Selee, 2007), so no iteration
    has to wait for a global sum. To limit skew, each node's edges are split into shards of about
    `BLOCK_ROWS` rows, and contributions to high in-degree nodes are pre-aggregated before the shuffle.
    """
    edges = materialize(edges.select("source", "target").distinct())
    endpoints = edges.select(
        F.posexplode(F.array("target", "source")).alias("is_source", "node")
    )
    nodes = LookupTable(
        endpoints.groupBy("node").sum("is_source").toDF("node", "degree"), F.count("*")
    )
    n_nodes = max(*nodes.measured, 1)
    pooled_edges = materialize(_build_pooled_edges(edges, nodes, n_nodes))

    # The pool node has exactly one edge to each node, so its edges also carry the uniform teleport term.
    teleport_prob = F.when(F.col("sender") == _POOL_NODE, 1 / n_nodes).otherwise(0)
    contribs = pooled_edges.withColumn("flow", teleport_prob)
    for iteration in range(iterations):
        scores = contribs.groupBy(F.col("receiver").alias("sender"), "shards").agg(
            F.sum("flow").alias("score")
        )
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        sharded = scores.select(
            "sender",
            "score",
            F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
        )
        contrib = (1 - damping) * teleport_prob + damping * F.zeroifnull(
            "score"
        ) / F.col("degree")
        contribs = pooled_edges.join(
            sharded.hint("shuffle_hash"), ["sender", "shard"], "left"
        ).withColumn("flow", contrib)
    return contribs.groupBy(F.col("target").alias("node")).agg(
        (F.count("*") - 1).alias("n_incoming"), F.sum("flow").alias("score")
    )
