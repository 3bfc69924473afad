"""Merkle tree manifest for a table: one root hash covering every row, plus a short inclusion proof per row.

The tree has two tiers. The rows of each source are the leaves of a per-source tree, whose root is
called the subroot. The subroots in turn form the bottom level of the corpus tree, which yields the root.

Leaves are ranked globally, and every node stores the interval `[low, high)` of leaf ranks it covers.
A node's ancestors are the nodes whose intervals contain its own. The parts of a parent's interval to
the left and right of a child's interval contain exactly that child's siblings.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions.columns import named, floor_div
from feedsift.operators.joins import LookupTable, salted_join
from feedsift.operators.ordering import with_global_running_sums
from feedsift.sources.files import Folder
from feedsift.sources.scratch import persist_to_scratch, write_and_read

_SUMMARY_FILE = "manifest.json"
_SOURCES, _CORPUS = "sources", "corpus"

# `place` is a node's index within its level of `tree`, and `n_peers` is the number of nodes on that level.
_NODE_COLUMNS = ("tree", "place", "n_peers", "low", "high", "digest")


@dataclass(frozen=True)
class ManifestLayout:
    """Manifest configuration: the `fields` hashed into each leaf, the leaf sort columns and the tree fanout."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    source: str = "source"
    doc_id: str = "doc_id"
    fanout: int = 16

    def __post_init__(self) -> None:
        if self.fanout < 2:
            raise ValueError("A parent needs room for at least two nodes.")

    def leaf(self) -> Column:
        """Return the SHA-256 of the fields cast to strings, each encoded as `<byte length>:<value>`, or `-` if null."""
        values = (named(field).cast("string") for field in self.fields)
        encoded = (
            F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
            for value in values
        )
        return F.sha2(F.concat(*encoded), 256)

    def height(self, n_nodes: int) -> int:
        """Return the number of tree levels above a level of `n_nodes` nodes."""
        return 0 if n_nodes <= 1 else 1 + self.height(-(-n_nodes // self.fanout))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf hash and its proof, without reading the table or the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256),
    )


def _build_parent_level(nodes: DataFrame, fanout: int) -> DataFrame:
    """Build the next level up, with each parent's `children` sorted by rank. Root nodes get no parent."""
    parent_index = floor_div(F.col("place"), fanout)
    n_parents = floor_div(F.col("n_peers") + fanout - 1, fanout)
    sibling_groups = nodes.filter("n_peers > 1").groupBy(
        "tree", parent_index.alias("place"), n_parents.alias("n_peers")
    )
    children = F.sort_array(F.collect_list(F.struct("low", "high", "digest"))).alias(
        "children"
    )
    parents = sibling_groups.agg(
        F.min("low").alias("low"), F.max("high").alias("high"), children
    )
    return parents.withColumn(
        "digest", F.sha2(F.array_join("children.digest", ""), 256)
    )


def _write_levels(
    leaves: DataFrame, height: int, fanout: int, path: str
) -> list[DataFrame]:
    levels = [write_and_read(leaves, f"{path}/level-0")]
    for level in range(1, height + 1):
        levels.append(
            write_and_read(
                _build_parent_level(levels[-1], fanout), f"{path}/level-{level}"
            )
        )
    return levels


def _get_tree_roots(levels: list[DataFrame]) -> DataFrame:
    """Return the root `digest` and the `height` of each `tree`."""
    roots_by_level = (
        nodes.filter("n_peers = 1").select(
            "tree", "digest", F.lit(level).alias("height")
        )
        for level, nodes in enumerate(levels)
    )
    return reduce(DataFrame.union, roots_by_level)


def _extend_parent_proofs(
    nodes: DataFrame, parents: DataFrame, fanout: int
) -> DataFrame:
    """Build each node's `proof` by prepending a step with its sibling digests to its parent's proof."""
    parent_structs = parents.select(
        F.struct("tree", "place", "low", "high", "children", "proof", "top").alias(
            "parent"
        )
    )
    parent = F.col("parent")
    low = F.col("low")
    high = F.col("high")
    keys_match = (parent["tree"] == F.col("tree")) & (
        parent["place"] == floor_div(F.col("place"), fanout)
    )
    in_parent_range = (parent["low"] <= low) & (high <= parent["high"])

    def concat_sibling_digests(start: Column, end: Column) -> Column:
        siblings = F.filter(
            parent["children"],
            lambda child: (start <= child["low"]) & (child["high"] <= end),
        )
        return F.array_join(siblings["digest"], "")

    left = concat_sibling_digests(parent["low"], low)
    right = concat_sibling_digests(high, parent["high"])
    proof = F.array_prepend(
        parent["proof"], F.struct(left.alias("left"), right.alias("right"))
    )
    # Force a sort-merge join: a level's stored size excludes the proofs, so it is unsafe to broadcast on that estimate.
    joined = nodes.join(parent_structs.hint("merge"), keys_match & in_parent_range)
    return joined.withColumns({"proof": proof, "top": parent["top"]}).drop("parent")


def _build_proofs(levels: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """Return the bottom-level nodes with their `proof` and their tree's root digest, `top`.

    `roots` supplies the initial `proof` and `top`, keyed by `tree` and `height`. Proofs are propagated
    down one level at a time, so no join key has more than `fanout` rows and the finished proofs are
    never shuffled. Joining directly to all ancestors would skew every row onto the root's key.
    """
    proofs = None
    for level, nodes in reversed(list(enumerate(levels))):
        level_roots = roots.filter(F.col("height") == level).drop("height")
        root_proofs = nodes.filter("n_peers = 1").join(
            level_roots.hint("merge"), "tree"
        )
        proofs = (
            root_proofs
            if proofs is None
            else root_proofs.unionByName(_extend_parent_proofs(nodes, proofs, fanout))
        )
    return proofs


class Manifest:
    """Reader for a manifest that `build_manifest` wrote to `path`. `root` is None if the table was empty."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        summary = json.loads(Folder(spark, path).read_text(_SUMMARY_FILE))
        self.root: str | None = summary["root"]
        self.n_rows: int = summary["n_rows"]
        self.layout = ManifestLayout(
            **summary["layout"] | {"fields": tuple(summary["layout"]["fields"])}
        )
        self._levels = {
            tier: [
                spark.read.parquet(f"{path}/{tier}/level-{level}")
                for level in range(height + 1)
            ]
            for tier, height in summary["heights"].items()
        }

    def subroots(self) -> DataFrame:
        """Return `n_rows` and `subroot` per `source`. Compare these across manifests to find changed sources."""
        n_rows = (F.col("high") - F.col("low")).alias("n_rows")
        return self._levels[_CORPUS][0].select(
            "source", n_rows, F.col("digest").alias("subroot")
        )

    def proofs(self) -> DataFrame:
        """Return each row's `doc_id`, global `rank`, `leaf`, `subroot`, `root` and inclusion `proof`.

        A proof has one step per level, from the leaf up. Each step holds the concatenated digests of
        the `left` and `right` siblings; see `compute_root_from_proof`.
        """
        return self._proved(self._levels[_SOURCES][0])

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify `docs` against the manifest, returning `proofs()` plus `folded_root` and `verified`.

        Each leaf is matched to an unchanged row if one exists, and otherwise to the row with the same id
        (null-safe) and the lowest digest. `folded_root` is the root recomputed from that row, or null if
        there is no match, and `verified` is whether it equals `root`. Use `unlisted` to find added rows.
        """
        layout = self.layout
        id_key = F.struct("doc_id").alias("id_key")
        hashed = docs.select(
            named(layout.doc_id).alias("doc_id"), layout.leaf().alias("digest")
        )
        input_leaves = persist_to_scratch(hashed.distinct(), "offered-leaves")
        min_digest_by_id = input_leaves.groupBy(id_key).agg(
            F.min("digest").alias("lowest")
        )
        leaves = self._levels[_SOURCES][0].select("*", id_key)
        matched = salted_join(
            leaves,
            input_leaves.select("digest", F.col("digest").alias("same")),
            ["digest"],
            "left",
        )
        matched = salted_join(
            matched, min_digest_by_id, ["id_key"], "left", keys_like=leaves
        )
        computed_root = compute_root_from_proof(
            F.coalesce("same", "lowest"), F.col("proof")
        ).alias("folded_root")
        return self._proved(matched, computed_root).withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the distinct `doc_id` and `leaf` of the rows in `docs` that are not in the manifest."""
        input_leaves = docs.select(
            named(self.layout.doc_id).alias("doc_id"), self.layout.leaf().alias("leaf")
        ).distinct()
        manifest_leaves = (
            self._levels[_SOURCES][0].select(F.col("digest").alias("leaf")).distinct()
        )
        return input_leaves.join(manifest_leaves.hint("merge"), "leaf", "anti").select(
            "doc_id", "leaf"
        )

    def _proved(self, leaves: DataFrame, *extra_cols: Column) -> DataFrame:
        fanout = self.layout.fanout
        corpus_levels = self._levels[_CORPUS]
        empty_proof = F.array().cast("array<struct<left: string, right: string>>")
        root = (
            _get_tree_roots(corpus_levels)
            .withColumnRenamed("digest", "top")
            .withColumn("proof", empty_proof)
        )
        subroots = _build_proofs(corpus_levels, root, fanout).select(
            "place", "height", "digest", "proof"
        )
        subroots = persist_to_scratch(
            subroots.toDF("tree", "height", "top", "proof"), "subroot-proofs"
        )
        return _build_proofs(
            [leaves, *self._levels[_SOURCES][1:]], subroots, fanout
        ).select(
            "doc_id",
            F.col("low").alias("rank"),
            F.col("digest").alias("leaf"),
            F.col("top").alias("subroot"),
            F.lit(self.root).cast("string").alias("root"),
            "proof",
            *extra_cols,
        )


def build_manifest(
    docs: DataFrame, path: str, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Hash every row in full and write the Merkle trees to the new directory `path`, one table per level.

    Sources are sorted in byte order and their leaves by id, both with nulls first. Ties are broken by
    digest and each duplicate row gets its own leaf, so the root is independent of row order and
    partitioning. Null and empty fields hash differently. A single node is its own root, and an empty
    table has no root. Columns outside the layout are ignored, regardless of their names.

    Only digests are shuffled. Ranks come from a range-partitioned sort, so a large source is spread
    over many tasks. The summary file holding the root is written last and acts as the commit marker.
    """
    source = F.struct(named(layout.source).cast("string").alias("name")).alias("source")
    hashed = docs.select(
        source, named(layout.doc_id).alias("doc_id"), layout.leaf().alias("digest")
    )
    # A unique tiebreaker lets the sort split many identical rows across partitions; their order does not matter.
    hashed = hashed.withColumn("number", F.monotonically_increasing_id())
    ranked = with_global_running_sums(
        hashed, F.struct(*hashed.columns), {"low": F.lit(1)}
    )

    source_sizes = ranked.groupBy("source").agg(
        F.min("low").alias("first"), F.count("*").alias("n_peers")
    )
    indexed_sources = with_global_running_sums(
        source_sizes, F.col("first"), {"tree": F.lit(1)}
    )
    sources = LookupTable(
        indexed_sources, F.count("*"), F.sum("n_peers"), F.max("n_peers")
    )
    n_sources, n_rows, max_source_rows = sources.measured
    heights = {
        _SOURCES: layout.height(max_source_rows),
        _CORPUS: layout.height(n_sources),
    }

    low, first_rank = F.col("low"), F.col("first")
    leaves = sources.join_to(ranked, "source", "inner").withColumns(
        {"place": low - first_rank, "high": low + 1}
    )
    levels = _write_levels(
        leaves.select(*_NODE_COLUMNS, "doc_id"),
        heights[_SOURCES],
        layout.fanout,
        f"{path}/{_SOURCES}",
    )
    node_cols = (
        F.lit(0),
        "tree",
        F.lit(n_sources).cast("long"),
        first_rank,
        first_rank + F.col("n_peers"),
        "digest",
    )
    subroots = (
        _get_tree_roots(levels)
        .join(sources.rows, "tree")
        .select(*node_cols, "height", "source.name")
    )
    subroots = subroots.toDF(*_NODE_COLUMNS, "height", "source")
    root_row = (
        _write_levels(subroots, heights[_CORPUS], layout.fanout, f"{path}/{_CORPUS}")[
            -1
        ]
        .select("digest")
        .first()
    )

    summary = {
        "root": root_row[0] if root_row else None,
        "n_rows": n_rows,
        "layout": asdict(layout),
        "heights": heights,
    }
    Folder(docs.sparkSession, path).publish_text(_SUMMARY_FILE, json.dumps(summary))
    return Manifest(docs.sparkSession, path)
