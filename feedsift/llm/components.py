"""Connected components by graph contraction, without collecting edges or components into a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.operators.joins import LookupTable
from feedsift.sources.scratch import Workspace


def _follow_pointers(df: DataFrame, column: str, pointers: LookupTable) -> DataFrame:
    """Replace each node in `column` with its pointer target, if it has one, and flag those rows as `moved`."""
    joined = pointers.join_to(df, column, names=[column, "target"])
    updates = {
        column: F.coalesce("target", column),
        "moved": F.col("target").isNotNull(),
    }
    return joined.withColumns(updates).drop("target")


def _find_roots(parents: DataFrame, workspace: Workspace) -> LookupTable:
    """Resolve each `node` to its final `root` by pointer jumping. Each iteration halves the path lengths."""
    while True:
        pointers = LookupTable(parents.select("node", "root"))
        parents = workspace.store(_follow_pointers(pointers.rows, "root", pointers))
        if parents.filter("moved").isEmpty():
            return pointers


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each `node` to its `root`, the smallest node reachable via `(node, other)` edges. Roots have no row.

    Each iteration links every node to its smallest neighbour and contracts the resulting trees to
    their roots. Every two iterations at least halve the number of nodes in a component.
    """
    labels = edges.select("node", F.col("other").alias("root")).limit(0)
    while True:
        endpoints = F.greatest("node", "other").alias("node"), F.least(
            "node", "other"
        ).alias("other")
        edges = workspace.store(
            edges.filter("node != other").select(*endpoints).distinct()
        )
        if edges.isEmpty():
            return labels
        roots = _find_roots(
            edges.groupBy("node").agg(F.min("other").alias("root")), workspace
        )
        labels = workspace.store(
            _follow_pointers(labels, "root", roots)
            .select("node", "root")
            .union(roots.rows)
        )
        edges = _follow_pointers(_follow_pointers(edges, "node", roots), "other", roots)
