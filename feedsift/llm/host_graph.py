"""Build the host link graph and propagate trust and distrust scores over it.

Trust (TrustRank) is personalised PageRank from the trusted seeds: good hosts rarely link to bad ones
(Gyöngyi, Garcia-Molina and Pedersen, 2004). Distrust (Anti-TrustRank) is the same computation from the
blocked seeds on the reversed graph: a host that links to bad ones is itself suspect (Krishnan and Raj, 2006).
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.operators.joins import LookupTable, lookup_join
from feedsift.sources.scratch import Workspace

# Comments, scripts and styles are matched only to skip them. Group 2 captures an anchor's attributes.
_ANCHOR = (
    r"""(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1|\z)"""
    r"""|a(?:rea)?(\s(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+))"""
)
_TARGET_HOST = r"""(?i)[\s"']href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#\s"']++)"""
_NOFOLLOW_REL = (
    r"""(?i)[\s"']rel\s*+=\s*+(?:["'][\w ]*?)?\b(?:nofollow|sponsored|ugc)\b"""
)

# Floating-point sums depend on summation order, so round the scores to keep classification deterministic.
_SCORE_DIGITS = 9


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract the distinct `(host, target)` links from pages with `host` and `html` columns.

    Same-host links carry no trust signal and are excluded, as are links marked `nofollow`,
    `sponsored` or `ugc`. A link counts once regardless of how many pages contain it.
    """
    anchors = pages.select(
        "host",
        F.explode(F.regexp_extract_all("html", F.lit(_ANCHOR), 2)).alias("anchor"),
    )
    followable = anchors.filter(
        F.col("anchor").contains("//") & ~F.col("anchor").rlike(_NOFOLLOW_REL)
    )
    links = followable.select(
        "host", ascii_lower(F.regexp_extract("anchor", _TARGET_HOST, 1)).alias("target")
    )
    return links.filter("host != '' AND target != '' AND host != target").distinct()


def _build_propagation_edges(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Build forward edges for trust and reverse edges for distrust, with `share` = 1 / out-degree of `host`."""
    links = workspace.store(links.select("host", "target").dropna().distinct())
    forward_edges = links.select(
        F.lit(True).alias("is_trusted"), "host", F.col("target").alias("receiver")
    )
    edges = forward_edges.union(links.select(F.lit(False), "target", "host"))
    edge_weights = edges.groupBy("is_trusted", "host").agg(
        (1 / F.count("*")).alias("share")
    )
    return workspace.store(
        lookup_join(edges, edge_weights, ["is_trusted", "host"], "inner")
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float,
    iterations: int,
    workspace: Workspace,
) -> DataFrame:
    """Return `host`, `trust` and `distrust` for every host reachable from the `(host, is_trusted)` seeds.

    Each seed starts with one unit of mass. Every host retains `1 - damping` of the mass it receives and
    splits the rest evenly across its outgoing edges. Dangling nodes discard the rest. A score therefore
    measures how much seed mass reached the host, and is comparable across graphs of any size.

    Trust and distrust propagate in the same iterations, each of which forwards only the mass received in
    the previous one. Contributions to a popular host are pre-aggregated before the shuffle, and hosts
    with very many links are salted. Iteration stops early once there is no mass left to propagate.
    """
    edges = _build_propagation_edges(links, workspace)
    keys = ["is_trusted", "host"]
    initial_state = (
        seeds.select(keys)
        .dropna()
        .distinct()
        .withColumns({"arrived": F.lit(1.0), "total": F.lit(1.0)})
    )
    state = LookupTable(initial_state, F.count("arrived"))
    for _ in range(iterations):
        if state.measured == [0]:
            break
        contribution = damping * F.col("arrived") * F.col("share")
        active_edges = state.join_to(edges, keys, "inner").dropna(subset="arrived")
        previous = state.rows.withColumn("arrived", F.lit(None))
        updated = (
            previous.union(
                active_edges.select(
                    "is_trusted", "receiver", contribution, contribution
                )
            )
            .groupBy(keys)
            .sum("arrived", "total")
        )
        state = LookupTable(
            workspace.store(updated.toDF(*previous.columns)), F.count("arrived")
        )

    def score(is_trusted: bool) -> Column:
        total = F.sum(F.when(F.col("is_trusted") == is_trusted, F.col("total")))
        return F.round((1 - damping) * F.zeroifnull(total), _SCORE_DIGITS)

    return state.rows.groupBy("host").agg(
        score(True).alias("trust"), score(False).alias("distrust")
    )
