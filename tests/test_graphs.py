"""Test graph algorithms against pure-Python reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from feedsift.operators.graphs import find_roots, page_rank, traverse_paths
from feedsift.queries.insights import mention_rank
from feedsift.sources.tables import read_table
from tests.support import collect_multiset, table


def reference_pagerank(edges, iterations):
    nodes = {node for edge in edges for node in edge}
    out_degrees = Counter(source for source, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - set(out_degrees)) / len(nodes)
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degrees[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def assert_ranks(ranks_df, edges, iterations):
    rows = ranks_df.collect()
    assert {row[0]: row[2] for row in rows} == pytest.approx(
        reference_pagerank(edges, iterations), rel=1e-11
    )
    assert Counter({row[0]: row[1] for row in rows}) == Counter(
        target for _, target in edges
    )


def test_mention_rank(spark, awkward_dir):
    edges = {
        (post.username.lower(), mention.lower())
        for post in read_table(spark, awkward_dir, "posts")
        .dropna(subset=["username", "sentiment_text"])
        .collect()
        for mention in re.findall(r"(?<![\w/])@(\w+)", post.sentiment_text)
    }
    assert_ranks(
        mention_rank(spark, awkward_dir),
        {edge for edge in edges if edge[0] != edge[1]},
        20,
    )


def test_page_rank_with_hub_split_across_adjacency_lists(spark, large_data):
    edges = {(0, node) for node in range(1, 30)} | {
        (node, node // 3) for node in range(1, 20)
    }
    assert_ranks(
        page_rank(table(spark, "source long, target long", [*edges, *edges]), 7),
        edges,
        7,
    )


def follow_links(node, links):
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = links.get(node)
    return path, node is None


def test_find_roots_handles_deep_chains_and_cycles(spark):
    rng = random.Random(0)
    parents = {node: node - 1 for node in range(1, 300)} | {0: None}
    parents |= {node: rng.choice([None, *range(290, 340)]) for node in range(300, 340)}
    parents |= {340: 341, 341: 340, 342: 342}
    paths = {node: follow_links(node, parents) for node in parents}
    expected = [
        (node, path[-1], len(path) - 1) if has_root else (node, None, None)
        for node, (path, has_root) in paths.items()
    ]
    assert collect_multiset(
        find_roots(table(spark, "node long, parent long", parents.items()))
    ) == Counter(expected)


def test_traverse_paths_stops_at_dead_ends_and_cycles(spark, any_size):
    links = {node: node + 1 for node in range(12)} | {
        12: 5,
        20: 3,
        30: 31,
        31: None,
        40: 40,
    }
    start_nodes = (0, 30, 40)
    rows = [
        (node, next_node, 2, node in start_nodes) for node, next_node in links.items()
    ]
    expected = [
        (node, 2 * step)
        for start in start_nodes
        for step, node in enumerate(follow_links(start, links)[0])
    ]
    assert collect_multiset(
        traverse_paths(
            table(spark, "node long, next long, length long, is_start boolean", rows)
        )
    ) == Counter(expected)
