"""Tests for near-duplicate detection, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedsift.llm import jaccard_join
from feedsift.llm.arrays import offsets_from_lengths
from feedsift.llm.components import connected_components
from feedsift.llm.jaccard_join import (
    SimilarityRule,
    drop_near_duplicates,
    find_near_duplicates,
)
from feedsift.llm.queries import near_copy_groups
from feedsift.llm.shingles import TOKEN_BITS, overlaps, prefix_signatures
from feedsift.sources.scratch import Workspace, temporary_workspace
from feedsift.sources.tables import table_path
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_doc_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_sorted, table


def _apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        new_word = rng.choice(["new", "odd", str(rng.random())])
        words[pos : pos + rng.randint(0, 1)] = [new_word] * rng.randint(0, 1)
    return " ".join(words)


def _generate_near_duplicates() -> list[str]:
    """Generate edited copies near the threshold, a chain with dissimilar ends, short texts, and texts sharing a passage."""
    rng = random.Random(0)
    texts = [
        _apply_random_edits(
            generate_text(size, size), rng.randint(0, 1 + size // 25), rng
        )
        for size in (8, 30, 70, 200) * 40
    ]
    chain_words = generate_text(5, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 4)]
    texts += [
        "A b",
        "a\tB",
        "a b c",
        "A B C",
        "b a",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a a",
    ]
    texts += [f"{generate_text(6, 80)} {generate_text(100 + i, i)}" for i in range(30)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
@pytest.mark.parametrize("size", [2, 9, 33, 130])
def test_similar_sets_always_share_signature_within_size_bounds(size, percent):
    rng = random.Random(size)
    bands = rng.choices([1, 4, 9], k=size + size // 8 + 1)
    pool = [band << TOKEN_BITS | rng.getrandbits(TOKEN_BITS) for band in bands]
    sets = [
        {pool[0], *rng.sample(pool, rng.randint(size * 7 // 8, len(pool)))}
        for _ in range(80)
    ]
    sets.append(sets[0])
    sizes = np.array(list(map(len, sets)))
    tokens = np.array([token for token_set in sets for token in sorted(token_set)])
    signatures = prefix_signatures(tokens, offsets_from_lengths(sizes), sizes, percent)
    max_sizes = [
        dict(
            zip(
                signatures.keys[signatures.rows == row],
                signatures.reach[signatures.rows == row],
            )
        )
        for row in range(len(sets))
    ]
    pairs = combinations(range(len(sets)), 2)
    similar_pairs = [
        (left, right)
        for left, right in pairs
        if brute_force.is_similar(sets[left], sets[right], percent)
    ]
    assert similar_pairs
    for left, right in similar_pairs:
        assert any(
            max_size >= sizes[right] and max_sizes[right].get(key, 0) >= sizes[left]
            for key, max_size in max_sizes[left].items()
        )


def test_single_shared_frequent_token_produces_no_candidate():
    def get_signature_keys(band, other_tokens):
        tokens = np.array(
            sorted(band << TOKEN_BITS | token for token in [0, *other_tokens])
        )
        return set(
            prefix_signatures(tokens, np.array([0, 100]), np.array([100]), 80).keys
        )

    n_shared = {
        band: len(
            get_signature_keys(band, range(1, 100))
            & get_signature_keys(band, range(100, 199))
        )
        for band in (1, 4, 9)
    }
    assert n_shared == {1: 1, 4: 0, 9: 0}


def test_overlaps_span_multiple_matrix_blocks():
    sets = [np.arange(0, 5000), np.arange(2000, 9000), np.arange(4500, 5500)]
    offsets = offsets_from_lengths(list(map(len, sets)))
    all_sets_mask = np.ones(3, bool)
    intersection_sizes = overlaps(
        np.concatenate(sets), offsets, np.array([True, False, False]), all_sets_mask
    )
    assert intersection_sizes[0, 1:].tolist() == [3000, 500]


@pytest.mark.parametrize(
    "rule",
    [SimilarityRule(3, 90), SimilarityRule(tile_sets=7)],
    ids=["3 words", "5 words, small tiles"],
)
def test_groups_match_brute_force(spark, rule):
    rows = [
        *make_doc_rows(_generate_near_duplicates()),
        *EDGE_CASE_ROWS,
        (None, generate_text(907, 40), None),
    ]
    result = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows)).repartition(3), rule
    )
    expected = brute_force.find_near_duplicate_groups(
        rows, rule.shingle_words, rule.min_percent
    )
    assert collect_multiset(
        result.members.select("doc_id", "n_shingles", "component_id")
    ) == Counter(expected)

    sets = {
        doc_id: brute_force.build_shingles(text, rule.shingle_words)
        for doc_id, text, _ in rows
    }
    links = result.links.collect()
    assert links
    for left, right, similarity in links:
        assert (
            similarity
            == len(sets[left] & sets[right]) / len(sets[left] | sets[right])
            >= rule.min_percent / 100
        )


def test_all_links_returns_every_similar_pair_of_distinct_sets(spark):
    texts = _generate_near_duplicates()
    docs = documents(spark, make_doc_rows([*texts, None, "", ""]))
    result = find_near_duplicates(
        docs, SimilarityRule(2, 70, all_links=True, tile_sets=16)
    )
    set_ids = {
        frozenset(brute_force.build_shingles(text, 2)): doc_id
        for doc_id, text in reversed(list(enumerate(texts)))
    }
    similar_pairs = (
        pair for pair in combinations(set_ids, 2) if brute_force.is_similar(*pair, 70)
    )
    links_df = result.links.select(
        F.least("set_id", "other_id"), F.greatest("set_id", "other_id")
    )
    assert collect_multiset(links_df) == Counter(
        tuple(sorted(map(set_ids.get, pair))) for pair in similar_pairs
    )

    shingle_sets = [brute_force.build_shingles(text, 2) for text in texts]
    n_links = [
        sum(brute_force.is_similar(shingles, other, 70) for other in shingle_sets) - 1
        for shingles in shingle_sets
    ]
    assert collect_sorted(result.members, "n_links", "doc_id") == [*n_links, 0, 0, 0]


def test_counts_links_without_materializing_every_pair(spark):
    variants = [f"{generate_text(7, 300)} variant{i}" for i in range(100)]
    docs = documents(
        spark, make_doc_rows([*variants, *variants[:5], generate_text(8, 300), None])
    )
    result = find_near_duplicates(docs, SimilarityRule(count_links=True, tile_sets=40))
    assert collect_sorted(result.members, "n_links", "doc_id") == [*[104] * 105, 0, 0]
    assert collect_sorted(result.members, "component_id", "doc_id") == [
        *[0] * 105,
        105,
        106,
    ]
    assert result.links.count() < 1000


def test_keeps_one_row_per_group_with_inclusive_threshold(spark, large_data):
    base_text = "a b c d e f g h i j"
    other_text = "k l m n o p q r s t"
    texts = [base_text[:-4], base_text, other_text, other_text[:-6], base_text.upper()]
    docs = with_conflicting_columns(
        documents(spark, [*make_doc_rows(texts), *EDGE_CASE_ROWS, EDGE_CASE_ROWS[1]])
    )
    deduplicated_df = drop_near_duplicates(docs, SimilarityRule(shingle_words=1))
    assert deduplicated_df.columns == docs.columns
    assert collect_multiset(deduplicated_df) == collect_multiset(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (1, 4)").distinct()
    )


def test_large_near_duplicate_group_needs_one_link_per_member(spark):
    original = generate_text(7, 300)
    texts = [original, *(f"{original} variant{i}" for i in range(1500))]
    result = find_near_duplicates(documents(spark, make_doc_rows(texts)))
    assert collect_multiset(result.members.select("component_id")) == {(0,): len(texts)}
    assert result.links.count() == len(texts) - 1


def test_intermediate_rows_scale_linearly_with_near_duplicates(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    original_store = Workspace.store
    original_verified = jaccard_join._verified

    def record_row_count(df):
        row_counts.append(df.count())
        return df

    def count_intermediate_rows(n_copies):
        """Count the rows in every stored intermediate table plus the rows sent to tiles for verification."""
        original = generate_text(7, 120)
        data_dir = str(tmp_path / str(n_copies))
        rows = [(i, f"{original} variant{i}", "ka", "web", 0) for i in range(n_copies)]
        table(spark, "documents", rows).write.parquet(table_path(data_dir, "documents"))
        row_counts.clear()
        assert collect_multiset(
            near_copy_groups(spark, data_dir).select("component_id")
        ) == {(0,): n_copies}
        return sum(row_counts)

    monkeypatch.setattr(
        Workspace,
        "store",
        lambda workspace, df: record_row_count(original_store(workspace, df)),
    )
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda tiles, rule: original_verified(record_row_count(tiles), rule),
    )
    assert 3.5 < count_intermediate_rows(8000) / count_intermediate_rows(2000) < 4.2


def test_multi_pass_token_counting_loses_no_links(spark, monkeypatch):
    row_counts = []
    original_shared_tokens = jaccard_join._shared_tokens
    rng = random.Random(0)

    def spy_shared_tokens(occurrences_df, workspace):
        row_counts.append(occurrences_df.count())
        return original_shared_tokens(occurrences_df, workspace)

    monkeypatch.setattr(jaccard_join, "_TOKENS_PER_PASS", 100)
    monkeypatch.setattr(jaccard_join, "_shared_tokens", spy_shared_tokens)
    rows = make_doc_rows(
        [
            _apply_random_edits(generate_text(seed, 150), n_edits, rng)
            for seed in range(8)
            for n_edits in range(6)
        ]
    )
    members_df = find_near_duplicates(
        documents(spark, rows), SimilarityRule(3, 90), with_links=False
    ).members
    assert sorted(
        row[:3] for row in members_df.collect()
    ) == brute_force.find_near_duplicate_groups(rows, 3, 90)
    assert max(row_counts) < 0.3 * sum(row_counts)


def test_connected_components_of_randomly_ordered_path_graph(spark):
    nodes = random.Random(0).sample(range(40), 40)
    edges_df = table(
        spark,
        "node bigint, other bigint",
        [*zip(nodes, nodes[1:]), (51, 50), (50, 51), (60, 60)],
    )
    with temporary_workspace(spark, "components") as workspace:
        assert dict(connected_components(edges_df, workspace).collect()) == {
            **dict.fromkeys(range(1, 40), 0),
            51: 50,
        }


def test_empty_table(spark):
    result = find_near_duplicates(documents(spark, []))
    assert (
        result.members.collect()
        == result.links.collect()
        == result.representatives.collect()
        == []
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="percent"):
        SimilarityRule(min_percent=0)
