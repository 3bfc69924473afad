"""Tests for detecting benchmark contamination in documents, using synthetic benchmark items."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedsift.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from feedsift.llm.words import tokenize_whitespace
from feedsift.llm.wu_manber import PatternTable
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_doc_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, table

QUESTION = generate_text(1, 20)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, QUESTION.upper()),
    (10, QUESTION.upper()),
    (3, "Où est Paris?"),
    (4, "zebra"),
    (None, "item without id"),
    (5, None),
    (6, "?!"),
]
ROWS = EDGE_CASE_ROWS + make_doc_rows(
    [
        f"{generate_text(2, 50)} {QUESTION.title().replace(' ', ', ')}. {generate_text(3, 50)}",
        " ".join(QUESTION.split()[:12]),
        " ".join(QUESTION.split()[12:]),
        " ".join(QUESTION.split()[3:16]),
        f"zebra {generate_text(4, 19)}",
        f"zebra {generate_text(4, 20)}",
        "Ça, OÙ EST PARIS; Où EST paris",
        "an item without id",
    ]
)


def _build_pattern_table(patterns):
    words = tokenize_whitespace(pa.array([" ".join(pattern) for pattern in patterns]))
    return PatternTable(
        words.binaries(), words.hashes(), words.bounds[:-1], len(patterns[0])
    )


@settings(deadline=None)
@given(
    st.integers(1, 7).flatmap(
        lambda n: st.lists(st.text("ab", min_size=n, max_size=n), min_size=1)
    ),
    st.randoms(),
)
def test_search_finds_every_occurrence(patterns, rng):
    text = "".join(rng.choices("abc", [5, 5, 1], k=300))
    words = tokenize_whitespace(pa.array([" ".join(text)]))
    matches = sorted(
        zip(
            *(
                array.tolist()
                for array in _build_pattern_table(patterns).search(
                    words, words.hashes()
                )
            )
        )
    )
    positions = range(len(text))
    assert matches == [
        (pos, i)
        for pos in positions
        for i, pattern in enumerate(patterns)
        if text.startswith(pattern, pos)
    ]


def test_hash_collisions_do_not_produce_false_matches():
    patterns = tokenize_whitespace(pa.array(["a b"]))
    words = tokenize_whitespace(pa.array(["a b a c"]))
    colliding_table = PatternTable(
        patterns.binaries(), np.zeros(2, np.uint64), np.array([0]), 2
    )
    assert colliding_table.search(words, np.zeros(4, np.uint64))[0].tolist() == [0]


@pytest.mark.parametrize(
    "shard_bytes", [2**20, 150], ids=["one shard", "several shards"]
)
def test_matches_brute_force(spark, shard_bytes):
    docs = with_conflicting_columns(documents(spark, ROWS))
    rule = ContaminationRule(shard_bytes=shard_bytes)
    result_df = find_contamination(
        docs, table(spark, "benchmark", BENCHMARK_ITEMS), rule
    )
    expected = brute_force.compute_contamination(
        [text for _, text, _ in ROWS], BENCHMARK_ITEMS
    )
    actual = collect_multiset(
        result_df.select(
            "doc_id", "n_words", "n_hit", F.array_join("item_ids", ","), "contaminated"
        )
    )
    assert actual == Counter((row[0], *values) for row, values in zip(ROWS, expected))
    assert {(0, 120, 20, "10,2", True), (1, 12, 0, "", False)} <= set(actual)
    assert {(4, 20, 1, "4", True), (5, 21, 1, "4", False)} <= set(actual)


def test_spans_locate_match_in_original_text(spark):
    docs = documents(spark, make_doc_rows(["🙂 Ça, OÙ EST PARIS; Où EST paris!"]))
    row = find_contamination(docs, table(spark, "benchmark", BENCHMARK_ITEMS)).first()
    assert [
        (span.first_word, span.n_words, row.text[span.start : span.end])
        for span in row.spans
    ] == [(5, 3, "Où EST paris")]


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    clean_df = drop_contaminated(docs, table(spark, "benchmark", BENCHMARK_ITEMS))
    assert collect_multiset(clean_df) == collect_multiset(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (0, 3, 4, 6, 7)")
    )
    assert clean_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        clean_df
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), table(spark, "benchmark", BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, ROWS), table(spark, "benchmark", [])
    ).count() == len(ROWS)
