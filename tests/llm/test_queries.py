"""Tests for the built-in queries on the sample tables, checked against brute-force results or held-out labels."""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections import Counter
from contextlib import nullcontext
from itertools import accumulate, combinations, cycle

import pyarrow.parquet as pq
import pytest

from feedsift.llm import queries
from feedsift.llm.jaccard_join import SimilarityRule, find_near_duplicates
from feedsift.llm.line_dedup import LineDedupRule
from feedsift.sources.tables import read_table, table_path
from tests.llm import brute_force
from tests.llm.losses import losing_shuffle_output
from tests.support import sample_dir


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


def _rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        table_path(data_dir, table_name), columns=list(columns)
    ).sort_by(columns[0])
    return list(zip(*arrow_table.to_pydict().values()))


@pytest.fixture(scope="module")
def docs(data_dir):
    return _rows(data_dir, "documents", "doc_id", "text", "source", "lang")


@pytest.fixture(scope="module")
def texts(docs):
    return [doc[1] for doc in docs]


@pytest.fixture(
    params=[nullcontext, losing_shuffle_output], ids=["undisturbed", "with_losses"]
)
def run(request, spark, data_dir):
    """Return a function that runs a query and collects its first ``n_columns`` columns, sorted by ID."""

    def run_query(query, n_columns):
        with request.param(spark):
            return [
                tuple(row)[:n_columns]
                for row in sorted(query(spark, data_dir).collect())
            ]

    return run_query


def test_benchmark_contamination(run, data_dir, docs, texts):
    expected = brute_force.compute_contamination(
        texts, _rows(data_dir, "benchmark", "item_id", "text")
    )
    assert any(is_contaminated for *_, is_contaminated in expected)
    assert run(queries.benchmark_contamination, 6) == [
        (
            doc[0],
            n_words,
            n_hit,
            len(ids.split(",")) if ids else 0,
            hashlib.sha256(ids.encode()).hexdigest(),
            is_contaminated,
        )
        for doc, (n_words, n_hit, ids, is_contaminated) in zip(docs, expected)
    ]


def test_near_duplicate_groups_and_matched_documents(run, docs):
    sets = {doc[0]: brute_force.build_shingles(doc[1], 3) for doc in docs}
    members = run(queries.near_copy_groups, 6)
    assert [row[:3] for row in members] == brute_force.find_near_duplicate_groups(
        docs, 3, 90
    )
    n_sets = Counter(component for component, _ in {row[2:4] for row in members})
    assert max(n_sets.values()) > 1
    for doc_id, _, component, set_id, match_id, similarity in members:
        shingles = sets[doc_id]
        match_shingles = sets.get(match_id)
        assert shingles == sets[set_id] and (match_shingles is None) == (
            n_sets[component] == 1
        )
        assert (
            match_shingles is None
            or 0.9
            <= similarity
            == len(shingles & match_shingles) / len(shingles | match_shingles)
            < 1
        )


def test_near_duplicate_link_counts_match_brute_force(spark, data_dir, docs, texts):
    sets = [brute_force.build_shingles(text, 3) for text in texts]
    n_links = Counter()
    for pair in combinations(range(len(sets)), 2):
        smaller, larger = sorted((sets[i] for i in pair), key=len)
        if 100 * len(smaller) >= 90 * len(larger) and brute_force.is_similar(
            smaller, larger, 90
        ):
            n_links.update(pair)
    result = find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityRule(3, 90, count_links=True),
    )
    actual = result.members.select("doc_id", "n_links").collect()
    assert sorted(map(tuple, actual)) == [
        (doc[0], n_links[i]) for i, doc in enumerate(docs)
    ]
    assert max(n_links.values()) > 1


def test_deduplicated_lines(run, docs):
    expected = brute_force.deduplicate_line_runs(
        docs,
        LineDedupRule().min_lines,
        LineDedupRule().long_line,
        LineDedupRule().many_copies,
    )
    assert run(queries.deduplicated_lines, 2) == [
        (doc[0], expected.get(doc[:2])) for doc in docs
    ]


def test_stored_token_ids(run, docs, texts):
    encoded = [
        [*ids, 2] for ids in brute_force.encode_texts("word_bpe_49k.json", texts)
    ]
    assert run(queries.stored_token_ids, 4) == [
        (doc[0], start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc, ids, start in zip(
            docs, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]


def test_document_token_counts(run, docs, texts):
    counts = map(len, brute_force.encode_texts("piece_bpe_32k.model", texts))
    expected = [
        (doc[0], len((doc[1] or "").encode()), count, count > 4096)
        for doc, count in zip(docs, counts)
    ]
    assert run(queries.document_token_counts, 4) == expected


def test_document_languages(run, docs):
    predictions = run(queries.document_languages, 3)
    assert [row[:2] for row in predictions] == [
        (doc[0], zlib.crc32(b"%d" % doc[0]) % 5 == 0) for doc in docs
    ]
    is_correct = [
        lang == doc[3]
        for doc, (_, held_out, lang) in zip(docs, predictions)
        if held_out and doc[1] and doc[3]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_quality_verdicts(run, data_dir, docs):
    scored_rows = run(queries.quality_verdicts, 8)
    assert [row[:7] for row in scored_rows] == [
        (doc[0], *brute_force.compute_rule_statistics(doc[1])) for doc in docs
    ]
    labels = dict(_rows(data_dir, "labels", "doc_id", "quality"))
    is_correct = [
        row[7] == labels[row[0]]
        for row in scored_rows
        if labels.get(row[0]) is not None and not row[6]
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_source_mix(run, docs):
    mix_rows = run(queries.source_mix, 5)
    sizes = Counter()
    sampled_sizes = Counter()
    for doc, row in zip(docs, mix_rows, strict=True):
        assert row[:2] == (doc[0], len(brute_force.split_words(doc[1]))) and row[4] in (
            0,
            row[1],
            2 * row[1],
            3 * row[1],
        )
        sizes[doc[2]] += row[1]
        sampled_sizes[doc[2]] += row[4]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = brute_force.compute_mix_targets(
        sizes, dict(zip(sorted_sources, cycle([1, 2, 3])))
    )
    assert all(
        row[2:4] == pytest.approx((sizes[doc[2]], targets[doc[2]]))
        for doc, row in zip(docs, mix_rows)
    )
    assert sampled_sizes == pytest.approx(
        targets, abs=max(row[1] for row in mix_rows) / 2
    )


def test_toxicity_scores(spark):
    data_dir = sample_dir("sf0.1")
    labels = dict(_rows(data_dir, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
    )


def test_toxicity_scores_do_not_change_when_shuffle_output_is_lost(spark, data_dir):
    with losing_shuffle_output(spark):
        rows_with_shuffle_loss = sorted(
            queries.toxicity_scores(spark, data_dir).collect()
        )
    assert rows_with_shuffle_loss == sorted(
        queries.toxicity_scores(spark, data_dir).collect()
    )
    assert any(row.predicted for row in rows_with_shuffle_loss)
