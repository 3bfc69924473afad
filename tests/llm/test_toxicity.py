"""Tests for nearest-neighbour toxicity scoring. All texts and insults are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from feedsift.llm.arrays import offsets_from_row_ids
from feedsift.llm.block_max import BlockMaxIndex, SparseRows
from feedsift.llm.toxicity import ToxicityOptions, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_doc_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_sorted, table

INSULTS = ["grob", "snerk", "Fizzwit", "fizzwits", "plonk"]


def _generate_texts(first_seed: int, count: int) -> list[str]:
    """Generate texts, appending two insults to every fifth one."""
    rng = random.Random(first_seed)
    texts = [generate_text(first_seed + i, 80) for i in range(count)]
    texts[::5] = [f"{text}, {' '.join(rng.sample(INSULTS, 2))}!" for text in texts[::5]]
    return texts


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(300)]
    labels += [
        (None, 1, 1),
        (301, 1, None),
        (0, 1, 0),
        (900, 1, 1),
        (901, 1, 0),
        (907, 1, 0),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*make_doc_rows(_generate_texts(0, 400)), *EDGE_CASE_ROWS])
    )
    return fit_toxicity_model(docs_df, table(spark, "labels", labels))


def _to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    row_ids, term_ids = np.nonzero(matrix)
    return SparseRows(
        term_ids, matrix[row_ids, term_ids], offsets_from_row_ids(row_ids, len(matrix))
    )


@pytest.mark.parametrize("k", [1, 10, 2000])
def test_index_returns_exact_top_k_dot_products_including_ties(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 5, (900, 40)) * (rng.random((900, 40)) < 0.08) / 4
    vectors = _to_sparse_rows(matrix)
    results = BlockMaxIndex(vectors, 40, block_rows=4, n_common=25).nearest(vectors, k)
    for dot_products, (row_ids, scores) in zip(matrix @ matrix.T, results, strict=True):
        expected = [
            row_id
            for row_id in np.argsort(-dot_products, kind="stable")[:k]
            if dot_products[row_id]
        ]
        assert (
            row_ids.tolist() == expected
            and scores.tolist() == dot_products[expected].tolist()
        )


def test_index_skips_blocks_below_top_k_threshold(monkeypatch):
    index = BlockMaxIndex(
        _to_sparse_rows(np.linspace(0.1, 1, 6400)[:, None]), 1, block_rows=32
    )
    read_counts = []
    original_read_blocks = index._read_blocks
    monkeypatch.setattr(
        index,
        "_read_blocks",
        lambda *args: read_counts.append(args[-1].sum()) or original_read_blocks(*args),
    )
    ((row_ids, _),) = index.nearest(_to_sparse_rows(np.ones((1, 1))), 3)
    assert row_ids.tolist() == [6399, 6398, 6397] and sum(read_counts) == 4


def test_scores_match_brute_force_knn_for_texts_with_known_terms(spark, model):
    def count_terms(text):
        words = re.findall(r"[^\W\d]+", (text or "").lower())
        return Counter([*words, *(word[:5] for word in words if len(word) > 5)])

    corpus = [*make_doc_rows(_generate_texts(0, 400)), *EDGE_CASE_ROWS]
    examples = model.examples.value
    labelled_rows = [
        *corpus[:300],
        *{row for row in EDGE_CASE_ROWS if row[0] in (901, 907)},
    ]
    assert sorted(examples.ids.to_pylist()) == sorted(
        str(row[0]) for row in labelled_rows
    ) and set(examples.weights) == {1}
    vocabulary = sorted({term for row in labelled_rows for term in count_terms(row[1])})
    doc_freq = Counter(term for row in corpus for term in count_terms(row[1]))
    insult_terms = count_terms(" ".join(INSULTS))
    idf = 1 + np.log(
        (1 + len(corpus)) / (1 + np.array([doc_freq[term] for term in vocabulary]))
    )
    idf *= [
        ToxicityOptions().emphasis if term in insult_terms else 1 for term in vocabulary
    ]

    def compute_tf_idf_vectors(texts):
        counts = np.array(
            [
                [term_counts[term] for term in vocabulary]
                for term_counts in map(count_terms, texts)
            ]
        )
        weights = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
        return weights / np.maximum(
            np.linalg.norm(weights, axis=1, keepdims=True), 1e-9
        )

    texts = _generate_texts(1000, 60)
    similarities = (
        compute_tf_idf_vectors(texts)
        @ compute_tf_idf_vectors(row[1] for row in labelled_rows).T
    )
    is_toxic = np.array([row[0] % 5 == 0 for row in labelled_rows])
    for row in score_toxicity(documents(spark, make_doc_rows(texts)), model).collect():
        nearest = np.argsort(-similarities[row.doc_id])[: examples.n_neighbours]
        toxic_fraction = np.average(
            is_toxic[nearest], weights=similarities[row.doc_id, nearest] ** 2
        )
        assert [neighbour.example_id for neighbour in row.evidence] == [
            str(labelled_rows[i][0]) for i in nearest[:3]
        ]
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-model.slope * toxic_fraction - model.intercept)), abs=1e-5
        )


def test_classifies_held_out_texts_with_evidence(spark, model):
    scored_df = score_toxicity(
        documents(spark, make_doc_rows(_generate_texts(1000, 200))), model
    )
    assert [score >= 0.3 for score in collect_sorted(scored_df, "score", "doc_id")] == [
        doc_id % 5 == 0 for doc_id in range(200)
    ]
    evidence = scored_df.filter("doc_id = 0").first().evidence
    assert len(evidence) == 3 and all(
        neighbour.toxic and int(neighbour.example_id) % 5 == 0 for neighbour in evidence
    )


def test_cosine_similarity_uses_tf_idf_over_all_documents(spark):
    docs_df = documents(
        spark, make_doc_rows(["aa aa bb", "bb cc", "aa cc", "cc", None])
    )
    options = ToxicityOptions(emphasis=1)
    model = fit_toxicity_model(
        docs_df, table(spark, "labels", [(0, 1, 1), (1, 1, 0)]), options
    )
    idf = 1 + np.log(6 / (1 + np.array([2, 2, 3])))
    first, second, query = (
        v / np.linalg.norm(v)
        for v in idf * [[1 + np.log(2), 1, 0], [0, 1, 1], [1, 0, 1]]
    )
    evidence = score_toxicity(docs_df, model).filter("doc_id = 2").first().evidence
    assert {
        neighbour.example_id: neighbour.cosine for neighbour in evidence
    } == pytest.approx({"0": query @ first, "1": query @ second})


def test_edge_case_rows(spark, model):
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model
    )
    rows = scored_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.3 for row in rows
    )
    assert all(row.evidence == [] for row in rows if not row.text)
    assert "Exchange" not in get_physical_plan(scored_df)


@pytest.mark.parametrize(
    "labels", [[], [(903, 1, 0)]], ids=["no labels", "no toxic label"]
)
def test_scores_are_zero_without_toxic_examples(spark, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, table(spark, "labels", labels))
    )
    assert collect_multiset(scored_df.select("score")) == {(0,): len(EDGE_CASE_ROWS)}


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert (
        score_toxicity(
            docs_df, fit_toxicity_model(docs_df, table(spark, "labels", [(1, 1, 1)]))
        ).collect()
        == []
    )
