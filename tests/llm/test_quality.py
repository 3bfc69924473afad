"""Tests for quality rule statistics and the isolation forest, using synthetic low-quality texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from feedsift.llm.isolation_forest import IsolationForest
from feedsift.llm.quality import (
    QualityRules,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_doc_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_sorted, table

TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", "### "),
    lambda text: text.replace(" ", " | "),
    str.upper,
    lambda text: " ".join(f"{word} {word}" for word in text.split()),
    lambda text: text.translate(str.maketrans("aeiouklm", "01234567")),
]


def _generate_texts(first_seed: int, count: int) -> list[str]:
    """Generate texts, corrupting every fourth one."""
    texts = [generate_text(first_seed + i, 30 + i % 200) for i in range(count)]
    return [
        TEXT_CORRUPTIONS[i % 5](text) if i % 4 == 0 else text
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 > 0), None) for doc_id in range(300)]
    labels += [(None, 0, 0), (301, None, 0), (0, 1, 0), (1, 1, 0), (5000, 0, 0)]
    docs = with_conflicting_columns(
        documents(spark, [*make_doc_rows(_generate_texts(0, 400)), *EDGE_CASE_ROWS])
    )
    return fit_quality_model(docs, table(spark, "labels", labels))


def test_outliers_score_higher_even_along_constant_feature():
    inliers = np.column_stack(
        [np.random.default_rng(0).normal(size=(1000, 2)), np.zeros(1000)]
    )
    query_points = np.array([[0, 0, 0], [2.5, 0, 0], [12, 0, 0], [0, 0, 100]])
    scores = IsolationForest.grow(inliers, 50, 256).anomaly_scores(query_points)
    assert scores[0] < 0.5 < scores[1] < scores[2] < scores[3] < 1
    assert (
        IsolationForest.grow(inliers[:1], 3, 256).path_lengths(query_points).tolist()
        == [1] * 4
    )


def _expected_splits(forest, tree, node, samples, point):
    """Recursively compute the expected path length, using only each node's samples and split."""
    extent, extent_with_point = (
        np.ptp(group, axis=0).sum() for group in (samples, np.vstack([samples, point]))
    )
    p_not_isolated = extent / extent_with_point if extent_with_point else 1
    feature = forest.features[tree, node]
    threshold = forest.cuts[tree, node]
    if feature < 0:
        size = len(samples)
        return (
            1
            - p_not_isolated
            + p_not_isolated
            * (
                2 * (np.log(size) + np.euler_gamma - size / (size + 1))
                if size > 1
                else 1
            )
        )
    is_above = point[feature] > threshold
    child_samples = samples[(samples[:, feature] > threshold) == is_above]
    return 1 + p_not_isolated * _expected_splits(
        forest, tree, 2 * node + is_above, child_samples, point
    )


def test_path_lengths_match_recursive_traversal():
    rng = np.random.default_rng(1)
    inliers = rng.normal(size=(64, 3)).round(1)
    forest = IsolationForest.grow(inliers, 7, 64)
    query_points = np.vstack([inliers[:10], 3 * rng.normal(size=(30, 3))])
    expected = [
        np.mean(
            [_expected_splits(forest, tree, 1, inliers, point) for tree in range(7)]
        )
        for point in query_points
    ]
    assert forest.path_lengths(query_points) == pytest.approx(expected)


def test_rejects_corrupted_and_keeps_clean_held_out_texts(spark, model):
    scored_df = score_quality(
        documents(spark, make_doc_rows(_generate_texts(1000, 200))), model
    )
    assert collect_sorted(scored_df, "kept", "doc_id") == [
        i % 4 > 0 for i in range(200)
    ]
    assert (
        scored_df.filter("base_failed").count() == 0
        and model.threshold != QualityRules().default_threshold
    )


def test_statistics_match_brute_force(spark, model):
    five_gram = "a b c d e"
    texts = [
        f"{five_gram} {generate_text(1, n_filler_words)} {five_gram}"
        for n_filler_words in (39, 40)
    ]
    texts += [
        five_gram,
        five_gram,
        "a a a a a a",
        "x\nx\n\n\n \n \nx \nx\r\nx",
        "#*$%&|<> é",
        generate_text(2, 9),
        generate_text(2, 10),
    ]
    rows = [*make_doc_rows(texts), *EDGE_CASE_ROWS]
    scored_df = score_quality(with_conflicting_columns(documents(spark, rows)), model)
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert collect_multiset(scored_df.select(columns)) == Counter(
        (row[0], *brute_force.compute_rule_statistics(row[1])) for row in rows
    )
    assert scored_df.filter("base_failed AND kept").count() == 0


def test_drop_low_quality_preserves_passing_rows_without_shuffle(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [row for row in EDGE_CASE_ROWS if row[0] != 904])
    )
    filtered_df = drop_low_quality(docs, model)
    assert collect_multiset(filtered_df) == collect_multiset(
        docs.filter("doc_id IN (905, 907) OR doc_id IS NULL AND text IS NOT NULL")
    )
    assert filtered_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        filtered_df
    )


def test_empty_tables(spark):
    docs = documents(
        spark, make_doc_rows(generate_text(seed, 5 * seed) for seed in range(30))
    )
    empty_labels_df = table(spark, "labels", [])
    unlabelled_model, untrained_model = (
        fit_quality_model(df, empty_labels_df) for df in (docs, documents(spark, []))
    )
    assert (
        unlabelled_model.forest
        and unlabelled_model.threshold == QualityRules().default_threshold
    )
    assert (
        drop_low_quality(docs, unlabelled_model).count()
        == drop_low_quality(docs, untrained_model).count()
        == 28
    )
    assert score_quality(documents(spark, []), untrained_model).collect() == []
