"""Tests for language identification, using three synthetic languages."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedsift.llm.language_id import fit_language_model, identify_language
from feedsift.llm.words import tokenize_letters
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_doc_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_sorted, table

SYLLABLES = {
    "ka": "ka lo mi ne su ta ri vo be du",
    "sh": "sch ung ta ei ö ber ne ich",
    "ру": "ра бо та ли ны ст",
}


def _model(spark, rows):
    return fit_language_model(table(spark, "lang string, text string", rows))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]
    return _model(
        spark, [*rows, *rows[:3], (None, "unlabelled"), ("xx", None), ("yy", "123")]
    )


def test_predicts_language_of_held_out_texts(spark, model):
    labels = list(SYLLABLES) * 30
    texts = [
        generate_text(100 + seed, 6, SYLLABLES[lang]).title()
        for seed, lang in enumerate(labels)
    ]
    assert (
        collect_sorted(
            identify_language(documents(spark, make_doc_rows(texts)), model),
            "lang_pred",
            "doc_id",
        )
        == labels
    )


def test_known_words_score_directly_and_unseen_words_back_off_to_ngrams(spark):
    small_model = _model(spark, [("a", "the cat"), ("b", "thes thet")])
    scores = small_model.word_scores(
        tokenize_letters(pa.array(["the thesis c ж"]))
    ).T.tolist()
    # 'the' is half of the first language's words; it is unseen in the second, so it gets a pseudocount of 0.1.
    assert scores[0] == pytest.approx([math.log(0.5 / 0.05), 0])
    # Among 4-grams, ' the' has frequencies 1/4 and 2/6, and 'thes' occurs only in the second language (1/6).
    assert scores[1] == pytest.approx(
        [math.log(15) / 2, (math.log(20) + math.log(10)) / 2]
    )
    assert scores[2][0] > 0 == scores[2][1] and scores[3] == [0, 0]


def _extract_features(word, level):
    padded = f" {word} " if level > 1 else word
    return (
        [padded[start : start + level] for start in range(len(padded) - level + 1)]
        if level
        else [word]
    )


def _backoff_scores(word, counts):
    """Return each language's mean log frequency of the word's known features at the first backoff level that has any."""
    for level in (0, 4, 3, 2, 1):
        unseen_freq = 0.1 / max(counter.total() for counter in counts[level])
        if known := [
            feature
            for feature in _extract_features(word, level)
            if any(feature in counter for counter in counts[level])
        ]:
            return [
                np.log(
                    [
                        counter[feature] / counter.total() or unseen_freq
                        for feature in known
                    ]
                ).mean()
                for counter in counts[level]
            ]
    return [0] * len(counts[0])


def test_predictions_match_reference_backoff_model(spark):
    training_texts = {
        lang: generate_text(1, 60, syllables) for lang, syllables in SYLLABLES.items()
    }
    counts = [
        [
            Counter(
                feature
                for word in text.split()
                for feature in _extract_features(word, level)
            )
            for text in training_texts.values()
        ]
        for level in range(5)
    ]
    texts = [
        generate_text(
            seed, 1 + seed % 4, f"{' '.join(SYLLABLES.values())} q Ж 7"
        ).title()
        + " k"
        for seed in range(150)
    ]
    predictions = identify_language(
        documents(spark, make_doc_rows(texts)), _model(spark, training_texts.items())
    ).collect()
    for row in predictions:
        words = re.findall(r"[^\W\d]+", row.text.lower())
        totals = np.sum([_backoff_scores(word, counts) for word in words], axis=0)
        assert totals[list(training_texts).index(row.lang_pred)] == pytest.approx(
            totals.max()
        )
        assert row.score == pytest.approx(
            1 / np.exp((totals - totals.max()) / len(words) ** 0.5).sum(), abs=1e-5
        )


def test_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, *make_doc_rows(["12 + 3 🙂", "東京"])]
    predictions_df = identify_language(
        with_conflicting_columns(documents(spark, rows)), model
    )
    results = collect_multiset(predictions_df.select("doc_id", "lang_pred", "score"))
    assert results.total() == len(rows) and all(
        0 <= score <= 1 for _, _, score in results
    )
    assert {row for row in results if row[1] == "und"} == {
        (doc_id, "und", 0) for doc_id in (900, 901, 902, 0, None)
    }
    assert (1, "ka", 1 / 3) in results and (905, "ka", 1.0) in results
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_empty_tables(spark, model):
    assert identify_language(documents(spark, []), model).collect() == []
    predictions_df = identify_language(
        documents(spark, EDGE_CASE_ROWS), _model(spark, [])
    )
    assert set(collect_multiset(predictions_df.select("lang_pred", "score"))) == {
        ("und", 0)
    }
