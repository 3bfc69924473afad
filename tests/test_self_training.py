"""Tests for the self-trained language detector. The posts and their languages are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

from feedsift.cli import main
from feedsift.models.self_training import SelfTrainingConfig, self_train
from feedsift.plans.refine import Enrichment, RefineOptions, refine
from feedsift.queries.learning import language_self_train
from feedsift.sources.tables import TEXT_COLUMN, table_path
from tests.support import (
    read_csv_rows,
    collect_sorted,
    make_posts_df,
    sample_dir,
    table,
)

HIGH_CONFIDENCE_TEXTS = [
    "The students are marching in the streets and chanting",
    "Die Leute sind nicht mit der Bahn und gekommen",
]
LOW_CONFIDENCE_TEXTS = ["Students marching, chanting", "Leute gekommen"]


def generate_text(seed, syllables, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=2)) for _ in range(n_words)
    )


def test_later_rounds_learn_features_absent_from_high_confidence_texts(spark, tmp_path):
    stop_words = [
        (word, lang, 1)
        for lang, words in (("ka", "a an at"), ("sh", "ob um zu"))
        for word in words.split()
    ]
    posts = [f"a an at {generate_text(seed, 'ka lo mi', 6)}" for seed in range(30)]
    posts += [f"ob um zu {generate_text(seed, 'sch ung ber', 6)}" for seed in range(30)]
    posts += [
        *(f"{generate_text(seed, 'ka lo mi', 30)} жж" for seed in range(30)),
        None,
        "",
    ]
    eval_texts = [
        "KALO",
        "schung #kalo @kalo https://kalo.example/kalo",
        "жж",
        "東京",
        "12",
        "",
        None,
    ]

    def train_and_detect(rounds):
        inputs = (
            make_posts_df(spark, posts),
            TEXT_COLUMN,
            table(spark, "stop_words", stop_words),
        )
        detector = self_train(
            *inputs, str(tmp_path / str(rounds)), SelfTrainingConfig(rounds=rounds)
        )
        return collect_sorted(
            detector.detect(make_posts_df(spark, eval_texts), TEXT_COLUMN), "lang"
        )

    assert train_and_detect(rounds=0) == ["ka", "sh", *["unknown"] * 5]
    assert train_and_detect(rounds=1) == ["ka", "sh", "ka", *["unknown"] * 4]


def test_cli_trains_on_unlabelled_file_and_reuses_saved_model(spark, tmp_path):
    def run_refine(texts, *flags):
        (tmp_path / "in.csv").write_text(
            "\n".join(f'"{text}"' for text in [TEXT_COLUMN, *texts])
        )
        path_args = [
            "--input",
            str(tmp_path / "in.csv"),
            "--output",
            str(tmp_path / "out"),
        ]
        main(["refine", *path_args, "--lexicons", sample_dir("sf0.001"), *flags])
        return [record[0] for record in read_csv_rows(tmp_path / "out")[1:]]

    model_path = str(tmp_path / "languages")
    assert run_refine(
        HIGH_CONFIDENCE_TEXTS + LOW_CONFIDENCE_TEXTS,
        "--learn-languages",
        "--save-languages",
        model_path,
    ) == [HIGH_CONFIDENCE_TEXTS[0], LOW_CONFIDENCE_TEXTS[0]]
    assert (
        run_refine(LOW_CONFIDENCE_TEXTS, "--learned-languages", model_path)
        == LOW_CONFIDENCE_TEXTS[:1]
    )


def test_texts_classified_as_english_are_not_translated(spark, lexicons):
    log_df = table(
        spark,
        "translation_log",
        [
            (n, None, text, "translated", None)
            for n, text in enumerate(LOW_CONFIDENCE_TEXTS)
        ],
    )
    options = RefineOptions(language_mode="translate", learn_languages=True)
    refined_df = refine(
        make_posts_df(spark, HIGH_CONFIDENCE_TEXTS + LOW_CONFIDENCE_TEXTS),
        options,
        lexicons,
        Enrichment(translation_log=log_df),
    )
    assert collect_sorted(refined_df, TEXT_COLUMN)[2:] == [
        LOW_CONFIDENCE_TEXTS[0],
        "translated",
    ]


def test_model_outperforms_stop_word_baseline_on_short_labelled_texts(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    predictions = {
        row[:2]: row.predicted
        for row in language_self_train(spark, data_dir, str(tmp_path)).collect()
    }
    texts, posts, stop_words = (
        pq.read_table(table_path(data_dir, name)).to_pylist()
        for name in ("labelled_texts", "posts", "stop_words")
    )
    known_langs = {row["lang"] for row in stop_words}
    assert len(predictions) == len(texts) + len(posts) and set(
        predictions.values()
    ) == {*known_langs, "unknown"}

    eval_rows = [
        row for row in texts if row["lang"] and any(map(str.isalpha, row["text"] or ""))
    ]
    results = [
        (row["lang"], predictions["labelled_texts", row["sample_id"]], len(row["text"]))
        for row in eval_rows
    ]
    is_correct = [
        lang == predicted for lang, predicted, _ in results if lang in known_langs
    ]
    is_correct_short = [
        lang == predicted
        for lang, predicted, length in results
        if lang in known_langs and length <= 40
    ]
    is_false_positive = [
        predicted == "en" for lang, predicted, _ in results if lang != "en"
    ]
    assert sum(is_correct) >= 0.96 * len(is_correct) and sum(
        is_false_positive
    ) <= 0.05 * len(is_false_positive)
    model_metrics, baseline_metrics = (
        pq.read_table(tmp_path / "report").sort_by("detector").to_pylist()
    )
    assert (
        model_metrics["short_accuracy"]
        == sum(is_correct_short) / len(is_correct_short)
        >= max(0.95, baseline_metrics["short_accuracy"] + 0.03)
    )
