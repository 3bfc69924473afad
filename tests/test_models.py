"""Test trained models for held-out accuracy, reproducibility, and behaviour without training examples."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedsift.models import language, stance, tagger, topics
from feedsift.models.classifier import TextClassifier
from feedsift.models.themes import NO_THEME, discover_themes
from feedsift.operators.lexicons import Lexicons
from feedsift.plans.refine import Enrichment, RefineOptions, refine
from feedsift.queries import learning
from feedsift.sources.tables import TEXT_COLUMN, read_table
from tests.support import (
    collect_multiset,
    collect_sorted,
    make_posts_df,
    sample_dir,
    table,
)


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


def get_overall_accuracy(report_df):
    return next(row.accuracy for row in report_df.collect() if row[0] is None)


def test_language_model_is_accurate_without_label_leakage(spark, data_dir, tmp_path):
    texts_df = read_table(spark, data_dir, "labelled_texts")
    predictions_df = learning.learn_language(spark, data_dir)
    rows = predictions_df.join(
        texts_df.select("sample_id", "text"), "sample_id"
    ).collect()
    assert len(rows) == texts_df.where("held_out").count()
    assert all(
        (row.predicted == "unknown") == (not any(map(str.isalpha, row.text or "")))
        for row in rows
    )
    is_correct = [
        row.predicted == row.lang
        for row in rows
        if row.lang and row.predicted != "unknown"
    ]
    assert sum(is_correct) / len(is_correct) >= 0.93

    mislabelled_df = texts_df.withColumn(
        "lang", F.when(F.col("held_out"), "xx").otherwise(F.col("lang"))
    )
    retrained = language.train_language_detector(mislabelled_df, str(tmp_path))
    assert collect_multiset(retrained.predictions.drop("lang")) == collect_multiset(
        predictions_df.drop("lang")
    )
    assert get_overall_accuracy(retrained.report) == 0

    trained_lexicons = Lexicons().with_detector(
        language.TrainedLanguageDetector(spark, f"{tmp_path}/model")
    )
    english_df = refine(
        texts_df.where("held_out"),
        RefineOptions(text_column="text", key_column="sample_id"),
        trained_lexicons,
    )
    assert collect_multiset(english_df.select("sample_id")) == collect_multiset(
        predictions_df.where(F.col("predicted") == "en").select("sample_id")
    )


def test_profile_detector_beats_word_lists_on_short_texts_and_supports_both_language_modes(
    spark, data_dir, lexicons
):
    texts_df = read_table(spark, data_dir, "labelled_texts")
    detector = language.ProfileDetector(
        learning.language_profile_build(spark, data_dir)
    )
    profile_metrics, word_list_metrics = (
        language.held_out_accuracy(texts_df, model).first()
        for model in (detector, lexicons.detector)
    )
    assert profile_metrics.accuracy >= 0.9 and profile_metrics.short_accuracy >= max(
        0.8, word_list_metrics.short_accuracy
    )

    posts_df = make_posts_df(spark, ["Protesters marching", "Привет, мир"])
    profile_lexicons = lexicons.with_detector(detector)
    log_df = table(
        spark,
        "translation_log",
        [
            (1, None, text, "translated", None)
            for text in collect_sorted(posts_df, TEXT_COLUMN)
        ],
    )
    assert collect_sorted(
        refine(posts_df, RefineOptions(), profile_lexicons), TEXT_COLUMN
    ) == ["Protesters marching"]
    translated_df = refine(
        posts_df,
        RefineOptions(language_mode="translate"),
        profile_lexicons,
        Enrichment(translation_log=log_df),
    )
    assert collect_sorted(translated_df, TEXT_COLUMN) == [
        "Protesters marching",
        "translated",
    ]


def test_tagger_is_accurate(spark, data_dir):
    is_correct = [
        row.predicted == row.tag
        for row in learning.learn_pos_tagger(spark, data_dir).collect()
        if row.tag
    ]
    assert sum(is_correct) / len(is_correct) >= 0.85


def test_tagger_preserves_positions_around_null_tokens(spark, tmp_path, any_size):
    def make_sentence(sample_id, held_out, *tokens):
        return (
            sample_id,
            "",
            "en",
            [token and {"word": token[0], "tag": token[1]} for token in tokens],
            held_out,
        )

    texts = [
        make_sentence(
            1, False, ("we", "PRP"), ("ran", "VBD"), (None, "X"), ("far", None)
        ),
        make_sentence(2, True, None, (None, "X"), ("ran", None)),
    ]
    trained = tagger.train_tagger(table(spark, "labelled_texts", texts), str(tmp_path))
    assert list(collect_multiset(trained.predictions)) == [(2, 2, "ran", None, "VBD")]


def test_stance_model_beats_majority_class_baseline(spark, data_dir):
    posts = learning.learn_stance(spark, data_dir).toPandas()
    test_set = posts[posts.role == "test"]
    assert len(posts) == read_table(spark, data_dir, "posts").count()
    assert set(posts.predicted) == {"Pro-Iran", "Anti-Iran", "Neutral"}
    assert ((posts.role == "unlabelled") == posts.label.isna()).all() and (
        test_set.seq % 5 == 0
    ).all()
    assert (test_set.predicted == test_set.label).mean() >= test_set.label.value_counts(
        normalize=True
    ).max() + 0.15


def test_topic_model_ranks_military_posts_higher(spark, data_dir):
    posts = learning.learn_topic(spark, data_dir).toPandas()
    assert posts.score.between(0, 1).all()
    scores = posts[posts.role == "test"].groupby("subject_tag").score
    military_scores = scores.get_group("Military Action").to_numpy()[:, None]
    protest_scores = scores.get_group("Protest/Activism").to_numpy()
    assert (military_scores > protest_scores).mean() + (
        military_scores == protest_scores
    ).mean() / 2 >= 0.8


def test_topic_model_excludes_label_keywords_from_features(spark, tmp_path):
    rows = [
        (1, "Military Action", "drone radar"),
        (2, "Protest/Activism", "rally banner"),
        (5, "Military Action", "drones radar"),
        (10, "Protest/Activism", "banner"),
        (11, "General Conflict", "radar rally"),
    ]
    trained = topics.train_topic_classifier(
        table(spark, "seq long, subject_tag string, final_text string", rows),
        str(tmp_path),
    )
    scores = collect_sorted(trained.predictions, "score")
    assert scores[0] == scores[2] == scores[4] > 0.5 > scores[1]
    assert tuple(trained.report.first()) == (2, 1.0, 1.0)


@pytest.mark.parametrize(
    ("label", "predicted"), [("Unknown", "Neutral"), ("Pro-Iran", "Pro-Iran")]
)
def test_stance_model_with_fewer_than_two_classes(spark, tmp_path, label, predicted):
    trained = stance.train_stance_classifier(
        make_posts_df(spark, [None, "a post"]).withColumn(
            "stance_category", F.lit(label)
        ),
        str(tmp_path),
    )
    assert collect_sorted(trained.predictions, "predicted") == [predicted] * 2


def test_discover_themes_recovers_synthetic_word_groups(spark):
    rng = random.Random(0)
    groups = [[f"{stem}{i}" for i in range(12)] for stem in ("aid", "bank", "talk")]
    filler_words = [f"common{i}" for i in range(30)]
    texts = [
        " ".join(rng.sample(group, 4) + rng.sample(filler_words, 5))
        for group in groups
        for _ in range(300)
    ]
    refined_df = table(
        spark,
        "final_text string",
        zip([*texts, "", "unheard", *["common1 common2"] * 500]),
    )
    words_by_theme = defaultdict(set)
    no_theme_row, *rows = sorted(
        discover_themes(refined_df, n_themes=3, n_words=12).collect()
    )
    assert no_theme_row == (NO_THEME, 1, 1, "", 1, None)
    for row in rows:
        words_by_theme[row.theme].add(row.word)
        assert row.precision > 0.95
    assert sorted(map(sorted, words_by_theme.values())) == sorted(map(sorted, groups))


def test_discover_themes_finds_rare_word_theme_and_counts_all_posts(spark):
    rng = random.Random(0)
    common_groups = [[f"{stem}{i}" for i in range(2100)] for stem in ("aid", "bank")]
    rare_words = [f"rare{i}" for i in range(400)]
    texts = [
        " ".join(rng.sample(group, 70)) for group in common_groups for _ in range(1500)
    ]
    texts += [" ".join(rng.sample(rare_words, 8)) for _ in range(500)]
    top_words = Counter(word for text in texts for word in text.split()).most_common(
        4096
    )
    assert not set(rare_words) & set(dict(top_words))

    rows = discover_themes(
        table(spark, "final_text string", zip([*texts, "", None, "unheard"])),
        n_themes=5,
    ).collect()
    theme_sizes = {row.theme: row.n_posts for row in rows}
    assert sum(theme_sizes.values()) == len(texts) + 3 and theme_sizes[NO_THEME] == 2
    assert any(
        all(row.word in rare_words for row in rows if row.theme == theme)
        for theme in theme_sizes
    )


def test_classifier_supports_hundreds_of_classes(spark):
    train_df = table(
        spark, "lang string, word string", [(f"l{i}", f"w{i}") for i in range(300)]
    )
    features = F.array("word", F.upper("word"))
    predictions_df = TextClassifier.train(
        train_df, features, "lang", width=2**12
    ).predict(train_df, features, "unknown")
    assert predictions_df.where("predicted = lang").count() == 300


def test_roc_auc_is_exact(spark):
    rng = random.Random(0)
    military_scores, protest_scores = (
        [0.5 + rng.randrange(upper_bound) / 1e9 for _ in range(60)]
        for upper_bound in (50, 30)
    )
    rows = [("Military Action", score) for score in military_scores] + [
        ("Protest/Activism", score) for score in protest_scores
    ]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in military_scores
        for neg in protest_scores
    )
    assert (
        topics.compute_classification_metrics(
            table(spark, "subject_tag string, score double", rows)
        ).first()[2]
        == u_statistic / 60**2
    )


def test_topic_discovery_and_spelling_queries_run_on_edge_case_tables(
    spark, awkward_dir
):
    themes = learning.discover_topics(spark, awkward_dir).collect()
    assert len({(row.theme, row.place) for row in themes}) == len(themes) > 0
    corrected = learning.fix_spelling_in_context(spark, awkward_dir).collect()
    assert len({row.seq for row in corrected}) == len(corrected)
    assert all(row.corrected is not None for row in corrected) and any(
        row.corrected != row.text for row in corrected
    )
