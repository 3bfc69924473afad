"""Queries for language detection, filtering and translation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedsift.operators.language import WordListDetector
from feedsift.operators.ordering import limit_by_key
from feedsift.operators.translation import apply_translations, get_latest_translations
from feedsift.reports import languages as reports
from feedsift.sources.tables import (
    POST_COLUMNS,
    TEXT_COLUMN,
    read_repartitioned,
    read_table,
)


def _load_detector(spark: SparkSession, data_dir: str) -> WordListDetector:
    return WordListDetector(read_table(spark, data_dir, "stop_words"))


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected language and detection score for each post."""
    posts = read_repartitioned(spark, data_dir, "posts")
    return (
        _load_detector(spark, data_dir)
        .detect(posts, TEXT_COLUMN, score="score")
        .select("seq", "lang", "score")
    )


def language_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out non-English posts, leaving the remaining rows unchanged."""
    return _load_detector(spark, data_dir).keep_english(
        read_repartitioned(spark, data_dir, "posts"), TEXT_COLUMN
    )


def row_limit(spark: SparkSession, data_dir: str, limit: int = 1000) -> DataFrame:
    """Return the first `limit` English posts, for a trial run or to cap API calls. A limit of 0 returns all."""
    return limit_by_key(language_drop(spark, data_dir), "seq", limit).select(
        "seq", "row_no", *POST_COLUMNS
    )


def language_translate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts, with non-English text replaced by its latest recorded translation."""
    translations = get_latest_translations(
        read_table(spark, data_dir, "translation_log")
    )
    posts = apply_translations(
        read_table(spark, data_dir, "posts"),
        TEXT_COLUMN,
        translations,
        _load_detector(spark, data_dir),
    )
    return posts.select("seq", TEXT_COLUMN, "was_translated")


def translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report translation coverage for each non-English language."""
    posts = read_repartitioned(spark, data_dir, "posts")
    translation_log = read_table(spark, data_dir, "translation_log")
    return reports.compute_translation_coverage(
        posts, translation_log, _load_detector(spark, data_dir)
    )


def language_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detector's confusion matrix against manual labels, to show what is wrongly kept or dropped."""
    return reports.compute_confusion_matrix(
        read_repartitioned(spark, data_dir, "labelled_texts"),
        _load_detector(spark, data_dir),
    )


def language_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily language distribution, which shows how much the English-only filter discards."""
    return reports.compute_daily_language_mix(
        read_repartitioned(spark, data_dir, "posts"), _load_detector(spark, data_dir)
    )
