"""Reports on language detection and translation coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsift.functions.columns import text_digest
from feedsift.functions.text import coerce_text
from feedsift.functions.times import parse_iso_timestamp, to_utc_date
from feedsift.operators.language import ENGLISH, LanguageDetector
from feedsift.operators.translation import is_success
from feedsift.sources.tables import TEXT_COLUMN


def _share_of_group(count_col: str, group_col: str) -> Column:
    """Return `count_col` as a fraction of its group total. Each window partition has at most one row per language."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(group_col))


def compute_confusion_matrix(
    labelled_texts: DataFrame, detector: LanguageDetector
) -> DataFrame:
    """Count texts by true language (`lang`) and predicted language (`detected`)."""
    predictions = detector.detect(
        labelled_texts.filter(F.col("lang").isNotNull()), "text", "detected"
    )
    counts = predictions.groupBy("lang", "detected").agg(F.count("*").alias("n_texts"))
    return counts.withColumn("share", _share_of_group("n_texts", "lang"))


def compute_daily_language_mix(
    posts: DataFrame, detector: LanguageDetector
) -> DataFrame:
    """Compute each language's post count and share per UTC day. Posts without a valid timestamp have a null day."""
    day = to_utc_date(parse_iso_timestamp(F.col("created_at"))).alias("day")
    counts = (
        detector.detect(posts, TEXT_COLUMN)
        .groupBy(day, "lang")
        .agg(F.count("*").alias("n_posts"))
    )
    return counts.withColumn("share", _share_of_group("n_posts", "day"))


def compute_translation_coverage(
    posts: DataFrame, translation_log: DataFrame, detector: LanguageDetector
) -> DataFrame:
    """Count each non-English language's posts that were translated, failed, were never sent, or now detect as English."""
    text_counts = (
        detector.detect(posts, TEXT_COLUMN)
        .filter(F.col("lang") != ENGLISH)
        .groupBy("lang", text_digest(coerce_text(F.col(TEXT_COLUMN))).alias("source"))
        .agg(F.count("*").alias("n"))
    )
    latest_success = F.max_by(
        "translated", F.when(is_success(), F.struct("called_at", "call_id"))
    )
    requested_texts = translation_log.groupBy(
        text_digest(F.col("source_text")).alias("source")
    ).agg(latest_success.alias("translated"))
    outcomes = detector.detect(requested_texts, "translated", "new_lang").select(
        "source", "new_lang", F.col("translated").isNotNull().alias("succeeded")
    )
    succeeded = F.col("succeeded")
    metric_conditions = {
        "n_posts": F.lit(True),
        "n_translated": succeeded,
        "n_failed": ~succeeded,
        "n_unasked": succeeded.isNull(),
        "n_now_english": succeeded & (F.col("new_lang") == ENGLISH),
    }
    totals = (
        F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
        for name, condition in metric_conditions.items()
    )
    return text_counts.join(outcomes, "source", "left").groupBy("lang").agg(*totals)
