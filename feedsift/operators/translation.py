"""Translate non-English text using a log of previous calls or a translation service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import text_digest, named
from feedsift.functions.text import coerce_text
from feedsift.operators.joins import lookup_join
from feedsift.operators.language import LanguageDetector
from feedsift.operators.ordering import get_latest_records
from feedsift.operators.service import Service
from feedsift.sources.scratch import materialize


def is_success() -> Column:
    return F.col("error").isNull() & F.col("translated").isNotNull()


def get_latest_translations(translation_log: DataFrame) -> DataFrame:
    """Return the latest successful `translated` value for each `source_text`."""
    successful_calls = translation_log.filter(is_success()).drop("error")
    return get_latest_records(
        successful_calls, ["source_text"], ["called_at", "call_id"]
    ).select("source_text", "translated")


def apply_translations(
    df: DataFrame,
    column: str,
    translations: DataFrame,
    detector: LanguageDetector,
    flag_column: str = "was_translated",
) -> DataFrame:
    """Replace non-English text in `column` with its translation, if any, and mark those rows in `flag_column`.

    Language depends only on the text, so detection runs on the distinct source texts in
    `translations` rather than on every row.
    """
    non_english_df = detector.keep_foreign(translations, "source_text")
    lookup_df = non_english_df.select(
        text_digest(F.col("source_text")).alias("_source"),
        F.col("translated").alias("_translated"),
    )
    joined_df = lookup_join(
        df.withColumn("_source", text_digest(coerce_text(named(column)))),
        lookup_df,
        "_source",
    )
    output_columns = {
        column: F.coalesce("_translated", named(column)),
        flag_column: F.col("_translated").isNotNull(),
    }
    return joined_df.withColumns(output_columns).drop("_source", "_translated")


def translate_texts(
    df: DataFrame,
    column: str,
    detector: LanguageDetector,
    service: Service,
    translation_log: DataFrame | None = None,
) -> DataFrame:
    """Translate each distinct non-English text, calling the service only on cache misses.

    Returns `source_text`, `n_posts`, `result` and `origin`. The origin is 'memory' for a translation
    from the log or a previous run, 'backend' for a new one, and 'failed' if the call failed. On
    failure, the result falls back to the source text and the next run retries the call.
    """

    def select_successful(responses: DataFrame, output_column: str) -> DataFrame:
        return (
            responses.filter(F.col("response").isNotNull())
            .select("request", "response")
            .toDF("source_text", output_column)
        )

    non_english_df = detector.keep_foreign(df, column)
    texts = non_english_df.groupBy(coerce_text(named(column)).alias("source_text")).agg(
        F.count("*").alias("n_posts")
    )
    cached_translations = select_successful(service.replies(df.sparkSession), "known")
    texts = texts.join(cached_translations, "source_text", "left")
    if translation_log is not None:
        texts = texts.join(
            get_latest_translations(translation_log), "source_text", "left"
        )
        texts = texts.withColumn("known", F.coalesce("translated", "known")).drop(
            "translated"
        )
    texts = materialize(texts)

    cache_misses = texts.filter(F.col("known").isNull()).select(
        F.col("source_text").alias("request")
    )
    joined_df = texts.join(
        select_successful(service.ask(cache_misses, resend_failed=True), "new"),
        "source_text",
        "left",
    )
    origin = (
        F.when(F.col("known").isNotNull(), "memory")
        .when(F.col("new").isNotNull(), "backend")
        .otherwise("failed")
    )
    return joined_df.select(
        "source_text",
        "n_posts",
        F.coalesce("known", "new", "source_text").alias("result"),
        origin.alias("origin"),
    )
