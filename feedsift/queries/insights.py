"""Analytical queries on post content and authors."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from feedsift.operators.cleaning import (
    CHARACTER_STEPS,
    DEFAULT_STEPS,
    clean_text,
    with_topic,
)
from feedsift.operators.lexicons import Lexicons
from feedsift.operators.stance import with_recorded_stance
from feedsift.plans.refine import (
    NO_ENRICHMENT,
    DEFAULT_OPTIONS,
    Enrichment,
    RefineOptions,
    refine,
)
from feedsift.reports import accounts, estimates, trends, vocabulary
from feedsift.sources.scratch import new_scratch_path
from feedsift.sources.tables import TEXT_COLUMN, read_repartitioned, read_table


def _read_tagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_topic(read_table(spark, data_dir, "posts"), TEXT_COLUMN)


def _read_labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_recorded_stance(
        read_repartitioned(spark, data_dir, "posts"),
        read_table(spark, data_dir, "stance_log"),
    )


def _read_refined_posts(
    spark: SparkSession,
    data_dir: str,
    options: RefineOptions = DEFAULT_OPTIONS,
    enrichment: Enrichment = NO_ENRICHMENT,
) -> DataFrame:
    return refine(
        read_repartitioned(spark, data_dir, "posts"),
        options,
        Lexicons.from_folder(spark, data_dir),
        enrichment,
    )


def topic_keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that match each topic keyword, to identify false positives."""
    return vocabulary.count_keyword_hits(read_repartitioned(spark, data_dir, "posts"))


def topic_stance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stance by topic and day over all posts after translation."""
    enrichment_logs = {
        table_name: read_table(spark, data_dir, table_name)
        for table_name in ("translation_log", "stance_log")
    }
    options = RefineOptions(
        language_mode="translate", tag_topic=True, label_stance=True
    )
    return trends.compute_daily_stance(
        _read_refined_posts(spark, data_dir, options, Enrichment(**enrichment_logs))
    )


def topic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a topic's post volume spikes."""
    return trends.detect_topic_bursts(_read_tagged_posts(spark, data_dir))


def top_lemmas_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent lemmas for each topic."""
    refined_df = _read_refined_posts(
        spark, data_dir, replace(DEFAULT_OPTIONS, steps=(*DEFAULT_STEPS, "lemmatize"))
    )
    return vocabulary.get_top_words(refined_df, "subject_tag").withColumnRenamed(
        "word", "lemma"
    )


def stance_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most distinctive words for each stance."""
    enrichment = Enrichment(stance_log=read_table(spark, data_dir, "stance_log"))
    return vocabulary.rank_stance_keywords(
        _read_refined_posts(
            spark, data_dir, replace(DEFAULT_OPTIONS, label_stance=True), enrichment
        )
    )


def emoji_by_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emoji usage by stance."""
    return vocabulary.count_emoji_usage(
        _read_labelled_posts(spark, data_dir),
        "stance_category",
        Lexicons.from_folder(spark, data_dir).emoji,
    )


def link_hosts_by_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count linked hosts by stance."""
    return vocabulary.count_linked_hosts(
        _read_labelled_posts(spark, data_dir), "stance_category"
    )


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring hashtags as candidates for new feeds."""
    return vocabulary.compute_hashtag_cooccurrence(read_table(spark, data_dir, "posts"))


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's post volume, repetition and stance, to identify accounts that bias the data."""
    return accounts.build_author_profiles(_read_labelled_posts(spark, data_dir))


def quote_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each quoting post to the root post of its thread."""
    return accounts.resolve_quote_threads(read_table(spark, data_dir, "posts"))


def mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by PageRank over the mention graph."""
    return accounts.compute_mention_pagerank(read_table(spark, data_dir, "posts"))


def approx_daily_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author counts per topic for each day and trailing week."""
    return estimates.estimate_daily_authors(_read_tagged_posts(spark, data_dir))


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent bigrams in the refined posts, with approximate counts."""
    return estimates.estimate_frequent_phrases(_read_refined_posts(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post length percentiles per language before and after cleaning, to help tune the length thresholds."""
    lexicons = Lexicons.from_folder(spark, data_dir)
    posts_with_lang_df = lexicons.detector.detect(
        read_repartitioned(spark, data_dir, "posts"), TEXT_COLUMN
    )
    return estimates.compute_length_quantiles(
        clean_text(posts_with_lang_df, TEXT_COLUMN, CHARACTER_STEPS, lexicons), "lang"
    )


def stance_share_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's stance shares from a sample, since labelling every post takes too long."""
    stance_log_df = read_table(spark, data_dir, "stance_log")
    output_path = new_scratch_path(spark, "stance-sample")
    return estimates.estimate_stance_shares(
        _read_tagged_posts(spark, data_dir),
        lambda sample_df: with_recorded_stance(sample_df, stance_log_df),
        output_path,
    )
