"""Queries that apply text cleaning steps, individually and in sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions import text
from feedsift.operators import cleaning
from feedsift.operators.lexicons import Lexicons
from feedsift.reports import cleaning as reports
from feedsift.sources.tables import TEXT_COLUMN, read_repartitioned, read_table

LIGHT_STEPS = ("remove_urls", "remove_html_tags", "normalize_whitespace")


def _select_texts(posts_df: DataFrame) -> DataFrame:
    return posts_df.select("seq", text.coerce_text(F.col(TEXT_COLUMN)).alias("cleaned"))


def _run_rule_step(spark: SparkSession, data_dir: str, step: str) -> DataFrame:
    return cleaning.apply_step(
        _select_texts(read_table(spark, data_dir, "posts")), "cleaned", step, Lexicons()
    )


def _run_lexicon_step(spark: SparkSession, data_dir: str, step: str) -> DataFrame:
    texts_df = _select_texts(read_repartitioned(spark, data_dir, "posts"))
    return cleaning.apply_step(
        texts_df, "cleaned", step, Lexicons.from_folder(spark, data_dir)
    )


def coerce_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's text as input to the cleaning steps, with missing values replaced by 'nan'."""
    return _select_texts(read_table(spark, data_dir, "posts"))


def flatten_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each post's text to a single trimmed line, matching the collector's output format."""
    return coerce_text(spark, data_dir).withColumn(
        "cleaned", text.flatten_newlines(F.col("cleaned"))
    )


def convert_emojis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace emoji with their names to preserve their meaning through later steps."""
    return _run_lexicon_step(spark, data_dir, "convert_emojis")


def remove_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove quote entities and reply markers from timeline text."""
    return _run_rule_step(spark, data_dir, "remove_artifacts")


def remove_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove URLs."""
    return _run_rule_step(spark, data_dir, "remove_urls")


def remove_html_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove residual HTML tags."""
    return _run_rule_step(spark, data_dir, "remove_html_tags")


def remove_social_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove mentions and hashtags, including the word after the @ or # prefix."""
    return _run_rule_step(spark, data_dir, "remove_social_tags")


def remove_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove digits in any Unicode script."""
    return _run_rule_step(spark, data_dir, "remove_numbers")


def remove_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove punctuation and symbols."""
    return _run_rule_step(spark, data_dir, "remove_punctuation")


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse and trim whitespace."""
    return _run_rule_step(spark, data_dir, "normalize_whitespace")


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert text to lowercase. This is the only step that is always enabled."""
    return _run_rule_step(spark, data_dir, cleaning.LOWERCASE)


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English stop words."""
    return _run_lexicon_step(spark, data_dir, "remove_stopwords")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned column per configuration: all character steps, light steps and no optional steps."""
    posts_df = read_repartitioned(spark, data_dir, "posts")
    lexicons = Lexicons.from_folder(spark, data_dir)
    steps_by_column = {
        "final_text": cleaning.CHARACTER_STEPS,
        "light_text": LIGHT_STEPS,
        "default_text": (),
    }
    for output_col, steps in steps_by_column.items():
        posts_df = cleaning.clean_text(
            posts_df, TEXT_COLUMN, steps, lexicons, output_col
        )
    return posts_df.select("seq", *steps_by_column)


def clean_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat cleaning until the text stops changing, since one pass can create new pattern matches."""
    posts_df = read_repartitioned(spark, data_dir, "posts")
    lexicons = Lexicons.from_folder(spark, data_dir)
    cleaned_df = cleaning.clean_text(
        posts_df, TEXT_COLUMN, cleaning.CHARACTER_STEPS, lexicons
    )
    return cleaned_df.select(
        "seq", F.inline(F.array(cleaning.stabilize(F.col("final_text"))))
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each standard cleaning step's impact on the corpus, to help decide which to enable."""
    return reports.measure_step_impact(
        read_repartitioned(spark, data_dir, "posts"),
        Lexicons.from_folder(spark, data_dir),
    )


def artifact_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ordinary words corrupted by artifact removal, to help decide whether to enable that step."""
    return reports.find_artifact_damage(read_repartitioned(spark, data_dir, "posts"))


def unlisted_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emoji used in posts but missing from the emoji lookup table, as candidates for new entries."""
    return reports.find_unmapped_emoji(
        read_repartitioned(spark, data_dir, "posts"),
        read_table(spark, data_dir, "emoji_names"),
    )


def subject_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each post with a topic using keyword matching."""
    return cleaning.with_topic(
        read_table(spark, data_dir, "posts"), TEXT_COLUMN
    ).select("seq", "subject_tag")
