"""Queries that run the refine pipeline end to end."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from feedsift.operators.cleaning import ALL_STEPS
from feedsift.operators.lexicons import Counting, Lexicons
from feedsift.plans import collect
from feedsift.plans.archive import RefinedArchive
from feedsift.plans.refine import (
    NO_ENRICHMENT,
    DEFAULT_OPTIONS,
    Enrichment,
    RefineOptions,
    refine_to_csv,
)
from feedsift.sources.scratch import new_scratch_path
from feedsift.sources.tables import read_repartitioned, read_table
from feedsift.streaming.replay import split_by_key


def _refine_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    options: RefineOptions,
    enrichment: Enrichment = NO_ENRICHMENT,
) -> DataFrame:
    df = read_repartitioned(spark, data_dir, table)
    lexicons = Lexicons.from_folder(spark, data_dir)
    return refine_to_csv(
        df, new_scratch_path(spark, "refined"), options, lexicons, enrichment
    )


def refine_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default pipeline: keep English posts, clean them, remove stop words, tag the topic and write CSV."""
    return _refine_table(spark, data_dir, "posts", DEFAULT_OPTIONS)


def refine_posts_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all steps on English posts: cleaning, spelling correction, lemmatization, and topic and stance labelling."""
    options = RefineOptions(steps=ALL_STEPS, tag_topic=True, label_stance=True)
    return _refine_table(
        spark,
        data_dir,
        "posts",
        options,
        Enrichment(stance_log=read_table(spark, data_dir, "stance_log")),
    )


def refine_posts_translated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate non-English posts instead of dropping them, then clean, tag and label all posts."""
    logs = {
        name: read_table(spark, data_dir, name)
        for name in ("translation_log", "stance_log")
    }
    options = replace(DEFAULT_OPTIONS, language_mode="translate", label_stance=True)
    return _refine_table(spark, data_dir, "posts", options, Enrichment(**logs))


def refine_without_lexicons(
    spark: SparkSession, data_dir: str, min_count: int = 5
) -> DataFrame:
    """Correct spelling and lemmatize without lexicon tables, using a dictionary built from the English posts.

    Returns each post's spell-corrected text and its lemmatized form.
    """
    lexicons = Lexicons(
        stop_words=read_table(spark, data_dir, "stop_words")
    ).with_counting(Counting(min_count))
    steps = set(ALL_STEPS) - {"convert_emojis", "remove_stopwords"}
    options = RefineOptions(steps=steps, snapshots={"fix_spelling": "spelled_text"})
    refined = refine_to_csv(
        read_repartitioned(spark, data_dir, "posts"),
        new_scratch_path(spark, "refined"),
        options,
        lexicons,
    )
    return refined.select("seq", "spelled_text", "final_text")


def refine_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default pipeline on long documents, which have their own text, key and language columns."""
    return _refine_table(
        spark,
        data_dir,
        "documents",
        replace(DEFAULT_OPTIONS, text_column="text", key_column="doc_id"),
    )


def collect_and_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract posts from the raw pages, export them to CSV, and build the refined table from those files."""
    page_log = read_repartitioned(spark, data_dir, "page_log")
    feeds = read_table(spark, data_dir, "feeds")
    output = new_scratch_path(spark, "end-to-end")
    lexicons = Lexicons.from_folder(spark, data_dir)
    return collect.collect_and_refine(
        page_log, feeds, output, DEFAULT_OPTIONS, lexicons
    )


def refine_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two incremental batches of new, duplicate and edited posts into a refined table."""
    archive = RefinedArchive(
        spark,
        new_scratch_path(spark, "refined-archive"),
        Lexicons.from_folder(spark, data_dir),
    )
    for batch_index, batch in enumerate(
        split_by_key(read_table(spark, data_dir, "posts"), 2, "seq")
    ):
        archive.merge(f"load-{batch_index}", batch)
    return archive.posts()
