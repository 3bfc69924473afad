"""Input table schemas and readers. A data directory holds one `<name>.parquet` per table."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from feedsift.sources.files import Folder

TEXT_COLUMN = "sentiment_text"
POST_COLUMNS = ("created_at", "username", TEXT_COLUMN, "url")

SCHEMAS = {
    "posts": "seq bigint, created_at string, username string, sentiment_text string, url string",
    "post_files": "file_id bigint, file_name string, content string",
    "feeds": "feed_id bigint, instance string, hashtag string, quota int",
    "page_log": (
        "feed_id bigint, page_no int, instance string, hashtag string, max_id string, "
        "fetched_at timestamp, status_code int, body string"
    ),
    "translation_log": "call_id bigint, called_at timestamp, source_text string, translated string, error string",
    "stance_log": "call_id bigint, run_id bigint, called_at timestamp, excerpt string, response string, error string",
    "labelled_texts": (
        "sample_id bigint, text string, lang string, tokens array<struct<word: string, tag: string>>, held_out boolean"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "proofread_posts": "proof_id bigint, text string, meant_text string, held_out boolean",
    "stop_words": "word string, lang string, weight int",
    "emoji_names": "emoji string, name string",
    "spell_terms": "term string, term_count bigint",
    "pos_lexicon": "word string, tag string",
    "lemma_lexicon": "word string, pos_class string, lemma string",
}

# Typical row group size. Parquet files can only be split at row group boundaries.
_ROW_GROUP_BYTES = 32 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` if the table at `path` has fewer input splits than there are cores.

    Use this before expensive per-row processing. Larger tables are returned unchanged, which
    avoids a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    cumulative_splits = accumulate(
        1 + size // _ROW_GROUP_BYTES
        for size in Folder(df.sparkSession, path).file_sizes()
        if size
    )
    return (
        df
        if any(count >= n_cores for count in cumulative_splits)
        else df.repartition(n_cores)
    )


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing; see `repartition_if_small`."""
    return repartition_if_small(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )
