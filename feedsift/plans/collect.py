"""Collection jobs that export posts from landed timeline pages to CSV and optionally refine them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.operators.lexicons import Lexicons
from feedsift.operators.timeline import (
    FAILURE_OUTCOMES,
    OK,
    PAGE_KEY,
    extract_collected_posts,
    deduplicate_pages,
    with_prior_page_aggregates,
)
from feedsift.plans.refine import (
    NO_ENRICHMENT,
    Enrichment,
    RefineOptions,
    refine_to_csv,
)
from feedsift.sources.csv_export import find_latest_export, read_export, write_csv
from feedsift.sources.files import Folder
from feedsift.sources.scratch import materialize
from feedsift.sources.tables import POST_COLUMNS, TEXT_COLUMN

_REFINED_MARKER = "_refined"
_POST_KEY = ("feed_id", "post_no")
_KEYED_POSTS_SCHEMA = "feed_id bigint, post_no bigint, created_at string, username string, sentiment_text string, url string"


def validate_pages(page_log: DataFrame, quarantine_path: str) -> DataFrame:
    """Return each page's `outcome`, `n_statuses` and `before_stop` (it and all preceding pages are 'ok').

    Failed and malformed pages are written, with their bodies, to a new Parquet table at `quarantine_path`.
    """
    is_failed = F.col("outcome").isin(*FAILURE_OUTCOMES)
    is_ok = F.col("outcome") == OK
    failed_body = F.when(is_failed, F.col("body")).alias("body")
    pages = materialize(
        deduplicate_pages(page_log, "outcome", "n_statuses", "status_code", failed_body)
    )
    pages.filter(is_failed).drop("n_statuses").write.parquet(quarantine_path)
    stop_counts_df = with_prior_page_aggregates(
        pages, sums={"stops": (~is_ok).cast("int")}
    )
    return stop_counts_df.select(
        *PAGE_KEY,
        "outcome",
        "n_statuses",
        (is_ok & (F.col("stops") == 0)).alias("before_stop"),
    )


def collect_to_csv(page_log: DataFrame, feeds: DataFrame, output: str) -> DataFrame:
    """Collect posts from all feeds and overwrite the CSV export at `output`, ordered by feed.

    Feeds share output files because their sizes are heavily skewed. The export's `_feeds` report lists
    each feed's `n_posts` as JSON Lines, so records can be mapped back to feeds. Nothing is written if
    no posts are collected. Returns the posts with their page key and position.
    """
    posts = materialize(extract_collected_posts(page_log, feeds))
    reports = {"_feeds": posts.groupBy("feed_id").agg(F.count("*").alias("n_posts"))}
    write_csv(
        posts,
        output,
        POST_COLUMNS,
        order_by=_POST_KEY,
        skip_if_empty=True,
        reports=reports,
    )
    return posts.drop("post_no")


def collect_and_refine(
    page_log: DataFrame,
    feeds: DataFrame,
    output: str,
    options: RefineOptions,
    lexicons: Lexicons,
    enrichment: Enrichment = NO_ENRICHMENT,
    collect_again: bool = False,
) -> DataFrame:
    """Collect posts into `<output>/collected`, then refine those files into `<output>/refined`.

    If the previous run stopped between the two stages, the job resumes from its collected files
    unless `collect_again` is set. After a completed run, collection starts from scratch. Returns the
    refined posts with `feed_id` and `post_no`.
    """
    spark = page_log.sparkSession
    collected_path = f"{output}/collected"
    export_path = find_latest_export(spark, collected_path)
    if (
        collect_again
        or export_path is None
        or Folder(spark, export_path).has(_REFINED_MARKER)
    ):
        collected_df = materialize(extract_collected_posts(page_log, feeds))
        export_path = write_csv(
            collected_df, collected_path, [*_POST_KEY, *POST_COLUMNS], _POST_KEY
        )
    posts = (
        read_export(spark, collected_path, _KEYED_POSTS_SCHEMA)
        .withColumn("_key", F.struct(*_POST_KEY))
        .drop(*_POST_KEY)
    )
    refine_options = replace(options, text_column=TEXT_COLUMN, key_column="_key")
    refined_df = refine_to_csv(
        posts, f"{output}/refined", refine_options, lexicons, enrichment
    )
    Folder(spark, export_path).publish_text(_REFINED_MARKER, "")
    return refined_df.select("_key.*", "*").drop("_key")
