"""Queries that parse the page log, collect posts and audit the collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions import text
from feedsift.functions.statuses import meets_min_length, post_fields
from feedsift.operators import timeline
from feedsift.operators.ordering import pinned
from feedsift.operators.timeline import PAGE_KEY
from feedsift.plans.archive import PostArchive
from feedsift.plans.collect import validate_pages, collect_to_csv
from feedsift.plans.ongoing_collection import IncrementalCollection
from feedsift.reports import collection as reports
from feedsift.sources.page_log import read_page_log, write_page_log
from feedsift.sources.scratch import new_scratch_path
from feedsift.sources.tables import TEXT_COLUMN, read_repartitioned, read_table
from feedsift.streaming.replay import split_by_key

PREVIEW_POSTS = 10


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "page_log")


def _read_pages_and_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_pages(spark, data_dir), read_table(spark, data_dir, "feeds")


def timeline_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the page log as JSON Lines, read it back and return the distinct pages with their body lengths."""
    log_dir = new_scratch_path(spark, "page-log")
    write_page_log(read_table(spark, data_dir, "page_log"), log_dir)
    pages_df = read_page_log(spark, log_dir)
    return (
        pages_df.withColumn("body_chars", F.length("body").cast("long"))
        .drop("body")
        .distinct()
    )


def status_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid pages into one flat row per status, including pages after a feed's stop point."""
    status_cols = (
        "status.created_at",
        "status.account.username",
        "status.content",
        "status.url",
    )
    return timeline.explode_statuses(_read_pages(spark, data_dir)).select(
        *PAGE_KEY, "pos", F.col("status.id").alias("status_id"), *status_cols
    )


def page_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all pages, quarantine invalid ones and mark each feed's stop point."""
    return validate_pages(
        _read_pages(spark, data_dir), new_scratch_path(spark, "bad-pages")
    )


def _read_stripped_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    statuses_df = timeline.explode_statuses(_read_pages(spark, data_dir))
    return pinned(
        statuses_df.withColumn("stripped", text.strip_markup(F.col("status.content"))),
        "stripped",
    )


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the collector's text rules and return each status's stripped length, length check result and text."""
    stripped_text = F.col("stripped")
    return _read_stripped_statuses(spark, data_dir).select(
        *PAGE_KEY,
        "pos",
        F.length(stripped_text).alias("stripped_chars"),
        meets_min_length(stripped_text).alias("long_enough"),
        text.flatten_newlines(stripped_text).alias(TEXT_COLUMN),
    )


def post_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every status to the post schema, without filtering."""
    return _read_stripped_statuses(spark, data_dir).select(
        *PAGE_KEY, "pos", *post_fields(F.col("status"), F.col("stripped"))
    )


def min_length_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts that meet the minimum length, ignoring stop points and quotas."""
    return timeline.deduplicate_pages(_read_pages(spark, data_dir), "posts").select(
        *PAGE_KEY, F.inline("posts")
    )


def collection_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts accepted and dropped under the quota for each page before its feed's stop point."""
    page_log_df, feeds_df = _read_pages_and_feeds(spark, data_dir)
    pages_df = timeline.allocate_quota(
        timeline.deduplicate_pages(page_log_df, "outcome", "n_kept"), feeds_df
    ).filter("before_stop")
    return pages_df.select(
        *PAGE_KEY,
        "quota",
        F.col("take").alias("n_taken"),
        (F.col("n_kept") - F.col("take")).alias("n_trimmed"),
    )


def collection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative post count and next cursor for each page of each feed."""
    return timeline.compute_page_progress(*_read_pages_and_feeds(spark, data_dir))


def page_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's final post count, stop reason and resume cursor."""
    return timeline.compute_feed_states(*_read_pages_and_feeds(spark, data_dir))


def timeline_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next timeline request for each unfinished feed, for a fetcher to execute."""
    return timeline.build_next_requests(*_read_pages_and_feeds(spark, data_dir))


def collect_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector, write each feed's posts to CSV and return them."""
    return collect_to_csv(
        *_read_pages_and_feeds(spark, data_dir), new_scratch_path(spark, "collected")
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten collected posts of each feed as a preview."""
    posts_df = timeline.extract_collected_posts(
        *_read_pages_and_feeds(spark, data_dir)
    ).filter(F.col("post_no") <= PREVIEW_POSTS)
    return posts_df.select(
        "feed_id", F.col("post_no").cast("int"), "username", TEXT_COLUMN
    )


def collect_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect posts in two runs, continuing after failed requests: stop at the mean fetch time, then restart."""
    page_log_df, feeds_df = _read_pages_and_feeds(spark, data_dir)
    collection_dir = new_scratch_path(spark, "resumed")
    fetched_at_micros = F.unix_micros("fetched_at")
    cutoff_micros = (
        read_table(spark, data_dir, "page_log").agg(F.avg(fetched_at_micros)).first()[0]
    )
    IncrementalCollection(spark, collection_dir, resume=True).add_pages(
        page_log_df.filter(fetched_at_micros <= cutoff_micros), feeds_df
    )
    resumed_collection = IncrementalCollection(spark, collection_dir, resume=True)
    resumed_collection.add_pages(page_log_df, feeds_df)
    return resumed_collection.posts()


def collected_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all feeds into one archive in two batches, keeping the latest version of each post."""
    page_log_df, feeds_df = _read_pages_and_feeds(spark, data_dir)
    archive = PostArchive(spark, new_scratch_path(spark, "archive"))
    for batch_index, batch_df in enumerate(split_by_key(page_log_df, 2, "feed_id")):
        archive.merge(f"load-{batch_index}", batch_df, feeds_df)
    return archive.posts()


def hashtag_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched statuses per hashtag by outcome: after the stop point, too short, over quota or collected."""
    return reports.compute_hashtag_yield(*_read_pages_and_feeds(spark, data_dir))


def cursor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing pages, stale cursors and duplicate statuses."""
    return reports.audit_cursors(_read_pages(spark, data_dir))


def cursor_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each feed's contiguous page sequence using only its pagination cursors."""
    return reports.follow_cursors(_read_pages(spark, data_dir))


def instance_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure post overlap between pairs of instances per hashtag, to help choose which to collect from."""
    return reports.compute_instance_overlap(*_read_pages_and_feeds(spark, data_dir))
