"""Queries that replay stored tables through the streaming jobs in batches, restarting the job after each batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedsift.operators.lexicons import Lexicons
from feedsift.sources.scratch import new_scratch_path
from feedsift.sources.tables import read_repartitioned, read_table
from feedsift.streaming.counts import CollectionMonitor, StreamingCounts, TopicMonitor
from feedsift.streaming.posts import StreamingCollector, StreamingRefiner
from feedsift.streaming.replay import replay
from feedsift.streaming.stance import StreamingStanceLabeller


def _replay_and_get_counts(
    spark: SparkSession, job: StreamingCounts, **tables: DataFrame
) -> DataFrame:
    replay(
        partial(job.start, state_partitions=spark.sparkContext.defaultParallelism),
        **tables,
    )
    return job.counts()


def stream_collect_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect posts from pages that may arrive out of order, enforcing each feed's stop condition and quota."""
    job = StreamingCollector(
        spark,
        new_scratch_path(spark, "live-collection"),
        read_table(spark, data_dir, "feeds"),
    )
    replay(job.start, page_log=read_repartitioned(spark, data_dir, "page_log"))
    return job.posts()


def stream_collection_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate collection progress metrics per server and hour."""
    job = CollectionMonitor(spark, new_scratch_path(spark, "live-progress"))
    return _replay_and_get_counts(
        spark, job, page_log=read_table(spark, data_dir, "page_log")
    )


def stream_refine_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter, clean and tag posts as they arrive."""
    job = StreamingRefiner(
        spark,
        new_scratch_path(spark, "live-refined"),
        Lexicons.from_folder(spark, data_dir),
    )
    replay(job.start, posts=read_repartitioned(spark, data_dir, "posts"))
    return job.posts()


def stream_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct posts per topic over six-hour sliding windows."""
    job = TopicMonitor(spark, new_scratch_path(spark, "live-topics"))
    return _replay_and_get_counts(
        spark, job, posts=read_table(spark, data_dir, "posts")
    )


def stream_stance_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the post stream with the model response stream, keeping the latest valid label for each post."""
    job = StreamingStanceLabeller(spark, new_scratch_path(spark, "live-stance"))
    start_job = partial(
        job.start, state_partitions=spark.sparkContext.defaultParallelism
    )
    replay(
        start_job,
        posts=read_table(spark, data_dir, "posts"),
        stance_log=read_table(spark, data_dir, "stance_log"),
    )
    return job.labels()
