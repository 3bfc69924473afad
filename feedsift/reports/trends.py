"""Topic and stance trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsift.functions.stance import stance_counts
from feedsift.functions.times import (
    to_epoch_hour,
    hour_start,
    parse_iso_timestamp,
    to_utc_date,
)


def compute_daily_stance(labelled_posts: DataFrame) -> DataFrame:
    """Count stances per UTC day and topic. `net_stance` ranges from -1 (all anti) to 1 (all pro)."""
    day = to_utc_date(parse_iso_timestamp(F.col("created_at"))).alias("day")
    n_labelled = F.col("n_pro") + F.col("n_anti") + F.col("n_neutral")
    return (
        labelled_posts.groupBy(day, "subject_tag")
        .agg(F.count("*").alias("n_posts"), *stance_counts(F.col("stance_category")))
        .withColumn("n_unlabelled", F.col("n_posts") - n_labelled)
        .withColumn(
            "net_stance", F.try_divide(F.col("n_pro") - F.col("n_anti"), n_labelled)
        )
    )


def detect_topic_bursts(
    tagged_posts: DataFrame,
    lookback_hours: int = 24,
    factor: int = 3,
    min_posts: int = 5,
) -> DataFrame:
    """Find hours in which a topic's post count exceeds `factor` times its mean over the preceding `lookback_hours`."""
    hour = to_epoch_hour(parse_iso_timestamp(F.col("created_at"))).alias("hour")
    hourly_counts = (
        tagged_posts.groupBy("subject_tag", hour)
        .agg(F.count("*").alias("n_posts"))
        .filter(F.col("hour").isNotNull())
    )
    # The window runs over hourly counts, so partition size is bounded by the time range rather than post volume.
    lookback_window = (
        Window.partitionBy("subject_tag")
        .orderBy("hour")
        .rangeBetween(-lookback_hours, -1)
    )
    n_posts = F.col("n_posts")
    return (
        hourly_counts.withColumn(
            "n_before", F.zeroifnull(F.sum(n_posts).over(lookback_window))
        )
        .filter(
            (n_posts >= min_posts)
            & (n_posts * lookback_hours > F.col("n_before") * factor)
        )
        .select(
            "subject_tag",
            hour_start(F.col("hour")).alias("hour_start"),
            "n_posts",
            "n_before",
        )
    )
