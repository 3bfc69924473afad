"""Queries on stance labels and the model calls that produced them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions.stance import error_label
from feedsift.operators.stance import (
    parse_stance_label,
    distinct_prompts,
    with_recorded_stance,
)
from feedsift.plans.stance_labels import StanceLabels
from feedsift.reports import calls
from feedsift.sources.scratch import new_scratch_path
from feedsift.sources.tables import read_table


def stance_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct prompts needed to label all posts."""
    return distinct_prompts(read_table(spark, data_dir, "posts"))


def stance_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical label for each recorded response or error."""
    return (
        read_table(spark, data_dir, "stance_log")
        .select("call_id", parse_stance_label())
        .distinct()
    )


def stance_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed call with its error message and a label indicating whether it is retryable."""
    failed_calls = read_table(spark, data_dir, "stance_log").filter(
        F.col("error").isNotNull()
    )
    return failed_calls.select(
        "call_id",
        "run_id",
        "error",
        error_label(F.col("error")).alias("stance_category"),
    ).distinct()


def predict_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's stance from the earliest recorded call for its text."""
    posts = read_table(spark, data_dir, "posts")
    stance_log = read_table(spark, data_dir, "stance_log")
    return with_recorded_stance(posts, stance_log, call_id="call_id").select(
        "seq", "call_id", "stance_category"
    )


def stance_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each post's initial label, then merge in the retry results for rate-limited posts."""
    stance_log = read_table(spark, data_dir, "stance_log")
    label_table = StanceLabels(spark, new_scratch_path(spark, "stance-labels"))
    label_table.label("all-posts", read_table(spark, data_dir, "posts"), stance_log)
    label_table.retry(stance_log)
    return label_table.labels()


def stance_pacing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each labelling run against the model's rate limit and the required delays between calls."""
    return calls.audit_pacing(read_table(spark, data_dir, "stance_log"))


def stance_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return texts that received conflicting labels, resolved by majority vote."""
    return calls.find_label_conflicts(read_table(spark, data_dir, "stance_log"))
