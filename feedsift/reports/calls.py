"""Audits of the stance model's call log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsift.functions.columns import floor_div
from feedsift.functions.stance import STANCES, is_rate_limit, stance_counts
from feedsift.functions.times import MICROS_PER_SECOND
from feedsift.operators.service import DEFAULT_PACING, Pacing
from feedsift.operators.stance import parse_stance_label

_MINUTE_MICROS = 60 * MICROS_PER_SECOND


def audit_pacing(
    stance_log: DataFrame, pacing: Pacing = DEFAULT_PACING, limit_per_minute: int = 15
) -> DataFrame:
    """Report each run's calls, rate limit errors, calls made too early, and peak calls in any 60 seconds.

    A call is too early if the required delay after the previous call has not elapsed. Each call's metrics
    depend only on the preceding minute, so runs are partitioned into minute buckets that also include
    the previous bucket's rows. Calls with the same timestamp are aggregated first.
    """
    success_delay, rate_limit_delay = (
        round(s * MICROS_PER_SECOND)
        for s in (pacing.after_success, pacing.after_rate_limit)
    )
    error, call_time = F.col("error"), F.col("at")
    calls = stance_log.select(
        "run_id",
        "call_id",
        F.unix_micros("called_at").alias("at"),
        is_rate_limit(error).alias("limited"),
        F.when(error.isNull(), success_delay)
        .when(is_rate_limit(error), rate_limit_delay)
        .otherwise(0)
        .alias("pause"),
    ).distinct()
    calls_by_timestamp = calls.groupBy("run_id", "at").agg(
        F.count("*").alias("n_calls"),
        F.count_if("limited").alias("n_rate_limited"),
        F.count_if(F.col("pause") > 0).alias("n_pausing"),
        F.max_by("pause", "call_id").alias("last_pause"),
    )

    time_bucket = floor_div(
        call_time, max(_MINUTE_MICROS, success_delay, rate_limit_delay)
    )
    bucket_window = Window.partitionBy("run_id", "span").orderBy(call_time)

    def cumulative_calls(offset: int) -> Column:
        return F.zeroifnull(
            F.sum("n_calls").over(
                bucket_window.rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    n_early_after_previous = F.zeroifnull(
        (call_time < F.lag(call_time + F.col("last_pause")).over(bucket_window)).cast(
            "int"
        )
    )
    n_early_same_timestamp = F.col("n_pausing") - (F.col("last_pause") > 0).cast("int")
    return (
        calls_by_timestamp.withColumn(
            "span", F.explode(F.array(time_bucket, time_bucket + 1))
        )
        .withColumns(
            {
                "n_too_soon": n_early_after_previous + n_early_same_timestamp,
                "in_last_minute": cumulative_calls(0)
                - cumulative_calls(-_MINUTE_MICROS),
            }
        )
        .filter(F.col("span") == time_bucket)
        .groupBy("run_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_calls", "n_rate_limited", "n_too_soon")
            ),
            F.max("in_last_minute").alias("peak_per_minute"),
        )
        .withColumn("over_limit", F.col("peak_per_minute") > limit_per_minute)
    )


def find_label_conflicts(stance_log: DataFrame) -> DataFrame:
    """Find excerpts with conflicting stance labels, with votes per stance and the `majority` (null on a tie)."""
    label = F.col("stance_category")
    labelled_calls = stance_log.select(
        "call_id", "excerpt", parse_stance_label()
    ).distinct()
    votes = F.array("n_pro", "n_anti", "n_neutral")
    sorted_votes = F.sort_array(votes, asc=False)
    top_stance = F.get(
        F.lit(list(STANCES)), F.array_position(votes, sorted_votes[0]).cast("int") - 1
    )
    return (
        labelled_calls.groupBy("excerpt")
        .agg(*stance_counts(label))
        .filter(sorted_votes[1] > 0)
        .withColumn("majority", F.when(sorted_votes[0] > sorted_votes[1], top_stance))
    )
