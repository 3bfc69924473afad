"""Stance labels for posts, from a log of model calls or from the model itself.

Calls are joined to posts on the excerpt. The log is first aggregated to one narrow row per excerpt,
so a text with many duplicate posts and many calls does not cause join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import text_digest, named
from feedsift.functions.stance import (
    DEFAULT_STANCE_PROMPT,
    RETRY_NEEDED,
    UNKNOWN,
    StanceQuestion,
)
from feedsift.operators.joins import LookupTable, lookup_join
from feedsift.operators.service import Service
from feedsift.sources.scratch import materialize
from feedsift.sources.tables import TEXT_COLUMN

EXCERPT_KEY = "_excerpt"


def excerpt_key(
    column: str = TEXT_COLUMN, stance_prompt: StanceQuestion = DEFAULT_STANCE_PROMPT
) -> Column:
    """Return the join key between posts and logged calls: a digest of the post's excerpt."""
    return text_digest(stance_prompt.excerpt(named(column))).alias(EXCERPT_KEY)


def parse_stance_label(stance_prompt: StanceQuestion = DEFAULT_STANCE_PROMPT) -> Column:
    """Derive `stance_category` from the `response` and `error` columns."""
    return stance_prompt.label(F.col("response"), F.col("error")).alias(
        "stance_category"
    )


def label_logged_calls(
    stance_log: DataFrame, stance_prompt: StanceQuestion = DEFAULT_STANCE_PROMPT
) -> DataFrame:
    """Label each logged call, keeping only the excerpt key, `called_at`, `call_id` and `stance_category`."""
    return stance_log.select(
        text_digest(F.col("excerpt")).alias(EXCERPT_KEY),
        "called_at",
        "call_id",
        parse_stance_label(stance_prompt),
    )


def _get_earliest_calls(calls: DataFrame) -> DataFrame:
    earliest_call = F.min(F.struct("called_at", "call_id", "stance_category"))
    return (
        calls.groupBy(EXCERPT_KEY)
        .agg(earliest_call.alias("first"))
        .select(EXCERPT_KEY, "first.*")
    )


def with_recorded_stance(
    df: DataFrame,
    stance_log: DataFrame,
    column: str = TEXT_COLUMN,
    stance_prompt: StanceQuestion = DEFAULT_STANCE_PROMPT,
    call_id: str | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add `stance_category` from each text's earliest logged call, or 'Unknown' if it has none.

    If `call_id` is given, that call's ID is added in a column of that name. If `df` is expensive to
    compute, pass its upstream DataFrame as `source`, which is then used to detect skewed join keys.
    """
    earliest_calls = _get_earliest_calls(
        label_logged_calls(stance_log, stance_prompt)
    ).select(
        EXCERPT_KEY,
        *([F.col("call_id").alias(call_id)] if call_id else []),
        F.col("stance_category").alias("_label"),
    )
    join_key = excerpt_key(column, stance_prompt)
    joined = LookupTable(earliest_calls).join_to(
        df.select("*", join_key), EXCERPT_KEY, keys_like=(source or df).select(join_key)
    )
    return joined.withColumn(
        "stance_category", F.coalesce("_label", F.lit(UNKNOWN))
    ).drop(EXCERPT_KEY, "_label")


def _with_model_response(
    df: DataFrame, model: Service, column: str, stance_prompt: StanceQuestion
) -> DataFrame:
    prompt = stance_prompt.prompt(stance_prompt.excerpt(named(column)))
    replies = model.ask(df.select(prompt.alias("request"))).select(
        text_digest(F.col("request")).alias("_prompt"),
        F.struct("response", "error", parse_stance_label(stance_prompt)).alias(
            "_reply"
        ),
    )
    return lookup_join(
        df.withColumn("_prompt", text_digest(prompt)), replies, "_prompt"
    ).drop("_prompt")


def request_stance_labels(
    df: DataFrame,
    model: Service,
    column: str = TEXT_COLUMN,
    stance_prompt: StanceQuestion = DEFAULT_STANCE_PROMPT,
) -> DataFrame:
    """Add `stance_category` by calling the model once per distinct prompt. `df` is read twice."""
    with_responses = _with_model_response(df, model, column, stance_prompt)
    return with_responses.withColumn(
        "stance_category", F.col("_reply.stance_category")
    ).drop("_reply")


def backfill_stance(
    posts: DataFrame,
    stance_log: DataFrame,
    model: Service,
    stance_prompt: StanceQuestion = DEFAULT_STANCE_PROMPT,
) -> DataFrame:
    """Request labels from the model for posts that have no call in the log.

    Returns `seq`, `response`, `error` and `stance_category`. Failed calls are not retried.
    """
    logged_keys = (
        label_logged_calls(stance_log, stance_prompt).select(EXCERPT_KEY).distinct()
    )
    unmatched_posts = lookup_join(
        posts.select("seq", TEXT_COLUMN, excerpt_key(TEXT_COLUMN, stance_prompt)),
        logged_keys,
        EXCERPT_KEY,
        "left_anti",
    )
    return _with_model_response(
        materialize(unmatched_posts.drop(EXCERPT_KEY)),
        model,
        TEXT_COLUMN,
        stance_prompt,
    ).select("seq", "_reply.*")


def distinct_prompts(
    posts: DataFrame, stance_prompt: StanceQuestion = DEFAULT_STANCE_PROMPT
) -> DataFrame:
    """Return the distinct prompts needed to label `posts`, each with its first `seq` and total and truncated post counts."""
    return (
        posts.groupBy(stance_prompt.excerpt(F.col(TEXT_COLUMN)).alias("excerpt"))
        .agg(
            F.min("seq").alias("first_seq"),
            F.count("*").alias("n_posts"),
            F.count_if(F.length(TEXT_COLUMN) > stance_prompt.excerpt_chars).alias(
                "n_cut"
            ),
        )
        .select(
            "first_seq",
            stance_prompt.prompt(F.col("excerpt")).alias("prompt"),
            "n_posts",
            "n_cut",
        )
    )


def resolve_retried_labels(
    stance_log: DataFrame, stance_prompt: StanceQuestion = DEFAULT_STANCE_PROMPT
) -> DataFrame:
    """Resolve the label after retries for excerpts whose first call was rate-limited.

    Returns the excerpt key, `stance_category` and `attempts`, the number of calls up to and including
    the first that was not rate-limited.
    """
    calls = label_logged_calls(stance_log, stance_prompt)
    is_rate_limited = F.col("stance_category") == RETRY_NEEDED
    first_answers = LookupTable(
        _get_earliest_calls(calls.filter(~is_rate_limited)).toDF(
            EXCERPT_KEY, "answered_at", "answer_id", "answer"
        )
    )
    precedes_answer = F.struct("called_at", "call_id") < F.struct(
        F.col("answered_at").alias("called_at"), F.col("answer_id").alias("call_id")
    )
    return (
        first_answers.join_to(calls.filter(is_rate_limited), EXCERPT_KEY)
        .filter(F.col("answer").isNull() | precedes_answer)
        .groupBy(EXCERPT_KEY, "answer")
        .agg(F.count_distinct("call_id").alias("refusals"))
        .select(
            EXCERPT_KEY,
            F.coalesce("answer", F.lit(RETRY_NEEDED)).alias("stance_category"),
            (F.col("refusals") + F.col("answer").isNotNull().cast("int")).alias(
                "attempts"
            ),
        )
    )
