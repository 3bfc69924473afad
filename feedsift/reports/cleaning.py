"""Reports on how each cleaning step affects the corpus, to help decide which steps to enable."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.text import (
    coerce_text,
    extract_emoji,
    remove_artifacts,
    split_normalized_words,
)
from feedsift.operators.alignment import word_edit_distance
from feedsift.operators.cleaning import (
    CHARACTER_STEPS,
    DEFAULT_STEPS,
    apply_step,
    clean_text,
    resolve_step_order,
    count_words,
)
from feedsift.operators.lexicons import Lexicons
from feedsift.sources.scratch import materialize
from feedsift.sources.tables import TEXT_COLUMN


def measure_step_impact(
    posts: DataFrame, lexicons: Lexicons, steps: Iterable[str] = DEFAULT_STEPS
) -> DataFrame:
    """Count the posts each step changes or empties, and its input and output characters, in a single scan."""
    df = posts.select(coerce_text(F.col(TEXT_COLUMN)).alias("text_0"))
    step_metrics = []
    for step_no, step in enumerate(resolve_step_order(steps), start=1):
        before = F.col(f"text_{step_no - 1}")
        after = F.col(f"text_{step_no}")
        df = apply_step(
            df.withColumn(f"text_{step_no}", before), f"text_{step_no}", step, lexicons
        )
        step_metrics.append(
            F.struct(
                F.lit(step_no).alias("step_no"),
                F.lit(step).alias("step"),
                F.count_if(before != after).alias("n_changed"),
                F.count_if((before != "") & (after == "")).alias("n_emptied"),
                F.zeroifnull(F.sum(F.length(before))).alias("chars_in"),
                F.zeroifnull(F.sum(F.length(after))).alias("chars_out"),
            )
        )
    return df.agg(F.array(*step_metrics).alias("steps")).select(F.inline("steps"))


def suggest_spellings(posts: DataFrame, lexicons: Lexicons) -> DataFrame:
    """Return each cleaned out-of-vocabulary `word` with its `occurrences` and best correction, if any."""
    unknown_words = materialize(
        lexicons.speller.unlisted(count_words(posts, TEXT_COLUMN, lexicons))
    )
    matches = lexicons.speller.best_matches(unknown_words.select("word"))
    return unknown_words.join(matches, "word", "left").select(
        "word", "occurrences", F.col("term").alias("suggestion"), "distance"
    )


def find_artifact_damage(posts: DataFrame) -> DataFrame:
    """Find ordinary words that artifact removal corrupts, such as 'quote' and 'more:', and what `remains` of them."""
    tokens = F.regexp_extract_all(
        F.lower(TEXT_COLUMN), F.lit(r"\p{L}++(?:(?<=re):)?"), 0
    )
    word = F.col("word")
    candidates = posts.select(F.explode(tokens).alias("word")).filter(
        word.contains("quot") | word.endswith("re:")
    )
    counts = candidates.groupBy("word").agg(F.count("*").alias("n_uses"))
    return counts.withColumn("remains", remove_artifacts(word)).filter(
        F.col("remains") != ""
    )


def find_unmapped_emoji(posts: DataFrame, emoji_names: DataFrame) -> DataFrame:
    """Return each full emoji sequence (`symbol`) that has no entry in `emoji_names`, with its `n_uses`.

    Matching ignores the emoji presentation selector (U+FE0F).
    """

    def strip_variation_selector(column: str) -> Column:
        return F.replace(column, F.lit("\N{VARIATION SELECTOR-16}"))

    occurrences = posts.select(
        F.explode(extract_emoji(F.col(TEXT_COLUMN))).alias("symbol")
    )
    counts = occurrences.groupBy("symbol").agg(F.count("*").alias("n_uses"))
    return counts.join(
        emoji_names,
        strip_variation_selector("symbol") == strip_variation_selector("emoji"),
        "left_anti",
    )


def count_spelling_errors(proofread_posts: DataFrame, lexicons: Lexicons) -> DataFrame:
    """Count word errors in each proofread post's cleaned `text`, before and after spelling correction.

    The reference is the cleaned `meant_text`, whose word count is `n_words`. The `verdict` is 'better',
    'worse' or 'same'. Posts missing either text are dropped.
    """
    df = proofread_posts.select("proof_id", "text", "meant_text").dropna()
    for column in ("text", "meant_text"):
        df = clean_text(df, column, CHARACTER_STEPS, lexicons, column)
    df = apply_step(
        df.withColumn("corrected", F.col("text")), "corrected", "fix_spelling", lexicons
    )
    return count_word_errors(df, "proof_id")


def count_word_errors(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols` and the `count_spelling_errors` metrics for cleaned `text`, `corrected` and `meant_text`."""
    reference_words = split_normalized_words(F.col("meant_text"))
    before = F.col("errors_before")
    after = F.col("errors_after")
    return df.select(
        *passthrough_cols,
        F.size(reference_words).alias("n_words"),
        word_edit_distance(
            split_normalized_words(F.col("text")), reference_words
        ).alias("errors_before"),
        word_edit_distance(
            split_normalized_words(F.col("corrected")), reference_words
        ).alias("errors_after"),
    ).withColumn(
        "verdict",
        F.when(after < before, "better")
        .when(after > before, "worse")
        .otherwise("same"),
    )


def compute_error_rates(errors: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate `count_spelling_errors` output into word error rates (`rate_before`, `rate_after`) and posts made worse."""
    n_words = F.zeroifnull(F.sum("n_words"))
    rates = (
        F.try_divide(F.sum(f"errors_{stage}"), n_words).alias(f"rate_{stage}")
        for stage in ("before", "after")
    )
    n_worse = F.count_if(F.col("verdict") == "worse").alias("n_worse")
    return errors.groupBy(*group_cols).agg(
        F.count("*").alias("n_posts"), n_words.alias("n_words"), *rates, n_worse
    )


def compare_with_baseline_speller(
    corrections: DataFrame, speller_name: str, lexicons: Lexicons
) -> DataFrame:
    """Compute word error rates by `speller`, for `speller_name` and for the 'nearest' term baseline.

    `corrections` holds the cleaned `text`, the named speller's output `corrected`, and the raw `meant_text`.
    """
    df = corrections.select(
        "text", "meant_text", F.col("corrected").alias(speller_name)
    ).dropna()
    df = clean_text(df, "meant_text", CHARACTER_STEPS, lexicons, "meant_text")
    df = lexicons.speller.correct(df.withColumn("nearest", F.col("text")), "nearest")
    unpivoted = df.unpivot(
        ["text", "meant_text"], [speller_name, "nearest"], "speller", "corrected"
    )
    return compute_error_rates(count_word_errors(unpivoted, "speller"), "speller")
