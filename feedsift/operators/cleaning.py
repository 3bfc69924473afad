"""Text cleaning pipeline that applies the selected steps in a fixed order."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions import text
from feedsift.functions.columns import let, named
from feedsift.functions.topics import DEFAULT_TOPICS, TopicRules
from feedsift.operators.lexicons import Lexicons
from feedsift.sources.scratch import materialize

LOWERCASE = "lowercase"

# Do not merge these rules into one regex: a deletion can create or break a match for the next rule.
_TEXT_RULES: dict[str, Callable[[Column], Column]] = {
    "remove_artifacts": text.remove_artifacts,
    "remove_urls": text.remove_urls,
    "remove_html_tags": text.remove_html_tags,
    "remove_social_tags": text.remove_social_tags,
    "remove_numbers": text.remove_numbers,
    "remove_punctuation": text.remove_punctuation,
    "normalize_whitespace": text.normalize_whitespace,
    LOWERCASE: F.lower,
}

_LEXICON_STEPS: dict[
    str, Callable[[Lexicons], Callable[[DataFrame, str], DataFrame]]
] = {
    "convert_emojis": lambda lexicons: lexicons.emoji.convert,
    "fix_spelling": lambda lexicons: lexicons.correct_spelling,
    "remove_stopwords": lambda lexicons: lexicons.stop_words.remove,
    "lemmatize": lambda lexicons: lexicons.lemmatizer.lemmatize,
}

# Character-level steps, default steps and all steps, each listed in execution order.
CHARACTER_STEPS = ("convert_emojis", *_TEXT_RULES)
DEFAULT_STEPS = (*CHARACTER_STEPS, "remove_stopwords")
ALL_STEPS = (*CHARACTER_STEPS, "fix_spelling", "remove_stopwords", "lemmatize")


def resolve_step_order(steps: Iterable[str]) -> list[str]:
    """Return the selected steps in execution order. Lowercasing is always included."""
    selected = {*steps, LOWERCASE}
    if unknown := sorted(selected - set(ALL_STEPS)):
        raise ValueError(
            f"Unknown cleaning steps {unknown}; expected some of {list(ALL_STEPS)}."
        )
    return [step for step in ALL_STEPS if step in selected]


def requires_materialization(steps: Collection[str], lexicons: Lexicons) -> bool:
    """Return whether cleaning materializes its input for spelling, a trained tagger or a derived dictionary."""
    uses_tagger = "lemmatize" in steps and lexicons.trained_tagger is not None
    return (
        "fix_spelling" in steps
        or uses_tagger
        or needs_derived_dictionary(steps, lexicons)
    )


def needs_derived_dictionary(steps: Collection[str], lexicons: Lexicons) -> bool:
    """Return whether any step needs a dictionary that must be derived from the input's word counts."""
    return any(_is_dictionary_missing(step, lexicons) for step in steps)


def _is_dictionary_missing(step: str, lexicons: Lexicons) -> bool:
    needs_dictionary = (
        step == "fix_spelling" or step == "lemmatize" and not lexicons.has_word_forms()
    )
    return needs_dictionary and not lexicons.has("spell_terms")


def apply_step(df: DataFrame, column: str, step: str, lexicons: Lexicons) -> DataFrame:
    """Apply one cleaning step to a non-null text column."""
    if step in _TEXT_RULES:
        return df.withColumn(column, _TEXT_RULES[step](named(column)))
    if _is_dictionary_missing(step, lexicons):
        df = materialize(df)
        lexicons.count_dictionary(df, column)
    return _LEXICON_STEPS[step](lexicons)(df, column)


def clean_text(
    df: DataFrame,
    column: str,
    steps: Iterable[str],
    lexicons: Lexicons,
    output_col: str = "final_text",
    snapshots: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply the selected steps to `column` and add the result as `output_col`, which may be empty but not null.

    `snapshots` maps step names to extra columns that capture the text after that step.
    """
    df = df.withColumn(output_col, text.coerce_text(named(column)))
    for step in resolve_step_order(steps):
        df = apply_step(df, output_col, step, lexicons)
        if step in (snapshots or {}):
            df = df.withColumn(snapshots[step], named(output_col))
    return df


def stabilize(cleaned: Column) -> Column:
    """Reapply the text rules to already cleaned text until it reaches a fixed point.

    Returns a struct of `stable_text` and `extra_passes`. The loop is a column expression, so it does
    not trigger a job per pass. `F.aggregate` cannot exit early, so passes run in batches of doubling
    size. Convergence is guaranteed because a pass can only delete characters and the total number
    of passes available exceeds the length of any text.
    """

    def apply_rules(value: Column) -> Column:
        return reduce(lambda acc, rule: rule(acc), _TEXT_RULES.values(), value)

    def build_state(value: Column, passes: Column, done: Column) -> Column:
        return F.struct(
            value.alias("stable_text"), passes.alias("extra_passes"), done.alias("done")
        )

    def run_pass(state: Column) -> Column:
        def update_state(value: Column) -> Column:
            changed = value != state["stable_text"]
            return build_state(
                value, state["extra_passes"] + changed.cast("int"), ~changed
            )

        return F.when(state["done"], state).otherwise(
            let(apply_rules(state["stable_text"]), update_state)
        )

    def skip_if_done(state: Column, iterations: Column) -> Column:
        return F.when(state["done"], F.array()).otherwise(iterations)

    def run_batch(state: Column, exponent: Column) -> Column:
        iterations = F.array_repeat(F.lit(0), F.pow(2, exponent).cast("int"))
        return F.aggregate(
            skip_if_done(state, iterations), state, lambda acc, _: run_pass(acc)
        )

    def run_until_stable(state: Column) -> Column:
        exponents = skip_if_done(state, F.sequence(F.lit(0), F.lit(30)))
        return F.aggregate(
            exponents, state, run_batch, lambda acc: acc.dropFields("done")
        )

    return let(
        let(build_state(cleaned, F.lit(0), F.lit(False)), run_pass), run_until_stable
    )


def count_words(df: DataFrame, column: str, lexicons: Lexicons) -> DataFrame:
    """Count the `occurrences` of each `word` in `column` after character-level cleaning."""
    cleaned_df = clean_text(df, column, CHARACTER_STEPS, lexicons)
    words_df = cleaned_df.select(
        F.explode(text.split_normalized_words(F.col("final_text"))).alias("word")
    )
    return words_df.groupBy("word").agg(F.count("*").alias("occurrences"))


def with_topic(
    df: DataFrame, column: str, rules: TopicRules = DEFAULT_TOPICS
) -> DataFrame:
    """Add a `subject_tag` column with the topic of the raw text in `column`."""
    lowercased_df = df.withColumn("_lowered", F.lower(named(column)))
    return lowercased_df.withColumn("subject_tag", rules.topic(F.col("_lowered"))).drop(
        "_lowered"
    )
