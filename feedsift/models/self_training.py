"""Self-training of a language detector on unlabelled posts (after Yarowsky, 1995).

Word lists are accurate on texts with several function words but cannot classify the rest. Their
high-confidence predictions serve as seed labels for building word and character n-gram profiles per
language. Each round then pseudo-labels more texts and adds the confident ones to the training set.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions import text as rules
from feedsift.functions.columns import let, named
from feedsift.operators.joins import lookup_join
from feedsift.operators.language import (
    UNKNOWN_LANGUAGE,
    LanguageDetector,
    LanguageScorer,
)
from feedsift.operators.ordering import pinned, force_repartition, top_n_per_group
from feedsift.sources.scratch import (
    materialize,
    materialize_with_metrics,
    write_and_read,
)

_HTML_ENTITY_PATTERN = r"&#?\w++;"

# A feature's score is the log of its frequency per `_SHARE_SCALE` features, stored as integer hundredths.
_SHARE_SCALE = 100_000
_POINTS_PER_NAT = 100

# Fit is a text's mean score per feature divided by the expected score for its top language.
_MIN_FIT_SCORE = 0.4


@dataclass(frozen=True)
class SelfTrainingConfig:
    """Confidence thresholds for pseudo-labelling, and the number of features kept per language (`profile_size`).

    A text gets a seed label if it has at least `seed_words` distinct words from one language's list, and at
    least twice as many as from any other. In each of up to `rounds` rounds, a text is pseudo-labelled if its
    fit is at least `fit` and the margin over the runner-up is at least a fraction `lead` of the top score.
    """

    seed_words: int = 3
    rounds: int = 2
    fit: float = 0.85
    lead: float = 0.1
    profile_size: int = 2000


def _extract_prose_words(text: Column) -> Column:
    """Tokenize text after removing URLs, tags and HTML entities, which carry no language signal."""
    normalized = F.regexp_replace(
        F.lower(F.coalesce(text.cast("string"), F.lit(""))), _HTML_ENTITY_PATTERN, " "
    )
    steps = (
        rules.remove_urls,
        rules.remove_html_tags,
        rules.remove_social_tags,
        rules.letter_runs,
    )
    return reduce(lambda acc, step: step(acc), steps, normalized)


def _extract_features(words: Column) -> Column:
    """Return character n-grams and whole-word features. A leading space distinguishes words from n-grams."""
    word_features = F.transform(words, lambda word: F.concat(F.lit(" "), word))
    return F.concat(rules.character_ngrams(F.array_join(words, " ")), word_features)


def _top_two_scores(scores: Column) -> tuple[Column, Column]:
    return F.array_max(scores), F.zeroifnull(F.get(F.sort_array(scores, asc=False), 1))


class SelfTrainedDetector(LanguageDetector):
    """Detects languages using the profiles saved by `self_train`: `lang`, `feature`, `points` and `share`.

    A text is 'unknown' if it has no prose words or fits even its top language poorly, as with an
    unsupported script. Rows are classified without a shuffle.
    """

    def __init__(self, profiles: DataFrame) -> None:
        self._board = LanguageScorer(profiles)
        expected_scores = dict(
            profiles.groupBy("lang")
            .agg(F.round(F.sum(F.col("share") * F.col("points"))))
            .collect()
        )
        self._usual_points = F.lit(
            [1.0, *(max(expected_scores[lang], 1.0) for lang in self._board.languages)]
        )

    def detect(self, df: DataFrame, column: str, output: str = "lang") -> DataFrame:
        return self.judge(
            df, _extract_prose_words(named(column)), output, _MIN_FIT_SCORE, lead=0
        )

    def judge(
        self, df: DataFrame, words: Column, output: str, min_fit: float, lead: float
    ) -> DataFrame:
        """Add the language of the `words` array, or 'unknown' if it is below `min_fit` or the relative margin `lead`."""
        df = pinned(
            df.withColumn("_features", let(words, _extract_features)), "_features"
        )
        df = self._board.with_sums(df, F.col("_features"), "_sums")
        (top_score, second_score), scores = _top_two_scores(F.col("_sums")), F.col(
            "_sums"
        )
        expected_score = self._board.of_leader(self._usual_points, scores) * F.size(
            "_features"
        )
        is_confident = (top_score >= min_fit * expected_score) & (
            top_score - second_score >= lead * top_score
        )
        language = F.when(is_confident, self._board.leader(scores)).otherwise(
            UNKNOWN_LANGUAGE
        )
        return df.withColumn(output, language).drop("_features", "_sums")


def _assign_seed_labels(
    texts_df: DataFrame, stop_words: DataFrame, min_seed_words: int
) -> DataFrame:
    seed_features_df = stop_words.filter("weight > 0").select(
        "lang", F.col("word").alias("feature"), F.lit(1).alias("points")
    )
    scorer = LanguageScorer(seed_features_df.distinct())
    top_score, second_score = _top_two_scores(F.col("sums"))
    language = F.when(
        (top_score >= min_seed_words) & (top_score >= 2 * second_score),
        scorer.leader(F.col("sums")),
    ).otherwise(UNKNOWN_LANGUAGE)
    return scorer.with_sums(texts_df, F.col("words"), "sums").select(
        "words", language.alias("lang")
    )


def _count_words_by_language(labelled_df: DataFrame) -> DataFrame:
    words_df = labelled_df.filter(F.col("lang") != UNKNOWN_LANGUAGE).select(
        "lang", F.explode("words").alias("word")
    )
    return materialize(words_df.groupBy("lang", "word").count())


def _build_profiles(word_counts_df: DataFrame, size: int) -> DataFrame:
    """Build language profiles from word counts, so n-grams are extracted only once per distinct word."""
    features_df = force_repartition(word_counts_df).withColumn(
        "feature", F.explode(_extract_features(F.array("word")))
    )
    counts_df = materialize(
        features_df.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("count").alias("total"))
    top_features_df = lookup_join(
        top_n_per_group(
            counts_df, ["lang"], [F.desc("count"), F.asc("feature")], size, "place"
        ),
        totals_df,
        "lang",
    )
    relative_frequency = F.col("count") / F.col("total")
    score = F.floor(_POINTS_PER_NAT * F.log1p(_SHARE_SCALE * relative_frequency))
    return top_features_df.select(
        "lang", "feature", score.alias("points"), relative_frequency.alias("share")
    )


def self_train(
    posts: DataFrame,
    column: str,
    stop_words: DataFrame,
    path: str,
    config: SelfTrainingConfig = SelfTrainingConfig(),
) -> SelfTrainedDetector:
    """Train on all texts in `column` for the languages in `stop_words`, and save the model to the new directory `path`.

    Texts are deduplicated by word set, so repeated content cannot skew a profile. Each round processes
    only the texts that are still unlabelled. Returns the detector reloaded from `path`.
    """
    texts_df = posts.select(
        F.sort_array(F.array_distinct(_extract_prose_words(named(column)))).alias(
            "words"
        )
    )
    labelled_df = materialize(
        _assign_seed_labels(
            force_repartition(texts_df.distinct()), stop_words, config.seed_words
        )
    )
    word_counts_df = _count_words_by_language(labelled_df)
    profiles = materialize(_build_profiles(word_counts_df, config.profile_size))
    is_unlabelled = F.col("lang") == UNKNOWN_LANGUAGE
    for _ in range(config.rounds):
        detector = SelfTrainedDetector(profiles)
        predicted_df = detector.judge(
            labelled_df.filter(is_unlabelled),
            F.col("words"),
            "lang",
            config.fit,
            config.lead,
        )
        labelled_df, n_newly_labelled = materialize_with_metrics(
            predicted_df, F.count_if(~is_unlabelled)
        )
        if not n_newly_labelled:
            break
        word_counts_df = word_counts_df.union(_count_words_by_language(labelled_df))
        profiles = materialize(_build_profiles(word_counts_df, config.profile_size))
    return SelfTrainedDetector(write_and_read(profiles, path))
