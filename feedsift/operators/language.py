"""Language detection based on weighted stop words, and stop word removal."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import let, named
from feedsift.functions.text import coerce_text, letter_runs, pieces
from feedsift.operators.lexicon import Lexicon
from feedsift.operators.ordering import pinned

ENGLISH = "en"
UNKNOWN_LANGUAGE = "unknown"


def _best_language(word_votes: Column) -> Column:
    def select_best(votes: Column) -> Column:
        def compute_negated_score(lang: Column) -> Column:
            weights = F.filter(votes, lambda vote: vote["lang"] == lang)["weight"]
            return -F.aggregate(
                weights, F.lit(0).cast("long"), lambda acc, weight: acc + weight
            )

        # Negate scores so that array_min picks the highest score, breaking ties by lowest language code.
        candidates = F.transform(
            F.array_distinct(votes["lang"]),
            lambda lang: F.struct(
                compute_negated_score(lang).alias("deficit"), lang.alias("lang")
            ),
        )
        return F.array_min(candidates)

    return let(F.flatten(F.array_compact(word_votes)), select_best)


class LanguageDetector(ABC):
    """Base class for detectors that identify a language from the text alone."""

    @abstractmethod
    def detect(self, df: DataFrame, column: str, output_col: str = "lang") -> DataFrame:
        """Add the detected language code of `column`, or 'unknown'."""

    def keep_english(self, df: DataFrame, column: str) -> DataFrame:
        return (
            self.detect(df, column, "_lang")
            .filter(F.col("_lang") == ENGLISH)
            .drop("_lang")
        )

    def keep_foreign(self, df: DataFrame, column: str) -> DataFrame:
        """Return the non-English rows, including those whose language is unknown."""
        return (
            self.detect(df, column, "_lang")
            .filter(F.col("_lang") != ENGLISH)
            .drop("_lang")
        )


class WordListDetector(LanguageDetector):
    """Picks the language with the highest total stop word weight, breaking ties by lowest language code.

    `stop_words` has the columns `word`, `lang` and `weight`.
    """

    def __init__(self, stop_words: DataFrame) -> None:
        vote = F.struct("lang", F.col("weight").cast("long").alias("weight"))
        self._evidence = Lexicon(
            stop_words.select(F.col("word").alias("key"), vote.alias("value")),
            many=True,
        )

    def detect(
        self,
        df: DataFrame,
        column: str,
        output_col: str = "lang",
        score: str | None = None,
    ) -> DataFrame:
        """Add the language of `column`, or 'unknown'. If `score` is given, add the total weight under that name."""
        df = self._evidence.map(
            df, "_evidence", letter_runs(coerce_text(named(column)))
        )
        df = pinned(
            df.withColumn("_best", _best_language(F.col("_evidence"))).drop(
                "_evidence"
            ),
            "_best",
        )
        new_columns = {output_col: F.coalesce("_best.lang", F.lit(UNKNOWN_LANGUAGE))}
        if score:
            new_columns[score] = F.zeroifnull(-F.col("_best.deficit"))
        return df.withColumns(new_columns).drop("_best")


class LanguageScorer:
    """Sums a text's feature weights per language. `weights_df` has `lang`, `feature` and integer `points` columns.

    Scores are arrays with 'unknown' first, followed by `languages` in order. 'unknown' always scores
    zero, so it is selected only if no language has a positive score. Ties go to the lowest language code.
    """

    def __init__(self, weights_df: DataFrame) -> None:
        self.languages = sorted(
            row[0] for row in weights_df.select("lang").distinct().collect()
        )
        self._codes = F.lit([UNKNOWN_LANGUAGE, *self.languages])
        weights_by_language = F.map_from_entries(
            F.collect_list(F.struct("lang", "points"))
        )
        features_df = weights_df.groupBy(F.col("feature").alias("key")).agg(
            weights_by_language.alias("points")
        )
        weight_vector = F.transform(
            self._codes, lambda lang: F.zeroifnull(F.col("points")[lang])
        )
        self._points = Lexicon(features_df.select("key", weight_vector.alias("value")))

    def with_sums(self, df: DataFrame, features: Column, output_col: str) -> DataFrame:
        def add_weights(scores: Column, weights: Column) -> Column:
            return F.when(weights.isNull(), scores).otherwise(
                F.zip_with(scores, weights, lambda total, weight: total + weight)
            )

        zeros = F.array_repeat(F.lit(0).cast("long"), len(self.languages) + 1)
        df = self._points.map(df, output_col, features)
        return pinned(
            df.withColumn(output_col, F.aggregate(output_col, zeros, add_weights)),
            output_col,
        )

    def leader(self, scores: Column) -> Column:
        return self.of_leader(self._codes, scores)

    @staticmethod
    def of_leader(values: Column, scores: Column) -> Column:
        """Return the element of `values` at the position of the highest score in `scores`."""
        return F.element_at(
            values, F.array_position(scores, F.array_max(scores)).cast("int")
        )


class StopWordFilter:
    """Removes the stop words of one language, ignoring the case of the text."""

    def __init__(self, stop_words: DataFrame, lang: str = ENGLISH) -> None:
        lang_words_df = stop_words.filter(F.col("lang") == lang)
        self._listed = Lexicon(
            lang_words_df.select(F.col("word").alias("key"), F.lit(True).alias("value"))
        )

    def remove(self, df: DataFrame, column: str) -> DataFrame:
        """Remove stop words from `column` and join the rest with spaces. Words with attached punctuation are kept."""
        df = self._listed.map(
            df,
            column,
            pieces(named(column)),
            lambda word, is_stop_word: F.when(is_stop_word.isNull(), word),
            key=F.lower,
        )
        return df.withColumn(column, F.array_join(named(column), " "))
