"""Language detectors trained on labelled texts. Character n-grams also cover languages without a word list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions.columns import named
from feedsift.functions.text import character_ngrams, letter_runs
from feedsift.models.classifier import TextClassifier, TrainingResult, accuracy
from feedsift.operators.joins import lookup_join
from feedsift.operators.language import (
    UNKNOWN_LANGUAGE,
    LanguageDetector,
    LanguageScorer,
    WordListDetector,
)
from feedsift.operators.ordering import pinned, top_n_per_group
from feedsift.sources.scratch import materialize, write_and_read

PROFILE_SIZE = 300

_SHORT_TEXT_CHARS = 40


def _filter_training_rows(labelled_texts: DataFrame) -> DataFrame:
    return labelled_texts.filter(
        ~F.col("held_out") & F.col("lang").isNotNull() & F.col("text").isNotNull()
    )


def build_ngram_profiles(
    labelled_texts: DataFrame, size: int = PROFILE_SIZE
) -> DataFrame:
    """Rank the most frequent character n-grams of each language (Cavnar and Trenkle, 1994).

    Word counts are aggregated first, so n-grams are extracted only once per distinct word.
    """
    words_df = _filter_training_rows(labelled_texts).select(
        "lang", F.explode(letter_runs(F.col("text"))).alias("word")
    )
    features_df = (
        words_df.groupBy("lang", "word")
        .count()
        .withColumn("feature", F.explode(character_ngrams(F.col("word"))))
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("weight"))
    )
    ranked_df = top_n_per_group(
        features_df, ["lang"], [F.desc("weight"), F.asc("feature")], size, "place"
    )
    return ranked_df.select("lang", "place", "feature", "weight")


class ProfileDetector(LanguageDetector):
    """Detects languages using `build_ngram_profiles` output, so it also handles texts without function words.

    Each n-gram occurrence adds `size + 1` minus its rank to every language whose profile contains it. The
    highest score wins, with ties broken by lowest language code. A text with no matching n-gram is 'unknown'.
    """

    def __init__(self, profiles: DataFrame, size: int = PROFILE_SIZE) -> None:
        self._board = LanguageScorer(
            profiles.withColumn("points", size + 1 - F.col("place"))
        )

    def detect(
        self, df: DataFrame, column: str, output: str = "lang", score: str | None = None
    ) -> DataFrame:
        """Add the detected language of `column`. If `score` is given, also add its score under that name."""
        df = self._board.with_sums(
            df, character_ngrams(F.coalesce(named(column), F.lit(""))), "_sums"
        )
        output_cols = {output: self._board.leader(F.col("_sums"))} | (
            {score: F.array_max("_sums")} if score else {}
        )
        return df.withColumns(output_cols).drop("_sums")


def language_accuracy(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Return the labelled text count and the accuracy of `predicted`, both overall and for short texts."""
    is_correct = (F.col("predicted") == F.col("lang")).cast("int")
    is_correct_if_short = F.when(F.length("text") <= _SHORT_TEXT_CHARS, is_correct)
    return predictions.groupBy(*group_cols).agg(
        F.count(is_correct).alias("n_texts"),
        F.avg(is_correct).alias("accuracy"),
        F.count(is_correct_if_short).alias("n_short_texts"),
        F.avg(is_correct_if_short).alias("short_accuracy"),
    )


def held_out_accuracy(
    labelled_texts: DataFrame, detector: LanguageDetector
) -> DataFrame:
    """Compute a detector's `language_accuracy` on the labelled, held-out texts."""
    test_df = labelled_texts.filter(F.col("held_out") & F.col("lang").isNotNull())
    return language_accuracy(detector.detect(test_df, "text", "predicted"))


def compare_accuracy_with_word_lists(
    predictions: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Compare the `language_accuracy` of `predicted` with the word-list baseline, for languages with a word list."""
    supported_langs_df = stop_words.select("lang").distinct()
    test_df = lookup_join(
        predictions.filter(F.col("text").rlike(r"\p{L}")),
        supported_langs_df,
        "lang",
        "semi",
    )
    comparison_df = WordListDetector(stop_words).detect(
        test_df.withColumnRenamed("predicted", "model"), "text", "word_lists"
    )
    unpivoted_df = comparison_df.unpivot(
        ["text", "lang"], ["model", "word_lists"], "detector", "predicted"
    )
    return language_accuracy(unpivoted_df, "detector")


class TrainedLanguageDetector(LanguageDetector):
    """Detects languages using the model saved by `train_language_detector`. A text without letters is 'unknown'."""

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        self._classifier = TextClassifier.load(spark, model_path)

    def detect(self, df: DataFrame, column: str, output: str = "lang") -> DataFrame:
        predicted_df = self._classifier.predict(
            df, character_ngrams(named(column)), UNKNOWN_LANGUAGE, output
        )
        language = F.when(named(column).rlike(r"\p{L}"), F.col(output)).otherwise(
            UNKNOWN_LANGUAGE
        )
        return pinned(predicted_df.withColumn(output, language), output)


def train_language_detector(
    labelled_texts: DataFrame, output_dir: str
) -> TrainingResult:
    """Train a detector, save it to `<output_dir>/model`, and write its held-out accuracy to `<output_dir>/report`."""
    spark = labelled_texts.sparkSession
    model_path = f"{output_dir}/model"
    classifier = TextClassifier.train(
        _filter_training_rows(labelled_texts), character_ngrams(F.col("text")), "lang"
    )
    classifier.save(spark, model_path)
    held_out_df = TrainedLanguageDetector(spark, model_path).detect(
        labelled_texts.filter("held_out"), "text", "predicted"
    )
    predictions = materialize(held_out_df.select("sample_id", "lang", "predicted"))
    return TrainingResult(
        predictions,
        write_and_read(accuracy(predictions, "lang"), f"{output_dir}/report"),
    )
