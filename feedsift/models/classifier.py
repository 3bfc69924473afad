"""Naive Bayes text classifier and evaluation metrics."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.sources.files import Folder
from feedsift.sources.scratch import materialize

_SMOOTHING_ALPHA = 0.1


@dataclass(frozen=True)
class TrainingResult:
    """Output of a training job: `predictions` from the saved and reloaded model, and an evaluation `report`."""

    predictions: DataFrame
    report: DataFrame


def _hash_features(df: DataFrame, features: Column, width: int) -> DataFrame:
    """Hash features into a binary vector. Binary values sum to integers, which keeps training deterministic."""
    hasher = HashingTF(
        inputCol="_features", outputCol="_vector", numFeatures=width, binary=True
    )
    return hasher.transform(
        df.withColumn("_features", F.coalesce(features, F.array()))
    ).drop("_features")


@dataclass(frozen=True)
class TextClassifier:
    """Predicts one of `labels` from an array of string features.

    Feature hashing keeps the model size per label independent of the corpus. Training takes a single
    pass and prediction needs no shuffle. `model` is None if there are fewer than two labels.
    """

    labels: list[str]
    model: NaiveBayesModel | None

    @classmethod
    def train(
        cls, df: DataFrame, features: Column, label_col: str, width: int = 2**16
    ) -> TextClassifier:
        train_df = materialize(
            _hash_features(df, features, width).select(label_col, "_vector")
        )
        labels = sorted(
            row[0] for row in train_df.select(label_col).distinct().collect()
        )
        if len(labels) < 2:
            return cls(labels, None)
        estimator = NaiveBayes(
            featuresCol="_vector",
            labelCol="_class",
            probabilityCol="_chances",
            predictionCol="",
            rawPredictionCol="",
            smoothing=_SMOOTHING_ALPHA,
        )
        label_index = F.array_position(F.lit(labels), F.col(label_col)) - 1
        # Each partition emits a partial aggregate as large as the model, so cap partitions at the core count.
        train_df = train_df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
        return cls(labels, estimator.fit(train_df.withColumn("_class", label_index)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to `path`, which must not already contain one."""
        if self.model is not None:
            self.model.save(f"{path}/bayes")
        Folder(spark, path).publish_text("labels.json", json.dumps(self.labels))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClassifier:
        labels = json.loads(Folder(spark, path).read_text("labels.json"))
        return cls(
            labels, NaiveBayesModel.load(f"{path}/bayes") if len(labels) > 1 else None
        )

    def _with_chances(self, df: DataFrame, features: Column) -> DataFrame:
        if self.model is None:
            return df.withColumn("_chances", F.array(F.lit(1.0)))
        scored_df = self.model.transform(
            _hash_features(df, features, self.model.numFeatures)
        )
        return scored_df.withColumn(
            "_chances", vector_to_array(F.col("_chances"))
        ).drop("_vector")

    def predict(
        self,
        df: DataFrame,
        features: Column,
        default_label: str,
        output: str = "predicted",
    ) -> DataFrame:
        """Add the most probable label, or `default_label` if the training set was empty."""
        best_index = F.array_position("_chances", F.array_max("_chances")).cast("int")
        predicted = F.element_at(F.lit(self.labels or [default_label]), best_index)
        return (
            self._with_chances(df, features)
            .withColumn(output, predicted)
            .drop("_chances")
        )

    def score(self, df: DataFrame, features: Column, label: str) -> DataFrame:
        """Add a `score` column with the probability of `label`, or 0.5 if the training set was empty."""
        if label not in self.labels:
            return df.withColumn("score", F.lit(0.0 if self.labels else 0.5))
        probability = F.col("_chances")[self.labels.index(label)]
        return (
            self._with_chances(df, features)
            .withColumn("score", probability)
            .drop("_chances")
        )


def train_and_reload(
    df: DataFrame, features: Column, label_col: str, path: str
) -> TextClassifier:
    """Train a classifier, save it to `path`, and return the reloaded copy that downstream jobs will use."""
    TextClassifier.train(df, features, label_col).save(df.sparkSession, path)
    return TextClassifier.load(df.sparkSession, path)


def role(is_labelled: Column, test_every: int = 5) -> Column:
    """Assign a dataset split: 'unlabelled', 'test' if `seq` is a multiple of `test_every`, or else 'train'."""
    return (
        F.when(~is_labelled, "unlabelled")
        .when(F.col("seq") % test_every == 0, "test")
        .otherwise("train")
    )


def accuracy(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return `n_rows` and the `accuracy` of `predicted` per label, plus an overall row with a null label."""
    is_correct = (F.col("predicted") == F.col(label_col)).cast("int")
    evaluated_df = predictions.filter(F.col(label_col).isNotNull()).select(
        label_col, is_correct.alias("is_right")
    )
    return evaluated_df.rollup(label_col).agg(
        F.count("*").alias("n_rows"), F.avg("is_right").alias("accuracy")
    )
