"""A local stance classifier trained on the remote model's labels, with no rate limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.stance import NEUTRAL, STANCES
from feedsift.models.classifier import (
    TextClassifier,
    TrainingResult,
    accuracy,
    role,
    train_and_reload,
)
from feedsift.sources.scratch import materialize, write_and_read
from feedsift.sources.tables import TEXT_COLUMN


def _extract_features() -> Column:
    """Extract words, hashtags and emoji from the lowercased text."""
    return F.regexp_extract_all(F.lower(TEXT_COLUMN), F.lit(r"#?\p{L}++|\p{So}"), 0)


def predict_stance(posts: DataFrame, classifier: TextClassifier) -> DataFrame:
    """Add a `predicted` column holding one of the three stances."""
    return classifier.predict(posts, _extract_features(), NEUTRAL)


def train_stance_classifier(
    labelled_posts: DataFrame, output_path: str
) -> TrainingResult:
    """Train on posts that have a `stance_category` and predict a stance for every post.

    Writes `model`, `report` (test accuracy) and `confusion` (test counts per label and prediction)
    under `output_path`.
    """
    category = F.col("stance_category")
    has_valid_label = category.isin(*STANCES)
    posts = materialize(
        labelled_posts.select(
            "seq",
            TEXT_COLUMN,
            role(has_valid_label).alias("role"),
            F.when(has_valid_label, category).alias("label"),
        )
    )
    classifier = train_and_reload(
        posts.filter(F.col("role") == "train"),
        _extract_features(),
        "label",
        f"{output_path}/model",
    )
    predictions = materialize(predict_stance(posts, classifier).drop(TEXT_COLUMN))
    test_predictions = predictions.filter(F.col("role") == "test")
    write_and_read(
        test_predictions.groupBy("label", "predicted").agg(
            F.count("*").alias("n_rows")
        ),
        f"{output_path}/confusion",
    )
    return TrainingResult(
        predictions,
        write_and_read(accuracy(test_predictions, "label"), f"{output_path}/report"),
    )
