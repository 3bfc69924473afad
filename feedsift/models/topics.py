"""A topic classifier that learns keyword-derived labels from the surrounding context words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.text import split_normalized_words
from feedsift.functions.topics import DEFAULT_TOPICS, GENERAL, MILITARY, contains_any
from feedsift.models.classifier import TrainingResult, role, train_and_reload
from feedsift.operators.ordering import with_global_running_sums
from feedsift.sources.scratch import materialize, write_and_read


def _non_keyword_tokens() -> Column:
    """Return the words of `final_text` that contain no topic keyword, to prevent label leakage."""
    return F.filter(
        split_normalized_words(F.col("final_text")),
        lambda word: ~contains_any(word, DEFAULT_TOPICS.keywords),
    )


def compute_classification_metrics(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and the exact area under the ROC curve, counting ties as half."""
    is_positive = F.col("subject_tag") == MILITARY
    by_score = predictions.groupBy("score").agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
        F.count_if((F.col("score") > 0.5) == is_positive).alias("right"),
    )
    ranked = with_global_running_sums(
        by_score, F.col("score"), {"negatives_below": F.col("negatives")}
    )
    negatives_outranked = F.col("negatives_below") + F.col("negatives") / 2
    n_rows = F.sum(F.col("positives") + F.col("negatives"))
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return ranked.withColumn("wins", F.col("positives") * negatives_outranked).agg(
        n_rows.alias("n_rows"),
        F.try_divide(F.sum("right"), n_rows).alias("accuracy"),
        F.try_divide(F.sum("wins"), n_pairs).alias("area_under_roc"),
    )


def train_topic_classifier(
    refined_posts: DataFrame, output_path: str
) -> TrainingResult:
    """Train a classifier and score each post's probability of being about military action rather than protest.

    Keywords are excluded from the features, so the model also works on posts that have none. Writes `model`
    and the test-set `report` under `output_path`.
    """
    is_labelled = F.col("subject_tag") != GENERAL
    posts = materialize(
        refined_posts.select(
            "seq", "subject_tag", role(is_labelled).alias("role"), "final_text"
        )
    )
    train_posts = posts.filter(F.col("role") == "train")
    classifier = train_and_reload(
        train_posts, _non_keyword_tokens(), "subject_tag", f"{output_path}/model"
    )
    predictions = materialize(
        classifier.score(posts, _non_keyword_tokens(), MILITARY).drop("final_text")
    )
    metrics = compute_classification_metrics(
        predictions.filter(F.col("role") == "test")
    )
    return TrainingResult(predictions, write_and_read(metrics, f"{output_path}/report"))
