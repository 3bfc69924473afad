"""Theme discovery with a mixture of word distributions, fitted by expectation maximization (EM).

Each post belongs to one theme, which suits short texts (Nigam et al., 2000). Words are hashed into
a fixed number of features, so the model size is independent of the post count and vocabulary size.
Each iteration scans all posts and shuffles only per-task partial sums of that size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions.text import split_normalized_words
from feedsift.operators.ordering import top_n_per_group
from feedsift.sources.scratch import materialize

# Theme ID for posts that contain no words.
NO_THEME = 0

# Weight of the corpus-wide word distribution in each theme, relative to an average theme's weight.
_SMOOTHING = 0.25
# Pseudocount per theme and feature, so that a post's own rare words do not lock it into its current theme.
_PRIOR_PSEUDOCOUNT = 0.5
# Themes are initialized as the corpus-wide word distribution times gamma noise with this shape parameter.
_INIT_CONCENTRATION = 20


def _make_theme_posterior_fn(
    spark: SparkSession, log_probs: np.ndarray
) -> Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Build a function that maps a batch to its flattened feature IDs, post lengths and per-post theme posteriors.

    `log_probs` has one column per theme. Row 0 holds the theme's log prior, followed by one row per feature.
    """
    log_probs_bc = spark.sparkContext.broadcast(log_probs)

    def compute_posteriors(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        feature_ids = batch["numbers"].flatten().to_numpy()
        lengths = batch["numbers"].value_lengths().to_numpy()
        scores = (
            np.add.reduceat(
                log_probs_bc.value[feature_ids], np.cumsum(lengths) - lengths
            )
            + log_probs_bc.value[0]
        )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return feature_ids, lengths, exp_scores / exp_scores.sum(axis=1, keepdims=True)

    return compute_posteriors


def _collect_feature_matrix(feature_sums: DataFrame, n_features: int) -> np.ndarray:
    """Collect rows of a feature ID (`number`) and its values into a dense matrix, with 0 for missing features."""
    feature_ids, *values = (
        column.to_numpy() for column in feature_sums.toArrow().columns
    )
    matrix = np.zeros((n_features, len(values)))
    matrix[feature_ids - 1] = np.column_stack(values)
    return matrix


def _compute_expected_weights(posts: DataFrame, log_probs: np.ndarray) -> np.ndarray:
    """Compute each feature's expected weight per theme (E-step). Each post has total weight 1, regardless of length."""
    posterior_fn = _make_theme_posterior_fn(posts.sparkSession, log_probs)
    shape = log_probs.shape
    theme_cols = [f"theme_{theme}" for theme in range(shape[1])]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(shape)
        for feature_ids, lengths, posteriors in map(posterior_fn, batches):
            for theme, word_weights in enumerate(posteriors.T / lengths):
                weights[:, theme] += np.bincount(
                    feature_ids, np.repeat(word_weights, lengths), shape[0]
                )
        nonzero_ids = np.flatnonzero(weights.any(axis=1))
        yield pa.record_batch(
            [nonzero_ids, *weights[nonzero_ids].T], names=["number", *theme_cols]
        )

    schema = ", ".join(["number bigint", *(f"{name} double" for name in theme_cols)])
    partial_sums = posts.select("numbers").mapInArrow(sum_partition, schema)
    return _collect_feature_matrix(
        partial_sums.groupBy("number").sum(*theme_cols), shape[0] - 1
    )


def _fit_mixture_model(
    posts: DataFrame, n_features: int, n_themes: int, iterations: int, seed: int
) -> np.ndarray:
    counts = _collect_feature_matrix(
        posts.select(F.explode("numbers").alias("number")).groupBy("number").count(),
        n_features,
    )
    if not counts.any():
        return np.zeros((n_features + 1, n_themes))
    background = (
        counts * _SMOOTHING / n_themes + _PRIOR_PSEUDOCOUNT * (counts > 0)
    ) / counts.sum()

    def to_log_probs(weights: np.ndarray) -> np.ndarray:
        theme_totals = weights.sum(axis=0)
        probs = np.vstack([theme_totals / theme_totals.sum(), weights / theme_totals])
        return np.log(probs, out=np.zeros_like(probs), where=probs > 0)

    log_probs = to_log_probs(
        counts
        * np.random.default_rng(seed).gamma(
            _INIT_CONCENTRATION, size=(n_features, n_themes)
        )
    )
    for _ in range(iterations):
        weights = _compute_expected_weights(posts, log_probs)
        log_probs = to_log_probs(weights + background * weights.sum())
    return log_probs


def _assign_themes(posts: DataFrame, log_probs: np.ndarray) -> DataFrame:
    posterior_fn = _make_theme_posterior_fn(posts.sparkSession, log_probs)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "theme", pa.array(posterior_fn(batch)[2].argmax(axis=1) + 1, pa.int32())
            )

    return posts.mapInArrow(assign, posts.withColumn("theme", F.lit(0)).schema)


def _rank_theme_keywords(assigned: DataFrame, n_words: int) -> DataFrame:
    """Rank all of each theme's words by their document frequency in the theme times their log lift."""
    # Add an empty-string sentinel to every post; its count is the theme's post count.
    exploded = assigned.withColumn("word", F.explode(F.array_prepend("words", "")))
    counts = materialize(
        exploded.groupBy("theme", "word").agg(
            F.sum("copies").alias("n"), F.count("*").alias("texts")
        )
    )
    word_totals = counts.groupBy("word").agg(
        F.sum("n").alias("all_n"), F.sum("texts").alias("all_texts")
    )
    counts = counts.join(word_totals, "word").withColumn(
        "text_share", F.col("texts") / F.col("all_texts")
    )
    themes = counts.filter(F.col("word") == "").select(
        "theme", F.col("n").alias("n_posts"), F.col("text_share").alias("theme_share")
    )
    weight = F.col("texts") * F.log(F.col("text_share") / F.col("theme_share"))
    candidates = counts.filter(
        (F.col("word") != "") | (F.col("theme") == NO_THEME)
    ).join(F.broadcast(themes), "theme")
    precision = F.when(F.col("word") != "", F.col("n") / F.col("all_n")).alias(
        "precision"
    )
    ranked = top_n_per_group(
        candidates, ["theme"], [weight.desc(), F.asc("word")], n_words, "place"
    )
    return ranked.select(
        "theme", "n_posts", "place", "word", F.col("n").alias("n_with_word"), precision
    )


def discover_themes(
    refined_posts: DataFrame,
    n_themes: int = 8,
    n_words: int = 10,
    n_features: int = 2**17,
    iterations: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Cluster posts into themes by `final_text` and return each theme's most distinctive words.

    Each row has the `theme` and its `n_posts`, a `word` and its rank (`place`), the number of the theme's
    posts containing the word, and `precision`: the theme's share of all posts containing the word, which
    indicates how well the word would work as a keyword rule. Texts are deduplicated for fitting, so that
    a repeated slogan does not become a theme. Every post is assigned to one theme; posts without words
    go to `NO_THEME`, whose only row has an empty word and null precision.
    """
    distinct_words = F.sort_array(
        F.array_distinct(split_normalized_words(F.coalesce("final_text", F.lit(""))))
    ).alias("words")
    feature_ids = F.transform(
        "words",
        lambda word: F.pmod(F.xxhash64(word), F.lit(n_features)).cast("int") + 1,
    )
    texts = refined_posts.groupBy(distinct_words).agg(F.count("*").alias("copies"))
    texts = materialize(texts.withColumn("numbers", feature_ids))
    posts = texts.filter(F.size("words") > 0)
    empty_posts = texts.filter(F.size("words") == 0)
    assigned = _assign_themes(
        posts, _fit_mixture_model(posts, n_features, n_themes, iterations, seed)
    )
    return _rank_theme_keywords(
        assigned.union(empty_posts.withColumn("theme", F.lit(NO_THEME))), n_words
    )
