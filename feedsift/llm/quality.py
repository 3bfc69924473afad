"""Document quality filtering: two heuristic rules, followed by an isolation forest over text statistics."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import named
from feedsift.llm.arrays import (
    range_coverage_mask,
    splitmix64,
    row_counts,
    row_sums,
    row_ids_from_offsets,
)
from feedsift.llm.batches import Columns, to_valid_utf8, with_batch_columns
from feedsift.llm.isolation_forest import IsolationForest
from feedsift.llm.sampling import bottom_k_filter
from feedsift.llm.words import (
    TextSlices,
    hash_ngrams,
    tokenize_whitespace,
    window_starts,
)
from feedsift.operators.joins import LookupTable
from feedsift.operators.ordering import uniform
from feedsift.sources.scratch import materialize

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5

_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_doubled_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)
_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in _STATISTICS)

# Round scores to this many decimal places to keep their exact histogram over all labelled rows small.
_SCORE_DIGITS = 3


@dataclass(frozen=True)
class QualityRules:
    """Heuristic rule thresholds and isolation forest hyperparameters.

    The forest is trained on at most `n_trees * tree_points` documents. The score threshold is tuned on
    all labelled documents, where dropping a good one costs `rejection_cost` times as much as keeping a bad one.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    n_trees: int = 64
    tree_points: int = 256
    rejection_cost: float = 2.0
    default_threshold: float = 0.85

    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class QualityModel:
    """Fitted quality filter. Keeps documents that pass the rules and have an anomaly score of at most `threshold`."""

    rules: QualityRules
    forest: IsolationForest | None
    threshold: float


def _count_lines_and_duplicates(words: TextSlices) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = words.texts.runs(words.texts.units != ord("\n"))
    lines = lines[
        np.searchsorted(words.starts, lines.ends)
        > np.searchsorted(words.starts, lines.starts)
    ]
    row_ids = row_ids_from_offsets(lines.bounds)
    n_lines = np.diff(lines.bounds)
    first_indices = np.unique_all(lines.hashes() + splitmix64(row_ids)).indices
    return n_lines, n_lines - np.bincount(
        row_ids[first_indices], minlength=len(n_lines)
    )


def _repeated_window_mask(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    _, starts = window_starts(offsets, _REPEAT_WINDOW)
    ngram_hashes = hash_ngrams(hashes, starts, _REPEAT_WINDOW)
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    return range_coverage_mask(
        repeated_starts, repeated_starts + _REPEAT_WINDOW, len(hashes)
    )


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = tokenize_whitespace(texts)
    content, offsets = words.texts, words.bounds
    # Salt each word hash with its row id so that words only match within the same text.
    hashes = words.hashes() + splitmix64(row_ids_from_offsets(offsets))
    n_lines, n_dup_lines = _count_lines_and_duplicates(words)

    def count_chars(chars: bytes) -> np.ndarray:
        return row_counts(content.bytes_in(chars), content.bounds)

    word_bytes = row_sums(words.ends - words.starts, offsets)
    return {
        "n_words": np.diff(offsets),
        "word_chars": word_bytes
        - row_counts(content.continuation_bytes(), content.bounds),
        "n_symbols": count_chars(_SYMBOLS),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": row_counts(_repeated_window_mask(hashes, offsets), offsets),
        "n_lines": n_lines,
        "n_doubled_words": row_counts(np.diff(hashes) == 0, offsets),
        "n_capitals": count_chars(string.ascii_uppercase.encode()),
        "n_digits": count_chars(string.digits.encode()),
        "n_punctuation": count_chars(string.punctuation.encode()),
    }


def _points(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build the feature matrix by normalizing the counts to ratios, which share a scale and are length-independent.

    Denominators are smoothed so that one duplicate line or phone number does not make a short text an outlier.
    """
    n_words = counts["n_words"] + 5
    n_chars = counts["word_chars"] + 200
    n_lines = counts["n_lines"] + 5
    return np.column_stack(
        [
            n_words / (counts["word_chars"] + 25),
            counts["n_dup_lines"] / n_lines,
            *(
                counts[name] / n_words
                for name in ("n_symbols", "n_repeat_words", "n_doubled_words")
            ),
            *(
                counts[name] / n_chars
                for name in ("n_capitals", "n_digits", "n_punctuation")
            ),
        ]
    )


def _compute_anomaly_scores(
    forest: IsolationForest | None, counts: dict[str, np.ndarray]
) -> np.ndarray:
    features = _points(counts)
    return (
        forest.anomaly_scores(features).round(_SCORE_DIGITS)
        if forest
        else np.zeros(len(features))
    )


def _unpack_statistics(
    statistics: pa.StructArray | pa.ChunkedArray,
) -> dict[str, np.ndarray]:
    return {
        name: values.to_numpy()
        for name, values in zip(_STATISTICS, statistics.flatten())
    }


def _get_passing_statistics(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the `doc_id` and `statistics` of each text that passes the heuristic rules."""
    passing = with_batch_columns(
        texts, [F.col("text")], _compute_statistics, _STATISTICS_SCHEMA
    ).filter(~rules.base_failed())
    return passing.select("doc_id", F.struct(*_STATISTICS).alias("statistics"))


def _fit_isolation_forest(
    stats_df: DataFrame, rules: QualityRules
) -> IsolationForest | None:
    # Deduplicate first, so that one large group of duplicates cannot dominate what the forest learns as normal.
    distinct = stats_df.select("statistics").distinct()
    key = F.xxhash64("statistics")
    sample_size = rules.n_trees * rules.tree_points
    sample = (
        distinct.filter(bottom_k_filter(distinct, uniform(key), sample_size))
        .orderBy(key)
        .limit(sample_size)
        .toArrow()
    )
    features = _points(_unpack_statistics(sample["statistics"]))
    return (
        IsolationForest.grow(features, rules.n_trees, rules.tree_points)
        if len(features)
        else None
    )


def _find_min_cost_threshold(scored: DataFrame, rejection_cost: float) -> float:
    """Return the midpoint between adjacent scores that minimizes misclassification cost. Ties go to the highest."""
    histogram = scored.groupBy("anomaly").agg(
        F.count_if("is_good"), F.count_if(~F.col("is_good"))
    )
    scores, n_good, n_bad = np.array(sorted(histogram.collect())).T
    costs = rejection_cost * (n_good.sum() - np.cumsum(n_good)) + np.cumsum(n_bad)
    best_index = np.flatnonzero(costs == costs.min())[-1]
    return float(np.append(scores, 1)[best_index : best_index + 2].mean())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit an isolation forest on documents with `labels.quality` 1, and tune a threshold to separate them from the 0s.

    Only documents that pass the heuristic rules are used. Labels with a null id or value are ignored,
    and an id with several labels takes the lowest. If no document is labelled good, the forest is fitted
    regardless of labels and the default threshold is used. With no documents, only the rules apply.
    """
    is_good = (F.min("quality").cast("int") == 1).alias("is_good")
    label_lookup = LookupTable(
        labels.groupBy(named(id_col).alias("doc_id")).agg(is_good)
    )
    texts = docs.select(
        named(id_col).alias("doc_id"), to_valid_utf8(text_col).alias("text")
    )
    stats_df = _get_passing_statistics(label_lookup.prefilter(texts, "doc_id"), rules)
    labelled = materialize(
        label_lookup.join_to(stats_df, "doc_id", "inner", costly=True)
    )
    forest = _fit_isolation_forest(labelled.filter("is_good"), rules)
    if forest is None:
        forest = _fit_isolation_forest(
            materialize(_get_passing_statistics(texts, rules)), rules
        )
        return QualityModel(rules, forest, rules.default_threshold)
    broadcast_forest = docs.sparkSession.sparkContext.broadcast(forest)

    def score_batch(statistics: pa.StructArray) -> Columns:
        return {
            "anomaly": _compute_anomaly_scores(
                broadcast_forest.value, _unpack_statistics(statistics)
            )
        }

    scored = with_batch_columns(
        labelled.dropna(subset="is_good"),
        [F.col("statistics")],
        score_batch,
        "anomaly double",
    )
    return QualityModel(
        rules, forest, _find_min_cost_threshold(scored, rules.rejection_cost)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add statistics over each full text, its `anomaly` score, and the `base_failed` and `kept` flags.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    characters `#*$%&|<>`, `n_lines` the non-blank lines, `n_dup_lines` the lines that duplicate an
    earlier one, `n_repeat_words` the words in any repeated 5-gram, and `n_doubled_words` the words
    that equal the next word. Capitals, digits and punctuation are counted for ASCII only.

    A null or empty text has all counts 0 and fails the rules. Rows, including duplicates, are scored
    independently without a shuffle, and empty input gives empty output. Memory use is tens of bytes
    per byte of text. Other columns pass through unless an output column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        counts = _compute_statistics(texts)
        return {
            **counts,
            "anomaly": _compute_anomaly_scores(broadcast_model.value.forest, counts),
        }

    scored = with_batch_columns(
        docs,
        [to_valid_utf8(text_col)],
        score_batch,
        f"{_STATISTICS_SCHEMA}, anomaly double",
    )
    fails_rules = model.rules.base_failed()
    return scored.withColumns(
        {
            "base_failed": fails_rules,
            "kept": ~fails_rules & (F.col("anomaly") <= model.threshold),
        }
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Return the rows that `score_quality` flags as `kept`, with their original columns unchanged."""
    packed = docs.select(F.struct("*").alias("row"), named(text_col).alias("text"))
    return score_quality(packed, model).filter("kept").select("row.*")
