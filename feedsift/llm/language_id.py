"""Word-based language identification with backoff to character n-grams (Jauhiainen et al., 2016)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.llm.arrays import (
    KeyHashTable,
    offsets_from_lengths,
    expand_ranges,
    row_sums,
    row_ids_from_offsets,
)
from feedsift.llm.batches import (
    Columns,
    iter_batch_chunks,
    map_partitions,
    to_valid_utf8,
    with_batch_columns,
)
from feedsift.llm.sampling import SampleLimit, balanced_sample
from feedsift.llm.words import TextSlices, tokenize_letters

UNDETERMINED = "und"

# A feature's level is its n-gram length, or this value for a whole word.
_WORD_LEVEL = 0

# Pseudocount for a feature unseen in a language, relative to the language with the most training data.
_SMOOTHING_COUNT = 0.1


def _extract_features(words: TextSlices, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's word index and hash key. N-grams with n > 1 include the spaces around the word."""
    if level == _WORD_LEVEL:
        return np.arange(len(words)), ~words.hashes()
    padding = int(level > 1)
    padded_starts = words.starts - padding
    word_ids, starts = expand_ranges(
        padded_starts, np.maximum(words.ends + padding - level + 1, padded_starts)
    )
    return word_ids, TextSlices(words.texts, starts, starts + level).hashes()


@dataclass(frozen=True)
class LanguageModel:
    """Maps each feature to the languages it occurs in and their `gains`: log frequencies relative to an unseen feature."""

    languages: list[str]
    longest_ngram: int
    features: KeyHashTable
    bounds: np.ndarray
    owners: np.ndarray
    gains: np.ndarray

    def word_scores(self, words: TextSlices) -> np.ndarray:
        """Return a language-by-word matrix of mean gains, using the first backoff level at which a word has known features."""
        scores = np.zeros((len(self.languages), len(words)))
        unscored = np.arange(len(words))
        for level in (_WORD_LEVEL, *range(self.longest_ngram, 0, -1)):
            word_ids, keys = _extract_features(words[unscored], level)
            feature_ids = self.features.find(keys)
            word_ids = word_ids[feature_ids >= 0]
            feature_ids = feature_ids[feature_ids >= 0]
            n_known = np.bincount(word_ids, minlength=len(unscored))
            match_ids, entry_ids = expand_ranges(
                self.bounds[feature_ids], self.bounds[feature_ids + 1]
            )
            flat_indices = (
                self.owners[entry_ids].astype(np.int64) * len(words)
                + unscored[word_ids[match_ids]]
            )
            np.add.at(
                scores.ravel(),
                flat_indices,
                self.gains[entry_ids] / n_known[word_ids[match_ids]],
            )
            unscored = unscored[n_known == 0]
        return scores

    def predict(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = tokenize_letters(texts)
        unique_words = np.unique_all(words.hashes())
        n_words = np.diff(words.bounds)
        word_scores = self.word_scores(words[unique_words.indices])
        text_scores = np.array(
            [
                row_sums(scores[unique_words.inverse_indices], words.bounds, float)
                for scores in word_scores
            ]
        )
        # Words in a text are not independent evidence, so scale their sum down by sqrt(n_words).
        odds = np.exp(
            (text_scores - text_scores.max(axis=0)) / np.sqrt(np.maximum(n_words, 1))
        )
        predicted_ids = np.where(
            n_words > 0, text_scores.argmax(axis=0), len(self.languages)
        )
        language_codes = pa.array([*self.languages, UNDETERMINED])
        return {
            "lang_pred": language_codes.take(predicted_ids),
            "score": (n_words > 0) / odds.sum(axis=0),
        }


def _count_features(sample: DataFrame, longest_ngram: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_batch_chunks(batches):
            words = tokenize_letters(chunk["text"])
            labels = chunk["label"].dictionary_encode()
            word_labels = labels.indices.to_numpy()[row_ids_from_offsets(words.bounds)]
            for level in range(longest_ngram + 1):
                word_ids, keys = _extract_features(words, level)
                occurrences = pa.table(
                    {"label": word_labels[word_ids], "key": keys.view(np.int64)}
                )
                counts = occurrences.group_by(
                    ["label", "key"], use_threads=False
                ).aggregate([([], "count_all")])
                yield {
                    "label": labels.dictionary.take(counts["label"].to_numpy()),
                    "level": np.full(len(counts), level),
                    "key": counts["key"].to_numpy(),
                    "uses": counts["count_all"].to_numpy(),
                }

    counts = map_partitions(
        sample, count_partition, "label string, level tinyint, key bigint, uses bigint"
    )
    return counts.groupBy("label", "level", "key").agg(F.sum("uses").alias("uses"))


def fit_language_model(
    labelled_docs: DataFrame,
    limit: SampleLimit = SampleLimit(max_rows=50_000, max_bytes=16 * 2**20),
    longest_ngram: int = 4,
    lang: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Fit a model on word and n-gram counts from a sample of labelled texts. `limit` bounds the sample and model size.

    The sample is balanced across languages. Rows with a null text or language are ignored,
    and duplicate rows count once. Empty input produces a model with no languages.
    """
    sample = balanced_sample(
        labelled_docs.select(
            to_valid_utf8(lang).alias("label"), to_valid_utf8(text).alias("text")
        ),
        limit,
    )
    counts = _count_features(sample, longest_ngram).toArrow().sort_by("key")
    languages = sorted(counts["label"].unique().to_pylist())
    language_ids = pc.index_in(
        counts["label"], pa.array(languages, pa.string())
    ).to_numpy()
    levels = counts["level"].to_numpy()
    frequencies = counts["uses"].to_numpy()
    totals = np.zeros((longest_ngram + 1, len(languages)))
    np.add.at(totals, (levels, language_ids), frequencies)
    gains = np.log(
        frequencies
        / totals[levels, language_ids]
        * totals.max(axis=1, initial=0)[levels]
        / _SMOOTHING_COUNT
    )
    keys, languages_per_key = np.unique_counts(counts["key"].to_numpy())
    features = KeyHashTable.of(keys.view(np.uint64))
    return LanguageModel(
        languages,
        longest_ngram,
        features,
        offsets_from_lengths(languages_per_key),
        language_ids,
        gains.astype(np.float32),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add each full text's most likely language as `lang_pred`, with a confidence `score` from 0 to 1.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties, such as for an unknown script, resolve to the first language in code-point order. Rows, including
    duplicates, are scored independently without a shuffle. Empty input produces empty output. Memory use is
    tens of bytes per byte of text. Other columns pass through unless an output column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return with_batch_columns(
        docs,
        [to_valid_utf8(text)],
        lambda texts: broadcast_model.value.predict(texts),
        schema,
    )
