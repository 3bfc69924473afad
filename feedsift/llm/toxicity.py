"""Toxicity scoring by k-nearest-neighbour voting over labelled examples, with the neighbours as evidence.

Texts are compared by the exact cosine similarity of their TF-IDF vectors, over all words and stems in
the examples. Terms associated with toxic examples are boosted. Otherwise topic and language would
outweigh a few insults, and the nearest neighbours would match on topic and language alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions.columns import named
from feedsift.llm.arrays import (
    KeyHashTable,
    offsets_from_row_ids,
    from_lists,
    row_sums,
    row_ids_from_offsets,
    to_list_array,
    to_struct_array,
)
from feedsift.llm.batches import (
    Columns,
    iter_batch_chunks,
    map_partitions,
    to_valid_utf8,
    with_batch_columns,
)
from feedsift.llm.block_max import BlockMaxIndex, SparseRows
from feedsift.llm.sampling import SampleLimit, balanced_sample
from feedsift.llm.words import TextSlices, tokenize_letters, hash_ngrams, window_starts
from feedsift.sources.scratch import materialize

_STEM_LENGTH = 5
_DEDUP_SHINGLE_SIZE = 5
_CALIBRATION_STEPS = 50


@dataclass(frozen=True)
class ToxicityOptions:
    """Options for fitting the toxicity model.

    `limit` caps the sample of examples, and therefore the size of the vocabulary and the broadcast index.

    A term's weight is multiplied by `emphasis` if it is at least `min_lift` times as frequent in toxic
    examples as in clean ones, with a G statistic of at least `min_evidence`. `emphasis=1` gives plain TF-IDF.
    """

    limit: SampleLimit = SampleLimit(max_rows=20_000, max_bytes=64 * 2**20)
    n_neighbours: int = 15
    min_lift: float = 15.0
    min_evidence: float = 15.0
    emphasis: float = 8.0


def _terms(words: TextSlices) -> tuple[np.ndarray, np.ndarray]:
    """Return the term hashes and per-text offsets. A long word yields two terms: the word and its stem."""
    is_long = words.ends - words.starts > _STEM_LENGTH
    stems = TextSlices(
        words.texts, words.starts[is_long], words.starts[is_long] + _STEM_LENGTH
    )
    return (
        np.insert(words.hashes(), np.flatnonzero(is_long), stems.hashes()),
        words.bounds + stems.bounds,
    )


def _count_terms(
    term_hashes: np.ndarray, offsets: np.ndarray, vocabulary: KeyHashTable
) -> SparseRows:
    """Count term frequencies per text. Out-of-vocabulary terms are dropped because they cannot match any example."""
    term_ids = vocabulary.find(term_hashes)
    row_term_keys, counts = np.unique_counts(
        (row_ids_from_offsets(offsets) << 32 | term_ids)[term_ids >= 0]
    )
    return SparseRows(
        row_term_keys.astype(np.int32),
        counts,
        offsets_from_row_ids(row_term_keys >> 32, len(offsets) - 1),
    )


def _to_unit_vectors(counts: SparseRows, term_weights: np.ndarray) -> SparseRows:
    weights = (1 + np.log(counts.weights)) * term_weights[counts.terms]
    norms = np.sqrt(row_sums(weights**2, counts.bounds, float))
    return SparseRows(
        counts.terms,
        (weights / norms[row_ids_from_offsets(counts.bounds)]).astype(np.float32),
        counts.bounds,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class ExampleIndex:
    """TF-IDF vectors of the labelled examples. Each worker builds the search index lazily."""

    vocabulary: KeyHashTable
    term_weights: np.ndarray
    vectors: SparseRows
    ids: pa.Array
    is_toxic: np.ndarray
    weights: np.ndarray
    n_neighbours: int

    @cached_property
    def _index(self) -> BlockMaxIndex:
        return BlockMaxIndex(self.vectors, self.vocabulary.size)

    def vectors_of(self, texts: pa.Array) -> SparseRows:
        return _to_unit_vectors(
            _count_terms(*_terms(tokenize_letters(texts)), self.vocabulary),
            self.term_weights,
        )

    def neighbours(
        self, queries: SparseRows, excluded_rows: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's nearest examples and cosines, zero-padded, skipping its entry in `excluded_rows`."""
        shape = (len(queries), self.n_neighbours)
        neighbour_rows = np.zeros(shape, np.int64)
        cosines = np.zeros(shape)
        for row, (candidates, dot_products) in enumerate(
            self._index.nearest(queries, shape[1] + (excluded_rows is not None))
        ):
            top_k = np.flatnonzero(
                candidates != (-1 if excluded_rows is None else excluded_rows[row])
            )[: self.n_neighbours]
            neighbour_rows[row, : len(top_k)], cosines[row, : len(top_k)] = (
                candidates[top_k],
                dot_products[top_k],
            )
        return neighbour_rows, cosines

    def toxic_shares(
        self, neighbour_rows: np.ndarray, cosines: np.ndarray
    ) -> np.ndarray:
        """Return each query's toxic vote share, weighting votes by squared cosine times the example's sample weight."""
        rows, ranks = np.nonzero(cosines)
        example_rows = neighbour_rows[rows, ranks]
        votes = cosines[rows, ranks] ** 2 * self.weights[example_rows]
        toxic, total = (
            np.bincount(rows, vote_weights, len(cosines))
            for vote_weights in (votes * self.is_toxic[example_rows], votes)
        )
        return np.divide(toxic, total, out=np.zeros(len(total)), where=total > 0)


@dataclass(frozen=True)
class ToxicityModel:
    """A broadcast example index plus calibration. The toxic vote share is scored as `sigmoid(slope * share + intercept)`."""

    examples: Broadcast[ExampleIndex]
    slope: float = 0.0
    intercept: float = -np.inf

    def predict(self, texts: pa.Array, n_evidence: int) -> Columns:
        index = self.examples.value
        neighbour_rows, cosines = index.neighbours(index.vectors_of(texts))
        evidence_indices = np.nonzero(cosines[:, :n_evidence])
        ids = index.ids.take(neighbour_rows[evidence_indices])
        labels = index.is_toxic[neighbour_rows[evidence_indices]]
        evidence = to_struct_array(
            example_id=ids, toxic=labels, cosine=cosines[evidence_indices]
        )
        return {
            "score": _sigmoid(
                self.slope * index.toxic_shares(neighbour_rows, cosines)
                + self.intercept
            ),
            "evidence": to_list_array(
                evidence, offsets_from_row_ids(evidence_indices[0], len(texts))
            ),
        }


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Replace `text` with `terms`, and keep one example per label and MinHash (minimum shingle hash).

    Without removing near-duplicates, every word of a frequently copied toxic text would look toxic.
    """

    def extract_features(texts: pa.Array, keys: pa.Array) -> Columns:
        words = tokenize_letters(texts)
        rows, starts = window_starts(words.bounds, _DEDUP_SHINGLE_SIZE)
        min_hashes = keys.to_numpy().copy()
        min_hashes[rows] = np.iinfo(np.int64).max
        np.minimum.at(
            min_hashes,
            rows,
            hash_ngrams(words.hashes(), starts, _DEDUP_SHINGLE_SIZE).view(np.int64),
        )
        term_hashes, offsets = _terms(words)
        return {
            "family": min_hashes,
            "terms": to_list_array(term_hashes.view(np.int64), offsets),
        }

    features_df = with_batch_columns(
        sample_df,
        [F.col("text"), F.col("key")],
        extract_features,
        "family bigint, terms array<bigint>",
    )
    features_df = materialize(features_df.drop("text"))
    return features_df.join(
        F.broadcast(
            features_df.groupBy("family", "label").agg(F.min("key").alias("key"))
        ),
        "key",
        "semi",
    )


def _g_statistic(
    toxic_freq: Column, clean_freq: Column, n_toxic: int, n_clean: int
) -> Column:
    """Compute the G-test statistic for a term in `toxic_freq` of `n_toxic` texts and `clean_freq` of `n_clean`."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * F.log(F.greatest(count, F.lit(1))) for count in counts)

    n_total = n_toxic + n_clean
    doc_freq = toxic_freq + clean_freq
    joint_sum = sum_xlogx(
        toxic_freq,
        clean_freq,
        n_toxic - toxic_freq,
        n_clean - clean_freq,
        F.lit(n_total),
    )
    return F.greatest(
        2
        * (
            joint_sum
            - sum_xlogx(doc_freq, n_total - doc_freq, F.lit(n_toxic), F.lit(n_clean))
        ),
        F.lit(0),
    )


def _build_vocabulary(
    examples_df: DataFrame, options: ToxicityOptions
) -> tuple[KeyHashTable, np.ndarray]:
    """Return the vocabulary of all terms in the examples, and each term's boost factor."""
    label_counts = F.count_if("label").alias("toxic"), F.count_if(
        ~F.col("label")
    ).alias("clean")
    n_toxic, n_clean = examples_df.agg(*label_counts).first()
    doc_freq_df = (
        examples_df.select("label", F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("term")
        .agg(*label_counts)
    )
    toxic_freq = F.col("toxic")
    clean_freq = F.col("clean")
    has_min_lift = toxic_freq * n_clean >= options.min_lift * clean_freq * n_toxic
    is_boosted = has_min_lift & (
        _g_statistic(toxic_freq, clean_freq, n_toxic, n_clean) >= options.min_evidence
    )
    terms = (
        doc_freq_df.select("term", is_boosted.alias("is_telling"))
        .toArrow()
        .sort_by("term")
    )
    boosts = np.where(terms["is_telling"].to_numpy(), options.emphasis, 1)
    return KeyHashTable.of(terms["term"].to_numpy().view(np.uint64)), boosts


def _compute_idf(texts_df: DataFrame, vocabulary: KeyHashTable) -> np.ndarray:
    """Compute smoothed IDF over all texts, pre-aggregating per partition. An extra last counter holds the text count."""
    vocabulary_bc = texts_df.sparkSession.sparkContext.broadcast(vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freqs = np.zeros(vocabulary_bc.value.size + 1, np.int64)
        for chunk in iter_batch_chunks(batches):
            np.add.at(
                doc_freqs,
                _count_terms(
                    *_terms(tokenize_letters(chunk["text"])), vocabulary_bc.value
                ).terms,
                1,
            )
            doc_freqs[-1] += len(chunk)
        yield {"term": np.flatnonzero(doc_freqs), "n_texts": doc_freqs[doc_freqs > 0]}

    totals = (
        map_partitions(texts_df, count_doc_freqs, "term int, n_texts bigint")
        .groupBy("term")
        .sum("n_texts")
        .toArrow()
    )
    doc_freqs = np.zeros(vocabulary.size + 1)
    doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _collect_examples(
    examples_df: DataFrame,
    vocabulary: KeyHashTable,
    term_weights: np.ndarray,
    n_neighbours: int,
) -> ExampleIndex:
    vectorizer_bc = examples_df.sparkSession.sparkContext.broadcast(
        (vocabulary, term_weights)
    )

    def vectorize(terms: pa.Array) -> Columns:
        (term_hashes, offsets), (vocab, weights) = (
            from_lists(terms),
            vectorizer_bc.value,
        )
        vectors = _to_unit_vectors(
            _count_terms(term_hashes.to_numpy().view(np.uint64), offsets, vocab),
            weights,
        )
        return {
            "terms": to_list_array(vectors.terms, vectors.bounds),
            "values": to_list_array(vectors.weights, vectors.bounds),
        }

    vectors_df = with_batch_columns(
        examples_df,
        [F.col("terms")],
        vectorize,
        "terms array<int>, values array<float>",
    )
    table = (
        vectors_df.withColumn("doc_id", F.col("doc_id").cast("string"))
        .toArrow()
        .sort_by("key")
    )
    (terms, offsets), (values, _) = from_lists(table["terms"]), from_lists(
        table["values"]
    )
    metadata = (
        table["doc_id"].combine_chunks(),
        table["label"].to_numpy(),
        table["weight"].to_numpy(),
    )
    vectors = SparseRows(terms.to_numpy(), values.to_numpy(), offsets)
    return ExampleIndex(vocabulary, term_weights, vectors, *metadata, n_neighbours)


def _leave_one_out_toxic_shares(
    spark: SparkSession, index_bc: Broadcast[ExampleIndex], n_examples: int
) -> np.ndarray:
    """Return each example's toxic vote share, excluding the example from its own neighbours."""

    def compute_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            index = index_bc.value
            rows = batch["id"].to_numpy()
            batch_vectors = replace(
                index.vectors, bounds=index.vectors.bounds[rows[0] : rows[-1] + 2]
            )
            yield {
                "id": rows,
                "share": index.toxic_shares(*index.neighbours(batch_vectors, rows)),
            }

    shares_df = map_partitions(
        spark.range(n_examples), compute_shares, "id bigint, share double"
    )
    return shares_df.toArrow().sort_by("id")["share"].to_numpy()


def _calibrate_model(spark: SparkSession, index: ExampleIndex) -> ToxicityModel:
    """Calibrate the model with Platt scaling on the leave-one-out vote shares."""
    index_bc = spark.sparkContext.broadcast(index)
    n_toxic = index.is_toxic.sum()
    n_clean = sum(~index.is_toxic)
    if not n_toxic:
        return ToxicityModel(index_bc)
    shares = _leave_one_out_toxic_shares(spark, index_bc, len(index.vectors))
    features = np.column_stack([shares, np.ones(len(shares))])
    weights = index.weights / index.weights.mean()
    targets = np.where(index.is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    coefficients = np.zeros(2)
    for _ in range(_CALIBRATION_STEPS):
        scores = _sigmoid(features @ coefficients)
        hessian = features.T * (weights * scores * (1 - scores)) @ features
        coefficients += np.linalg.lstsq(
            hessian, features.T @ (weights * (targets - scores))
        )[0]
    if coefficients[0] < 0:
        base_rate = np.average(targets, weights=weights)
        coefficients = np.array([0, np.log(base_rate / (1 - base_rate))])
    return ToxicityModel(index_bc, *coefficients)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    options: ToxicityOptions = ToxicityOptions(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a model on a sample of the documents whose `labels.toxic` is 0 or 1. IDF is computed over all `docs`.

    Rows with a null id, label or text are not used as examples. If an id has several labels, the maximum
    is used. Duplicate texts count as one example. If there are no toxic examples, every score is 0.
    """
    labels_df = labels.groupBy(named(doc_id).alias("doc_id")).agg(
        (F.max("toxic").cast("int") == 1).alias("label")
    )
    texts_df = docs.select(
        named(doc_id).alias("doc_id"), to_valid_utf8(text).alias("text")
    )
    examples_df = _deduplicate_examples(
        balanced_sample(texts_df, options.limit, labels_df)
    )
    vocabulary, boosts = _build_vocabulary(examples_df, options)
    term_weights = boosts * _compute_idf(texts_df.select("text"), vocabulary)
    return _calibrate_model(
        docs.sparkSession,
        _collect_examples(examples_df, vocabulary, term_weights, options.n_neighbours),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, n_evidence: int = 3, text: str = "text"
) -> DataFrame:
    """Add `score`, the estimated probability that the full text is toxic, and `evidence` columns.

    `evidence` lists the nearest examples, each with its id (as a string), label and cosine similarity.
    Ties are broken by a hash of the example text. A text that shares no terms with any example,
    including a null or empty one, gets no evidence and the model's lowest score.

    Rows, including duplicates, are scored independently without a shuffle. Empty input produces empty
    output. Memory use is tens of bytes per byte of text. Other columns pass through unless their
    names collide with an output column.
    """
    schema = "score double, evidence array<struct<example_id: string, toxic: boolean, cosine: double>>"
    return with_batch_columns(
        docs,
        [to_valid_utf8(text)],
        lambda texts: model.predict(texts, n_evidence),
        schema,
    )
