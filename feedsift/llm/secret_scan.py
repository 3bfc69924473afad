"""Secret detection: broad patterns generate candidates, and a random forest filters out false positives."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import named
from feedsift.llm.batches import (
    Columns,
    iter_batch_chunks,
    map_partitions,
    to_valid_utf8,
    with_batch_columns,
)
from feedsift.llm.sampling import bottom_k_filter
from feedsift.llm.secret_features import (
    MIN_WORD_LENGTH,
    Candidate,
    WordDictionary,
    candidates,
    features,
)
from feedsift.operators.joins import LookupTable
from feedsift.operators.ordering import uniform
from feedsift.settings import BROADCAST_BYTES
from feedsift.sources.scratch import (
    ROW_ID,
    Workspace,
    materialize_with_count,
    materialize_with_ids,
    new_scratch_path,
    temporary_workspace,
)

_FEATURE_INPUT_COLUMNS = ("value", "before", "after", "path")
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_BYTES_PER_SET_ENTRY = 100

# Spark samples each tree's rows per partition, so a fixed partition count makes training reproducible.
_TRAINING_TASKS = 4


@dataclass(frozen=True)
class ForestOptions:
    """Random forest training options. At most `max_findings` labelled findings are used for training."""

    max_findings: int = 20_000
    n_trees: int = 40
    max_depth: int = 10


class SecretFeatureExtractor:
    """Computes candidate features using a dictionary of any size with a `term` column.

    The dictionary is broadcast if its measured size is small enough. Otherwise it is joined to the
    alphabetic substrings of the candidates.
    """

    def __init__(self, terms: DataFrame) -> None:
        spark, word = terms.sparkSession, F.col("word")
        words = terms.select(F.lower("term").alias("word")).filter(
            word.rlike(rf"\A\p{{L}}{{{MIN_WORD_LENGTH},}}\z")
        )
        set_size = F.sum(F.octet_length(word) + _BYTES_PER_SET_ENTRY)
        self._words = LookupTable(words.distinct(), set_size, F.max(F.length(word)))
        n_bytes, self._longest = self._words.measured
        self._shared = None
        if n_bytes <= max(BROADCAST_BYTES.of(spark), 0):
            self._shared = spark.sparkContext.broadcast(
                WordDictionary(self._words.rows.toArrow()[0].to_pylist())
            )

    def _with_own_words(self, findings: DataFrame) -> DataFrame:
        with_ids = materialize_with_ids(findings)
        letter_runs = F.regexp_extract_all(
            F.lower("value"),
            F.lit(rf"(?=(\p{{L}}{{{MIN_WORD_LENGTH},{self._longest}}}))."),
            1,
        )
        exploded = with_ids.select(ROW_ID, F.explode(letter_runs).alias("letters"))
        substrings = exploded.withColumn(
            "length", F.explode(F.sequence(F.lit(MIN_WORD_LENGTH), F.length("letters")))
        )
        matches = self._words.matching(
            substrings.select(ROW_ID, F.left("letters", "length").alias("word")), "word"
        )
        return with_ids.join(
            matches.groupBy(ROW_ID).agg(F.collect_set("word").alias("words")),
            ROW_ID,
            "left",
        )

    def describe(self, findings: DataFrame) -> DataFrame:
        """Add a `features` vector computed from the `value`, `before`, `after` and `path` columns."""
        dictionary_bc = self._shared
        inputs = [F.coalesce(name, F.lit("")) for name in _FEATURE_INPUT_COLUMNS]
        if dictionary_bc is None:
            findings = self._with_own_words(findings)
            inputs = [*inputs, F.col("words")]

        def featurize_row(
            value: str,
            before: str,
            after: str,
            path: str,
            matched_words: list[str] | None = None,
        ) -> list[float]:
            return features(
                value,
                before,
                after,
                path,
                (
                    dictionary_bc.value
                    if dictionary_bc
                    else WordDictionary(matched_words or [])
                ),
            )

        def featurize_batch(*columns: pa.Array) -> Columns:
            return {
                "features": list(
                    map(featurize_row, *(column.to_pylist() for column in columns))
                )
            }

        featurized = with_batch_columns(
            findings, inputs, featurize_batch, "features array<double>"
        )
        return featurized.withColumn("features", array_to_vector("features")).drop(
            ROW_ID, "words"
        )


@dataclass(frozen=True)
class SecretModel:
    describer: SecretFeatureExtractor
    forest: RandomForestClassificationModel | None


def find_candidates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source"
) -> DataFrame:
    """Scan each full text and return one row per candidate secret, for classification or labelling.

    The output columns are `doc_id`, `path`, `kind`, the zero-based character offsets `start` and `end`,
    the `value`, and the context `before` and `after` it. The result therefore contains plaintext secrets.

    Null or empty texts have no candidates. Null ids and paths pass through. Duplicate documents each
    produce their own rows, and empty input gives empty output. Other columns are ignored regardless of name.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_batch_chunks(batches):
            texts = enumerate(chunk["text"].fill_null("").to_pylist())
            matches = [
                (row, match)
                for row, content in texts
                for match in sorted(candidates(content))
            ]
            row_indices = pa.array([row for row, _ in matches], pa.int64())
            yield {
                "doc_id": chunk["doc_id"].take(row_indices),
                "path": chunk["path"].take(row_indices),
                **{
                    name: [getattr(match, name) for _, match in matches]
                    for name in Candidate._fields
                },
            }

    texts = docs.select(
        named(doc_id).alias("doc_id"),
        to_valid_utf8(path).alias("path"),
        to_valid_utf8(text).alias("text"),
    )
    schema = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, path string, kind string, start bigint, end bigint, "
        "value string, before string, after string"
    )
    return map_partitions(texts, scan_partition, schema)


def _sample_training_findings(
    findings: DataFrame, n_findings: int, workspace: Workspace
) -> DataFrame:
    """Sample the distinct, valid findings with the lowest hashes. For all other rows, only the hash is shuffled."""
    input_columns = (
        F.coalesce(to_valid_utf8(name), F.lit("")).alias(name)
        for name in _FEATURE_INPUT_COLUMNS
    )
    labelled = workspace.store(
        findings.select(
            *input_columns,
            F.col("is_secret").cast("boolean").cast("double").alias("label"),
        )
    )
    keyed = labelled.dropna().filter("value != ''").withColumn("key", F.xxhash64("*"))
    is_sampled = bottom_k_filter(
        keyed.select("key").distinct(), uniform(F.col("key")), n_findings
    )
    return (
        keyed.filter(is_sampled)
        .distinct()
        .orderBy("key")
        .limit(n_findings)
        .repartition(_TRAINING_TASKS)
    )


def fit_secret_model(
    findings: DataFrame, terms: DataFrame, options: ForestOptions = ForestOptions()
) -> SecretModel:
    """Train a classifier on `find_candidates` output labelled with `is_secret`.

    `terms` is a dictionary with a `term` column. Findings without a value or a label are ignored,
    other nulls are treated as empty strings, and findings are deduplicated. A model trained on no
    findings classifies every candidate as a secret.
    """
    extractor = SecretFeatureExtractor(terms)
    with temporary_workspace(findings.sparkSession, "secret-findings") as workspace:
        featurized = workspace.store(
            extractor.describe(
                _sample_training_findings(findings, options.max_findings, workspace)
            )
        )
        ordered = (
            featurized.orderBy("key")
            .limit(options.max_findings)
            .repartition(_TRAINING_TASKS)
        )
        examples, n_examples = materialize_with_count(
            ordered.select("label", "features")
        )
    if not n_examples:
        return SecretModel(extractor, None)
    classifier = RandomForestClassifier(
        numTrees=options.n_trees, maxDepth=options.max_depth, seed=0
    )
    # Save and reload to drop the training summary: it references the session, which cannot be serialized to tasks.
    model_path = new_scratch_path(findings.sparkSession, "secret-forest")
    classifier.fit(examples.withMetadata("label", _BINARY_LABEL_METADATA)).save(
        model_path
    )
    return SecretModel(extractor, RandomForestClassificationModel.load(model_path))


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    doc_id: str = "doc_id",
    text: str = "text",
    path: str = "source",
) -> DataFrame:
    """Return the output of `find_candidates` with the model's `probability` and the `is_secret` prediction."""
    findings = find_candidates(docs, doc_id, text, path)
    columns = findings.columns
    probability = F.lit(1.0)
    if model.forest:
        findings = model.forest.transform(model.describer.describe(findings))
        probability = vector_to_array("probability")[1]
    return findings.select(
        *columns,
        probability.alias("probability"),
        (probability >= threshold).alias("is_secret"),
    )
