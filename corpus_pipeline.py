"""Turn raw documents into token files in training order: `spark-submit corpus_pipeline.py DATA_DIR OUTPUT`.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing `labels` and
`benchmark`. Its result is materialized as Parquet and read back as the next stage's `docs`, so losing
an executor recomputes at most part of one stage.

Every stage returns empty output for empty input and uses tens of bytes of memory per byte of text.
All stages except the last pass extra columns through unchanged, regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from feedsift.llm.curriculum import mix_documents
from feedsift.llm.decontamination import drop_contaminated
from feedsift.llm.jaccard_join import drop_near_duplicates
from feedsift.llm.quality import drop_low_quality, fit_quality_model
from feedsift.llm.queries import (
    EOS_TOKEN_ID,
    TRAINING_TOKENIZER,
    diverging_schedule,
    read_side_table,
)
from feedsift.llm.token_store import read_tokens, write_tokens_as_stored
from feedsift.llm.tokenization import Tokenizer, tokenizer_path
from feedsift.session import build_session
from feedsift.sources.scratch import new_scratch_path, temporary_workspace
from feedsift.sources.tables import repartition_if_small, table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or are outliers relative to those labelled good.

    Null and empty texts are dropped. Texts are never truncated, and duplicate rows are evaluated independently.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read_side_table(spark, sf_dir, "labels"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Duplicate rows are kept once. Null ids sort last, and ties on id are broken by a hash of the text.
    Null and empty texts match nothing and are kept. Texts are never truncated.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text.

    Null and empty texts are kept. Texts are never truncated, and duplicate rows are checked independently.
    """
    return drop_contaminated(docs, read_side_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to its source's weight, in training order.

    Null and empty texts are never sampled, and long texts are never truncated. Duplicate rows count as
    one document, a null source is treated as its own source, and ties in time are broken by id.
    """
    return mix_documents(docs, diverging_schedule())


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write a token store in the stored order of the mix, and return metadata for each document in it.

    Every row, including duplicates, is encoded in full as a separate document. A null or empty text is
    encoded as just the EOS token.
    """
    path = output or new_scratch_path(spark, "token-store")
    write_tokens_as_stored(
        docs,
        path,
        Tokenizer.from_file(tokenizer_path(TRAINING_TOKENIZER)),
        EOS_TOKEN_ID,
    )
    return read_tokens(spark, path, with_ids=False)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", remove_near_copies),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to `documents`. The token store goes to `output`, or to a new shared folder.

    Returns a row per use of a document: `doc_id`, `start`, `n_tokens` and `ids_crc32`. Null and empty
    texts go in the first stage, and repeated rows in the second. Null ids and sources stay. Extra
    columns pass through every stage but the last, whatever their names. No rows give an empty store.
    """
    *filter_stages, (_, write_stage) = STAGES
    path = table_path(sf_dir, "documents")
    docs = repartition_if_small(spark.read.parquet(path), path)
    with temporary_workspace(spark, "corpus-pipeline") as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return write_stage(spark, docs, sf_dir, output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files in training order."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token store")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output)
