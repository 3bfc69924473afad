"""Corpus-level statistics for `token_alignment` links: document frequencies of id pairs and per-row link scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import unique_column_name
from feedsift.llm.arrays import KeyHashTable, from_lists, splitmix64, row_sums
from feedsift.llm.batches import Columns, map_partitions, with_batch_columns
from feedsift.operators.joins import lookup_join, salted_join
from feedsift.settings import BROADCAST_BYTES
from feedsift.sources.scratch import persist_to_scratch

# Each task pre-aggregates this many pairs at a time, so a frequent pair adds few rows to the shuffle.
_PAIRS_PER_FLUSH = 2**22
_BYTES_PER_LOOKUP_ENTRY = 32


def _pack_pair_keys(
    a_ids: pa.Array | pa.ChunkedArray, b_ids: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    return a_ids.to_numpy().astype(np.int64) << 32 | b_ids.to_numpy()


def _count_pairs_in_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def count_pairs(key_arrays: list[np.ndarray]) -> Columns:
        keys, n_docs = np.unique_counts(np.concatenate(key_arrays))
        return {"a_id": keys >> 32, "b_id": keys & 0xFFFFFFFF, "n_docs": n_docs}

    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(_pack_pair_keys(*(from_lists(ids)[0] for ids in batch.columns)))
        n_buffered += len(buffer[-1])
        if n_buffered >= _PAIRS_PER_FLUSH:
            yield count_pairs(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield count_pairs(buffer)


def count_links(aligned: DataFrame) -> DataFrame:
    """Return materialized counts for each linked (`a_id`, `b_id`) pair: `n_docs` is the number of rows whose `links` contain it.

    `is_best` marks the most frequent pairs for each A id, including ties. Together they map A's vocabulary
    to B's. Duplicate rows are each counted, null `links` are treated as empty, and empty input gives empty output.
    """
    ids = aligned.select("links.a_id", "links.b_id")
    partial_counts = map_partitions(
        ids, _count_pairs_in_partition, "a_id int, b_id int, n_docs bigint"
    )
    counts = persist_to_scratch(
        partial_counts.groupBy("a_id", "b_id").agg(F.sum("n_docs").alias("n_docs")),
        "link-counts",
    )
    with_max = lookup_join(
        counts, counts.groupBy("a_id").agg(F.max("n_docs").alias("highest")), "a_id"
    )
    return with_max.select(
        "a_id", "b_id", "n_docs", (F.col("n_docs") == F.col("highest")).alias("is_best")
    )


def _score_with_broadcast(aligned: DataFrame, counts: pa.Table) -> DataFrame:
    pair_table = KeyHashTable.of(
        splitmix64(_pack_pair_keys(counts["a_id"], counts["b_id"]))
    )
    # A lookup miss returns index -1, so append a zero as the default value.
    pair_stats = [
        np.append(counts[name].to_numpy(), False) for name in ("n_docs", "is_best")
    ]
    lookup_bc = aligned.sparkSession.sparkContext.broadcast((pair_table, *pair_stats))

    def score_batch(*list_columns: pa.Array) -> Columns:
        table, n_docs, is_best = lookup_bc.value
        (n_links, offsets), (a_ids, _), (b_ids, _) = map(from_lists, list_columns)
        indices = table.find(splitmix64(_pack_pair_keys(a_ids, b_ids)))
        n_links = n_links.to_numpy()
        return {
            "n_best": row_sums(n_links * is_best[indices], offsets),
            "count_sum": row_sums(n_links * n_docs[indices], offsets),
        }

    inputs = [F.col("links")[field] for field in ("n_links", "a_id", "b_id")]
    return with_batch_columns(
        aligned, inputs, score_batch, "n_best bigint, count_sum bigint"
    )


def _score_with_join(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    row_id_col = unique_column_name(aligned.columns, "_row")
    with_ids = persist_to_scratch(
        aligned.drop("n_best", "count_sum").withColumn(
            row_id_col, F.monotonically_increasing_id()
        ),
        "aligned",
    )
    links = salted_join(
        with_ids.select(row_id_col, F.inline("links")),
        counts,
        ["a_id", "b_id"],
        "inner",
    )
    n_best = F.sum(F.when(F.col("is_best"), F.col("n_links"))).alias("n_best")
    scores = links.groupBy(row_id_col).agg(
        n_best, F.sum(F.col("n_links") * F.col("n_docs")).alias("count_sum")
    )
    return (
        with_ids.join(scores, row_id_col, "left")
        .fillna({"n_best": 0, "count_sum": 0})
        .drop(row_id_col)
    )


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add `n_best`, the number of a row's links marked `is_best`, and `count_sum`, the sum of `n_docs` over its links.

    `counts` is the output of `count_links` for this or another corpus. Missing pairs and rows without
    links score 0. `counts` is broadcast if its measured size is within `BROADCAST_BYTES`; otherwise it is
    joined to the exploded links, with hot keys salted. Other columns pass through unless an output column
    has the same name.
    """
    if counts.count() * _BYTES_PER_LOOKUP_ENTRY <= BROADCAST_BYTES.of(
        aligned.sparkSession
    ):
        return _score_with_broadcast(aligned, counts.toArrow())
    return _score_with_join(aligned, counts)
