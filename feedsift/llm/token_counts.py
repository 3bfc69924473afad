"""Computes exact token counts in one map-side pass, without shuffling pre-tokens or documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import named
from feedsift.llm.arrays import KeyHashTable, row_sums
from feedsift.llm.batches import (
    Columns,
    iter_batch_chunks,
    map_partitions,
    to_valid_utf8,
    with_batch_columns,
)
from feedsift.llm.tokenization import Tokenizer

_COUNTING_TASKS = 4
_MAX_CACHED_LENGTH = np.iinfo(np.uint8).max


@dataclass(frozen=True)
class TokenCountLookup:
    """Token counts of frequent pre-tokens, keyed by hash. Uses at most 25 bytes per entry."""

    table: KeyHashTable
    lengths: np.ndarray


def build_token_count_lookup(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_entries: int = 2**18,
    sample_docs: int = 10_000,
    text: str = "text",
) -> TokenCountLookup:
    """Build a lookup of up to `max_entries` of the most frequent pre-tokens in a sample of about `sample_docs` documents.

    The lookup is only an optimization: on a miss, the tokenizer produces the same count. It can be
    reused for any corpus that is counted with the same tokenizer.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def find_frequent_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        frequencies: Counter[tuple[int, int]] = Counter()
        for chunk in iter_batch_chunks(batches):
            pre_tokens = tokenizer_bc.value.pre_tokens(chunk["text"])
            distinct = np.unique_all(pre_tokens.hashes())
            lengths = tokenizer_bc.value.cache.lengths(
                pre_tokens[distinct.indices], distinct.values
            )
            entries = zip(distinct.values.view(np.int64).tolist(), lengths.tolist())
            frequencies.update(dict(zip(entries, distinct.counts.tolist())))
            if len(frequencies) > 2 * max_entries:
                frequencies = Counter(dict(frequencies.most_common(max_entries)))
        top_entries = [
            (*entry, count)
            for entry, count in frequencies.most_common(max_entries)
            if count > 1
        ]
        yield dict(
            zip(
                ("key", "length", "uses"),
                np.array(top_entries, np.int64).reshape(-1, 3).T,
            )
        )

    sample = docs.sample(min(1.0, sample_docs / max(docs.count(), 1)), seed=0).select(
        to_valid_utf8(text).alias("text")
    )
    partial_counts = map_partitions(
        sample.repartition(_COUNTING_TASKS),
        find_frequent_pre_tokens,
        "key bigint, length bigint, uses bigint",
    )
    grouped = (
        partial_counts.filter(F.col("length") <= _MAX_CACHED_LENGTH)
        .toArrow()
        .group_by(["key", "length"])
    )
    top_entries = grouped.aggregate([("uses", "sum")]).sort_by(
        [("uses_sum", "descending")]
    )[:max_entries]
    keys = top_entries["key"].to_numpy().view(np.uint64)
    lengths = top_entries["length"].to_numpy().astype(np.uint8)
    return TokenCountLookup(KeyHashTable.of(keys), lengths)


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    lookup: TokenCountLookup | None = None,
    text: str = "text",
) -> DataFrame:
    """Add `n_bytes` (UTF-8 length) and `n_tokens` (excluding BOS and EOS tokens) for each full text.

    Pre-token lengths come from the broadcast `lookup`, which is built from `docs` if not provided.
    Misses fall back to the worker's cache, which calls the tokenizer once per pre-token.

    Null or empty texts have counts of 0. Rows, including duplicates, are counted independently, and
    empty input gives empty output. Other columns pass through unless an output column has the same name.
    """
    lookup = lookup or build_token_count_lookup(docs, tokenizer, text=text)
    state_bc = docs.sparkSession.sparkContext.broadcast((tokenizer, lookup))

    def count_batch(texts: pa.Array) -> Columns:
        worker_tokenizer, worker_lookup = state_bc.value
        pre_tokens = worker_tokenizer.pre_tokens(texts)
        keys = pre_tokens.hashes()
        indices = worker_lookup.table.find(keys)
        is_missing = indices < 0
        lengths = np.empty(len(keys), np.int64)
        lengths[~is_missing] = worker_lookup.lengths[indices[~is_missing]]
        lengths[is_missing] = worker_tokenizer.cache.lengths(
            pre_tokens[is_missing], keys[is_missing]
        )
        return {"n_tokens": row_sums(lengths, pre_tokens.bounds)}

    docs = docs.withColumn(
        "n_bytes", F.zeroifnull(F.octet_length(named(text))).cast("long")
    )
    return with_batch_columns(
        docs, [to_valid_utf8(text)], count_batch, "n_tokens bigint"
    )
