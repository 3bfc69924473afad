"""Detect n-gram overlap between documents and benchmark items to keep test data out of the training set."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import text_digest, floor_div, unique_column_name
from feedsift.llm.arrays import (
    offsets_from_lengths,
    offsets_from_row_ids,
    range_coverage_mask,
    from_lists,
    expand_ranges,
    row_counts,
    row_ids_from_offsets,
    to_list_array,
    to_struct_array,
)
from feedsift.llm.batches import Columns, to_valid_utf8, with_batch_columns
from feedsift.llm.words import TextSlices, TextBuffer, find_flagged_runs
from feedsift.llm.wu_manber import PatternTable
from feedsift.operators.joins import lookup_join
from feedsift.operators.ordering import hash_block, with_running_aggregates
from feedsift.sources.scratch import materialize, materialize_with_metrics

_WORD_BYTES = (string.digits + string.ascii_lowercase).encode() + bytes(
    range(0x80, 0x100)
)
_SPANS_TYPE = (
    "array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"
)
_MATCHES_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {_SPANS_TYPE}, item_ids array<string>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark n-grams of `window` words cover at least `min_percent` of its words.

    Each shard holds up to `shard_bytes` of items, plus at most one more item. A larger benchmark is
    searched in multiple passes, with the same result.
    """

    window: int = 13
    min_percent: int = 5
    shard_bytes: int = 8 * 2**20


def _words(texts: pa.Array) -> TextSlices:
    buffer = TextBuffer.as_bytes(pc.ascii_lower(texts))
    return buffer.runs(buffer.bytes_in(_WORD_BYTES))


class _BenchmarkNgramIndex:
    """Index from distinct n-grams to the benchmark items containing them, with one pattern table per length."""

    def __init__(self, items: pa.Table, ngram_size: int) -> None:
        self.item_ids = items["item_id"].combine_chunks()
        words = _words(items["text"].combine_chunks())
        word_bytes = words.binaries()
        hashes = words.hashes()
        word_ids = word_bytes.dictionary_encode().indices.to_numpy()
        lengths = np.minimum(np.diff(words.bounds), ngram_size)
        self._tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            selected_items = np.flatnonzero(lengths == length)
            rows, starts = expand_ranges(
                words.bounds[selected_items],
                words.bounds[selected_items + 1] - length + 1,
            )
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
            distinct = np.unique_all(
                ngrams.view(f"V{word_ids.itemsize * length}").ravel()
            )
            postings = selected_items[rows[np.argsort(distinct.inverse_indices)]]
            table = PatternTable(word_bytes, hashes, starts[distinct.indices], length)
            self._tables.append(
                (table, postings, offsets_from_lengths(distinct.counts))
            )

    def search(self, words: TextSlices) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the matched words and the ids of the matching items for each text."""
        hashes = words.hashes()
        n_items = len(self.item_ids) + 1
        is_hit = np.zeros(len(words), bool)
        match_keys = np.zeros(0, np.int64)
        for table, postings, offsets in self._tables:
            starts, patterns = table.search(words, hashes)
            is_hit |= range_coverage_mask(starts, starts + table.length, len(words))
            text_indices = np.searchsorted(words.bounds, starts, "right") - 1
            text_indices, patterns = np.divmod(
                np.unique(text_indices * len(offsets) + patterns), len(offsets)
            )
            rows, entries = expand_ranges(offsets[patterns], offsets[patterns + 1])
            match_keys = np.union1d(
                match_keys, text_indices[rows] * n_items + postings[entries]
            )
        text_indices, item_indices = np.divmod(match_keys, n_items)
        return is_hit, to_list_array(
            self.item_ids.take(item_indices),
            offsets_from_row_ids(text_indices, len(words.bounds) - 1),
        )


def _build_match_spans(words: TextSlices, is_hit: np.ndarray) -> pa.ListArray:
    starts, ends = find_flagged_runs(is_hit, words.bounds)
    offsets = np.searchsorted(starts, words.bounds)
    text_indices = row_ids_from_offsets(offsets)
    continuation_offsets = np.flatnonzero(words.texts.continuation_bytes())

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_char_offsets(words.texts.bounds[text_indices])
    spans = to_struct_array(
        first_word=starts - words.bounds[text_indices],
        n_words=ends - starts,
        start=to_char_offsets(words.starts[starts]) - text_starts,
        end=to_char_offsets(words.ends[ends - 1]) - text_starts,
    )
    return to_list_array(spans, offsets)


def _span_word_mask(spans: pa.Array, words: TextSlices) -> np.ndarray:
    spans, offsets = from_lists(spans)
    starts = (
        spans.field("first_word").to_numpy()
        + words.bounds[row_ids_from_offsets(offsets)]
    )
    return range_coverage_mask(
        starts, starts + spans.field("n_words").to_numpy(), len(words)
    )


def _match_shard(
    docs: DataFrame,
    text: Column,
    items: DataFrame,
    ngram_size: int,
    known_spans: Column,
) -> DataFrame:
    """Add the `_MATCHES_SCHEMA` columns for one benchmark shard. Words in `known_spans` also count as matched."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _BenchmarkNgramIndex(items.toArrow(), ngram_size)
    )

    def match_batch(texts: pa.Array, prior_spans: pa.Array) -> Columns:
        words = _words(texts)
        is_hit, item_ids = broadcast_index.value.search(words)
        is_hit |= _span_word_mask(prior_spans, words)
        return {
            "n_words": np.diff(words.bounds),
            "n_hit": row_counts(is_hit, words.bounds),
            "spans": _build_match_spans(words, is_hit),
            "item_ids": item_ids,
        }

    return with_batch_columns(
        docs, [text, known_spans.cast(_SPANS_TYPE)], match_batch, _MATCHES_SCHEMA
    )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        to_valid_utf8("item_id").alias("item_id"), to_valid_utf8("text").alias("text")
    )
    items = items.filter(F.col("text") != "").distinct()
    key = F.xxhash64("item_id", "text")
    size = F.octet_length(F.concat_ws("", "item_id", "text"))
    items = with_running_aggregates(
        items, [], key, hash_block(key), sums={"bytes_before": size}
    )
    items = items.withColumn("shard", floor_div(F.col("bytes_before"), shard_bytes))
    items, max_shard = materialize_with_metrics(items, F.max("shard"))
    return [items.filter(F.col("shard") == shard) for shard in range(max_shard + 1)]


def _matches_by_digest(
    texts: DataFrame, shards: list[DataFrame], ngram_size: int
) -> DataFrame:
    """Return the digest of each text that matches any shard, with a struct of its `spans` and `item_ids`."""

    def find_matches(items: DataFrame) -> DataFrame:
        matches = _match_shard(
            texts, F.col("text"), items, ngram_size, F.lit(None)
        ).filter("n_hit > 0")
        return materialize(
            matches.select(
                text_digest(F.col("text")).alias("digest"), "spans", "item_ids"
            ).distinct()
        )

    merged_cols = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("spans", "item_ids")
    )
    return (
        reduce(DataFrame.union, map(find_matches, shards))
        .groupBy("digest")
        .agg(F.struct(*merged_cols))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    text: str = "text",
) -> DataFrame:
    """Flag the words of each document that match an n-gram of a `benchmark` item (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than `rule.window` words is treated as a single n-gram. Adds `n_words`, `n_hit`,
    `contaminated`, the sorted `item_ids` as strings, and the matched `spans` with zero-based word and
    character offsets.

    A document with null or empty text has no words and is not contaminated; such an item matches
    nothing. An item with a null id still matches but is omitted from `item_ids`. Duplicate items count
    once, and duplicate documents each get a result. Other columns pass through unless an output column
    has the same name. An empty benchmark flags no documents. The documents are not shuffled as long as
    the benchmark fits in one shard.
    """
    first_shard, *other_shards = _shard_benchmark(benchmark, rule.shard_bytes)
    if other_shards:
        digest_col, matches_col = (
            unique_column_name(docs.columns, name) for name in ("_digest", "_known")
        )
        matches = _matches_by_digest(
            docs.select(to_valid_utf8(text).alias("text")), other_shards, rule.window
        )
        docs = lookup_join(
            docs.withColumn(digest_col, text_digest(to_valid_utf8(text))),
            matches.toDF(digest_col, matches_col),
            digest_col,
        )
        docs = _match_shard(
            docs,
            to_valid_utf8(text),
            first_shard,
            rule.window,
            F.col(matches_col)["spans"],
        )
        all_item_ids = F.flatten(
            F.array_compact(F.array("item_ids", F.col(matches_col)["item_ids"]))
        )
        docs = docs.withColumn("item_ids", all_item_ids).drop(digest_col, matches_col)
    else:
        docs = _match_shard(
            docs, to_valid_utf8(text), first_shard, rule.window, F.lit(None)
        )
    n_hit = F.col("n_hit")
    return docs.withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= rule.min_percent * F.col("n_words")),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    text: str = "text",
) -> DataFrame:
    """Return the rows that `find_contamination` does not flag as contaminated, with all columns unchanged."""
    packed = docs.select(F.struct("*").alias("row"), to_valid_utf8(text).alias("text"))
    return (
        find_contamination(packed, benchmark, rule)
        .filter("NOT contaminated")
        .select("row.*")
    )
