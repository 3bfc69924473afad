"""Tests for the array helpers shared by all operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedsift.llm.arrays import KeyHashTable, splitmix64
from feedsift.llm.batches import chunk_slices
from feedsift.llm.sampling import SampleLimit, balanced_sample
from feedsift.llm.words import tokenize_letters, tokenize_whitespace
from tests.llm import brute_force
from tests.support import collect_multiset, table


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\0é🙂 \n\x1c", max_size=40), min_size=1))
def test_tokenize_whitespace_splits_each_text_and_hashes_whole_words(texts):
    words = tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in brute_force.split_words(text)]
    assert (
        words.strings()
        == expected
        == [word.decode() for word in words.binaries().to_pylist()]
    )
    assert np.diff(words.bounds).tolist() == [
        len(brute_force.split_words(text)) for text in texts
    ]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_tokenize_letters_lowercases_and_keeps_combining_marks():
    words = tokenize_letters(pa.array(["L'ÉTÉ 2024: हिन्दी", None, "42 ́", "́a"]))
    assert words.strings() == ["l", "été", "हिन्दी", "́a"]
    assert np.diff(words.bounds).tolist() == [3, 0, 0, 1]


def test_hash_table_assigns_sequential_ids_despite_collisions():
    keys = np.concatenate(
        [splitmix64(np.arange(500)), np.arange(100, dtype=np.uint64) << 32]
    )
    hash_table = KeyHashTable(len(keys))
    hash_table.add(keys[:550])
    assert hash_table.find(keys).tolist() == [*range(550), *[-1] * 50]
    assert KeyHashTable.of(keys[:0]).find(keys[:2]).tolist() == [-1, -1]


def test_chunk_slices_cover_all_rows_and_split_after_long_text():
    assert list(chunk_slices(pa.array(["a", None, "b" * 2**21, "c"]))) == [
        slice(0, 3),
        slice(3, 4),
    ]
    assert list(chunk_slices(pa.array([], pa.string()))) == []


def test_samples_are_balanced_bounded_and_independent_of_partitioning(spark):
    rows = [("common", f"text {i:04}") for i in range(2000)] + [
        ("rare", "text rare")
    ] * 50
    labelled_df = table(
        spark, "label string, text string", [*rows, (None, "text"), ("rare", None)]
    )
    sample = collect_multiset(
        balanced_sample(labelled_df, SampleLimit(21, 10_000)).select(
            "label", "text", "weight"
        )
    )
    assert sample.total() == 21 and ("rare", "text rare", 1.0) in sample
    assert {weight for label, _, weight in sample if label == "common"} == {100.0}
    byte_limited_df = balanced_sample(
        labelled_df.repartition(5), SampleLimit(1000, 21 * 9)
    )
    assert collect_multiset(byte_limited_df.select("label", "text", "weight")) == sample
