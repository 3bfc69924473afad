"""Tests for token counts and token files against the tokenizer libraries."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedsift.llm.elias_fano import EliasFano
from feedsift.llm.stretches import build_file_splits
from feedsift.llm.token_counts import count_tokens, build_token_count_lookup
from feedsift.llm.token_store import (
    ShardReader,
    read_tokens,
    write_tokens,
    write_tokens_as_stored,
)
from feedsift.llm.tokenization import PreTokenCache, Tokenizer, tokenizer_path
from feedsift.settings import configured
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_doc_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.losses import losing_shuffle_output
from tests.support import make_arrow_table, collect_multiset

WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"
ROWS = [*EDGE_CASE_ROWS, *make_doc_rows(generate_text(seed, 50) for seed in range(30))]


def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def _encode_texts(cache: PreTokenCache, texts: list[str]) -> list[list[int]]:
    ids, offsets = cache.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [WORDS, PIECES, BYTES])
def test_pre_token_encoding_matches_full_text_encoding_with_small_cache(name):
    rng = random.Random(0)
    fragments = [
        *"    \n\t\r\v\x1c\x85\xa0 　▁.,'-12ΣİßǰJ̌́東🙂",
        "the",
        "It's",
        "'LL",
        "<s>",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(4000)]
    texts += [f"a{char}b {char} {char}{char}'s" for char in map(chr, range(0x500))]
    tokenizer = _tokenizer(name)
    cache = PreTokenCache(tokenizer, capacity=300)
    encoded = [
        ids
        for start in range(0, len(texts), 150)
        for ids in _encode_texts(cache, texts[start : start + 150])
    ]
    assert tokenizer.respects_words and encoded == brute_force.encode_texts(name, texts)


def test_falls_back_to_full_text_encoding_when_tokenizer_merges_across_spaces():
    model = tokenizers.models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])
    tokenizer = Tokenizer(tokenizers.Tokenizer(model).to_str().encode(), is_json=True)
    assert not tokenizer.respects_words and _encode_texts(
        tokenizer.cache, ["a a", None]
    ) == [[2, 0], []]


@pytest.mark.parametrize(
    "name, max_entries", [(PIECES, 2**18), (PIECES, 0), (BYTES, 20)]
)
def test_token_counts_match_library_for_any_lookup_size(spark, name, max_entries):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    tokenizer = _tokenizer(name)
    lookup = build_token_count_lookup(docs_df, tokenizer, max_entries)
    assert min(max_entries, 20) <= lookup.table.size <= max_entries
    counts_df = count_tokens(docs_df, tokenizer, lookup)
    expected = zip(ROWS, brute_force.encode_texts(name, [text for _, text, _ in ROWS]))
    assert collect_multiset(
        counts_df.select("doc_id", "n_bytes", "n_tokens")
    ) == Counter(
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text, _), ids in expected
    )
    assert "Exchange" not in get_physical_plan(counts_df)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 5) | st.integers(0, 2**40), min_size=1), st.integers(1, 40)
)
def test_elias_fano_round_trips_with_random_access(gaps, repeats):
    values = np.cumsum(gaps * repeats)
    indices = np.random.default_rng(0).permutation(len(values))
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert encoded.select(indices).tolist() == values[indices].tolist()


def test_elias_fano_is_compact_and_rejects_invalid_input():
    values = np.cumsum(np.random.default_rng(0).integers(1, 2048, 100_000))
    encoded = EliasFano.encode(values)
    assert 8 * len(encoded.to_bytes()) / len(values) < 12.2
    with pytest.raises(ValueError, match="whole"):
        EliasFano.from_bytes(encoded.to_bytes()[:-1])
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(values[::-1])
    with pytest.raises(IndexError):
        encoded.select(np.array([len(values)]))


def test_token_store_returns_all_documents_in_id_order(spark, tmp_path):
    path = tmp_path / "token store"
    write_tokens(
        with_conflicting_columns(documents(spark, ROWS)).repartition(3),
        str(path),
        _tokenizer(WORDS),
        end_id=2,
    )
    stored = read_tokens(spark, str(path)).orderBy("start").collect()
    expected = zip(ROWS, brute_force.encode_texts(WORDS, [text for _, text, _ in ROWS]))
    assert Counter((row.doc_id, *row.ids) for row in stored) == Counter(
        (row[0], *ids, 2) for row, ids in expected
    )
    assert [row.doc_id for row in stored] == [
        *sorted(row[0] for row in ROWS if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    assert all(
        row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.ids))
        for row in stored
    )
    ids_on_disk = np.concatenate(
        [np.fromfile(file, "<u2") for file in sorted(path.glob("*.ids"))]
    )
    assert ids_on_disk.tolist() == [token for row in stored for token in row.ids]
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, ROWS), str(path), _tokenizer(WORDS), end_id=2)


def test_shards_follow_custom_order_and_support_random_access(spark, tmp_path):
    texts = [generate_text(seed, 12_000) for seed in range(40)]
    docs_df = documents(spark, make_doc_rows(texts))
    write_tokens(
        docs_df,
        str(tmp_path),
        _tokenizer(PIECES),
        end_id=70_000,
        order=[-F.col("doc_id")],
        shard_tokens=1,
    )
    # An orphaned file from a failed task is not in the manifest, so it must be ignored.
    (tmp_path / "shard-0000000-00000-lost.ids").write_bytes(b"cut off")
    stored = (
        read_tokens(spark, str(tmp_path), with_ids=False).orderBy("start").collect()
    )
    assert [row.doc_id for row in stored] == list(range(39, -1, -1))
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    shards = spark.read.parquet(str(tmp_path / "manifest")).orderBy("start").collect()
    reader = ShardReader(tmp_path.as_uri(), shards[0].name, shards[0].id_bytes)
    assert len(shards) > 3 and reader[1].tolist() == [
        *brute_force.encode_texts(PIECES, [texts[38]])[0],
        70_000,
    ]


@pytest.fixture
def stored_table(spark, tmp_path):
    """Yield randomly ordered rows and their Parquet table, with an empty file, many splits and unpadded part numbers."""
    rows = [
        *EDGE_CASE_ROWS,
        *make_doc_rows(generate_text(seed, 400) for seed in range(90)),
    ]
    random.Random(0).shuffle(rows)
    table_dir = tmp_path / "table"
    table_dir.mkdir()
    for part_no, part_rows in {
        2: rows[:10],
        9: [],
        10: rows[10:70],
        200: rows[70:],
    }.items():
        arrow_table = make_arrow_table(
            "documents",
            [(doc_id, text, None, source, None) for doc_id, text, source in part_rows],
        )
        conflicting_table = arrow_table.rename_columns(
            {"lang": "stretch", "source": "_metadata", "n_chars": "row_index"}
        )
        pq.write_table(
            conflicting_table, table_dir / f"part-{part_no}.parquet", row_group_size=4
        )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "24k",
        "spark.sql.files.maxPartitionNum": "3",
    }
    with configured(spark, small_split_conf):
        yield rows, spark.read.parquet(str(table_dir))


@pytest.mark.parametrize(
    "disturb", [lambda df: df, lambda df: df.repartition(3)], ids=["as read", "moved"]
)
def test_token_store_preserves_source_table_order(
    spark, tmp_path, stored_table, disturb
):
    rows, docs_df = stored_table
    write_tokens_as_stored(
        disturb(docs_df), str(tmp_path / "tokens"), _tokenizer(WORDS), end_id=2
    )
    stored = read_tokens(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    expected = zip(rows, brute_force.encode_texts(WORDS, [text for _, text, _ in rows]))
    assert [(row.doc_id, *row.ids) for row in stored] == [
        (row[0], *ids, 2) for row, ids in expected
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]


def test_filtered_rows_keep_source_order_despite_shuffle_output_loss(
    spark, tmp_path, stored_table
):
    rows, docs_df = stored_table
    with losing_shuffle_output(spark):
        write_tokens_as_stored(
            docs_df.filter("doc_id % 3 > 0"),
            str(tmp_path / "tokens"),
            _tokenizer(WORDS),
            end_id=2,
        )
    stored = (
        read_tokens(spark, str(tmp_path / "tokens"), with_ids=False)
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in stored] == [
        doc_id for doc_id, _, _ in rows if doc_id and doc_id % 3
    ]


def test_file_splits_are_built_without_shuffle(stored_table):
    splits_df = build_file_splits(stored_table[1], "doc_id", "text")
    assert "Exchange" not in get_physical_plan(splits_df)
    assert splits_df.select("stretch").distinct().count() > max(
        4, splits_df.rdd.getNumPartitions()
    )


def test_empty_table(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), _tokenizer(WORDS), end_id=2)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    assert count_tokens(documents(spark, []), _tokenizer(PIECES)).collect() == []
