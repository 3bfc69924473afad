"""Tests for token alignment against the tokenizer libraries and a pure-Python reference implementation."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise, product

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from feedsift.llm import queries
from feedsift.llm.token_alignment import TokenizerPair, Vocabulary, align_tokens
from feedsift.llm.token_links import count_links, score_links
from feedsift.llm.tokenization import tokenizer_path
from feedsift.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_doc_rows,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.llm.losses import losing_shuffle_output
from tests.support import collect_multiset, sample_dir

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


@cache
def libraries():
    tokenizer_a = tokenizers.Tokenizer.from_file(tokenizer_path(A))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(B)
    )


def get_aligned_tokens(text):
    """Return a list of (token ID, start, end, group) tuples for each of the two tokenizers."""
    tokenizer_a, tokenizer_b = libraries()
    a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(tokenizer_b.id_to_piece, b_ids))
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [], []
    # Byte-level BPE tokens have one character per byte, so len() gives their byte length.
    offsets = [
        list(accumulate(map(len, tokens), initial=0))
        for tokens in (a_encoding.tokens, b_bytes)
    ]
    shared_boundaries = set(offsets[0]) & set(offsets[1])
    group_ids = [
        accumulate((end in shared_boundaries for end in side_offsets[1:]), initial=0)
        for side_offsets in offsets
    ]
    return [
        [
            (token_id, *span, group_id)
            for token_id, span, group_id in zip(
                ids, pairwise(side_offsets), side_group_ids
            )
        ]
        for ids, side_offsets, side_group_ids in zip(
            (a_encoding.ids, b_ids), offsets, group_ids
        )
    ]


def groups_of(text):
    groups = {}
    for side, tokens in enumerate(get_aligned_tokens(text)):
        for token_id, *_, group_id in tokens:
            groups.setdefault(group_id, ([], []))[side].append(token_id)
    return list(groups.values())


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def links_of(groups):
    return Counter(link for group in groups for link in product(*group))


def expected_summaries(texts):
    """Return the expected (n_a, n_b, n_groups, n_links, n_best, count_sum, formatted groups) for each text."""
    groups_per_text = list(map(groups_of, texts))
    links_per_text = list(map(links_of, groups_per_text))
    max_doc_freq = Counter()
    doc_freq = Counter(link for links in links_per_text for link in links)
    for (a_id, _), count in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)
    return [
        (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                occurrences
                for link, occurrences in links.items()
                if doc_freq[link] == max_doc_freq[link[0]]
            ),
            sum(occurrences * doc_freq[link] for link, occurrences in links.items()),
            format_groups(groups),
        )
        for groups, links in zip(groups_per_text, links_per_text)
    ]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair(
        Vocabulary.from_file(tokenizer_path(A)), Vocabulary.from_file(tokenizer_path(B))
    )


def test_alignment_matches_reference_on_edge_case_texts(spark, pair):
    rng = random.Random(0)
    fragments = [
        *" \n\t\x00\xa0é東🙂ß.1\u0301",
        "  ",
        "the",
        "ing",
        "'s",
        "<s>",
        "<|endoftext|>",
        "<0x41>",
        "xxxxx",
        "====",
    ]
    texts = [
        None,
        "",
        " ",
        "a▁b",
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)),
    ]
    aligned_df = align_tokens(documents(spark, make_doc_rows(texts)), pair)
    for text, row in zip(texts, sorted(aligned_df.collect()), strict=True):
        (a_tokens, b_tokens), groups = get_aligned_tokens(text), groups_of(text)
        assert (list(map(tuple, row.a_tokens)), list(map(tuple, row.b_tokens))) == (
            a_tokens,
            b_tokens,
        )
        expected_overlaps = [
            (i, j)
            for i, a in enumerate(a_tokens)
            for j, b in enumerate(b_tokens)
            if a[1] < b[2] and b[1] < a[2]
        ]
        assert list(
            map(tuple, row.overlaps)
        ) == expected_overlaps and row.groups == format_groups(groups)
        assert {link[:2]: link.n_links for link in row.links} == links_of(groups)
    assert "Exchange" not in get_physical_plan(aligned_df)


def test_edge_case_rows_and_large_groups_are_scored_with_corpus_wide_counts(
    spark, pair, any_size
):
    rows = [*EDGE_CASE_ROWS, *make_doc_rows(["a▁b", "er" * 1000, "a" + "=" * 3000])]
    aligned_df = align_tokens(with_conflicting_columns(documents(spark, rows)), pair)
    scored_df = score_links(aligned_df, count_links(aligned_df))
    columns = (
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups",
        "_salt",
    )
    expected = expected_summaries([row[1] for row in rows])
    assert collect_multiset(scored_df.select(*columns)) == Counter(
        (row[0], *summary, "extra") for row, summary in zip(rows, expected)
    )
    assert any(n_links > 100 * (n_a + n_b) for n_a, n_b, _, n_links, *_ in expected)


def test_empty_corpus_yields_no_link_counts(spark, pair, any_size):
    empty_df, non_empty_df = (
        align_tokens(documents(spark, rows), pair, ["links"])
        for rows in ([], make_doc_rows(["one", None]))
    )
    link_counts = count_links(empty_df)
    assert score_links(empty_df, link_counts).collect() == []
    assert collect_multiset(
        score_links(non_empty_df, link_counts).select("n_best", "count_sum")
    ) == {(0, 0): 2}


def test_query_matches_reference_despite_shuffle_output_loss(spark):
    data_dir = sample_dir("sf0.01")
    docs = pq.read_table(table_path(data_dir, "documents")).to_pydict()
    with losing_shuffle_output(spark):
        actual = collect_multiset(queries.token_alignments(spark, data_dir))
    assert actual == Counter(
        (doc_id, *counts, groups and hashlib.sha256(groups.encode()).hexdigest())
        for doc_id, (*counts, groups) in zip(
            docs["doc_id"], expected_summaries(docs["text"])
        )
    )
