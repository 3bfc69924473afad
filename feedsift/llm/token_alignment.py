"""Aligns the tokens of two tokenizers, A and B, by their byte spans in the text.

Alignment is needed to transfer labels, log-probabilities or embeddings from one model's vocabulary
to another's. Two tokens overlap if they share a byte. Token boundaries common to both tokenizers
split a text into groups, the smallest spans that both encode as whole tokens. Within a group,
every A token is linked to every B token.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from feedsift.llm.arrays import (
    offsets_from_lengths,
    expand_ranges,
    row_sums,
    row_ids_from_offsets,
    to_list_array,
    to_struct_array,
)
from feedsift.llm.batches import Columns, to_valid_utf8, with_batch_columns
from feedsift.llm.tokenization import Tokenizer

OUTPUTS = {
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "n_links": "bigint",
    "a_tokens": "array<struct<id: int, start: bigint, end: bigint, group: int>>",
    "b_tokens": "array<struct<id: int, start: bigint, end: bigint, group: int>>",
    "overlaps": "array<struct<a: int, b: int>>",
    "groups": "string",
    "links": "array<struct<a_id: int, b_id: int, n_links: bigint>>",
}

# A chunk's row index and two token ids are packed into one integer sort key.
_ID_BITS = 24
_ID_MASK = 2**_ID_BITS - 1

# A byte-level vocabulary maps these bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def _byte_level_vocab_bytes(
    vocabulary: dict[str, int], added_tokens: dict[int, bytes]
) -> list[bytes]:
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    to_latin1 = {256 + index: byte for index, byte in enumerate(non_printable)}
    entries = {
        token_id: token.translate(to_latin1).encode("latin-1", "ignore")
        for token, token_id in vocabulary.items()
    }
    entries |= added_tokens
    return [entries.get(token_id, b"") for token_id in range(max(entries) + 1)]


def _sentencepiece_vocab_bytes(
    model: sentencepiece.SentencePieceProcessor,
) -> list[bytes]:
    pieces = enumerate(model.id_to_piece(list(range(model.get_piece_size()))))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(n)
            else piece.replace("▁", " ").encode()
        )
        for n, piece in pieces
    ]


def _joined(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate each row's large string or large binary values without copying the data."""
    _, offsets, data = values.buffers()
    row_offsets = np.frombuffer(offsets, np.int64)[bounds]
    return pa.Array.from_buffers(
        values.type, len(bounds) - 1, [None, pa.py_buffer(row_offsets), data]
    )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer that treats special token strings as plain text, with the bytes of each token in `entries`."""

    tokenizer: Tokenizer
    entries: pa.Array

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a byte-level `tokenizers` file (`.json`) or a SentencePiece model (any other extension)."""
        tokenizer = Tokenizer.from_file(path)
        if tokenizer.is_json:
            config = json.loads(tokenizer.content)
            config["added_tokens"] = [
                token for token in config["added_tokens"] if not token["special"]
            ]
            tokenizer = Tokenizer(json.dumps(config).encode(), is_json=True)
            added_tokens = {
                token["id"]: token["content"].encode()
                for token in config["added_tokens"]
            }
            entries = _byte_level_vocab_bytes(config["model"]["vocab"], added_tokens)
        else:
            entries = _sentencepiece_vocab_bytes(
                sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
            )
        if len(entries) > _ID_MASK:
            raise ValueError(f"{path} has more than {_ID_MASK} entries.")
        return cls(tokenizer, pa.array(entries, pa.large_binary()))

    @cached_property
    def lengths(self) -> np.ndarray:
        return pc.binary_length(self.entries).to_numpy()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode each text with a leading space. Return the ids, row offsets and whether each text round-trips exactly."""
        texts = texts.fill_null("")
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        ids, bounds = self.tokenizer.cache.encode(
            prefixed if self.tokenizer.is_json else texts
        )
        is_exact = pc.equal(
            _joined(self.entries.take(ids), bounds), prefixed.cast(pa.large_binary())
        )
        return ids, bounds, is_exact.to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class TokenizerPair:
    a: Vocabulary
    b: Vocabulary

    @cached_property
    def id_names(self) -> pa.Array:
        """Decimal strings for all A ids, then all B ids. Each appears twice: with a comma and with its side's terminator."""
        sides = ((self.a, ",|"), (self.b, ",;"))
        names = [
            f"{token_id}{sep}"
            for vocab, separators in sides
            for token_id in range(len(vocab.entries))
            for sep in separators
        ]
        return pa.array(names, pa.large_string())


class _TokenizedChunk:
    """One tokenizer's tokens for a chunk. The texts are concatenated, so byte offsets increase across the whole chunk."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        ids: np.ndarray,
        bounds: np.ndarray,
        is_valid: np.ndarray,
    ) -> None:
        self.ids = ids[np.repeat(is_valid, np.diff(bounds))].astype(np.int64)
        self.bounds = offsets_from_lengths(np.diff(bounds) * is_valid)
        self.docs = row_ids_from_offsets(self.bounds)
        self.edges = offsets_from_lengths(vocabulary.lengths[self.ids])
        self.starts, self.ends = self.edges[:-1], self.edges[1:]
        self.ends_group = np.zeros(len(self.ids), bool)

    def covering(self, other: _TokenizedChunk) -> np.ndarray:
        """For each token, return the index of the token in `other` that contains its first byte, within the same document."""
        left = pd.DataFrame({"doc": self.docs, "start": self.starts}, copy=False)
        right = pd.DataFrame(
            {"doc": other.docs, "start": other.starts, "at": np.arange(len(other.ids))},
            copy=False,
        )
        return pd.merge_asof(left, right, on="start", by="doc")["at"].to_numpy()

    @cached_property
    def group_bounds(self) -> np.ndarray:
        return np.append(0, np.flatnonzero(self.ends_group) + 1)

    @cached_property
    def groups_before(self) -> np.ndarray:
        return offsets_from_lengths(self.ends_group)

    def distinct_ids(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group, token id and count of each distinct (group, token id) pair."""
        keys, counts = np.unique_counts(self.groups_before[:-1] << _ID_BITS | self.ids)
        return keys >> _ID_BITS, keys & _ID_MASK, counts

    def described(self) -> pa.Array:
        first_indices = self.bounds[self.docs]
        doc_starts = self.edges[first_indices]
        groups = self.groups_before[:-1] - self.groups_before[first_indices]
        tokens = to_struct_array(
            id=self.ids,
            start=self.starts - doc_starts,
            end=self.ends - doc_starts,
            group=groups,
        )
        return to_list_array(tokens, self.bounds)


class _Alignment:
    """The token alignment for a chunk of texts, with one method per column in `OUTPUTS`."""

    def __init__(self, pair: TokenizerPair, texts: pa.Array) -> None:
        (*a_tokens, a_is_exact), (*b_tokens, b_is_exact) = pair.a.encode(
            texts
        ), pair.b.encode(texts)
        self._pair = pair
        a = self._a = _TokenizedChunk(pair.a, *a_tokens, a_is_exact & b_is_exact)
        b = self._b = _TokenizedChunk(pair.b, *b_tokens, a_is_exact & b_is_exact)
        # If two tokens overlap, one starts inside the other. Pairs with the same start are found twice, so deduplicate them.
        b_covering_a = a.covering(b)
        a_covering_b = b.covering(a)
        starts_inside = np.flatnonzero(a.starts[a_covering_b] != b.starts)
        self._in_a = np.concatenate(
            [np.arange(len(a.ids)), a_covering_b[starts_inside]]
        )
        self._in_b = np.concatenate([b_covering_a, starts_inside])
        shared_ends = np.flatnonzero(a.ends[self._in_a] == b.ends[self._in_b])
        a.ends_group[self._in_a[shared_ends]] = b.ends_group[
            self._in_b[shared_ends]
        ] = True
        self._doc_groups = a.groups_before[a.bounds]

    def n_a(self) -> np.ndarray:
        return np.diff(self._a.bounds)

    def n_b(self) -> np.ndarray:
        return np.diff(self._b.bounds)

    def n_groups(self) -> np.ndarray:
        return np.diff(self._doc_groups)

    def n_links(self) -> np.ndarray:
        return row_sums(
            np.diff(self._a.group_bounds) * np.diff(self._b.group_bounds),
            self._doc_groups,
        )

    def a_tokens(self) -> pa.Array:
        return self._a.described()

    def b_tokens(self) -> pa.Array:
        return self._b.described()

    def overlaps(self) -> pa.Array:
        # Overlaps never cross, so sorting each side independently preserves the pairing.
        a_indices = np.sort(self._in_a)
        b_indices = np.sort(self._in_b)
        doc_indices = self._a.docs[a_indices]
        pairs = to_struct_array(
            a=a_indices - self._a.bounds[doc_indices],
            b=b_indices - self._b.bounds[doc_indices],
        )
        return to_list_array(pairs, np.searchsorted(a_indices, self._a.bounds))

    def groups(self) -> pa.Array:
        a = self._a
        b = self._b
        a_vocab_size = len(self._pair.a.entries)
        name_indices = np.empty(len(a.ids) + len(b.ids), np.int64)
        name_indices[np.arange(len(a.ids)) + b.group_bounds[a.groups_before[:-1]]] = (
            2 * a.ids + a.ends_group
        )
        name_indices[
            np.arange(len(b.ids)) + a.group_bounds[1:][b.groups_before[:-1]]
        ] = (2 * (a_vocab_size + b.ids) + b.ends_group)
        return pc.ascii_rtrim(
            _joined(self._pair.id_names.take(name_indices), a.bounds + b.bounds), ";"
        )

    def links(self) -> pa.Array:
        """Count links by multiplying id counts, not enumerating token pairs: a long run of one character is a huge group with few distinct ids."""
        (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = (
            self._a.distinct_ids(),
            self._b.distinct_ids(),
        )
        b_bounds = offsets_from_lengths(np.bincount(b_groups))
        a_indices, b_indices = expand_ranges(b_bounds[a_groups], b_bounds[1:][a_groups])
        keys = (
            (row_ids_from_offsets(self._doc_groups)[a_groups] << _ID_BITS | a_ids)
            << _ID_BITS
        )[a_indices] | b_ids[b_indices]
        pairs, n_links = np.unique_counts(keys)
        extra_links = a_counts[a_indices] * b_counts[b_indices] - 1
        repeated = np.flatnonzero(extra_links)
        np.add.at(
            n_links, np.searchsorted(pairs, keys[repeated]), extra_links[repeated]
        )
        links = to_struct_array(
            a_id=pairs >> _ID_BITS & _ID_MASK, b_id=pairs & _ID_MASK, n_links=n_links
        )
        return to_list_array(
            links,
            np.searchsorted(pairs, np.arange(len(self._doc_groups)) << 2 * _ID_BITS),
        )


def align_tokens(
    docs: DataFrame,
    pair: TokenizerPair,
    outputs: Sequence[str] = tuple(OUTPUTS),
    text: str = "text",
) -> DataFrame:
    """Encode each full text, prefixed with one space, using both tokenizers, and add the requested `outputs`.

    - `n_a`, `n_b`, `n_groups` and `n_links` count tokens, groups and linked token pairs.
    - `a_tokens` and `b_tokens` hold each token's id, byte offsets (counted from the leading space) and group.
    - `overlaps` holds the indices into those two arrays of all token pairs that share a byte.
    - `groups` serializes the ids group by group, as in `a1,a2|b1;a3|b2,b3`.
    - `links` holds the distinct linked id pairs and the number of links for each.

    A text has no tokens if it is null or empty, or if it does not round-trip exactly through both
    tokenizers, for example because one normalizes it. Its counts are then 0 and its other outputs are
    empty. Rows, including duplicates, are aligned independently without a shuffle, and empty input
    gives empty output. Memory use is about 100 bytes per byte of text. Other columns pass through
    unless an output column has the same name.
    """
    if unknown := sorted(set(outputs) - set(OUTPUTS)):
        raise ValueError(
            f"Unknown outputs {unknown}; expected some of {list(OUTPUTS)}."
        )
    pair_bc = docs.sparkSession.sparkContext.broadcast(pair)

    def align_batch(texts: pa.Array) -> Columns:
        alignment = _Alignment(pair_bc.value, texts)
        return {name: getattr(alignment, name)() for name in outputs}

    return with_batch_columns(
        docs,
        [to_valid_utf8(text)],
        align_batch,
        ", ".join(f"`{name}` {OUTPUTS[name]}" for name in outputs),
    )
