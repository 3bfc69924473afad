"""Vectorized word tokenization. Words are slices of one shared buffer, which avoids per-word Python overhead."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedsift.llm.arrays import (
    offsets_from_lengths,
    splitmix64,
    expand_ranges,
    row_sums,
)

WHITE_SPACE = b" \t\n\v\f\r"

_BYTE_MASKS = np.array([2 ** (8 * length) - 1 for length in range(9)], np.uint64)
_ENCODINGS = {1: "utf-8", 4: "utf-32-le"}


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated texts, stored as UTF-8 bytes or code points. Null texts are treated as empty."""

    units: np.ndarray
    bounds: np.ndarray

    @classmethod
    def as_bytes(cls, texts: pa.Array) -> TextBuffer:
        texts = texts.fill_null("").cast(pa.large_string())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(
            np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def as_code_points(cls, texts: pa.Array) -> TextBuffer:
        concatenated = cls.as_bytes(texts).units.tobytes().decode()
        offsets = offsets_from_lengths(pc.utf8_length(texts).fill_null(0).to_numpy())
        return cls(
            np.frombuffer(concatenated.encode(_ENCODINGS[4]), np.uint32), offsets
        )

    def bytes_in(self, byte_values: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in `byte_values`."""
        lookup_table = bytes(value in byte_values for value in range(256))
        return np.frombuffer(self.units.tobytes().translate(lookup_table), bool)

    def continuation_bytes(self) -> np.ndarray:
        """Return a mask of the UTF-8 continuation bytes."""
        return self.units & 0xC0 == 0x80

    def cut_at(self, positions: np.ndarray) -> TextSlices:
        """Split the texts before each of the given positions."""
        is_boundary = np.zeros(len(self.units) + 1, bool)
        is_boundary[positions] = is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        return TextSlices(self, boundaries[:-1], boundaries[1:])

    def runs(self, mask: np.ndarray) -> TextSlices:
        """Return the maximal runs within each text where `mask` is true."""
        return TextSlices(self, *find_flagged_runs(mask, self.bounds))


@dataclass(frozen=True)
class TextSlices:
    """Non-empty slices of a `TextBuffer`."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: np.ndarray | slice) -> TextSlices:
        return TextSlices(self.texts, self.starts[index], self.ends[index])

    @cached_property
    def bounds(self) -> np.ndarray:
        """Offsets that group the slices by text. Requires the slices to be sorted by position."""
        return np.searchsorted(self.starts, self.texts.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each slice's full content, read in 8-byte blocks."""
        units = self.texts.units
        padded = np.concatenate([units.view(np.uint8), np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        starts = self.starts * units.itemsize
        lengths = (self.ends - self.starts) * units.itemsize
        hashes = splitmix64(
            uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_rows = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_rows] - 1) // 8
        rows, block_indices = expand_ranges(
            np.ones_like(n_tail_blocks), n_tail_blocks + 1
        )
        rows = long_rows[rows]
        byte_offsets = 8 * block_indices
        tail_blocks = (
            uint64_view[starts[rows] + byte_offsets]
            & _BYTE_MASKS[np.minimum(lengths[rows] - byte_offsets, 8)]
        )
        hashes[long_rows] += row_sums(
            splitmix64(tail_blocks ^ splitmix64(block_indices)),
            offsets_from_lengths(n_tail_blocks),
            np.uint64,
        )
        return splitmix64(hashes)

    def binaries(self) -> pa.Array:
        units = self.texts.units
        offsets = offsets_from_lengths(self.ends - self.starts) * units.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(units[expand_ranges(self.starts, self.ends)[1]]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def strings(self) -> list[str]:
        units = memoryview(self.texts.units)
        encoding = _ENCODINGS[self.texts.units.itemsize]
        return [
            str(units[start:end], encoding)
            for start, end in zip(self.starts.tolist(), self.ends.tolist())
        ]


def find_flagged_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values in `mask`, split at the row `offsets`."""
    is_boundary = np.zeros(len(mask) + 1, bool)
    is_boundary[1:-1] = mask[1:] != mask[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_indices = np.flatnonzero(mask[boundaries[:-1]])
    return boundaries[run_indices], boundaries[run_indices + 1]


def tokenize_whitespace(texts: pa.Array) -> TextSlices:
    """Split texts on ASCII whitespace."""
    buffer = TextBuffer.as_bytes(texts)
    return buffer.runs(~buffer.bytes_in(WHITE_SPACE))


@cache
def _build_unicode_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables indexed by code point.

    The first maps letters and marks to lowercase and everything else to a space. The second flags letters.
    """
    characters = map(chr, range(sys.maxunicode + 1))
    categories = np.frombuffer(
        "".join(map(unicodedata.category, characters))[::2].encode(), "S1"
    )
    lowercase_table = np.full(len(categories), ord(" "), np.uint32)
    letters_and_marks = np.flatnonzero((categories == b"L") | (categories == b"M"))
    lowercase_table[letters_and_marks] = [
        ord(chr(code_point).lower()[0]) for code_point in letters_and_marks.tolist()
    ]
    return lowercase_table, categories == b"L"


def tokenize_letters(texts: pa.Array) -> TextSlices:
    """Extract runs of letters and their marks, in any script, as lowercase code points.

    Each word has a space on both sides in the underlying buffer.
    """
    lowercase_table, is_letter = _build_unicode_tables()
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    code_points = TextBuffer.as_code_points(
        pc.binary_join_element_wise(space, texts, space, empty)
    )
    normalized = TextBuffer(lowercase_table.take(code_points.units), code_points.bounds)
    words = normalized.runs(normalized.units != ord(" "))
    has_letter = is_letter[normalized.units[words.starts]]
    leading_mark_rows = np.flatnonzero(~has_letter)
    rows, positions = expand_ranges(
        words.starts[leading_mark_rows], words.ends[leading_mark_rows]
    )
    has_letter[leading_mark_rows[rows[is_letter[normalized.units[positions]]]]] = True
    return words[has_letter]


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Combine the `length` consecutive hashes at each start index into one n-gram hash."""
    ngram_hashes = hashes[starts]
    for offset in range(1, length):
        ngram_hashes = splitmix64(ngram_hashes) + hashes[starts + offset]
    return ngram_hashes


def window_starts(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row id and start index of every sliding window of `length` items that fits within one row."""
    return expand_ranges(
        offsets[:-1], np.maximum(offsets[1:] - length + 1, offsets[:-1])
    )
