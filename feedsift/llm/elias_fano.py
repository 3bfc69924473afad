"""Encode sorted integers in about `2 + log2(mean gap)` bits each, with random access (Elias 1974, Fano 1971)."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from feedsift.llm.arrays import offsets_from_lengths, expand_ranges

# Little-endian header: magic bytes, value count, low bits per value, and byte length of the high bit vector.
_HEADER = struct.Struct("<4sIBI")
_MAGIC = b"EF01"

_ONES_PER_SAMPLE = 256


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded integer sequence.

    Value `i` stores its lowest `low_bits` bits in `lows` and sets bit `i + (value >> low_bits)` of `highs`.
    `samples` holds the 32-bit position of every 256th set bit, so `select` only scans between adjacent samples.
    """

    size: int
    low_bits: int
    samples: np.ndarray
    highs: np.ndarray
    lows: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of 1 to 2**30 non-negative integers."""
        if not 0 < len(values) <= 2**30 or np.diff(values, prepend=0).min() < 0:
            raise ValueError(
                "Expected from 1 to 2**30 ascending values that are not negative."
            )
        low_bits = max(int(values[-1]) // len(values), 1).bit_length() - 1
        positions = (values >> low_bits) + np.arange(len(values))
        highs = np.zeros(positions[-1] + 1, bool)
        highs[positions] = True
        lows = (values[:, None] >> np.arange(low_bits) & 1).astype(bool)
        return cls(
            len(values),
            low_bits,
            positions[::_ONES_PER_SAMPLE].astype("<u4"),
            _pack_bits(highs),
            _pack_bits(lows.ravel()),
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(_MAGIC, self.size, self.low_bits, len(self.highs))
        return (
            header + self.samples.tobytes() + self.highs.tobytes() + self.lows.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        magic, size, low_bits, high_bytes = _HEADER.unpack_from(data)
        sample_bytes = 4 * -(-size // _ONES_PER_SAMPLE)
        low_bytes = -(-size * low_bits // 8)
        if (
            magic != _MAGIC
            or len(data) != _HEADER.size + sample_bytes + high_bytes + low_bytes
        ):
            raise ValueError("This is not a whole Elias-Fano sequence.")
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        samples, highs, lows = np.split(body, [sample_bytes, sample_bytes + high_bytes])
        return cls(size, low_bits, samples.view("<u4"), highs, lows)

    def _set_bits(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given ranks, scanning each needed block between samples once."""
        blocks, block_indices = np.unique_inverse(ranks // _ONES_PER_SAMPLE)
        is_last = blocks + 1 == len(self.samples)
        ends = np.where(
            is_last,
            8 * len(self.highs),
            self.samples.take(blocks + 1, mode="clip").astype(np.int64),
        )
        rows, positions = expand_ranges(self.samples[blocks].astype(np.int64), ends)
        is_set = self.highs[positions >> 3] >> (positions & 7) & 1 == 1
        block_offsets = offsets_from_lengths(
            np.bincount(rows[is_set], minlength=len(blocks))
        )
        return positions[is_set][
            block_offsets[block_indices] + ranks % _ONES_PER_SAMPLE
        ]

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given zero-based indices."""
        if len(indices) and not 0 <= indices.min() <= indices.max() < self.size:
            raise IndexError(f"The sequence has {self.size} values.")
        shifts = np.arange(self.low_bits)
        positions = indices[:, None] * self.low_bits + shifts
        lows = ((self.lows[positions >> 3] >> (positions & 7) & 1) << shifts).sum(
            axis=1
        )
        return (self._set_bits(indices) - indices) << self.low_bits | lows
