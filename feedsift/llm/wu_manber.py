"""Wu-Manber multi-pattern search (1994) over word tokens instead of characters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedsift.llm.arrays import expand_ranges
from feedsift.llm.words import TextSlices, hash_ngrams

_BLOCK_WORDS = 3
_SLOTS_PER_PATTERN = 16

# The input is split into lanes of this length and scanned in lockstep, so each step is vectorized.
_LANE_WORDS = 96


class PatternTable:
    """Matches word sequences of a fixed `length`. Pattern `p` is `words[starts[p] : starts[p] + length]`."""

    def __init__(
        self, words: pa.Array, hashes: np.ndarray, starts: np.ndarray, length: int
    ) -> None:
        self.length = length
        self._words, self._starts = words, starts
        self._block = min(_BLOCK_WORDS, (length + 1) // 2)
        self._slot_bits = (_SLOTS_PER_PATTERN * len(starts) + 1024).bit_length()

        # Build the shift table: a block that ends k words before the end of a pattern allows a shift of k.
        last_block_offset = length - self._block
        self._shifts = np.full(
            1 << self._slot_bits, last_block_offset + 1, np.min_scalar_type(length)
        )
        for offset in range(last_block_offset + 1):
            self._shifts[self._slots(hashes, starts + offset)] = (
                last_block_offset - offset
            )

        keys = self._bucket_keys(hashes, starts)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def _slots(self, hashes: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        return (
            hash_ngrams(hashes, block_starts, self._block) >> (64 - self._slot_bits)
        ).astype(np.int64)

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return keys that bucket windows by their last block and sort each bucket by the first block."""
        return self._slots(
            hashes, starts + self.length - self._block
        ) << self._slot_bits | self._slots(hashes, starts)

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the start offsets of candidate windows that the shift table cannot rule out."""
        n_windows = len(hashes) - self.length + 1
        cursors = np.arange(0, n_windows, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, n_windows)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._slots(hashes, cursors + self.length - self._block)
            ]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_starts)

    def search(
        self, words: TextSlices, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of each match. Matches may overlap but never span texts."""
        starts = self.stops(hashes)
        starts = starts[
            starts + self.length
            <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
        ]
        keys = self._bucket_keys(hashes, starts)
        window_idx, entry_idx = expand_ranges(
            np.searchsorted(self._keys, keys),
            np.searchsorted(self._keys, keys, "right"),
        )
        starts = starts[window_idx]
        pattern_ids = self._by_bucket[entry_idx]
        for offset in range(self.length):
            is_match = pc.equal(
                words[starts + offset].binaries(),
                self._words.take(self._starts[pattern_ids] + offset),
            )
            is_match = is_match.to_numpy(zero_copy_only=False)
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids
