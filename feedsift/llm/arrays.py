"""NumPy helpers for ragged arrays and 64-bit keys, used inside tasks.

A ragged array is a flat array with `bounds`: row `i` holds the items `bounds[i]:bounds[i + 1]`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def offsets_from_row_ids(rows: np.ndarray, n_rows: int) -> np.ndarray:
    """The bounds of items that are sorted by their row number."""
    return np.searchsorted(rows, np.arange(n_rows + 1))


def row_ids_from_offsets(bounds: np.ndarray) -> np.ndarray:
    """The row number of every item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For all ranges laid end to end: the number of each item's range, and the item."""
    bounds = offsets_from_lengths(ends - starts)
    rows = row_ids_from_offsets(bounds)
    return rows, np.arange(bounds[-1]) + (starts - bounds[:-1])[rows]


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = bounds[1:] > bounds[:-1]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def row_counts(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def range_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Which of `length` places lie in any of the ranges."""
    changes = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(changes[:length]) > 0


def to_list_array(items: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), items)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The items and bounds of an Arrow list column. A null list is empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten(), offsets_from_lengths(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into unsigned 64-bit keys, with the SplitMix64 finaliser."""
    keys = values.astype(np.uint64)
    keys += 0x9E3779B97F4A7C15
    keys ^= keys >> 30
    keys *= 0xBF58476D1CE4E5B9
    keys ^= keys >> 27
    keys *= 0x94D049BB133111EB
    keys ^= keys >> 31
    return keys


class KeyHashTable:
    """Numbers up to `capacity` scrambled 64-bit keys in the order they are added; open addressing."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.size = capacity, 0
        self._keys = np.zeros(capacity + 1, np.uint64)
        self._slots = np.full(1 << (2 * capacity - 1).bit_length(), -1, np.int32)

    @classmethod
    def of(cls, keys: np.ndarray) -> KeyHashTable:
        table = cls(len(keys))
        table.add(keys)
        return table

    def _slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        return (keys.view(np.int64) + probe) & (len(self._slots) - 1)

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys that the table does not hold yet."""
        waiting = np.arange(self.size, self.size + len(keys))
        self._keys[waiting] = keys
        self.size += len(keys)
        probe = 0
        while len(waiting):
            slots = self._slot(self._keys[waiting], probe)
            free = self._slots[slots] < 0
            self._slots[slots[free]] = waiting[free]
            waiting = waiting[self._slots[slots] != waiting]
            probe = probe + 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        numbers = self._slots[self._slot(keys, 0)].astype(np.int64)
        waiting = np.flatnonzero((numbers >= 0) & (self._keys[numbers] != keys))
        probe = 1
        while len(waiting):
            found = numbers[waiting] = self._slots[self._slot(keys[waiting], probe)]
            waiting = waiting[(found >= 0) & (self._keys[found] != keys[waiting])]
            probe = probe + 1
        return numbers
