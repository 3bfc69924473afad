"""Word-level edit distance, with a running time that scales with the number of edits (Ukkonen, 1985).

In the dynamic programming matrix, a path with `e` edits stays within `e` diagonals of the main diagonal.
It is therefore enough to track the furthest point reached on each of them and widen the band by one per edit.
Matching runs are skipped with exponentially growing strides. All pairs in a batch are processed together.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsift.operators.batched import batched_column

_UNREACHED = -(2**40)
_WORDS_PER_STEP = 2**20


def _common_prefix_lengths(
    codes: np.ndarray,
    a_offsets: np.ndarray,
    b_offsets: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length of `codes` at each pair of offsets, capped at `max_lengths`."""
    n_equal, active, stride = (
        np.zeros(len(max_lengths), np.int64),
        np.flatnonzero(max_lengths > 0),
        1,
    )
    while len(active):
        lookahead = n_equal[active, None] + np.arange(stride)
        a_codes, b_codes = (
            codes.take(start[active, None] + lookahead, mode="clip")
            for start in (a_offsets, b_offsets)
        )
        stop_mask = (a_codes != b_codes) | (lookahead >= max_lengths[active, None])
        all_match = ~stop_mask.any(axis=1)
        n_equal[active] += np.where(all_match, stride, stop_mask.argmax(axis=1))
        active = active[all_match]
        stride = min(2 * stride, 1 + _WORDS_PER_STEP // max(len(active), 1))
    return n_equal


def word_distances(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Compute the edit distance for each pair of word lists. Null lists are treated as empty."""
    codes = (
        pa.concat_arrays([a.flatten(), b.flatten()])
        .dictionary_encode("encode")
        .indices.to_numpy()
    )
    sizes = np.concatenate(
        [side.value_lengths().fill_null(0).to_numpy() for side in (a, b)]
    ).astype(np.int64)
    (a_starts, b_starts), (a_sizes, b_sizes) = np.split(
        np.cumsum(sizes) - sizes, 2
    ), np.split(sizes, 2)
    distances = np.zeros(len(a), np.int32)
    pairs = np.arange(len(a))
    # Number of words of `a` consumed, per unfinished pair and diagonal.
    furthest = np.zeros((len(a), 1), np.int64)
    for n_edits in count():
        diagonals = np.arange(-n_edits, n_edits + 1)
        ends = np.minimum(a_sizes[pairs, None], b_sizes[pairs, None] - diagonals)
        furthest = np.where(
            ends >= np.maximum(-diagonals, 0), np.minimum(furthest, ends), _UNREACHED
        )
        rows, columns = cells = np.nonzero(furthest >= 0)
        a_offsets = a_starts[pairs[rows]] + furthest[cells]
        b_offsets = b_starts[pairs[rows]] + furthest[cells] + diagonals[columns]
        furthest[cells] += _common_prefix_lengths(
            codes, a_offsets, b_offsets, ends[cells] - furthest[cells]
        )

        # The remaining distance is at least the difference of the remaining lengths, and at most the longer one.
        a_remaining = a_sizes[pairs, None] - furthest
        b_remaining = b_sizes[pairs, None] - furthest - diagonals
        upper_bound = np.maximum(a_remaining, b_remaining).min(axis=1)
        is_done = (
            (furthest < 0) | (abs(a_remaining - b_remaining) >= upper_bound[:, None])
        ).all(axis=1)
        distances[pairs[is_done]] = n_edits + upper_bound[is_done]
        if is_done.all():
            return distances
        pairs = pairs[~is_done]
        padded = np.pad(
            furthest[~is_done], ((0, 0), (2, 2)), constant_values=_UNREACHED
        )
        furthest = np.maximum(
            padded[:, :-2], np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1
        )


def word_edit_distance(a: Column, b: Column) -> Column:
    """Return the Levenshtein distance between two word arrays, in whole-word insertions, deletions and substitutions."""
    return batched_column(
        word_distances, "int", *(F.when(~a.eqNullSafe(b), side) for side in (a, b))
    )
