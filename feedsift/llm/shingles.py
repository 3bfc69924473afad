"""Word shingle sets as sorted 58-bit tokens, and array operations for Jaccard similarity joins on them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedsift.llm.arrays import (
    offsets_from_lengths,
    offsets_from_row_ids,
    splitmix64,
    expand_ranges,
    row_counts,
    row_ids_from_offsets,
)
from feedsift.llm.words import hash_ngrams, tokenize_whitespace, window_starts

# A ranked token stores its frequency band above these bits: log2 of the number of sets that contain it.
TOKEN_BITS = 58
LAST_BAND = 31

# Tokens are indexed individually below the first band, in pairs from the first, and in triples from the second.
_CLASS_BANDS = (3, 8)
_UNCOUNTED_PER_GROUP = sum(range(len(_CLASS_BANDS) + 1))

_MATRIX_COLUMNS = 2048


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct tokens and the row offsets. Texts of 1 to `n_words` words form one shingle."""
    words = tokenize_whitespace(pc.ascii_lower(texts))
    hashes = words.hashes()
    lengths = np.diff(words.bounds)
    offsets = offsets_from_lengths(np.maximum(lengths - n_words + 1, lengths > 0))
    row_ids = row_ids_from_offsets(offsets)
    keys = np.empty(len(row_ids), np.uint64)
    keys[lengths[row_ids] >= n_words] = hash_ngrams(
        hashes, window_starts(words.bounds, n_words)[1], n_words
    )
    for length in range(1, n_words):
        short_rows = np.flatnonzero(lengths == length)
        keys[offsets[short_rows]] = hash_ngrams(
            hashes, words.bounds[short_rows], length
        )
    tokens = (splitmix64(keys) >> (64 - TOKEN_BITS)).view(np.int64)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        tokens[start:end].sort()
    is_first = (np.diff(tokens, prepend=-1) != 0) | (np.diff(row_ids, prepend=-1) != 0)
    return tokens[is_first], offsets_from_lengths(row_counts(is_first, offsets))


class Signatures(NamedTuple):
    """Join keys per set. A set can only match another if they share a key whose `reach` is at least the other's size."""

    rows: np.ndarray
    keys: np.ndarray
    reach: np.ndarray


def _floor_log2(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1


def prefix_signatures(
    ranked_tokens: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    threshold_pct: int,
) -> Signatures:
    """Compute k-wise prefix signatures (Wang et al., 2016) from each set's shared tokens, ordered rarest first.

    Each frequency class is hashed into groups, and its signatures are the k-token combinations
    within a group. Two sets with no common signature share at most k - 1 tokens per group, so every
    additional token in that group is a guaranteed mismatch. A prefix is extended until it has more
    guaranteed mismatches than the threshold allows. Tokens unique to one set come first and need no signature.

    The number of groups scales with the set size in powers of two, which limits the number of
    combinations. A pair is joined at the level of its smaller set, so each set gets signatures for
    every level that could contain the smaller set of a matching pair.
    """
    min_match_size = -(-sizes * threshold_pct // 100)
    set_ids, levels = expand_ranges(_floor_log2(min_match_size), _floor_log2(sizes) + 1)
    # Cap the number of groups so that every set still has enough guaranteed mismatches.
    n_groups = (
        (1 << levels)
        * min(8 * (100 - threshold_pct), threshold_pct)
        // (100 * (_UNCOUNTED_PER_GROUP + 1))
    )
    n_shared = np.diff(offsets)[set_ids]
    required_mismatches = np.maximum(n_shared - min_match_size[set_ids] + 1, 0)
    prefix_lengths = np.minimum(
        required_mismatches + _UNCOUNTED_PER_GROUP * n_groups, n_shared
    )
    prefix_ids, positions = expand_ranges(
        offsets[set_ids], offsets[set_ids] + prefix_lengths
    )

    tokens = ranked_tokens[positions]
    n_groups = n_groups[prefix_ids]
    arity = 1 + np.searchsorted(_CLASS_BANDS, tokens >> TOKEN_BITS, "right") * (
        n_groups > 0
    )
    group_keys = np.stack([tokens % np.maximum(n_groups, 1), arity, prefix_ids])
    sort_order = np.lexsort(group_keys)
    is_first = np.diff(group_keys[:, sort_order], prepend=-1).any(axis=0)
    group_starts = np.maximum.accumulate(np.arange(len(sort_order)) * is_first)
    cursors = np.argsort(sort_order)
    is_mismatch = cursors - group_starts[cursors] >= arity - 1
    cumulative_mismatches = offsets_from_lengths(is_mismatch)
    prior_mismatches = (
        cumulative_mismatches[:-1]
        - cumulative_mismatches[offsets_from_lengths(prefix_lengths)[prefix_ids]]
    )

    # Each guaranteed mismatch in a prefix is the last token of its combinations with earlier tokens in its group.
    last_indices = np.flatnonzero(
        is_mismatch & (prior_mismatches < required_mismatches[prefix_ids])
    )
    keys = splitmix64(
        splitmix64(levels[prefix_ids[last_indices]]) + splitmix64(tokens[last_indices])
    )
    cursors = cursors[last_indices]
    completed = []
    for n_tokens in range(1, len(_CLASS_BANDS) + 2):
        is_complete = arity[last_indices] == n_tokens
        completed.append((last_indices[is_complete], keys[is_complete]))
        parents, cursors = expand_ranges(
            np.where(is_complete, cursors, group_starts[cursors]), cursors
        )
        last_indices = last_indices[parents]
        keys = splitmix64(keys[parents] + splitmix64(tokens[sort_order[cursors]]))
    last_indices, keys = map(np.concatenate, zip(*completed))

    row_ids = set_ids[prefix_ids[last_indices]]
    max_overlap = n_shared[prefix_ids[last_indices]] - prior_mismatches[last_indices]
    return Signatures(
        row_ids,
        keys.view(np.int64),
        max_overlap * (100 + threshold_pct) // threshold_pct - sizes[row_ids],
    )


def typicality_scores(
    ranked_tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Score each set as the number of tokens within one frequency band of its median, minus the number of other tokens.

    Among near-duplicates of a text, the score is highest for the original, which most of them resemble.
    """
    bands = ranked_tokens >> TOKEN_BITS
    medians = bands[(offsets[:-1] + offsets[1:]) // 2]
    return (
        2
        * row_counts(abs(bands - medians[row_ids_from_offsets(offsets)]) <= 1, offsets)
        - sizes
    )


def overlaps(
    tokens: np.ndarray, offsets: np.ndarray, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Count the tokens each left set shares with each right set other than itself, using binary matrix products."""
    row_ids = row_ids_from_offsets(offsets)
    distinct = np.unique_all(tokens)
    is_shared = distinct.counts > 1
    for side_mask in (is_left, is_right):
        is_shared &= np.bincount(distinct.inverse_indices, side_mask[row_ids]) > 0
    entries = np.flatnonzero(is_shared[distinct.inverse_indices])
    entries = entries[np.argsort(distinct.inverse_indices[entries])]
    block_ids, columns = np.divmod(
        offsets_from_lengths(is_shared)[distinct.inverse_indices[entries]],
        _MATRIX_COLUMNS,
    )
    block_offsets = offsets_from_row_ids(block_ids, block_ids.max(initial=-1) + 1)
    overlap_counts = np.zeros((is_left.sum(), is_right.sum()), np.int64)
    for start, end in zip(block_offsets[:-1], block_offsets[1:]):
        matrix = np.zeros((len(is_left), columns[end - 1] + 1), np.float32)
        matrix[row_ids[entries[start:end]], columns[start:end]] = 1
        overlap_counts += (matrix[is_left] @ matrix[is_right].T).astype(np.int64)
    return overlap_counts


def spanning_forest_edges(
    adjacency: np.ndarray, left_nodes: np.ndarray, right_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a minimal set of edges in `adjacency` that preserves its connected components."""
    components = np.arange(
        max(left_nodes.max(initial=0), right_nodes.max(initial=0)) + 1
    )
    selected = np.zeros_like(adjacency)
    for row in np.flatnonzero(adjacency.any(axis=1)):
        columns = np.flatnonzero(
            adjacency[row] & (components[right_nodes] != components[left_nodes[row]])
        )
        merged, first_indices = np.unique(
            components[right_nodes[columns]], return_index=True
        )
        selected[row, columns[first_indices]] = True
        components[np.isin(components, merged)] = components[left_nodes[row]]
    return np.nonzero(selected)
