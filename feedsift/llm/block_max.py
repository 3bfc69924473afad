"""Exact top-k dot product search using a block-max inverted index (Ding and Suel, 2011).

Posting lists of rare terms are short and are scanned in full. Those of the most common terms dominate
the cost, so they are split into blocks of rows, each storing its maximum weight per term. A block's upper
bound for a query is its best rare-term score plus the most those maximum weights could contribute. Only
blocks whose upper bound reaches the current k-th best score are evaluated, for a batch of queries at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from feedsift.llm.arrays import offsets_from_lengths

_INITIAL_BLOCKS = 4
_QUERIES_PER_STEP = 256
_POSTING = np.dtype([("place", np.int32), ("weight", np.float32)])

# Matrix product rounding depends on the batch, so those scores only select candidates, with this tolerance.
_TOLERANCE_FACTOR = 1 - 2**-12


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors stored as ragged arrays of ascending term ids and positive weights."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.bounds[row], self.bounds[row + 1])
        return self.terms[entries], self.weights[entries]


def _kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    """Return the k-th largest value along the last axis, or 0 if there are fewer than `k` values."""
    return (
        np.partition(values, -k)[..., -k]
        if values.shape[-1] >= k
        else np.zeros(values.shape[:-1])
    )


class BlockMaxIndex:
    """Inverted index over all terms, with the postings of the `n_common` most frequent terms stored in blocks."""

    def __init__(
        self,
        vectors: SparseRows,
        n_terms: int,
        block_rows: int = 256,
        n_common: int = 1024,
    ) -> None:
        n_postings = np.bincount(vectors.terms, minlength=n_terms)
        common_terms = np.argsort(-n_postings, kind="stable")[:n_common]
        self._columns = np.full(n_terms, -1, np.int32)
        self._columns[common_terms] = np.arange(len(common_terms))

        def clustering_key(row: int) -> tuple[int, float]:
            terms, weights = vectors[row]
            return (
                (terms[np.argmax(weights * n_postings[terms])], weights.max())
                if len(terms)
                else (-1, 0)
            )

        # Cluster similar rows into the same blocks to keep the upper bounds of the other blocks low.
        self._rows = np.array(sorted(range(len(vectors)), key=clustering_key), np.int64)
        self._blocks = np.zeros(
            (len(vectors) // block_rows + 1, block_rows, len(common_terms)), np.float32
        )
        for position, row in enumerate(self._rows):
            self._blocks[divmod(position, block_rows)] = self._common_part(
                *vectors[row]
            )
        self._maxima = self._blocks.max(axis=1).T

        is_rare = (self._columns < 0)[vectors.terms]
        postings = np.empty(is_rare.sum(), _POSTING)
        postings["place"] = np.repeat(
            np.argsort(self._rows).astype(np.int32), np.diff(vectors.bounds)
        )[is_rare]
        postings["weight"] = vectors.weights[is_rare]
        # View postings as uint64 so that whole posting lists can be gathered at memcpy speed.
        self._postings = memoryview(
            postings.view(np.uint64)[np.argsort(vectors.terms[is_rare])]
        )
        self._list_bounds = offsets_from_lengths(n_postings * (self._columns < 0))

    def _common_part(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        dense = np.zeros(self._blocks.shape[2] + 1, np.float32)
        dense[self._columns[terms]] = weights
        return dense[:-1]

    def _rare_products(
        self, queries: list[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Return the rare terms' contribution to each dot product, indexed by query, block and row."""
        scores = np.empty((len(queries), *self._blocks.shape[:2]), np.float32)
        for query_scores, (terms, weights) in zip(scores, queries):
            starts = self._list_bounds[terms]
            ends = self._list_bounds[terms + 1]
            spans = zip(starts[ends > starts].tolist(), ends[ends > starts].tolist())
            postings = np.frombuffer(
                b"".join([self._postings[start:end] for start, end in spans]), _POSTING
            )
            contributions = np.repeat(weights.astype(float), ends - starts)
            contributions *= postings["weight"]
            query_scores[:] = np.bincount(
                postings["place"], contributions, query_scores.size
            ).reshape(query_scores.shape)
        return scores

    def _read_blocks(
        self, scores: np.ndarray, common_weights: np.ndarray, block_mask: np.ndarray
    ) -> None:
        for block in np.flatnonzero(block_mask.any(axis=0)):
            queries = np.flatnonzero(block_mask[:, block])
            scores[queries, block] += common_weights[queries] @ self._blocks[block].T

    def _contenders(
        self, rare_scores: np.ndarray, common_weights: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield each query's candidate positions: the top `k` rows and any within the tolerance of a tie."""
        scores = rare_scores.copy()
        upper_bounds = rare_scores.max(axis=2) + common_weights @ self._maxima
        is_initial = (
            upper_bounds >= _kth_largest(upper_bounds, _INITIAL_BLOCKS)[:, None]
        )
        self._read_blocks(scores, common_weights, is_initial)
        thresholds = np.array(
            [
                _kth_largest(query_scores[mask].ravel(), k)
                for query_scores, mask in zip(scores, is_initial)
            ]
        )
        self._read_blocks(
            scores,
            common_weights,
            ~is_initial & (upper_bounds >= _TOLERANCE_FACTOR * thresholds[:, None]),
        )
        thresholds = np.maximum(thresholds, _kth_largest(scores.max(axis=2), k)).astype(
            np.float32
        )
        for query_scores, threshold in zip(
            scores.reshape(len(common_weights), -1), thresholds
        ):
            positions = np.flatnonzero(query_scores > _TOLERANCE_FACTOR * threshold)
            yield positions[
                query_scores[positions]
                > _TOLERANCE_FACTOR * _kth_largest(query_scores[positions], k)
            ]

    def nearest(
        self, queries: SparseRows, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield up to `k` rows sharing a term with each query, and their dot products, by descending score then row."""
        for start in range(0, len(queries), _QUERIES_PER_STEP):
            batch = [
                queries[row]
                for row in range(start, min(start + _QUERIES_PER_STEP, len(queries)))
            ]
            rare_scores = self._rare_products(batch)
            common_weights = np.array([self._common_part(*query) for query in batch])
            for query, positions in enumerate(
                self._contenders(rare_scores, common_weights, k)
            ):
                coords = np.divmod(positions, self._blocks.shape[1])
                rows = self._rows[positions]
                scores = rare_scores[query][coords] + (
                    self._blocks[coords] * common_weights[query]
                ).sum(axis=1, dtype=float)
                top_k = np.lexsort((rows, -scores))[:k]
                yield rows[top_k], scores[top_k]
