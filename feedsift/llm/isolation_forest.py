"""Isolation forest (Liu, Ting and Zhou, 2008): points isolated by fewer random splits are more anomalous.

Splits are sampled uniformly along the sides of a node's bounding box (Guha et al., 2016), so each feature
is chosen in proportion to its range. A new point is scored as if it had been in the training sample: if it
lies outside a node's bounding box, the split could have fallen between the point and the box, and its path
ends with that probability. This also detects anomalies in features that were constant in the sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _average_path_length(n_points: np.ndarray | int) -> np.ndarray:
    """Return the expected number of random splits needed to isolate one of `n_points` points."""
    n_points = np.asarray(n_points)
    n_clamped = np.maximum(n_points, 3)
    return np.where(
        n_points > 2,
        2 * (np.log(n_clamped - 1) + np.euler_gamma - 1 + 1 / n_clamped),
        n_points == 2,
    )


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as arrays indexed by tree and node. The root is node 1; node `n` has children `2n` and `2n + 1`."""

    lows: np.ndarray
    highs: np.ndarray
    sizes: np.ndarray
    features: np.ndarray
    cuts: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, n_trees: int, sample_size: int, seed: int = 0
    ) -> IsolationForest:
        """Fit each tree on an independent subsample of `points`, which must not be empty."""
        rng = np.random.default_rng(seed)
        sample_size = min(sample_size, len(points))
        shape = (n_trees, 2 << (sample_size - 1).bit_length())
        lows, highs = np.zeros((2, *shape, points.shape[1]))
        forest = cls(
            lows, highs, np.zeros(shape, int), np.full(shape, -1), np.zeros(shape)
        )
        for tree in range(n_trees):
            forest._split(tree, 1, rng.choice(points, sample_size, replace=False), rng)
        return forest

    def _split(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        low, high = points.min(axis=0), points.max(axis=0)
        self.lows[tree, node], self.highs[tree, node], self.sizes[tree, node] = (
            low,
            high,
            len(points),
        )
        cumulative_ranges = np.cumsum(high - low)
        if cumulative_ranges[-1] == 0 or 2 * node >= self.sizes.shape[1]:
            return
        feature = np.searchsorted(
            cumulative_ranges, rng.uniform(0, cumulative_ranges[-1])
        )
        threshold = rng.uniform(low[feature], high[feature])
        is_above = points[:, feature] > threshold
        if is_above.any():
            self.features[tree, node], self.cuts[tree, node] = feature, threshold
            self._split(tree, 2 * node, points[~is_above], rng)
            self._split(tree, 2 * node + 1, points[is_above], rng)

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return the expected number of splits needed to isolate each point, averaged over the trees."""
        n_trees = len(self.sizes)
        rows, trees = np.divmod(np.arange(len(points) * n_trees), n_trees)
        nodes = np.ones(len(rows), int)
        reach_prob = np.ones(len(rows))
        lengths = np.zeros(len(points))
        while len(rows):
            low = self.lows[trees, nodes]
            high = self.highs[trees, nodes]
            coords = points[rows]
            box_size = (high - low).sum(axis=1)
            expanded_size = (np.maximum(high, coords) - np.minimum(low, coords)).sum(
                axis=1
            )
            survival_prob = np.divide(
                box_size, expanded_size, out=np.ones(len(rows)), where=expanded_size > 0
            )
            is_internal = self.features[trees, nodes] >= 0
            splits = np.where(
                is_internal,
                1,
                1
                - survival_prob
                + survival_prob * _average_path_length(self.sizes[trees, nodes] + 1),
            )
            lengths += np.bincount(rows, reach_prob * splits, len(points))
            rows = rows[is_internal]
            trees = trees[is_internal]
            nodes = nodes[is_internal]
            reach_prob = (reach_prob * survival_prob)[is_internal]
            nodes = 2 * nodes + (
                points[rows, self.features[trees, nodes]] > self.cuts[trees, nodes]
            )
        return lengths / n_trees

    def anomaly_scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1. Inliers score up to about 0.5."""
        return 2 ** -(
            self.path_lengths(points) / _average_path_length(self.sizes[0, 1] + 1)
        )
