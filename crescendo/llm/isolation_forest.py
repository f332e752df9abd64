"""Isolation forest (Liu, Ting and Zhou, 2008): points isolated by few random splits are scored as anomalies."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of complete binary trees, stored one per row. Node ``i`` has children ``2i`` and ``2i + 1``.

    An unsplit node has an infinite threshold, which routes every point to its leftmost leaf.
    """

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def fit(
        cls, points: np.ndarray, n_trees: int, sample_size: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on up to ``sample_size`` random points, limiting its depth to that of a balanced tree."""
        rng = np.random.default_rng(seed)
        sample_size = min(sample_size, len(points))
        max_depth = max(sample_size - 1, 1).bit_length()
        features = np.zeros((n_trees, 1 << max_depth), np.intp)
        thresholds = np.full(features.shape, np.inf)
        path_lengths = np.zeros(features.shape)
        for tree in range(n_trees):
            stack = [
                (1, 0, points[rng.choice(len(points), sample_size, replace=False)])
            ]
            while stack:
                node, depth, samples = stack.pop()
                candidate_features = (
                    np.flatnonzero((samples != samples[:1]).any(axis=0))
                    if depth < max_depth
                    else []
                )
                if not len(candidate_features):
                    path_lengths[
                        tree, (node << max_depth - depth) - (1 << max_depth)
                    ] = depth + average_path_length(len(samples))
                    continue
                feature = candidate_features[rng.integers(len(candidate_features))]
                threshold = rng.uniform(
                    samples[:, feature].min(), samples[:, feature].max()
                )
                features[tree, node], thresholds[tree, node] = feature, threshold
                right_mask = samples[:, feature] > threshold
                stack += [
                    (2 * node, depth + 1, samples[~right_mask]),
                    (2 * node + 1, depth + 1, samples[right_mask]),
                ]
        return cls(features, thresholds, path_lengths, average_path_length(sample_size))

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: near 1 for short paths and 0.5 for average-length paths.

        All scores are 0.5 if the trees were fitted on fewer than two points.
        """
        if not self.usual_length:
            return np.full(len(points), 0.5)
        n_leaves = self.features.shape[1]
        values = np.ravel(points)
        row_offsets = np.arange(len(points)) * points.shape[1]
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.thresholds, self.path_lengths
        ):
            node = np.ones(len(points), np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (
                    values[row_offsets + features[node]] > thresholds[node]
                )
            total_path_length += path_lengths[node - n_leaves]
        return 2 ** (-total_path_length / len(self.features) / self.usual_length)


def average_path_length(size: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``size`` points."""
    return 2 * sum(1 / k for k in range(2, size + 1))
