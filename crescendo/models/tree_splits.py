"""Least-squares split finding on binned rows, for the part of a tree processed by a single task.

A tree is an array of nodes in level order. A split is encoded as ``feature * n_bins + threshold`` and sends rows with
``bin <= threshold`` to the left child. The children of the k-th split are nodes 2k + 1 and 2k + 2.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from crescendo.operators.vectors import register_module_by_value

register_module_by_value(__name__)

LEAF = -1

# For labels in [-1, 1], a per-row gain below this is floating-point noise.
_MIN_GAIN = 1e-26
# Most nodes of a deep tree are so small that comparing their rows pairwise is cheaper than building a histogram.
_SMALL_SIZES = (1, 2, 3, 4, 6, 8, 12, 16)
# Rows and nodes per chunk, sized to keep the working set in the CPU cache.
_STEP_ROWS, _STEP_NODES = 512, 16


@dataclass(frozen=True)
class Splitter:
    """Finds splits and traverses trees. ``stats`` arrays have shape ``(2, n_rows)``: weights and weighted labels."""

    n_bins: int
    min_leaf: int

    @property
    def bin_type(self) -> np.dtype:
        """The smallest dtype that can hold a bin index."""
        return np.min_scalar_type(self.n_bins - 1)

    def leaves(self, tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf node that each row reaches."""
        left_children, (features, thresholds) = 2 * np.cumsum(
            tree != LEAF
        ) - 1, np.divmod(tree, self.n_bins)
        node_ids = np.zeros(len(bins), np.intp)
        active_idx = np.arange(len(bins))
        while len(active_idx := active_idx[tree[node_ids[active_idx]] != LEAF]):
            current = node_ids[active_idx]
            node_ids[active_idx] = left_children[current] + (
                bins[active_idx, features[current]] > thresholds[current]
            )
        return node_ids

    def leaves_by_column(self, tree: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Like ``leaves``, for columnar bins. Small trees evaluate each split on all rows, which is faster."""
        if len(tree) > np.iinfo(np.uint8).max:
            return self.leaves(tree, columns.T)
        node_ids = np.zeros(columns.shape[1], np.uint8)
        for split_idx, node_id in enumerate(np.flatnonzero(tree != LEAF).tolist()):
            feature, threshold = divmod(int(tree[node_id]), self.n_bins)
            child_offsets = (columns[feature] > threshold).view(np.uint8) + (
                2 * split_idx + 1 - node_id
            )
            node_ids += child_offsets * (node_ids == node_id).view(np.uint8)
        return node_ids

    def left_totals(
        self, bins: np.ndarray, stats: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        """Build cumulative histograms: the left-child sums of ``stats`` for each node and candidate split.

        ``node_ids`` must be sorted in ascending order and start at 0.
        """
        offsets = np.arange(bins.shape[1]) * self.n_bins
        width = bins.shape[1] * self.n_bins
        hists = np.zeros((2, (node_ids[-1] + 1) * width))
        for start in range(0, len(bins), _STEP_ROWS):
            chunk = slice(start, start + _STEP_ROWS)
            hist_idx = bins[chunk] + offsets
            if node_ids[chunk][-1] > node_ids[start]:
                hist_idx += ((node_ids[chunk] - node_ids[start]) * width)[:, None]
            for hist, stat in zip(hists[:, node_ids[start] * width :], stats[:, chunk]):
                chunk_hist = np.bincount(
                    hist_idx.ravel(), np.repeat(stat, len(offsets))
                )
                hist[: len(chunk_hist)] += chunk_hist
        return hists.reshape(-1, self.n_bins).cumsum(axis=1).reshape(2, -1, width)

    def best(
        self,
        left_weights: np.ndarray,
        residual_sums: np.ndarray,
        node_weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best candidate split, or ``LEAF``, and its reduction in squared error.

        For each candidate, ``left_weights`` is the part of ``node_weights`` sent to the left child, and
        ``residual_sums`` is the weighted sum of that child's labels after centring on the node mean.
        """
        weight_products = left_weights * (node_weights[:, None] - left_weights)
        is_valid = (
            weight_products
            >= (
                self.min_leaf * np.maximum(node_weights - self.min_leaf, self.min_leaf)
            )[:, None]
        )
        gains = (
            residual_sums * residual_sums * is_valid / np.maximum(weight_products, 1)
        )
        best_gain = gains.max(axis=1)
        return (
            np.where(best_gain > _MIN_GAIN, gains.argmax(axis=1), LEAF),
            best_gain * node_weights,
        )

    def grow(
        self, bins: np.ndarray, labels: np.ndarray, weights: np.ndarray, max_depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Grow a tree and return its nodes, leaf values, squared error reduction per feature, and depth."""
        levels = []
        leaf_values = []
        feature_gains = np.zeros(bins.shape[1])
        row_idx = np.arange(len(bins))
        node_ids = np.zeros(len(bins), np.intp)
        while len(row_idx):
            row_weights = weights[row_idx]
            row_labels = labels[row_idx]
            node_weights = np.bincount(node_ids, row_weights)
            means = np.bincount(node_ids, row_weights * row_labels) / node_weights
            splits = np.full(len(node_weights), LEAF)
            gains = np.zeros(len(node_weights))
            if len(levels) < max_depth:
                stats = np.stack(
                    [row_weights, row_weights * (row_labels - means[node_ids])]
                )
                splits, gains = self._split_level(
                    bins, row_idx, stats, np.bincount(node_ids), node_weights
                )
            is_split, (features, thresholds) = splits != LEAF, np.divmod(
                splits, self.n_bins
            )
            levels.append(splits)
            leaf_values.append(means[~is_split])
            feature_gains += np.bincount(
                features[is_split], gains[is_split], len(feature_gains)
            )
            row_idx = row_idx[is_split[node_ids]]
            node_ids = node_ids[is_split[node_ids]]
            child_ids = 2 * (np.cumsum(is_split) - 1)[node_ids] + (
                bins[row_idx, features[node_ids]] > thresholds[node_ids]
            )
            order = np.argsort(child_ids, kind="stable")
            row_idx = row_idx[order]
            node_ids = child_ids[order]
        return (
            np.concatenate(levels),
            np.concatenate(leaf_values),
            feature_gains,
            len(levels) - 1,
        )

    def _split_level(
        self,
        bins: np.ndarray,
        row_idx: np.ndarray,
        stats: np.ndarray,
        sizes: np.ndarray,
        node_weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one level's splits and gains. Expects ``row_idx`` sorted by node and labels centred on node means."""
        splits = np.full(len(sizes), LEAF)
        gains = np.zeros(len(sizes))
        starts = np.cumsum(sizes) - sizes
        for node_ids in _steps(sizes > _SMALL_SIZES[-1], _STEP_NODES):
            local_ids = np.repeat(np.arange(len(node_ids)), sizes[node_ids])
            idx = (
                np.arange(len(local_ids))
                + (starts[node_ids] + sizes[node_ids] - np.cumsum(sizes[node_ids]))[
                    local_ids
                ]
            )
            left_stats = self.left_totals(
                bins.take(row_idx[idx], axis=0), stats.take(idx, axis=1), local_ids
            )
            splits[node_ids], gains[node_ids] = self.best(
                *left_stats, node_weights[node_ids]
            )
        for prev_size, size in pairwise(_SMALL_SIZES):
            for node_ids in _steps(
                (sizes > prev_size) & (sizes <= size), _STEP_ROWS // size
            ):
                row_mask = np.arange(size) < sizes[node_ids, None]
                idx = starts[node_ids, None] + np.arange(size) * row_mask
                node_bins = bins.take(row_idx[idx], axis=0)
                goes_left = np.tile(node_bins, size) <= node_bins.reshape(
                    len(node_ids), 1, -1
                )
                left_stats = (stats[:, idx] * row_mask).swapaxes(0, 1).astype(
                    "f4", order="C"
                ) @ goes_left.astype("f4")
                best_idx, gains[node_ids] = self.best(
                    left_stats[:, 0],
                    left_stats[:, 1],
                    node_weights[node_ids].astype("f4"),
                )
                row, feature = np.divmod(best_idx, bins.shape[1])
                thresholds = node_bins[np.arange(len(node_ids)), row, feature]
                splits[node_ids] = np.where(
                    best_idx == LEAF, LEAF, feature * self.n_bins + thresholds
                )
        return splits, gains


def _steps(mask: np.ndarray, size: int) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [indices[start : start + size] for start in range(0, len(indices), size)]
