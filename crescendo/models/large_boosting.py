"""Least-squares gradient boosting for large datasets.

As in Spark ML, the splits at each tree level are chosen from histograms aggregated in one pass over the data, and
the first tree has weight 1. This implementation caches one byte per feature per row and uses histogram subtraction:
only the smaller of two sibling nodes is aggregated, and the other's histogram is derived from their parent's.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_repeat, arrow_udf, col, lit, when

from crescendo.models.large_forest import (
    Batches,
    feature_matrix,
    sample_feature_values,
    scale_labels,
)
from crescendo.models.shapley import Leaf, extract_leaves
from crescendo.models.spark_ml import has_all_features
from crescendo.models.tree_splits import LEAF, Splitter
from crescendo.operators.training import TrainingExamples
from crescendo.operators.vectors import VECTOR_COLUMN, register_module_by_value
from crescendo.sources.storage import checkpoint

register_module_by_value(__name__)

# Bin indices, shaped (n_features, n_rows), and residuals for a block of rows.
Block = tuple[np.ndarray, np.ndarray]

# Depth is capped because splits are chosen on the driver from histograms that double in size with each level.
MAX_BOOSTING_DEPTH = 6
_TOTALS_PER_MERGE = 32
# The sample used for bin edges grows with the bin count, up to this size. All rows are then binned and trained on.
_MAX_EDGE_SAMPLE = 1 << 16

# Much smaller tasks are dominated by startup overhead. Larger blocks no longer fit in the CPU cache.
_TASK_ROWS, _BLOCK_ROWS = 500_000, 50_000
# Cached residuals are refreshed after this many trees. In between, each pass subtracts the newer trees' predictions.
_TREES_PER_CACHE = 16


@dataclass
class _Tree:
    """A tree stored as parallel lists in level order: each node's split, prediction value, row count and gain."""

    splits: list[int] = field(default_factory=list)
    values: list[float] = field(default_factory=list)
    counts: list[int] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)

    @property
    def depth(self) -> int:
        parents = np.flatnonzero(np.array(self.splits) != LEAF)
        node = len(self.splits) - 1
        depth = 0
        while node:
            node, depth = parents[(node - 1) // 2], depth + 1
        return depth

    def add_leaf(self, value: float, count: int) -> int:
        for column, entry in (
            (self.splits, LEAF),
            (self.values, value),
            (self.counts, count),
            (self.gains, 0.0),
        ):
            column.append(entry)
        return len(self.splits) - 1


@dataclass(frozen=True)
class LargeBoosting:
    """A fitted gradient boosting ensemble whose trees predict labels scaled from ``label_range`` to [-1, 1]."""

    splitter: Splitter
    edges: list[list[float]]
    label_range: Sequence[float]
    trees: list[_Tree]

    @classmethod
    def fit(
        cls, examples: TrainingExamples, options: Mapping[str, Any]
    ) -> LargeBoosting:
        """Fit each tree to the current residuals, without row or feature subsampling."""
        n_trees = options["n_estimators"]
        learning_rate = options["learning_rate"]
        if (
            min(n_trees, options["min_samples_leaf"], options["max_bins"] - 1) < 1
            or not 0 < learning_rate <= 2
        ):
            raise ValueError(
                "Boosting needs at least one tree, one row per leaf, two bins and a rate in (0, 2]"
            )
        scaled_df, label_range = scale_labels(examples)
        splitter = Splitter(options["max_bins"], options["min_samples_leaf"])
        trees = []
        feature_samples = sample_feature_values(
            scaled_df, min(splitter.n_bins**2, _MAX_EDGE_SAMPLE), options["seed"]
        )
        edges = [
            _compute_bin_edges(values, counts, splitter.n_bins)
            for values, counts in feature_samples
        ]
        # Quantise labels and leaf values to multiples of this step so their sums are exact in any reduction order.
        quantisation_step = 2.0 ** (int(examples.n).bit_length() - 52)
        binned_rdd = checkpoint(
            _bin_examples(scaled_df, splitter, edges, quantisation_step)
        ).rdd.coalesce(math.ceil(examples.n / _TASK_ROWS))
        while len(trees) < n_trees:
            n_cached_trees = len(trees)
            blocks = binned_rdd.mapPartitions(partial(_blocks, splitter, trees.copy()))
            blocks.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                for _ in range(min(_TREES_PER_CACHE, n_trees - n_cached_trees)):
                    compute_totals = partial(
                        _left_totals, blocks, splitter, trees[n_cached_trees:]
                    )
                    trees.append(
                        _grow_tree(
                            compute_totals,
                            splitter,
                            options["max_depth"],
                            learning_rate if trees else 1.0,
                            quantisation_step,
                        )
                    )
            finally:
                blocks.unpersist()
        return cls(splitter, edges, label_range, trees)

    @property
    def middle(self) -> float:
        """The midpoint of the label range, used as the base prediction."""
        return sum(self.label_range) / 2

    @property
    def depth(self) -> int:
        """The maximum depth across all trees."""
        return max(tree.depth for tree in self.trees)

    @property
    def importances(self) -> list[float]:
        """Each feature's fraction of the total gain.

        Gains after the first tree are multiplied by 4 to match Spark ML, which computes them on doubled residuals.
        """
        feature_gains = np.zeros(len(self.edges))
        for tree_index, tree in enumerate(self.trees):
            for split, gain in zip(tree.splits, tree.gains):
                if split != LEAF:
                    feature_gains[split // self.splitter.n_bins] += gain * (
                        4 if tree_index else 1
                    )
        return (feature_gains / (feature_gains.sum() or 1)).tolist()

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``y_pred`` to rows with packed features. The prediction is null if any feature is missing."""
        splitter = self.splitter
        edges = self.edges
        trees = self.trees

        @arrow_udf("double")
        def predict_batch(features: pa.Array) -> pa.Array:
            return pa.array(
                _sum_tree_predictions(
                    splitter, trees, _bin_columns(splitter, edges, features)
                )
            )

        filled_features = when(has_all_features(), col(VECTOR_COLUMN)).otherwise(
            array_repeat(lit(0.0), len(edges))
        )
        return rows.withColumn(
            "y_pred",
            when(
                has_all_features(),
                predict_batch(filled_features) * self._scale + self.middle,
            ),
        )

    def leaves(self) -> list[Leaf]:
        """Return the leaves of all trees, whose contributions sum to the prediction minus ``middle``."""

        def iter_node_rows(tree: _Tree) -> Iterator[Row]:
            left_children = iter(range(1, len(tree.splits), 2))
            for node, (split, value, count) in enumerate(
                zip(tree.splits, tree.values, tree.counts)
            ):
                left_child, split_row = -1, None
                if split != LEAF:
                    left_child, (feature, bin_index) = next(left_children), divmod(
                        split, self.splitter.n_bins
                    )
                    split_row = Row(
                        featureIndex=feature,
                        leftCategoriesOrThreshold=[self.edges[feature][bin_index]],
                    )
                yield Row(
                    id=node,
                    prediction=value,
                    rawCount=count,
                    leftChild=left_child,
                    rightChild=left_child + 1,
                    split=split_row,
                )

        return [
            leaf
            for tree in self.trees
            for leaf in extract_leaves(iter_node_rows(tree), self._scale)
        ]

    def document(self) -> dict[str, Any]:
        """Return the fitted model as a JSON-serialisable dict."""
        return {
            "edges": self.edges,
            "label_range": self.label_range,
            "trees": list(map(vars, self.trees)),
        }

    @classmethod
    def load(
        cls, state: Mapping[str, Any], options: Mapping[str, Any]
    ) -> LargeBoosting:
        """Load a fitted model from the output of ``document``."""
        splitter = Splitter(options["max_bins"], options["min_samples_leaf"])
        return cls(
            splitter,
            state["edges"],
            state["label_range"],
            [_Tree(**tree) for tree in state["trees"]],
        )

    @property
    def _scale(self) -> float:
        return (self.label_range[1] - self.label_range[0]) / 2


def _grow_tree(
    totals: Callable[[_Tree, list[int]], np.ndarray],
    splitter: Splitter,
    max_depth: int,
    rate: float,
    quantisation_step: float,
) -> _Tree:
    """Grow one tree level by level, calling ``totals`` once per level."""
    tree = _Tree()

    def add_leaf(count: float, residual_sum: float) -> int:
        return tree.add_leaf(
            round(rate * residual_sum / count / quantisation_step) * quantisation_step,
            int(count),
        )

    (root_totals,) = totals(tree, [0])
    frontier = {add_leaf(*root_totals[:, -1]): root_totals}
    for depth in range(1, max_depth + 1):
        split_nodes = []
        for node, left_totals in sorted(frontier.items()):
            count, residual_sum = node_totals = left_totals[:, -1]
            (split,), (gain,) = splitter.best(
                left_totals[:1],
                left_totals[1:] - left_totals[:1] * (residual_sum / count),
                node_totals[:1],
            )
            if split != LEAF:
                tree.splits[node], tree.gains[node] = int(split), float(gain)
                children = add_leaf(*left_totals[:, split]), add_leaf(
                    *(node_totals - left_totals[:, split])
                )
                split_nodes.append(
                    (left_totals, *sorted(children, key=tree.counts.__getitem__))
                )
        if depth == max_depth or not split_nodes:
            break
        frontier = {}
        smaller_child_totals = totals(
            tree, [smaller_child for _, smaller_child, _ in split_nodes]
        )
        for (parent_totals, smaller_child, larger_child), left_totals in zip(
            split_nodes, smaller_child_totals
        ):
            frontier |= {
                smaller_child: left_totals,
                larger_child: parent_totals - left_totals,
            }
    return tree


def _left_totals(
    blocks: RDD, splitter: Splitter, newer: list[_Tree], tree: _Tree, nodes: list[int]
) -> np.ndarray:
    """Compute the left child's row count and residual sum for every candidate split of each node in ``nodes``."""
    splits = np.array(tree.splits)

    def build_histograms(block: Block) -> np.ndarray:
        columns, residuals = block
        residuals = residuals - _sum_tree_predictions(splitter, newer, columns)
        leaf_ids = splitter.leaves_by_column(splits, columns)
        histograms = np.empty((len(nodes), 2, len(columns), splitter.n_bins))
        for node, (counts, sums) in zip(nodes, histograms):
            row_indices = np.flatnonzero(leaf_ids == node)
            node_residuals = residuals.take(row_indices)
            for feature, column in enumerate(columns):
                bins = (column.take(row_indices) if node else column).astype(np.intp)
                counts[feature] = np.bincount(bins, None, splitter.n_bins)
                sums[feature] = np.bincount(bins, node_residuals, splitter.n_bins)
        return histograms

    reduce_depth = max(
        math.ceil(math.log(blocks.getNumPartitions(), _TOTALS_PER_MERGE)), 1
    )
    return (
        blocks.map(build_histograms)
        .treeReduce(np.add, reduce_depth)
        .cumsum(axis=-1)
        .reshape(len(nodes), 2, -1)
    )


def _compute_bin_edges(
    values: np.ndarray, counts: np.ndarray, n_bins: int
) -> list[float]:
    """Choose bin edges from the midpoints between a feature's values, taking the nearest unused one per quantile."""
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) > n_bins:
        cum_counts = np.cumsum(counts)
        quantile_ranks = np.arange(1, n_bins)
        nearest_indices = np.searchsorted(
            (cum_counts[:-1] + cum_counts[1:]) / 2,
            quantile_ranks * cum_counts[-1] / n_bins,
            side="right",
        )
        edge_indices = (
            np.maximum.accumulate(nearest_indices - quantile_ranks) + quantile_ranks
        )
        midpoints = midpoints[edge_indices[edge_indices < len(midpoints)]]
    return midpoints.tolist()


def _bin_examples(
    rows: DataFrame,
    splitter: Splitter,
    edges: list[list[float]],
    quantisation_step: float,
) -> DataFrame:
    """Encode each batch of examples as a single row of bin indices and quantised labels."""

    def encode_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            bins = _bin_columns(splitter, edges, batch[VECTOR_COLUMN])
            labels = batch["label"].to_numpy()
            yield pa.record_batch(
                {
                    "bins": [bins.tobytes()],
                    "labels": [
                        (
                            np.rint(labels / quantisation_step) * quantisation_step
                        ).tobytes()
                    ],
                }
            )

    return rows.select("label", VECTOR_COLUMN).mapInArrow(
        encode_batches, "bins binary, labels binary"
    )


def _blocks(
    splitter: Splitter, trees: list[_Tree], binned: Iterable[Row]
) -> Iterator[Block]:
    """Concatenate binned batches into blocks and compute their residuals after applying ``trees``."""

    def build_block(batches: list[Block]) -> Block:
        columns, labels = map(np.hstack, zip(*batches))
        return columns, labels - _sum_tree_predictions(splitter, trees, columns)

    buffer, n_rows = [], 0
    for row in binned:
        labels = np.frombuffer(row.labels)
        buffer.append(
            (
                np.frombuffer(row.bins, splitter.bin_type).reshape(-1, len(labels)),
                labels,
            )
        )
        if (n_rows := n_rows + len(labels)) >= _BLOCK_ROWS:
            yield build_block(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield build_block(buffer)


def _bin_columns(
    splitter: Splitter, edges: list[list[float]], vectors: pa.Array
) -> np.ndarray:
    return np.array(
        [np.searchsorted(*pair) for pair in zip(edges, feature_matrix(vectors).T)],
        splitter.bin_type,
    )


def _sum_tree_predictions(
    splitter: Splitter, trees: list[_Tree], columns: np.ndarray
) -> np.ndarray:
    predictions = np.zeros(columns.shape[1])
    for tree in trees:
        predictions += np.take(
            tree.values, splitter.leaves_by_column(np.array(tree.splits), columns)
        )
    return predictions
