"""A random forest regressor for large datasets or deep trees.

Spark ML rescans all rows for every few hundred nodes and holds the whole forest in one process, but a fully grown
tree has more nodes than rows. Here the upper levels of all trees (top trees) are built from histograms, in one pass
per level. Shallow trees are trained entirely this way. Deep trees stop at nodes within ``maxGroupRows``: one shuffle
co-locates their rows, and each task trains a group (bundle) of the remaining subtrees (branches). The branches stay
in a table, and at prediction time rows are shuffled to their bundles in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    broadcast,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from crescendo.models.spark_ml import has_all_features
from crescendo.models.tree_splits import LEAF, Splitter
from crescendo.operators.skew import get_max_group_rows, get_shuffle_partitions
from crescendo.operators.training import TrainingExamples
from crescendo.operators.vectors import VECTOR_COLUMN, register_module_by_value
from crescendo.sources.sinks import records_to_dataframe, write_parquet
from crescendo.sources.storage import checkpoint

register_module_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

# Each level can double the node count. Beyond this depth, a forest is too large to hold in one process.
MAX_SHALLOW_DEPTH = 10

# As in Spark ML, bin edges are computed from a sample of this size. All rows are then binned and used for training.
_EDGE_SAMPLE_SIZE = 10_000
# A bundle holds the rows of about this many maximum-size branches. A row is shuffled once per bundle, not per branch.
_BRANCHES_PER_BUNDLE = 5
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])

_BLOCK_SCHEMA = "bundle bigint, block binary"
_TOTALS_SCHEMA = "tree bigint, node bigint, first_row bigint, totals binary"
_SPLIT_SCHEMA = "tree bigint, node bigint, split bigint, gain double, sides array<array<double>>, totals binary"
_BRANCH_SCHEMA = "bundle bigint, tree bigint, node bigint, depth bigint, gains array<double>, splits array<int>, means array<double>"


@dataclass
class _Node:
    """A node of a top tree. If ``is_branch`` is set, its subtree is stored in the branches table."""

    weight: float
    mean: float = 0.0
    depth: int = 0
    split: int = LEAF
    gain: float = 0.0
    is_branch: bool = False
    bundle: int = -1


@dataclass
class _TopTrees:
    """The small part of a forest that is sent to every task: the bin edges and the upper levels of each tree."""

    splitter: Splitter
    seed: int
    edges: list[list[float]]
    trees: list[list[_Node]]

    @property
    def n_bundles(self) -> int:
        return self.trees[-1][-1].bundle + 1

    @property
    def vote_scale(self) -> float:
        """Fixed-point scale for votes (per-tree predictions). Integer sums do not depend on aggregation order."""
        return 2.0 ** (62 - len(self.trees).bit_length())

    @property
    def record(self) -> np.dtype:
        bins_field = ("bins", self.splitter.bin_type, (len(self.edges),))
        return np.dtype([("row", "<i8"), ("label", "<f8"), bins_field])

    def binned(self, batch: pa.RecordBatch) -> np.ndarray:
        records = np.zeros(len(batch), self.record)
        for field in {"row", "label"} & set(batch.schema.names):
            records[field] = batch[field].to_numpy()
        for feature, (edges, values) in enumerate(
            zip(self.edges, feature_matrix(batch[VECTOR_COLUMN]).T)
        ):
            records["bins"][:, feature] = np.searchsorted(edges, values)
        return records

    def draws(self, tree: int, numbers: np.ndarray) -> np.ndarray:
        """Return each row's Poisson bootstrap weight for a tree, hashed from the row ID so that all tasks agree."""
        hashes = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        hashes += np.random.SeedSequence([self.seed % 2**64, tree]).generate_state(
            1, np.uint64
        )
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
        return np.searchsorted(_POISSON_CDF, hashes / 2.0**64).astype(float)

    def reached(self, tree: int, columns: np.ndarray) -> np.ndarray:
        return self.splitter.leaves_by_column(
            np.array([node.split for node in self.trees[tree]]), columns
        )

    def members(
        self, bundle: int | None, rows: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield ``(tree, node ID, row indices)`` for each top-tree leaf in ``bundle``, or in all bundles if None."""
        columns = _to_bin_columns(rows)
        for tree, nodes in enumerate(self.trees):
            if node_ids := [
                i
                for i, node in enumerate(nodes)
                if node.split == LEAF and bundle in (None, node.bundle)
            ]:
                leaf_ids = self.reached(tree, columns)
                yield from (
                    (tree, node_id, np.flatnonzero(leaf_ids == node_id))
                    for node_id in node_ids
                )

    def votes(
        self,
        bundle: int | None,
        branches: Mapping[tuple[int, int], Any],
        rows: np.ndarray,
    ) -> np.ndarray:
        """Sum each row's votes over ``bundle``, or over all bundles if None."""
        votes = np.zeros(len(rows), np.int64)
        if bundle is None and not branches:
            columns = _to_bin_columns(rows)
            for tree, nodes in enumerate(self.trees):
                node_votes = np.rint(
                    [node.mean * self.vote_scale for node in nodes]
                ).astype(np.int64)
                votes += node_votes.take(self.reached(tree, columns))
            return votes
        for tree, node_id, row_idx in self.members(bundle, rows):
            mean = self.trees[tree][node_id].mean
            if (tree, node_id) in branches:
                splits, means = branches[tree, node_id]
                mean = means[
                    np.cumsum(splits == LEAF)[
                        self.splitter.leaves(splits, rows["bins"][row_idx])
                    ]
                    - 1
                ]
            votes[row_idx] += np.rint(mean * self.vote_scale).astype(np.int64)
        return votes


@dataclass(frozen=True)
class LargeForest:
    """A fitted forest. Its trees predict labels scaled from ``label_range`` to [-1, 1]."""

    tops: _TopTrees
    branches: DataFrame
    label_range: Sequence[float]
    depth: int
    importances: list[float]

    @classmethod
    def fit(cls, examples: TrainingExamples, options: Mapping[str, Any]) -> LargeForest:
        """Train each tree on its own bootstrap sample, considering all features at every split."""
        if (
            min(
                options["n_estimators"],
                options["min_samples_leaf"],
                options["max_bins"] - 1,
            )
            < 1
        ):
            raise ValueError(
                "A forest needs at least one tree, one row per leaf and two bins"
            )
        scaled_df, label_range = scale_labels(examples)
        tops = _TopTrees(
            Splitter(options["max_bins"], options["min_samples_leaf"]),
            options["seed"],
            _compute_bin_edges(scaled_df, options["max_bins"], options["seed"]),
            [[_Node(examples.n)] for _ in range(options["n_estimators"])],
        )
        binned_df = checkpoint(_bin_examples(scaled_df, tops))
        _grow_top_trees(binned_df, tops, options["max_depth"])
        _assign_bundles(scaled_df.sparkSession, tops)
        branches_df = checkpoint(_grow_branches(binned_df, tops, options["max_depth"]))
        return cls(
            tops, branches_df, label_range, *_depth_and_importances(tops, branches_df)
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``y_pred`` to rows with feature vectors. It is null for rows with a missing feature."""
        use_broadcast = self.depth <= MAX_SHALLOW_DEPTH or rows.isStreaming
        scored_df = (
            self._with_broadcast_votes(rows)
            if use_broadcast
            else self._with_shuffled_votes(rows)
        )
        low, high = self.label_range
        mean = (
            col("_votes")
            / (self.tops.vote_scale * len(self.tops.trees))
            * ((high - low) / 2)
            + (low + high) / 2
        )
        clipped = when(mean < low, low).when(mean > high, high).otherwise(mean)
        return scored_df.withColumn("y_pred", clipped).drop("_votes")

    def save(self, path: str) -> dict[str, Any]:
        """Write the branches as a Parquet table and return the remaining model state."""
        write_parquet(self.branches, path)
        top_state = {
            "edges": self.tops.edges,
            "trees": [list(map(vars, nodes)) for nodes in self.tops.trees],
        }
        return {
            **top_state,
            "label_range": self.label_range,
            "depth": self.depth,
            "importances": self.importances,
        }

    @classmethod
    def load(
        cls, path: str, state: Mapping[str, Any], options: Mapping[str, Any]
    ) -> LargeForest:
        """Restore a forest from the Parquet table and model state produced by ``save``."""
        trees = [[_Node(**node) for node in nodes] for nodes in state["trees"]]
        tops = _TopTrees(
            Splitter(options["max_bins"], options["min_samples_leaf"]),
            options["seed"],
            state["edges"],
            trees,
        )
        # Checkpoint the branches so that this model keeps working if a newer one overwrites the path.
        branches_df = checkpoint(
            SparkSession.active().read.schema(_BRANCH_SCHEMA).parquet(path)
        )
        return cls(
            tops,
            branches_df,
            state["label_range"],
            state["depth"],
            state["importances"],
        )

    def _with_shuffled_votes(self, rows: DataFrame) -> DataFrame:
        """Add ``_votes`` by partitioning on bundle. Each task loads its branches, then scores rows batch by batch."""
        tops = self.tops

        def score_partition(batches: Batches) -> Batches:
            branches = {}
            for batch in filter(len, batches):
                branches |= _index_branches_by_node(
                    batch.filter(batch["block"].is_null())
                )
                if len(records := _decode_records(tops, batch["block"].drop_null())):
                    votes = tops.votes(batch["bundle"][0].as_py(), branches, records)
                    yield pa.record_batch(
                        {"_row": records["row"].copy(), "_votes": votes}
                    )

        keyed_df = checkpoint(rows.withColumn("_row", monotonically_increasing_id()))
        valid_df = keyed_df.where(has_all_features()).select(
            col("_row").alias("row"), VECTOR_COLUMN
        )
        blocks_df = _route_to_bundles(_bin_examples(valid_df, tops), tops, to_fit=False)
        union_df = self.branches.unionByName(
            blocks_df, allowMissingColumns=True
        ).repartitionById(tops.n_bundles, col("bundle").cast("int"))
        votes_df = union_df.sortWithinPartitions(isnull("tree")).mapInArrow(
            score_partition, "_row bigint, _votes bigint"
        )
        return keyed_df.join(
            votes_df.groupBy("_row").agg(F.sum("_votes").alias("_votes")),
            "_row",
            "left",
        ).drop("_row")

    def _with_broadcast_votes(self, rows: DataFrame) -> DataFrame:
        """Add ``_votes`` by broadcasting the whole forest.

        Used for shallow forests, which are small, and for streams, which cannot be joined with their own aggregates.
        """
        tops = self.tops
        branches = rows.sparkSession.sparkContext.broadcast(
            _index_branches_by_node(self.branches.toArrow())
        )

        @arrow_udf("bigint")
        def sum_votes(features: pa.Array) -> pa.Array:
            return pa.array(
                tops.votes(
                    None,
                    branches.value,
                    tops.binned(pa.record_batch({VECTOR_COLUMN: features})),
                )
            )

        filled = when(has_all_features(), col(VECTOR_COLUMN)).otherwise(
            array_repeat(lit(0.0), len(tops.edges))
        )
        return rows.withColumn("_votes", when(has_all_features(), sum_votes(filled)))


def scale_labels(examples: TrainingExamples) -> tuple[DataFrame, list[float]]:
    """Return the examples with row IDs and labels scaled to [-1, 1], along with the original label range."""
    label = col(examples.label).cast("double")
    low, high = examples.layout.agg(F.min(label), F.max(label)).first()
    if not math.isfinite(high - low):
        raise ValueError("Trees need finite labels")
    scaled = (label - (low + high) / 2) / ((high - low) / 2 or 1.0)
    df = examples.layout.select(
        monotonically_increasing_id().alias("row"), scaled.alias("label"), VECTOR_COLUMN
    )
    return df, [low, high]


def sample_feature_values(
    rows: DataFrame, min_size: int, seed: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sample the rows and return each feature's distinct finite values and their counts, for computing bin edges."""
    sample = (
        rows.orderBy(xxhash64("row", lit(seed)), "row")
        .limit(max(_EDGE_SAMPLE_SIZE, min_size))
        .toArrow()
    )
    columns = feature_matrix(sample[VECTOR_COLUMN].combine_chunks()).T
    return [
        np.unique(column[np.isfinite(column)], return_counts=True) for column in columns
    ]


def _compute_bin_edges(rows: DataFrame, n_bins: int, seed: int) -> list[list[float]]:
    """Compute approximate quantile bin edges for each feature, placed at midpoints between its distinct values."""
    edges = []
    for values, counts in sample_feature_values(rows, n_bins, seed):
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) > n_bins:
            quantile_idx = np.searchsorted(
                np.cumsum(counts), np.arange(1, n_bins) * counts.sum() / n_bins
            )
            midpoints = midpoints[
                np.unique(np.minimum(quantile_idx, len(midpoints) - 1))
            ]
        edges.append(midpoints.tolist())
    return edges


def _bin_examples(rows: DataFrame, tops: _TopTrees) -> DataFrame:
    """Serialise rows into binary blocks, replacing feature values with much smaller bin indices."""

    def encode_blocks(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            yield _single_row_batch(block=tops.binned(batch).tobytes())

    return rows.mapInArrow(encode_blocks, "block binary")


def _grow_top_trees(binned: DataFrame, tops: _TopTrees, max_depth: int) -> None:
    """Split the nodes that are too large for one task, using one pass over the data per level for all trees."""
    max_rows = get_max_group_rows(binned.sparkSession)
    splits_df = None
    if max_depth <= MAX_SHALLOW_DEPTH and tops.trees[0][0].weight > max_rows:
        # The few remaining passes cost less than shuffling the rows once per tree.
        max_rows = 0
    frontier = {tree: {-1: [0]} for tree in range(len(tops.trees))}
    for depth in range(max_depth):
        to_split = {}
        for tree, children in frontier.items():
            nodes = tops.trees[tree]
            for parent, child_ids in children.items():
                for node_id in child_ids:
                    nodes[node_id].is_branch = nodes[node_id].weight <= max_rows
                if not all(nodes[node_id].is_branch for node_id in child_ids):
                    to_split.setdefault(tree, {})[parent] = sorted(
                        child_ids, key=lambda i, nodes=nodes: nodes[i].weight
                    )
        if not to_split:
            return
        splits_df = checkpoint(_best_splits(binned, tops, to_split, splits_df))
        frontier = {}
        for tree, node_id, split, gain, child_totals in sorted(
            splits_df.drop("totals").collect()
        ):
            nodes, (weight, label_sum) = tops.trees[tree], map(sum, zip(*child_totals))
            nodes[node_id].mean, nodes[node_id].split, nodes[node_id].gain = (
                label_sum / weight,
                split,
                gain,
            )
            if split != LEAF:
                frontier.setdefault(tree, {})[node_id] = [len(nodes), len(nodes) + 1]
                nodes += [
                    _Node(weight, label_sum / weight, depth + 1)
                    for weight, label_sum in child_totals
                ]


def _best_splits(
    binned: DataFrame,
    tops: _TopTrees,
    families: Mapping[int, Mapping[int, list[int]]],
    parents: DataFrame | None,
) -> DataFrame:
    """Return the best split, child weights and label sums, and cumulative histogram of each node in one level.

    ``families`` lists sibling nodes by tree and parent, in ascending order of weight. Only the first sibling's rows
    are aggregated: the other's histogram is derived by subtraction from ``parents``, the previous level's result.
    """

    def build_histograms(batches: Batches) -> Batches:
        records = _decode_records(
            tops, (block for batch in batches for block in batch["block"])
        )
        row_ids, labels, bins = (
            np.ascontiguousarray(records[name]) for name in ("row", "label", "bins")
        )
        columns = _to_bin_columns(records)
        for tree, children in families.items():
            leaf_ids = tops.reached(tree, columns)
            for parent, (smaller_child, *_) in children.items():
                row_idx = np.flatnonzero(leaf_ids == smaller_child)
                weights = tops.draws(tree, row_ids.take(row_idx))
                if len(in_bag := np.flatnonzero(weights > 0)):
                    sample_idx = row_idx.take(in_bag)
                    weights = weights.take(in_bag)
                    stats = np.stack([weights, weights * labels.take(sample_idx)])
                    hist = tops.splitter.left_totals(
                        bins.take(sample_idx, axis=0), stats, np.zeros_like(sample_idx)
                    )
                    yield _single_row_batch(
                        tree=tree,
                        node=parent,
                        first_row=row_ids[0],
                        totals=hist.tobytes(),
                    )

    def select_splits(partials: pa.Table) -> pa.Table:
        tree = partials["tree"][0].as_py()
        parent = partials["node"][0].as_py()
        results = []
        hists = [
            np.frombuffer(buf).reshape(2, -1)
            for buf in partials.sort_by("first_row")["totals"].to_pylist()
        ]
        parent_hist = hists.pop(0) if parent >= 0 else 0
        smaller_child_hist = sum(hists)
        for node_id, hist in zip(
            families[tree][parent],
            (smaller_child_hist, parent_hist - smaller_child_hist),
        ):
            if not tops.trees[tree][node_id].is_branch:
                weight, label_sum = totals = hist[:, -1]
                (split,), (gain,) = tops.splitter.best(
                    hist[:1], hist[1:] - hist[:1] * (label_sum / weight), totals[:1]
                )
                child_totals = [
                    hist[:, split].tolist(),
                    (totals - hist[:, split]).tolist(),
                ]
                split_info = {
                    "split": split,
                    "gain": gain,
                    "sides": child_totals,
                    "totals": hist.tobytes(),
                }
                results.append(_single_row_batch(tree=tree, node=node_id, **split_info))
        return pa.Table.from_batches(results)

    hists_df = binned.mapInArrow(build_histograms, _TOTALS_SCHEMA)
    if parents is not None:
        keys = [
            {"tree": tree, "node": parent}
            for tree, children in families.items()
            for parent in children
        ]
        keys_df = broadcast(
            records_to_dataframe(binned.sparkSession, keys, "tree bigint, node bigint")
        )
        hists_df = hists_df.union(
            parents.join(keys_df, ["tree", "node"]).selectExpr(
                "tree", "node", "-1L", "totals"
            )
        )
    return hists_df.groupBy("tree", "node").applyInArrow(select_splits, _SPLIT_SCHEMA)


def _assign_bundles(spark: SparkSession, tops: _TopTrees) -> None:
    """Partition the top-tree leaves, in order, into bundles of roughly equal weight."""
    leaves = [node for nodes in tops.trees for node in nodes if node.split == LEAF]
    max_rows = get_max_group_rows(spark)
    weights = np.minimum([node.weight for node in leaves], max_rows)
    bundle_size = min(
        _BRANCHES_PER_BUNDLE * max_rows, weights.sum() / get_shuffle_partitions(spark)
    )
    for node, bundle in zip(
        leaves,
        np.unique((np.cumsum(weights) - weights) // bundle_size, return_inverse=True)[
            1
        ],
    ):
        node.bundle = int(bundle)


def _route_to_bundles(binned: DataFrame, tops: _TopTrees, to_fit: bool) -> DataFrame:
    """Replicate binned rows into blocks for each bundle they reach. With ``to_fit``, only route in-bag branch rows."""

    def route_partition(batches: Batches) -> Batches:
        for records in (
            _decode_records(tops, [block])
            for batch in batches
            for block in batch["block"]
        ):
            targets = np.empty((len(records), len(tops.trees)), np.int32)
            columns = _to_bin_columns(records)
            for tree, nodes in enumerate(tops.trees):
                bundles = np.array(
                    [
                        -1 if to_fit and not node.is_branch else node.bundle
                        for node in nodes
                    ]
                )
                is_included = not to_fit or tops.draws(tree, records["row"]) > 0
                targets[:, tree] = np.where(
                    is_included, bundles[tops.reached(tree, columns)], -1
                )
            # Deduplicate each row's bundles: IDs ascend across trees, so a rise in the running maximum marks a new one.
            row_idx, tree_idx = np.nonzero(
                np.diff(np.maximum.accumulate(targets, axis=1), prepend=-1)
            )
            order = np.argsort(targets[row_idx, tree_idx], kind="stable")
            bundles, starts = np.unique(
                targets[row_idx, tree_idx][order], return_index=True
            )
            for bundle, bundle_row_idx in zip(
                bundles.tolist(), np.split(row_idx[order], starts[1:])
            ):
                yield _single_row_batch(
                    bundle=bundle, block=records.take(bundle_row_idx).tobytes()
                )

    return binned.mapInArrow(route_partition, _BLOCK_SCHEMA)


def _grow_branches(binned: DataFrame, tops: _TopTrees, max_depth: int) -> DataFrame:
    def fit_partition(batches: Batches) -> Batches:
        buffered = list(filter(len, batches))
        if not buffered:
            return
        bundle = buffered[0]["bundle"][0].as_py()
        records = _decode_records(tops, pa.Table.from_batches(buffered)["block"])
        buffered.clear()
        records = records.take(np.argsort(records["row"]))
        for tree, node_id, row_idx in tops.members(bundle, records):
            node = tops.trees[tree][node_id]
            weights = tops.draws(tree, records["row"][row_idx])
            if node.is_branch and len(in_bag := row_idx[weights > 0]):
                splits, means, gains, depth = tops.splitter.grow(
                    records["bins"][in_bag],
                    records["label"][in_bag],
                    weights[weights > 0],
                    max_depth - node.depth,
                )
                metadata = {
                    "bundle": bundle,
                    "tree": tree,
                    "node": node_id,
                    "depth": node.depth + depth,
                }
                yield _single_row_batch(
                    **metadata, gains=gains, splits=splits.astype(np.int32), means=means
                )

    if not any(node.is_branch for nodes in tops.trees for node in nodes):
        return records_to_dataframe(binned.sparkSession, [], _BRANCH_SCHEMA)
    blocks_df = _route_to_bundles(binned, tops, to_fit=True).repartitionById(
        tops.n_bundles, col("bundle").cast("int")
    )
    return blocks_df.mapInArrow(fit_partition, _BRANCH_SCHEMA)


def _depth_and_importances(
    tops: _TopTrees, branches_df: DataFrame
) -> tuple[int, list[float]]:
    """Return the maximum tree depth and each feature's share of the squared error reduction, averaged over trees."""
    feature_gains = np.zeros((len(tops.trees), len(tops.edges)))
    depth = max(nodes[-1].depth for nodes in tops.trees)
    for gains, nodes in zip(feature_gains, tops.trees):
        for node in nodes:
            if node.split != LEAF:
                gains[node.split // tops.splitter.n_bins] += node.gain
    for branch in sorted(
        branches_df.select("tree", "node", "depth", "gains").collect()
    ):
        feature_gains[branch.tree] += branch.gains
        depth = max(depth, branch.depth)
    importances = sum(gains / (gains.sum() or 1) for gains in feature_gains)
    return depth, (importances / (importances.sum() or 1)).tolist()


def _index_branches_by_node(
    branches: pa.Table | pa.RecordBatch,
) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    return {
        (tree.as_py(), node_id.as_py()): (
            splits.values.to_numpy(),
            means.values.to_numpy(),
        )
        for tree, node_id, splits, means in zip(
            *(branches[name] for name in ("tree", "node", "splits", "means"))
        )
    }


def _decode_records(tops: _TopTrees, blocks: Iterable[pa.Scalar]) -> np.ndarray:
    return np.frombuffer(b"".join(block.as_buffer() for block in blocks), tops.record)


def _to_bin_columns(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows["bins"].T)


def feature_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert feature vectors to a matrix of shape ``(n_rows, n_features)``."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _single_row_batch(**values: Any) -> pa.RecordBatch:
    return pa.record_batch({name: [value] for name, value in values.items()})
