"""Prepare training and evaluation datasets from a feature table."""

from __future__ import annotations

import math
import threading
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from crescendo.functions.sql import quote
from crescendo.operators.frames import drop_null_rows
from crescendo.operators.moments import (
    Moments,
    compute_block_moments,
    compute_feature_moments,
)
from crescendo.operators.ordinal import with_ordinal
from crescendo.operators.outliers import Z_THRESHOLD, treat_outliers
from crescendo.operators.scaling import Scaling
from crescendo.operators.splits import (
    CV_FOLDS,
    TEST_FRACTION,
    SplitRows,
    split_by_time_boundaries,
)
from crescendo.operators.vectors import VECTOR_COLUMN, pack_features
from crescendo.sources.storage import checkpoint

LABEL = "y_true"
TIME_ORDER = ("week", "artist_id", "seq")

FIT_PARTITIONS_SETTING = "spark.crescendo.fitPartitions"
FIT_PARTITION_ROWS_SETTING = "spark.crescendo.fitPartitionRows"

# Iterative fits run hundreds of short stages, so smaller partitions are not worth the task scheduling overhead.
_MIN_PARTITION_ROWS = 4_000


def repartition_deterministically(rows: DataFrame, n_rows: int) -> DataFrame:
    """Repartition, sort and checkpoint rows so their layout depends only on their content and two settings.

    Spark ML seeds its random sampling per partition, so a seed only reproduces a model if the layout is fixed. Uses
    up to ``fitPartitions`` partitions, or more if the rows per partition would exceed ``fitPartitionRows``.
    """
    conf = rows.sparkSession.conf
    base_partitions = min(
        math.ceil(n_rows / _MIN_PARTITION_ROWS),
        int(conf.get(FIT_PARTITIONS_SETTING, "8")),
    )
    n_partitions = max(
        1,
        base_partitions,
        math.ceil(n_rows / int(conf.get(FIT_PARTITION_ROWS_SETTING, "500000"))),
    )
    partitioned_df = rows.withColumn("_place", expr("xxhash64(*)")).repartition(
        n_partitions, "_place"
    )
    return checkpoint(partitioned_df.sortWithinPartitions("_place").drop("_place"))


class TrainingExamples:
    """Training rows with no missing values, plus the lazily computed statistics that models need."""

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        label: str = LABEL,
        moments: Moments | None = None,
    ):
        self.rows = rows
        self.features = list(features)
        self.label = label
        if moments is not None:
            self.moments, self.n = moments, moments.n

    @cached_property
    def n(self) -> int:
        """The number of rows."""
        return self.rows.count()

    @cached_property
    def moments(self) -> Moments:
        """The moments of the features and the label, with the label last."""
        return compute_feature_moments(self.rows, self.features, self.label)

    @cached_property
    def scaling(self) -> Scaling:
        """The standard scaling applied to the features for scale-sensitive models."""
        return Scaling.standard(
            self.features, compute_feature_moments(self.rows, self.features)
        )

    @cached_property
    def layout(self) -> DataFrame:
        """The rows with packed features, partitioned by ``repartition_deterministically``."""
        return repartition_deterministically(
            pack_features(self.rows, self.features), self.n
        )


class TrainingSet:
    """Labelled rows with no missing values, split chronologically. Features are stored packed and unscaled.

    The moments of all blocks are computed in one pass and reused for scaling and every fold's least-squares fit.
    The scaling is fitted once on all training rows and shared across folds.
    """

    def __init__(
        self, split_rows: SplitRows, order: Sequence[str], features: Sequence[str]
    ):
        self.rows = split_rows.rows
        self.split = split_rows.split
        self.order = list(order)
        self.features = list(features)
        self._blocks: list[Moments] | None = None
        self._layout: DataFrame | None = None
        self._lock = threading.Lock()

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        target: str,
        features: Sequence[str],
        outlier_method: str = "log_transform",
        outlier_threshold: float = Z_THRESHOLD,
        test_share: float = TEST_FRACTION,
        n_folds: int = CV_FOLDS,
        order: Sequence[str] = TIME_ORDER,
    ) -> TrainingSet:
        """Drop rows with a null target or feature, treat outliers in the target, and split by ``order``.

        Outlier statistics are computed over the training and test rows combined.
        """
        if not features:
            raise ValueError("There are no features to train on")
        if target not in df.columns:
            raise ValueError(f"The table has no target column {target!r}")
        packed_df = pack_features(drop_null_rows(df, [target, *features]), features)
        checkpointed_df = checkpoint(
            packed_df.selectExpr(
                *order, f"double({quote(target)}) AS {LABEL}", VECTOR_COLUMN
            )
        )
        labelled_df = treat_outliers(
            checkpointed_df, LABEL, outlier_method, outlier_threshold
        )
        return cls(
            split_by_time_boundaries(labelled_df, order, test_share, n_folds),
            order,
            features,
        )

    @property
    def train(self) -> TrainingExamples:
        """All training rows."""
        return self.before(self.split.test_block)

    def before(self, block: int) -> TrainingExamples:
        """Return the rows before ``block``, which are the training rows of the fold with that number."""
        return _FoldTrainingExamples(self, block)

    def moments(self, blocks: range) -> Moments:
        """Return the moments of the features and the label over the given blocks."""
        with self._lock:
            if self._blocks is None:
                self._blocks = compute_block_moments(
                    self.rows,
                    self.features,
                    [LABEL],
                    col("block"),
                    self.split.test_block + 1,
                )
        return sum(
            (self._blocks[block] for block in blocks),
            Moments.empty(len(self.features) + 1),
        )

    def layout(self) -> DataFrame:
        """Return the deterministically partitioned training rows, computed once for all models and folds."""
        with self._lock:
            if self._layout is None:
                self._layout = repartition_deterministically(
                    self.train.rows, self.split.n_train
                )
        return self._layout

    @cached_property
    def scaling(self) -> Scaling:
        """Standard scaling fitted on the training rows."""
        return Scaling.standard(self.features, self.train.moments)

    def with_ordinal(self, rows: DataFrame) -> DataFrame:
        """Add each row's zero-based chronological position in the full dataset to a subset of its rows."""
        ordinals_df, _ = with_ordinal(self.rows.select(*self.order), self.order)
        return rows.join(ordinals_df, self.order)


class _FoldTrainingExamples(TrainingExamples):
    def __init__(self, training_set: TrainingSet, block: int):
        super().__init__(
            training_set.rows.where(col("block") < block), training_set.features
        )
        self._training, self._block = training_set, block

    @cached_property
    def n(self) -> int:
        return self._training.split.start(self._block)

    @cached_property
    def moments(self) -> Moments:
        return self._training.moments(range(self._block))

    @cached_property
    def scaling(self) -> Scaling:
        return self._training.scaling

    @cached_property
    def layout(self) -> DataFrame:
        return self._training.layout().where(col("block") < self._block)
