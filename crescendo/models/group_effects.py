"""Linear models with per-group effects for high-cardinality groups, such as artists.

Given the shared weights, each group effect has a closed-form solution. The effects are eliminated from the normal
equations group by group on the executors, leaving a system in the shared parameters only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr

from crescendo.models.base import MODEL_FILE
from crescendo.models.linear import NormalEquations
from crescendo.operators.scaling import Scaling
from crescendo.operators.skew import LookupTable
from crescendo.operators.training import TrainingExamples
from crescendo.operators.vectors import VECTOR_COLUMN, pack_features, reduce_batches
from crescendo.sources import storage
from crescendo.sources.sinks import (
    read_document,
    records_to_dataframe,
    write_json_document,
    write_parquet,
)

EFFECTS_TABLE = "effects.parquet"

# Relative threshold below which an eigenvalue is treated as zero.
_RANK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class ShrunkenEffects:
    """Ridge regression on scaled features, plus a table with one regularised ``effect`` per ``group`` value."""

    group: str
    scaling: Scaling
    weights: Sequence[float]
    intercept: float
    effects: DataFrame

    @classmethod
    def fit(
        cls,
        examples: TrainingExamples,
        group_col: str,
        alpha: float,
        group_alpha: float,
    ) -> ShrunkenEffects:
        """Minimise squared error with L2 penalties of ``alpha`` on the weights and ``group_alpha`` on the effects."""
        scaling = examples.scaling
        n_features = len(examples.features)
        group_means = array(
            *(expr(f"avg({VECTOR_COLUMN}[{i}])") for i in range(n_features))
        )
        groups = pack_features(examples.rows, examples.features).groupBy(group_col)
        groups = storage.checkpoint(
            groups.agg(
                count("*").alias("n"),
                group_means.alias(VECTOR_COLUMN),
                avg(examples.label).alias("label"),
            )
        )
        pooled_equations = NormalEquations.of(examples.moments, scaling)
        feature_means = pooled_equations.feature_means
        label_mean = pooled_equations.label_mean

        def compute_group_correction(
            group_sizes: np.ndarray, features: np.ndarray, labels: np.ndarray
        ) -> np.ndarray:
            centred = np.column_stack(
                [
                    features - feature_means,
                    np.ones(len(group_sizes)),
                    labels - label_mean,
                ]
            )
            return (
                centred.T
                * (group_sizes * (group_sizes / (group_sizes + group_alpha)))
                @ centred
            ).ravel()

        scaled_df = groups.select("n", scaling.vector().alias("scaled"), "label")
        system = -reduce_batches(scaled_df, compute_group_correction).reshape(
            n_features + 2, -1
        )[:-1]
        system[:n_features, :n_features] += pooled_equations.gram + alpha * np.eye(
            n_features
        )
        system[:n_features, -1] += pooled_equations.cross
        system[n_features, n_features] += pooled_equations.n
        *weights, intercept_offset = np.linalg.solve(
            system[:, :-1], system[:, -1]
        ).tolist()
        intercept = pooled_equations.intercept(np.array(weights)) + intercept_offset
        residual = col("label") - scaling.weighted_sum(weights, intercept)
        effects_df = groups.select(
            group_col, (residual * col("n") / (col("n") + group_alpha)).alias("effect")
        )
        return cls(group_col, scaling, weights, intercept, effects_df)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``effect`` and ``y_pred`` columns. Groups not seen in training get an effect of 0."""
        joined_df = (
            LookupTable(self.effects, [self.group])
            .join(pack_features(df, self.scaling.columns), "left")
            .fillna(0.0, "effect")
        )
        return joined_df.withColumn(
            "y_pred",
            self.scaling.weighted_sum(self.weights, self.intercept) + col("effect"),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the shared parameters as JSON and the group effects as Parquet."""
        storage.move_to_backup(spark, model_dir)
        write_parquet(self.effects, storage.join_path(model_dir, EFFECTS_TABLE))
        shared_params = {
            "group": self.group,
            "weights": self.weights,
            "intercept": self.intercept,
        }
        write_json_document(
            spark,
            storage.join_path(model_dir, MODEL_FILE),
            {**shared_params, "scaling": asdict(self.scaling)},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ShrunkenEffects:
        """Load a model written by ``save``."""
        shared_params = read_document(spark, storage.join_path(model_dir, MODEL_FILE))
        scaling = Scaling(**shared_params.pop("scaling"))
        return cls(
            scaling=scaling,
            effects=spark.read.parquet(storage.join_path(model_dir, EFFECTS_TABLE)),
            **shared_params,
        )


@dataclass(frozen=True)
class TwoWayFit:
    """Two-way fixed effects estimates, their standard errors and the panel dimensions.

    ``weights`` and ``errors`` are both None if the weights are not identified.
    """

    weights: list[float] | None
    errors: list[float] | None
    n_rows: int
    n_groups: int
    n_periods: int


def fit_two_way(
    df: DataFrame,
    group_col: str,
    period_col: str,
    feature_cols: Sequence[str],
    label_col: str,
) -> TwoWayFit:
    """Fit least squares with group and period fixed effects, clustering standard errors by group.

    Expects at most one row per group and period. Both sets of fixed effects are partialled out of the features and
    the label exactly, without iterating (Wansbeek and Kapteyn, 1989).
    """
    value_cols = [*feature_cols, label_col]
    n_features = len(feature_cols)
    demeaned_cols = {
        name: col(name) - avg(name).over(Window.partitionBy(group_col))
        for name in value_cols
    }
    df = storage.checkpoint(
        df.select(group_col, period_col, *value_cols).withColumns(demeaned_cols)
    )
    period_rows = sorted(
        df.groupBy(period_col).agg(count("*"), *map(F.sum, value_cols)).collect()
    )
    if not period_rows:
        return TwoWayFit(None, None, 0, 0, 0)
    period_totals = np.array([row[1:] for row in period_rows], float)

    def join_period_values(values: list, data_type: str) -> DataFrame:
        records = (
            {period_col: row[0], "own": value}
            for row, value in zip(period_rows, values)
        )
        schema = f"{period_col} {dict(df.dtypes)[period_col]}, own {data_type}"
        return LookupTable(
            records_to_dataframe(df.sparkSession, records, schema), [period_col]
        ).join(df)

    overlap = _period_overlap(
        join_period_values(list(range(len(period_rows))), "int"),
        group_col,
        len(period_rows),
    )
    # Effects in each connected set of periods are identified only up to a constant, which the pseudo-inverse sets to 0.
    eigenvalues, eigenvectors = np.linalg.eigh(np.diag(period_totals[:, 0]) - overlap)
    is_nonzero = eigenvalues > _RANK_TOLERANCE * period_totals[:, 0].max()
    period_effects = (
        eigenvectors[:, is_nonzero]
        / eigenvalues[is_nonzero]
        @ (eigenvectors[:, is_nonzero].T @ period_totals[:, 1:])
    )

    residual_exprs = [f"({name} - own[{i}])" for i, name in enumerate(value_cols)]
    products_sql = ", ".join(
        f"count(*) * covar_pop({x}, {y})"
        for x in residual_exprs[:-1]
        for y in residual_exprs
    )
    products_df = (
        join_period_values(period_effects.tolist(), "array<double>")
        .groupBy(group_col)
        .agg(expr(f"array({products_sql}) AS products"))
    )
    products_df = storage.checkpoint(products_df.select("products"))
    n_groups, *product_sums = reduce_batches(
        products_df, lambda products: np.append(len(products), products.sum(axis=0))
    )
    gram, cross = np.hsplit(
        np.reshape(product_sums, (n_features, n_features + 1)), [n_features]
    )
    panel_dims = int(period_totals[:, 0].sum()), int(n_groups), len(period_rows)
    if np.linalg.eigvalsh(gram)[0] <= _RANK_TOLERANCE * max(np.trace(gram), 1):
        return TwoWayFit(None, None, *panel_dims)
    gram_inv = np.linalg.inv(gram)
    weights = gram_inv @ cross[:, 0]

    def compute_clustered_variances(products: np.ndarray) -> np.ndarray:
        scores = products.reshape(-1, n_features, n_features + 1) @ np.append(
            -weights, 1
        )
        return ((scores @ gram_inv) ** 2).sum(axis=0)

    return TwoWayFit(
        weights.tolist(),
        np.sqrt(reduce_batches(products_df, compute_clustered_variances)).tolist(),
        *panel_dims,
    )


def _period_overlap(df: DataFrame, group_col: str, n_periods: int) -> np.ndarray:
    """For each pair of periods (indexed by ``own``), sum 1 / group size over the groups present in both."""
    bitmask_exprs = (
        f"bit_or(IF(own DIV 32 = {word}, shiftleft(1, own % 32), 0))"
        for word in range(-(-n_periods // 32))
    )
    bitmasks_df = storage.checkpoint(
        df.groupBy(group_col)
        .agg(expr(f"array({', '.join(bitmask_exprs)}) AS bits"))
        .select("bits")
    )

    def compute_overlap(bitmasks: np.ndarray) -> np.ndarray:
        is_present = np.unpackbits(
            bitmasks.astype("<i4").view(np.uint8), axis=1, bitorder="little"
        )[:, :n_periods]
        return (is_present.T / is_present.sum(axis=1) @ is_present).ravel()

    return reduce_batches(bitmasks_df, compute_overlap).reshape(n_periods, n_periods)
