"""Tree ensemble regressors."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from typing import Any, ClassVar

from pyspark.ml import Estimator, Transformer, regression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from crescendo.models.base import SEED, Model
from crescendo.models.large_boosting import MAX_BOOSTING_DEPTH, LargeBoosting
from crescendo.models.large_forest import MAX_SHALLOW_DEPTH, LargeForest
from crescendo.models.shapley import Leaf, extract_leaves
from crescendo.models.spark_ml import fit_estimator, with_model_output
from crescendo.operators.training import TrainingExamples
from crescendo.operators.vectors import VECTOR_COLUMN
from crescendo.sources.storage import join_path

# Maximum tree depth supported by Spark ML.
MAX_DEPTH = 30

SMALL_FOREST_ROWS_SETTING = "spark.crescendo.smallForestRows"
SMALL_BOOSTING_ROWS_SETTING = "spark.crescendo.smallBoostingRows"

# Tasks shuffle one histogram per node and feature. That cost doubles with each level, so deep trees use fewer bins.
_TREE_DEFAULTS = {"n_estimators": 100, "min_samples_leaf": 1, "seed": SEED}
FOREST_DEFAULTS = {**_TREE_DEFAULTS, "max_depth": 6, "max_bins": 32}
BOOSTING_DEFAULTS = {
    **_TREE_DEFAULTS,
    "max_depth": 3,
    "max_bins": 128,
    "learning_rate": 0.1,
    "subsample": 1.0,
}


def get_forest_params(options: Mapping[str, Any]) -> dict[str, Any]:
    """Convert random forest options to Spark ML parameters."""
    subset_strategy = str(options["max_features"])
    # Deep levels have thousands of nodes. Processing fewer per pass leaves memory for concurrent fits.
    size_params = {"numTrees": options["n_estimators"], "maxMemoryInMB": 64}
    return {
        **_get_tree_params(options),
        **size_params,
        "featureSubsetStrategy": subset_strategy,
    }


def get_boosting_params(options: Mapping[str, Any]) -> dict[str, Any]:
    """Convert gradient boosting options to Spark ML parameters.

    Spark ML's gradients are twice the usual residual, so the step size is halved to match the requested learning rate.
    """
    return {
        **_get_tree_params(options),
        "maxIter": options["n_estimators"],
        "stepSize": options["learning_rate"] / 2,
        "subsamplingRate": options["subsample"],
    }


def _get_tree_params(options: Mapping[str, Any]) -> dict[str, Any]:
    return {
        "maxDepth": options["max_depth"],
        "minInstancesPerNode": options["min_samples_leaf"],
        "maxBins": options["max_bins"],
        "seed": options["seed"],
    }


class TreeRegressor(Model):
    """Base class for Spark ML tree ensembles. Splits are shift- and scale-invariant, so features are not scaled.

    Labels are centered on their midrange before fitting. A tree with an empty bootstrap sample predicts 0, and
    centering keeps that prediction within the label range.
    """

    fitted_type: ClassVar[type]
    ensemble: Transformer
    middle: float

    @abstractmethod
    def _estimator(self) -> Estimator: ...

    def fit_figures(self, examples: TrainingExamples) -> dict[str, Any]:
        """Return the base fit statistics plus the maximum tree depth."""
        return {**super().fit_figures(examples), "depth": self._depth()}

    def saved_leaves(self, spark: SparkSession, model_dir: str) -> list[Leaf]:
        """Load the saved model's leaves. Their contributions sum to the prediction minus ``middle``."""
        trees_df = (
            spark.read.parquet(join_path(model_dir, "ensemble", "data"))
            .groupBy("treeID")
            .agg(collect_list("nodeData"))
        )
        weights = self._tree_weights()
        return [
            leaf
            for tree_id, nodes in sorted(trees_df.collect())
            for leaf in extract_leaves(nodes, weights[tree_id])
        ]

    def _depth(self) -> int:
        return max(tree.depth for tree in self.ensemble.trees)

    def _tree_weights(self) -> list[float]:
        return self.ensemble.treeWeights

    def _fit(self, examples: TrainingExamples) -> None:
        label = col(examples.label)
        self.middle = examples.rows.agg((F.min(label) + F.max(label)) / 2).first()[0]
        self.ensemble = fit_estimator(
            self._estimator(), examples, col(VECTOR_COLUMN), label - self.middle
        )

    def _predict(self, df: DataFrame) -> DataFrame:
        centered_df = with_model_output(
            df, self.ensemble, col(VECTOR_COLUMN), "predictionCol", "y_pred"
        )
        return centered_df.withColumn("y_pred", col("y_pred") + self.middle)

    def _importances(self) -> Sequence[float]:
        return self.ensemble.featureImportances.toArray()

    def _save_fit(self, model_dir: str) -> dict[str, Any]:
        self.ensemble.save(join_path(model_dir, "ensemble"))
        return {"middle": self.middle}

    def _load_fit(self, state: dict[str, Any], model_dir: str) -> None:
        self.ensemble, self.middle = (
            self.fitted_type.load(join_path(model_dir, "ensemble")),
            state["middle"],
        )


class ForestRegressor(TreeRegressor):
    """Random forest regressor that averages trees trained on separate bootstrap samples.

    Uses ``LargeForest`` when every split considers all features and either the row count exceeds ``smallForestRows``
    or the depth limit exceeds ``MAX_SHALLOW_DEPTH``. It implements the same algorithm as Spark ML, but draws
    different samples for the same seed.
    """

    name = "random_forest_regressor"
    defaults = {**FOREST_DEFAULTS, "max_features": "all"}
    importance_kind = "impurity"
    fitted_type = regression.RandomForestRegressionModel
    large: LargeForest | None = None

    def saved_leaves(self, spark: SparkSession, model_dir: str) -> list[Leaf]:
        """Load the saved model's leaves. Unsupported for ``LargeForest``, which can have more leaves than rows."""
        if self.large:
            raise ValueError(
                f"Listing leaves needs a shallow forest of at most {SMALL_FOREST_ROWS_SETTING} rows"
            )
        return super().saved_leaves(spark, model_dir)

    def _estimator(self) -> Estimator:
        return regression.RandomForestRegressor(**get_forest_params(self._options))

    def _tree_weights(self) -> list[float]:
        return [1 / self.ensemble.getNumTrees] * self.ensemble.getNumTrees

    def _depth(self) -> int:
        return self.large.depth if self.large else super()._depth()

    def _fit(self, examples: TrainingExamples) -> None:
        row_threshold = int(
            examples.rows.sparkSession.conf.get(SMALL_FOREST_ROWS_SETTING, "20000")
        )
        is_large = (
            examples.n > row_threshold or self._options["max_depth"] > MAX_SHALLOW_DEPTH
        )
        if is_large and self._options["max_features"] == "all":
            self.large = LargeForest.fit(examples, self._options)
        else:
            self.large = None
            super()._fit(examples)

    def _predict(self, df: DataFrame) -> DataFrame:
        return self.large.predict(df) if self.large else super()._predict(df)

    def _importances(self) -> Sequence[float]:
        return self.large.importances if self.large else super()._importances()

    def _save_fit(self, model_dir: str) -> dict[str, Any]:
        return (
            {"large": self.large.save(join_path(model_dir, "branches"))}
            if self.large
            else super()._save_fit(model_dir)
        )

    def _load_fit(self, state: dict[str, Any], model_dir: str) -> None:
        if "large" in state:
            self.large = LargeForest.load(
                join_path(model_dir, "branches"), state["large"], self._options
            )
        else:
            super()._load_fit(state, model_dir)


class BoostedRegressor(TreeRegressor):
    """Gradient boosting regressor that fits each shallow tree to the residuals of the previous trees.

    Uses ``LargeBoosting`` when the row count exceeds ``smallBoostingRows``, subsampling is disabled and the depth
    limit is between 1 and ``MAX_BOOSTING_DEPTH``. It implements the same algorithm as Spark ML, but computes its
    bins from a different sample.
    """

    name = "gradient_boosting_regressor"
    defaults = BOOSTING_DEFAULTS
    importance_kind = "gain"
    fitted_type = regression.GBTRegressionModel
    large: LargeBoosting | None = None

    def saved_leaves(self, spark: SparkSession, model_dir: str) -> list[Leaf]:
        """Return the in-memory leaves for ``LargeBoosting``; otherwise load them from the saved model."""
        return (
            self.large.leaves()
            if self.large
            else super().saved_leaves(spark, model_dir)
        )

    def _estimator(self) -> Estimator:
        return regression.GBTRegressor(**get_boosting_params(self._options))

    def _depth(self) -> int:
        return self.large.depth if self.large else super()._depth()

    def _fit(self, examples: TrainingExamples) -> None:
        row_threshold = int(
            examples.rows.sparkSession.conf.get(SMALL_BOOSTING_ROWS_SETTING, "200000")
        )
        is_shallow = 0 < self._options["max_depth"] <= MAX_BOOSTING_DEPTH
        if (
            examples.n > row_threshold
            and is_shallow
            and self._options["subsample"] == 1
        ):
            self.large = LargeBoosting.fit(examples, self._options)
            self.middle = self.large.middle
        else:
            self.large = None
            super()._fit(examples)

    def _predict(self, df: DataFrame) -> DataFrame:
        return self.large.predict(df) if self.large else super()._predict(df)

    def _importances(self) -> Sequence[float]:
        return self.large.importances if self.large else super()._importances()

    def _save_fit(self, model_dir: str) -> dict[str, Any]:
        return (
            {"large": self.large.document()}
            if self.large
            else super()._save_fit(model_dir)
        )

    def _load_fit(self, state: dict[str, Any], model_dir: str) -> None:
        if "large" in state:
            self.large = LargeBoosting.load(state["large"], self._options)
            self.middle = self.large.middle
        else:
            super()._load_fit(state, model_dir)


class DeepBoostedRegressor(BoostedRegressor):
    """Gradient boosting with XGBoost's default depth and learning rate, but without leaf regularization."""

    name = "xgboost"
    defaults = {
        **BOOSTING_DEFAULTS,
        "max_depth": 6,
        "max_bins": 32,
        "learning_rate": 0.3,
    }
