"""Classifiers for string or numeric labels.

In addition to ``y_pred``, each classifier adds a map column of class to score: ``probability``, or ``margin`` for
the support vector machine.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any, ClassVar

import numpy as np
from pyspark.ml import Estimator, Transformer, classification
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    element_at,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    when,
)

from crescendo.models.base import Model
from crescendo.models.hinge import fit_hinge
from crescendo.models.spark_ml import fit_estimator, has_all_features, with_model_output
from crescendo.models.trees import (
    BOOSTING_DEFAULTS,
    FOREST_DEFAULTS,
    get_boosting_params,
    get_forest_params,
)
from crescendo.operators.evaluation import compute_classification_metrics
from crescendo.operators.scaling import Scaling
from crescendo.operators.training import TrainingExamples, repartition_deterministically
from crescendo.operators.vectors import VECTOR_COLUMN, pack_features
from crescendo.session import map_concurrently
from crescendo.sources.storage import join_path

# Matches Spark ML's limit when it infers the number of classes from the data.
MAX_CLASSES = 100


class Classifier(Model):
    """Base classifier that predicts the highest-scoring class, breaking ties by class sort order.

    Binary learners use one-vs-rest when there are more than two classes. If there is only one class, no submodel
    is fitted and that class is always predicted.
    """

    score: ClassVar[str] = "probability"
    is_binary: ClassVar[bool] = False
    is_scaled: ClassVar[bool] = False

    classes: list[Any]
    label_type: str
    scaling: Scaling | None
    parts: list[Any]

    def evaluate(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute accuracy and weighted precision, recall and F1 against ``y_true`` for each group."""
        return compute_classification_metrics(self.predict(df), by)

    def _fit(self, examples: TrainingExamples) -> None:
        labels_df = examples.rows.select(examples.label)
        self.classes = sorted(
            row[0] for row in labels_df.distinct().take(MAX_CLASSES + 1)
        )
        if len(self.classes) > MAX_CLASSES:
            raise ValueError(
                f"{examples.label} has more than {MAX_CLASSES} classes: is it a measure?"
            )
        self.label_type = labels_df.dtypes[0][1]
        self.scaling = examples.scaling if self.is_scaled else None

        class_index = array_position(self._class_array(), col(examples.label)) - 1
        targets = [class_index] if len(self.classes) > 1 else []
        if self.is_binary and len(self.classes) > 2:
            targets = [(class_index == i).cast("int") for i in range(len(self.classes))]
        self.parts = map_concurrently(
            lambda target: self._fit_part(examples, target), targets
        )

    def _predict(self, df: DataFrame) -> DataFrame:
        score_cols = [f"_part{i}" for i in range(len(self.parts))]
        for submodel, score_col in zip(self.parts, score_cols):
            df = self._with_part_scores(df, submodel, score_col)
        scored_df = df.withColumn(
            "_scores", when(has_all_features(), expr(self._combined(score_cols)))
        )
        prediction = element_at(
            self._class_array(),
            expr("int(array_position(_scores, array_max(_scores)))"),
        )
        scores_by_class = map_from_arrays(self._class_array(), col("_scores"))
        return scored_df.withColumns(
            {"y_pred": prediction, self.score: scores_by_class}
        ).drop("_scores", *score_cols)

    def _combined(self, score_cols: Sequence[str]) -> str:
        if len(score_cols) <= 1:
            return score_cols[0] if score_cols else "array(1D)"
        positive_scores = [f"{score_col}[1]" for score_col in score_cols]
        denominator = (
            " + ".join(positive_scores) if self.score == "probability" else "1"
        )
        return f"array({', '.join(f'try_divide({score}, {denominator})' for score in positive_scores)})"

    def _class_array(self) -> Column:
        return lit(self.classes).cast(f"array<{self.label_type}>")

    def _values(self) -> Column:
        return self.scaling.vector() if self.scaling else col(VECTOR_COLUMN)

    def _importances(self) -> np.ndarray:
        return np.mean(
            [self._part_importances(submodel) for submodel in self.parts]
            or [np.zeros(len(self.features))],
            axis=0,
        )

    def _save_fit(self, model_dir: str) -> dict[str, Any]:
        return {
            "classes": self.classes,
            "label_type": self.label_type,
            "scaling": self.scaling and asdict(self.scaling),
            "parts": [
                self._save_part(submodel, model_dir, f"part-{i}")
                for i, submodel in enumerate(self.parts)
            ],
        }

    def _load_fit(self, state: dict[str, Any], model_dir: str) -> None:
        self.classes, self.label_type = state["classes"], state["label_type"]
        self.scaling = state["scaling"] and Scaling(**state["scaling"])
        self.parts = [self._load_part(saved, model_dir) for saved in state["parts"]]

    @abstractmethod
    def _fit_part(self, examples: TrainingExamples, target: Column) -> Any:
        """Fit one submodel to the zero-based class indices in ``target``."""

    @abstractmethod
    def _with_part_scores(
        self, df: DataFrame, submodel: Any, output_col: str
    ) -> DataFrame:
        """Add a submodel's scores as an array column ordered by class index."""

    @abstractmethod
    def _part_importances(self, submodel: Any) -> np.ndarray: ...

    @abstractmethod
    def _save_part(self, submodel: Any, model_dir: str, name: str) -> Any: ...

    @abstractmethod
    def _load_part(self, saved: Any, model_dir: str) -> Any: ...


class SupportVectorMachine(Classifier):
    """Linear SVM that minimises ``C`` times the total hinge loss plus half the squared L2 norm of the weights.

    Training stops once the objective is within a relative ``tolerance`` of its minimum.
    """

    name = "svm"
    defaults = {"C": 1.0, "max_iter": 200, "tolerance": 0.01}
    score = "margin"
    is_binary = True
    is_scaled = True

    def _fit_part(self, examples: TrainingExamples, target: Column) -> np.ndarray:
        signed_df = pack_features(examples.rows, examples.features).withColumns(
            {VECTOR_COLUMN: self._values(), "_sign": 2.0 * target - 1}
        )
        train_df = repartition_deterministically(signed_df, examples.n).select(
            VECTOR_COLUMN, "_sign"
        )
        options = self._options
        return fit_hinge(
            train_df,
            len(examples.features),
            options["C"],
            options["tolerance"],
            options["max_iter"],
        )

    def _with_part_scores(
        self, df: DataFrame, submodel: np.ndarray, output_col: str
    ) -> DataFrame:
        margins_df = df.withColumn(
            output_col, self.scaling.weighted_sum(submodel[:-1], submodel[-1])
        )
        return margins_df.withColumn(
            output_col, array(-col(output_col), col(output_col))
        )

    def _part_importances(self, submodel: np.ndarray) -> np.ndarray:
        return np.abs(submodel[:-1])

    def _save_part(
        self, submodel: np.ndarray, model_dir: str, name: str
    ) -> list[float]:
        return submodel.tolist()

    def _load_part(self, saved: list[float], model_dir: str) -> np.ndarray:
        return np.array(saved)


class SparkClassifier(Classifier):
    """Base class for classifiers backed by probabilistic Spark ML models."""

    fitted_type: ClassVar[type]

    @abstractmethod
    def _estimator(self, n_rows: int) -> Estimator: ...

    def _fit_part(self, examples: TrainingExamples, target: Column) -> Transformer:
        return fit_estimator(
            self._estimator(examples.n), examples, self._values(), target
        )

    def _with_part_scores(
        self, df: DataFrame, submodel: Transformer, output_col: str
    ) -> DataFrame:
        return with_model_output(
            df, submodel, self._values(), "probabilityCol", output_col
        ).withColumn(
            output_col, when(isnotnull(output_col), vector_to_array(col(output_col)))
        )

    def _part_importances(self, submodel: Transformer) -> np.ndarray:
        return submodel.featureImportances.toArray()

    def _save_part(self, submodel: Transformer, model_dir: str, name: str) -> str:
        submodel.save(join_path(model_dir, name))
        return name

    def _load_part(self, saved: str, model_dir: str) -> Transformer:
        return self.fitted_type.load(join_path(model_dir, saved))


class Logistic(SparkClassifier):
    """Multinomial logistic regression minimising ``C`` times the total log loss plus half the squared weight norm."""

    name = "logistic_regression"
    defaults = {"C": 1.0, "max_iter": 1000, "tolerance": 1e-12}
    fitted_type = classification.LogisticRegressionModel
    is_scaled = True

    def _estimator(self, n_rows: int) -> Estimator:
        # Spark ML regularises the mean loss, not the sum, and by default would standardise the features again.
        return classification.LogisticRegression(
            family="multinomial",
            regParam=1 / (self._options["C"] * n_rows),
            standardization=False,
            maxIter=self._options["max_iter"],
            tol=self._options["tolerance"],
        )

    def _part_importances(self, submodel: Transformer) -> np.ndarray:
        return np.abs(submodel.coefficientMatrix.toArray()).mean(axis=0)


class ForestClassifier(SparkClassifier):
    """Random forest classifier using bootstrap samples, Gini impurity and a random feature subset per split."""

    name = "random_forest"
    defaults = {**FOREST_DEFAULTS, "max_features": "sqrt"}
    importance_kind = "impurity"
    fitted_type = classification.RandomForestClassificationModel

    def _estimator(self, n_rows: int) -> Estimator:
        return classification.RandomForestClassifier(**get_forest_params(self._options))


class BoostedClassifier(SparkClassifier):
    """Gradient-boosted trees with log loss."""

    name = "gradient_boosting"
    defaults = BOOSTING_DEFAULTS
    importance_kind = "gain"
    fitted_type = classification.GBTClassificationModel
    is_binary = True

    def _estimator(self, n_rows: int) -> Estimator:
        return classification.GBTClassifier(**get_boosting_params(self._options))
