"""Base class and exceptions shared by all models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crescendo.operators.evaluation import compute_grouped_metrics
from crescendo.operators.training import LABEL, TrainingExamples
from crescendo.operators.vectors import VECTOR_COLUMN, is_packed, pack_features
from crescendo.sources import storage
from crescendo.sources.sinks import write_json_document

MODEL_FILE = "model.json"
TOP_FEATURES = 20
SEED = 42


class NotFittedError(ValueError):
    """Raised when a model is used before it is fitted or loaded."""


class NotConvergedError(RuntimeError):
    """Raised when fitting reaches its iteration limit without converging."""


class Model(ABC):
    """Base class for models that predict a label column from named feature columns.

    A fitted model stores its feature names and any scaling, so it accepts raw batch or streaming DataFrames.
    """

    name: ClassVar[str]
    defaults: ClassVar[dict[str, Any]] = {}
    importance_kind: ClassVar[str] = "coefficient"

    def __init__(self, **options: Any):
        self._options = dict(self.defaults)
        self._features: list[str] | None = None
        self.set_options(**options)

    @property
    def options(self) -> dict[str, Any]:
        """A copy of the current options."""
        return dict(self._options)

    def set_options(self, **options: Any) -> Self:
        """Update options and invalidate any previous fit, since it would no longer match them."""
        unknown = sorted(options.keys() - self.defaults.keys())
        if unknown:
            raise ValueError(
                f"{self.name} has no options {unknown}: it takes {sorted(self.defaults)}"
            )
        self._options.update(options)
        self._features = None
        return self

    def unfitted_copy(self) -> Self:
        """Return a new, unfitted model with the same options."""
        return type(self)(**self._options)

    @property
    def features(self) -> list[str]:
        """The feature column names of the fitted model."""
        if self._features is None:
            raise NotFittedError(f"Fit or load {self.name} before using it")
        return list(self._features)

    def fit(self, examples: TrainingExamples) -> Self:
        """Fit on the training examples and return this model."""
        if not examples.n:
            raise ValueError(f"Cannot fit {self.name} without rows")
        self._fit(examples)
        self._features = list(examples.features)
        return self

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``y_pred`` column, which is null for rows with a missing feature."""
        features = self.features
        return (
            self._predict(df)
            if is_packed(df, features)
            else self._predict(pack_features(df, features)).drop(VECTOR_COLUMN)
        )

    def evaluate(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Predict on labelled rows and compute per-group metrics against ``y_true``."""
        return compute_grouped_metrics(self.predict(df), by)

    def fit_figures(self, examples: TrainingExamples) -> dict[str, Any]:
        """Return training metrics: ``train_r2`` and, for tree models, ``depth``."""
        labelled = examples.rows.withColumn(LABEL, col(examples.label))
        return {"train_r2": self.evaluate(labelled).first()["r2"], "depth": None}

    def importances(self) -> dict[str, float]:
        """Return feature importances, as defined by ``importance_kind``, in descending order."""
        pairs = zip(self.features, map(float, self._importances()))
        return dict(sorted(pairs, key=lambda pair: (-pair[1], pair[0])))

    def top_features(self, count: int = TOP_FEATURES) -> list[dict[str, Any]]:
        """Return the most important features as records of ``feature`` and ``importance``."""
        return [
            {"feature": name, "importance": value}
            for name, value in self.importances().items()
        ][:count]

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the fitted model to a directory that ``load_model`` can read."""
        metadata = {
            "name": self.name,
            "options": self._options,
            "features": self.features,
        }
        storage.move_to_backup(spark, model_dir)
        write_json_document(
            spark,
            storage.join_path(model_dir, MODEL_FILE),
            {**metadata, "fit": self._save_fit(model_dir)},
        )

    @classmethod
    def restore(cls, metadata: dict[str, Any], model_dir: str) -> Self:
        """Restore a model from the metadata that ``save`` wrote to ``model_dir``."""
        model = cls(**metadata["options"])
        model._load_fit(metadata["fit"], model_dir)
        model._features = metadata["features"]
        return model

    @abstractmethod
    def _fit(self, examples: TrainingExamples) -> None: ...

    @abstractmethod
    def _predict(self, df: DataFrame) -> DataFrame:
        """Predict on rows whose features are already packed into a vector column."""

    @abstractmethod
    def _importances(self) -> Sequence[float]: ...

    @abstractmethod
    def _save_fit(self, model_dir: str) -> dict[str, Any]:
        """Write any large model artifacts to ``model_dir`` and return the remaining fitted state."""

    @abstractmethod
    def _load_fit(self, state: dict[str, Any], model_dir: str) -> None: ...
