"""Create and load models by name."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

from crescendo.models import classifiers, linear, trees
from crescendo.models.base import MODEL_FILE, Model
from crescendo.sources import storage
from crescendo.sources.sinks import read_document

_MODELS: dict[str, type[Model]] = {
    model_class.name: model_class
    for model_class in (
        linear.LeastSquares,
        linear.Ridge,
        linear.Lasso,
        trees.ForestRegressor,
        trees.BoostedRegressor,
        trees.DeepBoostedRegressor,
        classifiers.Logistic,
        classifiers.SupportVectorMachine,
        classifiers.ForestClassifier,
        classifiers.BoostedClassifier,
    )
}


def register_model(kind: type[Model]) -> type[Model]:
    """Register a model class under its ``name``. Can be used as a class decorator."""
    _MODELS[kind.name] = kind
    return kind


def model_names() -> list[str]:
    """Return the model names accepted by ``create_model``."""
    return list(_MODELS)


def create_model(name: str, **options: Any) -> Model:
    """Create an unfitted model by name."""
    return _get_model_class(name)(**options)


def load_model(spark: SparkSession, folder: str) -> Model:
    """Restore a saved model with its features and scaling."""
    document = read_document(spark, storage.join_path(folder, MODEL_FILE))
    return _get_model_class(document["name"]).restore(document, folder)


def _get_model_class(name: str) -> type[Model]:
    if name not in _MODELS:
        raise ValueError(f"Unknown model {name!r}: choose from {model_names()}")
    return _MODELS[name]
