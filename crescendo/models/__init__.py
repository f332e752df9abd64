"""A common interface for regressors and classifiers: create by name, fit, predict, evaluate, save and load."""

from crescendo.models.base import Model, NotConvergedError, NotFittedError
from crescendo.models.registry import (
    create_model,
    load_model,
    model_names,
    register_model,
)

__all__ = [
    "Model",
    "NotConvergedError",
    "NotFittedError",
    "create_model",
    "load_model",
    "model_names",
    "register_model",
]
