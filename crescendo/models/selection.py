"""Evaluate and select models on time-ordered folds, so that validation data never precedes training data."""

from __future__ import annotations

import statistics
from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crescendo.models.base import Model
from crescendo.models.linear import NormalEquations, Ridge
from crescendo.operators.evaluation import compute_grouped_metrics
from crescendo.operators.frames import union_by_name
from crescendo.operators.training import LABEL, TrainingExamples, TrainingSet
from crescendo.session import map_concurrently, run_concurrently

METRICS = ("rmse", "mae", "r2")
SPLITS = ("train", "test")

# Absolute weights within this tolerance are treated as tied during feature elimination.
WEIGHT_TIE_TOLERANCE = 1e-9


def evaluate_splits(predictions_df: DataFrame) -> dict[str, Any]:
    """Compute metrics per ``split`` (``train_rmse``, ``test_r2``, etc.). Metrics of an empty split are None."""
    by_split = {
        row["split"]: row
        for row in compute_grouped_metrics(
            predictions_df, ["split"], *METRICS
        ).collect()
    }
    return {
        f"{split}_{metric}": by_split[split][metric] if split in by_split else None
        for split in SPLITS
        for metric in METRICS
    }


def cross_validate(model: Model, training: TrainingSet) -> list[dict[str, Any]]:
    """Fit a copy of a regressor per fold concurrently and return each fold's sizes, metrics and ``fit_figures``."""
    folds = training.split.folds
    if not folds:
        return []
    fold_models = map_concurrently(
        lambda fold: model.unfitted_copy().fit(training.before(fold)), folds
    )
    predictions_df = union_by_name(
        fold_model.predict(training.rows.where(col("block") == fold)).selectExpr(
            "block AS fold", LABEL, "y_pred"
        )
        for fold, fold_model in zip(folds, fold_models)
    )
    validation_metrics, train_metrics = run_concurrently(
        lambda: sorted(
            compute_grouped_metrics(predictions_df, ["fold"], *METRICS).collect()
        ),
        lambda: map_concurrently(
            lambda fold: fold_models[fold - folds[0]].fit_figures(
                training.before(fold)
            ),
            folds,
        ),
    )
    return [
        {
            **row.asDict(),
            **metrics,
            "n_train": training.split.start(row.fold),
            "n_validation": training.split.fold_size,
        }
        for row, metrics in zip(validation_metrics, train_metrics)
    ]


def summarize_folds(
    folds: Sequence[Mapping[str, Any]], metrics: Sequence[str] = METRICS
) -> dict[str, float | None]:
    """Return ``<metric>_mean`` and ``<metric>_std`` (population standard deviation) across folds, ignoring None."""
    summary = {}
    for metric in metrics:
        values = [fold[metric] for fold in folds if fold[metric] is not None]
        summary[f"{metric}_mean"] = statistics.fmean(values) if values else None
        summary[f"{metric}_std"] = statistics.pstdev(values) if values else None
    return summary


def search_ridge_penalty(
    training: TrainingSet, alphas: Sequence[float]
) -> tuple[list[dict[str, Any]], Ridge]:
    """Cross-validate each penalty and refit the best on all training rows. Ties go to the larger penalty.

    Both the models and their errors are computed from per-block moments, so the whole search scans the data once.
    """

    def compute_rmse(model: Ridge, block: int) -> float | None:
        held_out = NormalEquations.of(
            training.moments(range(block, block + 1)), model.scaling
        )
        return held_out.rmse(model.weights, model.intercept) if held_out.n else None

    def evaluate_alpha(alpha: float) -> dict[str, Any]:
        folds = [
            {"rmse": compute_rmse(Ridge(alpha=alpha).fit(training.before(fold)), fold)}
            for fold in training.split.folds
        ]
        return {
            "alpha": alpha,
            **{
                f"cv_{name}": value
                for name, value in summarize_folds(folds, ["rmse"]).items()
            },
        }

    if not training.split.folds:
        raise ValueError(
            f"{training.split.n_train} train rows are too few for {training.split.n_folds} folds"
        )
    trials = [{**evaluate_alpha(alpha), "is_best": False} for alpha in alphas]
    best_trial = min(trials, key=lambda trial: (trial["cv_rmse_mean"], -trial["alpha"]))
    best_model = Ridge(alpha=best_trial["alpha"]).fit(training.train)
    best_trial.update(
        is_best=True, test_rmse=compute_rmse(best_model, training.split.test_block)
    )
    return trials, best_model


def eliminate_features(
    examples: TrainingExamples, n_to_select: int, alpha: float
) -> tuple[list[str], dict[str, float]]:
    """Run recursive feature elimination with a ridge model until ``n_to_select`` features remain.

    Each iteration drops the feature with the smallest absolute weight; ties drop the name that sorts last.
    Returns the dropped features in elimination order, and the selected features with their final weights.
    """
    equations = NormalEquations.of(examples.moments, examples.scaling)
    names = examples.features
    remaining, dropped = list(range(len(names))), []
    while len(remaining) > n_to_select:
        abs_weights = np.abs(equations.solve(alpha, remaining))
        min_weight = abs_weights[remaining].min()
        drop_idx = max(
            (
                i
                for i in remaining
                if abs_weights[i] <= min_weight + WEIGHT_TIE_TOLERANCE
            ),
            key=names.__getitem__,
        )
        remaining.remove(drop_idx)
        dropped.append(names[drop_idx])
    weights = equations.solve(alpha, remaining)
    return dropped, {names[i]: float(weights[i]) for i in remaining}
