"""Least-squares regressors on standardised features.

Fitting needs only the moments of the data, which the executors compute in one pass. This reduces the problem to a
system with one equation per feature. Unlike Spark ML's solver, it gives the minimum-norm solution for collinear
features, and refits on other folds, penalties or feature subsets without rescanning the data.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from crescendo.models.base import Model, NotConvergedError
from crescendo.operators.moments import Moments
from crescendo.operators.scaling import Scaling
from crescendo.operators.training import TrainingExamples

# Directions with a singular value below this fraction of the largest are treated as collinear.
COLLINEARITY_TOLERANCE = 1e-7


@dataclass(frozen=True)
class NormalEquations:
    """The centred least-squares system of a dataset, in scaled units."""

    n: int
    gram: np.ndarray
    cross: np.ndarray
    label_squares: float
    feature_means: np.ndarray
    label_mean: float

    @classmethod
    def of(cls, moments: Moments, scaling: Scaling) -> NormalEquations:
        """Build the system from the moments of the features and the label, which must come last."""
        scales = np.array(scaling.scales)
        return cls(
            moments.n,
            moments.comoment[:-1, :-1] / np.outer(scales, scales),
            moments.comoment[:-1, -1] / scales,
            float(moments.comoment[-1, -1]),
            (moments.mean[:-1] - scaling.centres) / scales,
            float(moments.mean[-1]),
        )

    def solve(
        self, penalty: float, feature_indices: Sequence[int] | None = None
    ) -> np.ndarray:
        """Return the minimum-norm weights that minimise squared error plus ``penalty`` times their squared L2 norm.

        Constant features, and any excluded by ``feature_indices``, get a weight of exactly 0.
        """
        candidates = (
            range(len(self.cross)) if feature_indices is None else feature_indices
        )
        active = [i for i in candidates if self.gram[i, i] > 0]
        weights = np.zeros(len(self.cross))
        if active:
            eigvals, eigvecs = np.linalg.eigh(self.gram[np.ix_(active, active)])
            mask = eigvals > eigvals[-1] * (
                np.finfo(float).eps if penalty else COLLINEARITY_TOLERANCE**2
            )
            weights[active] = eigvecs[:, mask] @ (
                self.cross[active] @ eigvecs[:, mask] / (eigvals[mask] + penalty)
            )
        return weights

    def intercept(self, weights: np.ndarray) -> float:
        """Return the intercept that makes the mean residual 0."""
        return self.label_mean - float(weights @ self.feature_means)

    def rmse(self, weights: np.ndarray, intercept: float) -> float:
        """Return the root mean squared error on this dataset. The coefficients may have been fitted on other data."""
        centred_sse = (
            self.label_squares
            - 2 * weights @ self.cross
            + weights @ self.gram @ weights
        )
        return math.sqrt(
            max(centred_sse, 0.0) / self.n + (self.intercept(weights) - intercept) ** 2
        )


class LinearModel(Model):
    """Predicts an intercept plus a weighted sum of the scaled features. The intercept is never penalised."""

    scaling: Scaling
    weights: np.ndarray
    intercept: float

    @abstractmethod
    def _solve(self, equations: NormalEquations) -> np.ndarray: ...

    def fit_figures(self, examples: TrainingExamples) -> dict[str, Any]:
        """Compute training metrics from the examples' moments, without another pass over the data."""
        equations = NormalEquations.of(examples.moments, self.scaling)
        ss_residual = equations.n * equations.rmse(self.weights, self.intercept) ** 2
        ss_total = equations.label_squares
        return {
            "train_r2": 1 - ss_residual / ss_total if ss_total else None,
            "depth": None,
        }

    def _fit(self, examples: TrainingExamples) -> None:
        if self._options.get("alpha", 0) < 0:
            raise ValueError("The penalty alpha cannot be negative")
        self.scaling = examples.scaling
        equations = NormalEquations.of(examples.moments, self.scaling)
        self.weights = self._solve(equations)
        self.intercept = equations.intercept(self.weights)

    def _predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "y_pred", self.scaling.weighted_sum(self.weights, self.intercept)
        )

    def _importances(self) -> np.ndarray:
        return np.abs(self.weights)

    def _save_fit(self, folder: str) -> dict[str, Any]:
        return {
            "scaling": asdict(self.scaling),
            "weights": self.weights.tolist(),
            "intercept": self.intercept,
        }

    def _load_fit(self, state: dict[str, Any], folder: str) -> None:
        self.scaling = Scaling(**state["scaling"])
        self.weights, self.intercept = np.array(state["weights"]), state["intercept"]


class LeastSquares(LinearModel):
    """Minimises the sum of squared errors."""

    name = "linear_regression"

    def _solve(self, equations: NormalEquations) -> np.ndarray:
        return equations.solve(0.0)


class Ridge(LinearModel):
    """Minimises the sum of squared errors plus ``alpha`` times the sum of squared weights."""

    name = "ridge_regression"
    defaults = {"alpha": 1.0}

    def _solve(self, equations: NormalEquations) -> np.ndarray:
        return equations.solve(self._options["alpha"])


class Lasso(LinearModel):
    """Minimises half the mean squared error plus ``alpha`` times the sum of absolute weights.

    Solved by coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010) until no
    KKT condition is violated by more than ``tolerance`` times the label's standard deviation.
    """

    name = "lasso_regression"
    defaults = {"alpha": 1.0, "tolerance": 1e-6, "max_sweeps": 50_000}

    def _solve(self, equations: NormalEquations) -> np.ndarray:
        alpha = self._options["alpha"]
        covariance = equations.gram / equations.n
        tolerance = self._options["tolerance"] * math.sqrt(
            equations.label_squares / equations.n
        )
        weights = np.zeros(len(equations.cross))
        neg_grad = equations.cross / equations.n
        non_constant_idx = np.flatnonzero(np.diag(covariance) > 0)
        for _ in range(self._options["max_sweeps"]):
            for i in non_constant_idx:
                variance = covariance[i, i]
                partial_residual_cov = neg_grad[i] + variance * weights[i]
                weight = (
                    partial_residual_cov - min(max(partial_residual_cov, -alpha), alpha)
                ) / variance
                if weight != weights[i]:
                    neg_grad -= covariance[i] * (weight - weights[i])
                    weights[i] = weight
            violations = np.where(
                weights == 0,
                np.abs(neg_grad) - alpha,
                np.abs(neg_grad - alpha * np.sign(weights)),
            )
            if violations.max() <= tolerance:
                return weights
        raise NotConvergedError(
            f"The lasso fit needs more than max_sweeps={self._options['max_sweeps']} sweeps"
        )
