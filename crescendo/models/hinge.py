"""Minimise the summed hinge loss with an L2 penalty in a few dozen passes over the data.

Spark ML's ``LinearSVC`` runs a quasi-Newton method on the non-smooth hinge loss. It needs over a thousand passes on
collinear features and provides no bound on the optimality gap. This solver smooths the loss, following Chen and
Mangasarian (1996), so that Newton's method applies. The smoothing parameter decays as the fit converges, and the
solver stops once the duality gap is within tolerance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from crescendo.models.base import NotConvergedError
from crescendo.operators.vectors import reduce_batches, register_module_by_value

register_module_by_value(__name__)

# Line search step sizes, as fractions of the Newton step. All are evaluated in a single pass.
STEP_FRACTIONS = (1.0, 0.4, 0.12, 0.03, 0.005, 0.0)
SMOOTHING_DECAY = 0.4


@dataclass(frozen=True)
class _CandidateEvaluation:
    """Candidate coefficients (intercept last) and the aggregates computed for them in one pass.

    ``pull_up`` and ``pull_down`` are the sums of the design matrix rows for the positive and negative class
    respectively, with each row weighted by the derivative of its smoothed loss.
    """

    coefficients: np.ndarray
    hinge: float
    smoothed: float
    pull_up: np.ndarray
    pull_down: np.ndarray
    curvature: np.ndarray

    @property
    def penalty(self) -> float:
        return self.coefficients[:-1] @ self.coefficients[:-1] / 2

    @property
    def lower_bound(self) -> float:
        """The dual objective, using the loss derivatives as dual variables, scaled down to equal sums per class."""
        min_class_sum = min(self.pull_up[-1], self.pull_down[-1])
        weights = min_class_sum * (
            self.pull_up / self.pull_up[-1] - self.pull_down / self.pull_down[-1]
        )
        return 2 * min_class_sum - weights @ weights / 2

    def newton_step(self) -> tuple[np.ndarray, float]:
        """Return the Newton step and the predicted decrease in the smoothed objective."""
        penalty_mask = np.append(np.ones(len(self.coefficients) - 1), 0.0)
        negative_gradient = (
            self.pull_up - self.pull_down - penalty_mask * self.coefficients
        )
        step = np.linalg.solve(
            self.curvature + np.diag(penalty_mask), negative_gradient
        )
        return step, negative_gradient @ step / 2


def fit_hinge(
    df: DataFrame, width: int, cost: float, tolerance: float, max_passes: int
) -> np.ndarray:
    """Fit a linear SVM and return its weights, followed by the unpenalised intercept.

    The resulting objective is within a relative ``tolerance`` of the minimum. Each row of ``df`` holds an array of
    ``width`` features and a label of 1 or -1. ``df`` is scanned once per pass.
    """
    smoothing = 1.0
    candidates = np.zeros((1, width + 1))
    best_objective = np.inf
    best_coefficients = candidates[0]
    dual_bound = 0.0
    for _ in range(max_passes):
        evaluations = _evaluate_candidates(df, candidates, smoothing, cost)
        for evaluation in evaluations:
            dual_bound = max(dual_bound, evaluation.lower_bound)
            if evaluation.hinge + evaluation.penalty < best_objective:
                best_objective = evaluation.hinge + evaluation.penalty
                best_coefficients = evaluation.coefficients
        if best_objective <= (1 + tolerance) * dual_bound:
            return best_coefficients
        current = min(
            evaluations, key=lambda evaluation: evaluation.smoothed + evaluation.penalty
        )
        step, predicted_decrease = current.newton_step()
        candidates = current.coefficients + np.outer(STEP_FRACTIONS, step)
        if (
            predicted_decrease
            < 0.1 * (current.smoothed - current.hinge)
            > 0.1 * tolerance * best_objective
        ):
            smoothing *= SMOOTHING_DECAY
    raise NotConvergedError(
        f"After {max_passes} passes the hinge fit is at {best_objective:g}, above a bound of {dual_bound:g}"
    )


def _evaluate_candidates(
    df: DataFrame, candidates: np.ndarray, smoothing: float, cost: float
) -> list[_CandidateEvaluation]:
    sums = cost * reduce_batches(
        df, partial(_compute_hinge_sums, candidates=candidates, smoothing=smoothing)
    )
    evaluations = []
    for coefficients, totals in zip(candidates, sums.reshape(len(candidates), -1)):
        positive_sum, negative_sum, *hessian = totals[2:].reshape(-1, len(coefficients))
        evaluations.append(
            _CandidateEvaluation(
                coefficients,
                totals[0],
                totals[1],
                positive_sum,
                negative_sum,
                np.array(hessian),
            )
        )
    return evaluations


def _compute_hinge_sums(
    features: np.ndarray, signs: np.ndarray, candidates: np.ndarray, smoothing: float
) -> np.ndarray:
    design = np.column_stack([features, np.ones(len(signs))])
    sums = []
    for coefficients in candidates:
        margin_violation = 1 - signs * (design @ coefficients)
        smoothed_abs = np.hypot(margin_violation, smoothing)
        slope = (1 + margin_violation / smoothed_abs) / 2
        hessian_factor = design * (smoothing / np.sqrt(2 * smoothed_abs**3))[:, None]
        losses = [
            np.maximum(margin_violation, 0).sum(),
            (margin_violation + smoothed_abs).sum() / 2,
        ]
        sums += [
            losses,
            (slope * (signs > 0)) @ design,
            (slope * (signs < 0)) @ design,
            (hessian_factor.T @ hessian_factor).ravel(),
        ]
    return np.concatenate(sums)
