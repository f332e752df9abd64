"""Regression metrics. All support map-side partial aggregation, so skewed groups add no extra cost."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_ERROR = "(y_true - y_pred)"
_LABEL = "CASE WHEN y_pred IS NOT NULL THEN y_true END"

_METRIC_EXPRESSIONS = {
    "n": f"count({_ERROR})",
    "mae": f"avg(abs({_ERROR}))",
    # RMSE equals MAE when all errors are equal, so guard against rounding pushing RMSE below MAE.
    "rmse": f"greatest(sqrt(avg({_ERROR} * {_ERROR})), avg(abs({_ERROR})))",
    "r2": f"CASE WHEN min({_LABEL}) < max({_LABEL}) "
    f"THEN 1 - try_divide(avg({_ERROR} * {_ERROR}), var_pop({_LABEL})) END",
}


def regression_metrics(*names: str) -> list[Column]:
    """Return aggregate expressions for the named metrics: ``n``, ``mae``, ``rmse`` and ``r2`` (all by default).

    Rows with a null ``y_true`` or ``y_pred`` are ignored. ``r2`` is null when all labels are equal.
    """
    return [
        expr(f"{_METRIC_EXPRESSIONS[name]} AS {name}")
        for name in names or _METRIC_EXPRESSIONS
    ]
