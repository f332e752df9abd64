"""Reference implementations of training data preparation and linear regression in pandas and NumPy."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

TIME_ORDER = ["week", "artist_id", "seq"]


def logged(target: np.ndarray) -> np.ndarray:
    return np.log1p(target + (1 - target.min() if target.min() <= 0 else 0))


def scores(y_true, y_pred) -> dict[str, float]:
    residuals = np.asarray(y_true) - np.asarray(y_pred)
    r2 = (
        1 - np.mean(residuals**2) / np.var(y_true)
        if np.ptp(np.asarray(y_true))
        else np.nan
    )
    return {
        "rmse": np.sqrt(np.mean(residuals**2)),
        "mae": np.abs(residuals).mean(),
        "r2": r2,
    }


def ridge(x: np.ndarray, y: np.ndarray, alpha: float) -> tuple[np.ndarray, float]:
    """Return ridge weights and intercept, using least squares on a design matrix augmented with the L2 penalty."""
    design = np.vstack([x - x.mean(axis=0), np.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        design, np.append(y - y.mean(), np.zeros(x.shape[1])), rcond=1e-7
    )[0]
    return weights, y.mean() - weights @ x.mean(axis=0)


@dataclass
class PreparedDataset:
    """Time-ordered complete rows with scaled features ``x`` and label ``y``. The first ``m`` form the training set."""

    rows: pd.DataFrame
    features: list[str]
    x: np.ndarray
    y: np.ndarray
    m: int

    @classmethod
    def of(
        cls,
        df: pd.DataFrame,
        target: str,
        features: Sequence[str],
        label_fn: Callable = logged,
    ) -> PreparedDataset:
        rows = (
            df.dropna(subset=[target, *features])
            .sort_values(TIME_ORDER)
            .reset_index(drop=True)
        )
        raw = rows[list(features)].to_numpy(float)
        n_train = len(rows) * 4 // 5
        scale = np.where(
            np.ptp(raw[:n_train], axis=0) > 0, raw[:n_train].std(axis=0), 1
        )
        return cls(
            rows,
            list(features),
            (raw - raw[:n_train].mean(axis=0)) / scale,
            label_fn(rows[target].to_numpy(float)),
            n_train,
        )

    def predictions(self, alpha: float, n_train: int | None = None) -> np.ndarray:
        weights, intercept = ridge(
            self.x[: n_train or self.m], self.y[: n_train or self.m], alpha
        )
        return self.x @ weights + intercept

    def figures(self, predictions) -> dict[str, float]:
        splits = {"train": slice(self.m), "test": slice(self.m, None)}
        sizes = {
            "n_features": len(self.features),
            "n_train": self.m,
            "n_test": len(self.y) - self.m,
        }
        return sizes | {
            f"{split}_{metric}": value
            for split, row_slice in splits.items()
            for metric, value in scores(
                self.y[row_slice], np.asarray(predictions)[row_slice]
            ).items()
        }

    def folds(self, alpha: float) -> pd.DataFrame:
        fold_size = self.m // 6
        fold_slices = [
            slice(start, start + fold_size)
            for start in range(self.m - 5 * fold_size, self.m, fold_size)
        ]
        return pd.DataFrame(
            scores(self.y[fold], self.predictions(alpha, fold.start)[fold])
            for fold in fold_slices
        )
