"""Feature scaling, with statistics that are fitted on one DataFrame and can be applied to others."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from crescendo.functions.sql import double, double_array_literal, quote
from crescendo.operators.frames import drop_null_rows, with_sql_columns
from crescendo.operators.moments import Moments, compute_feature_moments
from crescendo.operators.quantiles import QUARTILES, exact_quantiles
from crescendo.operators.vectors import VECTOR_COLUMN, pack_features


@dataclass(frozen=True)
class Scaling:
    """Per-column centres to subtract and scales to divide by. A centre of None means the column was not fitted."""

    columns: Sequence[str]
    centres: Sequence[float | None]
    scales: Sequence[float]

    @classmethod
    def standard(cls, columns: Sequence[str], moments: Moments) -> Scaling:
        """Standardise by the mean and population stddev of the leading ``moments`` columns. Constant columns become 0."""
        means = moments.mean[: len(columns)]
        stddevs = moments.deviation[: len(columns)]
        return cls(
            list(columns),
            means.tolist(),
            [stddev or 1.0 for stddev in stddevs.tolist()],
        )

    def apply(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Replace the columns with their scaled values, or add them as new columns if ``suffix`` is given."""
        scaled_exprs = {
            column + suffix: f"({quote(column)} - {double(centre)}) / {double(scale)}"
            for column, centre, scale in zip(self.columns, self.centres, self.scales)
        }
        return with_sql_columns(df, scaled_exprs)

    def vector(self) -> Column:
        """Return the scaled feature vector. The columns must already be packed by ``pack_features``."""
        return expr(
            f"zip_with({self._centred()}, {double_array_literal(self.scales)}, (_x, _scale) -> _x / _scale)"
        )

    def weighted_sum(self, weights: Sequence[float], intercept: float = 0.0) -> Column:
        """Return ``intercept`` plus the weighted sum of the scaled feature vector, or null if any feature is null."""
        slopes_sql = double_array_literal(np.divide(weights, self.scales))
        products_sql = (
            f"zip_with({self._centred()}, {slopes_sql}, (_x, _slope) -> _x * _slope)"
        )
        return expr(
            f"aggregate({products_sql}, {double(intercept)}, (_sum, _product) -> _sum + _product)"
        )

    def _centred(self) -> str:
        return f"zip_with({VECTOR_COLUMN}, {double_array_literal(self.centres)}, (_value, _centre) -> _value - _centre)"


def fit_quantile_scalings(df: DataFrame, columns: Sequence[str]) -> dict[str, Scaling]:
    """Fit ``minmax`` (minimum and range) and ``robust`` (median and IQR) scalings from exact quantiles."""
    quantiles = exact_quantiles(df, columns, (0.0, *QUARTILES, 1.0))
    minimum, q1, median, q3, maximum = zip(*quantiles.values())

    def compute_scales(
        lows: Sequence[float | None], highs: Sequence[float | None]
    ) -> list[float]:
        return [1.0 if low == high else high - low for low, high in zip(lows, highs)]

    return {
        "minmax": Scaling(columns, minimum, compute_scales(minimum, maximum)),
        "robust": Scaling(columns, median, compute_scales(q1, q3)),
    }


def with_principal_components(
    df: DataFrame, columns: Sequence[str], n_components: int
) -> DataFrame:
    """Drop rows with null features and add PCA scores ``pc1``, ``pc2``, ... from the standardised columns.

    Each component's sign is chosen so that its largest-magnitude loading is positive. The result is empty unless
    there are more than ``n_components`` complete rows.
    """
    complete_df = pack_features(drop_null_rows(df, columns), columns)
    moments = compute_feature_moments(complete_df, columns)
    scaling = Scaling.standard(columns, moments)
    _, eigenvectors = np.linalg.eigh(
        moments.comoment / np.outer(scaling.scales, scaling.scales)
    )
    scores = {
        f"pc{index}": scaling.weighted_sum(
            component * np.sign(component[np.abs(component).argmax()])
        )
        for index, component in enumerate(eigenvectors.T[::-1][:n_components], start=1)
    }
    return (
        complete_df.withColumns(scores)
        .drop(VECTOR_COLUMN)
        .where(lit(moments.n > n_components))
    )
