"""Outlier detection and treatment.

Each operator computes global statistics and then applies them as literals. The input is therefore scanned more than
once and should be read from storage or checkpointed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    log1p,
    percentile_approx,
    try_divide,
    when,
)

from crescendo.functions.numeric import clip, sample_stddev
from crescendo.operators.quantiles import exact_quantiles

log = logging.getLogger(__name__)

OUTLIER_METHODS = ("none", "remove", "winsorize", "log_transform")
Z_THRESHOLD = 3.0
WINSOR_QUANTILES = (0.01, 0.99)
IQR_MULTIPLIER = 1.5

# Bounds the quantile sketch's rank error at 1/10,000 of the row count.
SKETCH_ACCURACY = 10_000


def remove_outliers(
    df: DataFrame, column: str, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Add the sample z-score as ``z`` and keep rows where its absolute value is below ``threshold``.

    The z-score is undefined for a constant column, in which case all rows are dropped.
    """
    mean, stddev = df.agg(avg(column), sample_stddev(column)).first()
    z_score = try_divide(col(column) - lit(mean), lit(stddev).cast("double"))
    return df.withColumn("z", z_score).where(F.abs("z") < threshold)


def winsorize(
    df: DataFrame,
    column: str,
    output_col: str,
    quantiles: tuple[float, float] = WINSOR_QUANTILES,
    exact: bool = True,
) -> DataFrame:
    """Add ``output_col`` with the column clipped to two quantiles, plus ``lower_bound`` and ``upper_bound``.

    Exact quantiles are interpolated and take several passes. Approximate ones take one pass and are observed values.
    """
    if exact:
        (lower, upper), data_type = (
            exact_quantiles(df, [column], quantiles)[column],
            "double",
        )
    else:
        estimates = df.agg(
            percentile_approx(column, list(quantiles), SKETCH_ACCURACY)
        ).first()[0]
        (lower, upper), data_type = (
            estimates or (None, None),
            df.schema[column].dataType,
        )
    log.info("Capping %s to [%s, %s]", column, lower, upper)
    columns = {
        output_col: clip(col(column), lower, upper),
        "lower_bound": lit(lower),
        "upper_bound": lit(upper),
    }
    return df.withColumns(
        {name: value.cast(data_type) for name, value in columns.items()}
    )


def log_transform(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add ``output_col`` as ln(1 + value + ``shift``), where the shift raises a non-positive minimum to 1."""
    min_value = df.agg(F.min(column)).first()[0]
    shift = 0.0 if min_value is None or min_value > 0 else 1.0 - min_value
    log.info("Taking logarithms of %s shifted by %s", column, shift)
    return df.withColumns({output_col: log1p(col(column) + shift), "shift": lit(shift)})


def find_iqr_outliers(
    df: DataFrame, column: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return rows more than ``multiplier`` IQRs outside the quartiles, with their ``side`` and the Tukey fences."""
    q1, q3 = (
        lit(value).cast("double")
        for value in exact_quantiles(df, [column], (0.25, 0.75))[column]
    )
    margin = multiplier * (q3 - q1)
    lower, upper = q1 - margin, q3 + margin
    side = when(col(column) < lower, "low").when(col(column) > upper, "high")
    return df.withColumns(
        {"side": side, "lower_fence": lower, "upper_fence": upper}
    ).where("side IS NOT NULL")


def validate_outlier_method(method: str) -> None:
    """Raise ``ValueError`` if ``treat_outliers`` does not support the method."""
    if method not in OUTLIER_METHODS:
        raise ValueError(
            f"Unknown outlier method {method!r}: choose from {list(OUTLIER_METHODS)}"
        )


def treat_outliers(
    df: DataFrame, column: str, method: str, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Apply one of ``OUTLIER_METHODS`` to a column in place."""
    validate_outlier_method(method)
    treatments = {
        "none": lambda: df,
        "remove": lambda: remove_outliers(df, column, threshold),
        "winsorize": lambda: winsorize(df, column, column),
        "log_transform": lambda: log_transform(df, column, column),
    }
    treated_df = treatments[method]()
    return treated_df.drop(*set(treated_df.columns) - set(df.columns))
