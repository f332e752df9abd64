"""Jobs that detect and handle outliers in weekly stream growth."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from crescendo.operators.outliers import (
    Z_THRESHOLD,
    log_transform,
    find_iqr_outliers,
    remove_outliers,
    winsorize,
)
from crescendo.plans.streams import ROW_ID_COLUMNS, growth_rates
from crescendo.session import run_concurrently
from crescendo.sources.storage import checkpoint

log = logging.getLogger(__name__)


def remove_growth_outliers(
    spark: SparkSession, data_dir: str, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return the artist-week rows whose growth has an absolute z-score below ``threshold``."""
    growth_df = _load_weekly_growth(spark, data_dir)
    filtered_df = remove_outliers(growth_df, "y", threshold)
    input_count, output_count = run_concurrently(growth_df.count, filtered_df.count)
    log.info(
        "Removed %d outliers; %d rows remain", input_count - output_count, output_count
    )
    return filtered_df


def winsorize_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize weekly growth at the exact 1st and 99th percentiles."""
    winsorized_df = winsorize(
        _load_weekly_growth(spark, data_dir), "y", "y_capped"
    ).selectExpr(
        *ROW_ID_COLUMNS,
        "y",
        "y_capped",
        "y <> y_capped AS was_capped",
        "lower_bound",
        "upper_bound",
    )
    log.info("Capped %d values", winsorized_df.where("was_capped").count())
    return winsorized_df


def find_growth_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist-week rows whose growth falls outside the IQR fences."""
    return find_iqr_outliers(_load_weekly_growth(spark, data_dir), "y")


def log_transform_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a shifted log transform (the default for labels) to weekly growth to reduce the effect of spikes."""
    return log_transform(_load_weekly_growth(spark, data_dir), "y", "y_logged")


def _load_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        growth_rates(spark, data_dir)
        .selectExpr(*ROW_ID_COLUMNS, "growth_1w AS y")
        .where("y IS NOT NULL")
    )
