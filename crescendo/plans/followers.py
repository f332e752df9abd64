"""Jobs that process the weekly follower counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crescendo.operators.features import rolling_columns
from crescendo.operators.impute import with_fills
from crescendo.operators.panel import build_artist_history
from crescendo.operators.series import Series
from crescendo.operators.weeks import filter_platform_rows
from crescendo.plans.streams import ROW_ID_COLUMNS
from crescendo.sources.feeds import read_table
from crescendo.sources.schemas import SOCIAL

ROLLING_WINDOWS = (4, 8, 12)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's rolling follower mean and stddev over 4, 8 and 12 rows, excluding the current row."""
    features = rolling_columns("max_following", ROLLING_WINDOWS, "max_following_")
    return (
        _history(spark, data_dir)
        .with_windows(features)
        .rows.select(*ROW_ID_COLUMNS, "max_following", *features)
    )


def compare_follower_fill_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean, median, forward-fill and backward-fill imputation of missing follower counts."""
    imputed_df = with_fills(_history(spark, data_dir), "max_following").rows
    return imputed_df.select(
        *ROW_ID_COLUMNS,
        "max_following",
        "by_mean",
        "by_median",
        "by_forward",
        "by_backward",
        "dropped",
    )


def _history(spark: SparkSession, data_dir: str) -> Series:
    return build_artist_history(
        filter_platform_rows(read_table(spark, data_dir, SOCIAL)), "max_following"
    )
