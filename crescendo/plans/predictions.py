"""Jobs that evaluate predictions saved by earlier runs, read from a table or from the runs' output folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from crescendo.operators.encoding import build_category_codes
from crescendo.operators.evaluation import (
    compute_classification_metrics,
    compute_grouped_metrics,
    select_longest_series,
    compute_overall_metrics,
    compare_model_pairs,
    compute_residual_histogram,
)
from crescendo.session import map_concurrently
from crescendo.sources import storage
from crescendo.sources.saved_runs import read_predictions
from crescendo.sources.sinks import write_csv

RUN_MODEL_KEYS = ("run_name", "model")


def write_error_tables(
    predictions_df: DataFrame, keys: Sequence[str], folder: str
) -> None:
    """Write a report's chart data as CSV: weekly errors, residual histogram and the longest artist series."""
    table_builders = {
        "weekly_errors.csv": lambda: _compute_weekly_errors(predictions_df, keys),
        "residual_histogram.csv": lambda: compute_residual_histogram(
            predictions_df, keys
        ),
        "artist_series.csv": lambda: select_longest_series(predictions_df, keys),
    }
    map_concurrently(
        lambda name: write_csv(table_builders[name](), storage.join_path(folder, name)),
        table_builders,
    )


def prediction_diagnostics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return overall metrics for each saved model and write the error tables for its charts as CSV."""
    predictions_df = _load_scorable_predictions(spark, data_dir)
    write_error_tables(
        predictions_df,
        RUN_MODEL_KEYS,
        storage.output_folder(spark, output_dir, "diagnostics"),
    )
    return compute_overall_metrics(predictions_df, RUN_MODEL_KEYS)


def artist_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-artist error metrics for each saved model."""
    return compute_grouped_metrics(
        _load_scorable_predictions(spark, data_dir), [*RUN_MODEL_KEYS, "artist_id"]
    )


def model_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's models pairwise on their shared artist weeks and test for a significant difference."""
    return compare_model_pairs(
        _load_scorable_predictions(spark, data_dir), ["run_name"]
    )


def weekly_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly error metrics for each saved model, aggregated across all artists."""
    return _compute_weekly_errors(
        _load_scorable_predictions(spark, data_dir), RUN_MODEL_KEYS
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each saved model's residuals with 50 equal-width bins."""
    return compute_residual_histogram(
        _load_scorable_predictions(spark, data_dir), RUN_MODEL_KEYS
    )


def top_artist_prediction_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted series for the eight artists with the most predictions per saved model."""
    return select_longest_series(
        _load_scorable_predictions(spark, data_dir), RUN_MODEL_KEYS
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics per saved model on floored values, which are magnitude classes on a log scale."""
    class_columns = {
        name: expr(f"rint({name}) - int(rint({name}) > {name})")
        for name in ("y_true", "y_pred")
    }
    return compute_classification_metrics(
        _load_scorable_predictions(spark, data_dir).withColumns(class_columns),
        RUN_MODEL_KEYS,
    )


def artist_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense category codes to the artists in each saved model's predictions, for colouring charts."""
    return build_category_codes(
        read_predictions(spark, data_dir), RUN_MODEL_KEYS, "artist_id", "artist_code"
    )


def _load_scorable_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_predictions(spark, data_dir).where(
        "y_true IS NOT NULL AND y_pred IS NOT NULL"
    )


def _compute_weekly_errors(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return compute_grouped_metrics(predictions_df, [*keys, "week"], "n", "mae", "rmse")
