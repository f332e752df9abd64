"""Evaluation metrics for prediction DataFrames with ``y_true`` and ``y_pred`` columns.

``keys`` are the columns that identify a model. The data may be heavily skewed towards one model, so every table is
aggregated before it is shuffled by these keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    least,
    when,
)

from crescendo.functions.scores import regression_metrics
from crescendo.operators.ranking import top_k_per_group
from crescendo.operators.series import Series
from crescendo.operators.skew import HotKeys, LookupTable

HISTOGRAM_BINS = 50
MAX_SERIES_ARTISTS = 8

# Two-sided critical value, in standard errors, at the 5% significance level.
Z_CRITICAL_VALUE = 1.96


def compute_grouped_metrics(
    predictions_df: DataFrame, keys: Sequence[str], *metrics: str
) -> DataFrame:
    """Compute the named ``regression_metrics`` per group, or all of them by default."""
    return predictions_df.groupBy(*keys).agg(*regression_metrics(*metrics))


def compute_overall_metrics(
    predictions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each model's counts, regression metrics and axis range for a predicted-vs-actual plot."""
    return predictions_df.groupBy(*keys).agg(
        *regression_metrics("n"),
        count_distinct("artist_id").alias("n_artists"),
        count_distinct("week").alias("n_weeks"),
        *regression_metrics("rmse", "mae", "r2"),
        F.min(least("y_true", "y_pred")).alias("axis_min"),
        F.max(greatest("y_true", "y_pred")).alias("axis_max"),
    )


def compare_model_pairs(
    predictions_df: DataFrame, run_keys: Sequence[str]
) -> DataFrame:
    """Compare each pair of models in a run by MSE on shared artist-weeks, reporting a winner if significant.

    An artist's weeks are not independent, so the paired test treats each artist as one equally weighted observation.
    """
    join_keys = [*run_keys, "artist_id", "week"]
    losses_df = predictions_df.groupBy(*join_keys, "model").agg(
        expr("avg(pow(y_true - y_pred, 2)) AS loss")
    )
    left_df, right_df = (
        losses_df.selectExpr(
            *join_keys, f"model AS model_{side}", f"loss AS loss_{side}"
        )
        for side in "ab"
    )
    pair_keys = [*run_keys, "model_a", "model_b"]
    artist_losses = (
        left_df.join(right_df, join_keys)
        .where("model_a < model_b")
        .groupBy(*pair_keys, "artist_id")
    )
    artist_losses = artist_losses.agg(
        count("*").alias("n"), avg("loss_a").alias("a"), avg("loss_b").alias("b")
    )
    metric_exprs = (
        "sum(n) AS n_shared",
        "count(*) AS n_artists",
        "avg(a) AS mse_a",
        "avg(b) AS mse_b",
        "avg(a - b) AS mean_diff",
        "stddev_samp(a - b) / sqrt(count(*)) AS std_error",
    )
    is_significant = f"std_error IS NOT NULL AND abs(mean_diff) > greatest({Z_CRITICAL_VALUE} * std_error, 1e-12)"
    winner = expr(
        f"CASE WHEN {is_significant} THEN IF(mean_diff < 0, model_a, model_b) END"
    )
    return (
        artist_losses.groupBy(*pair_keys)
        .agg(*map(expr, metric_exprs))
        .withColumn("winner", winner)
    )


def compute_residual_histogram(
    predictions_df: DataFrame, keys: Sequence[str], n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram of each model's residuals, including empty bins."""
    residuals_df = predictions_df.select(
        *keys, (col("y_true") - col("y_pred")).alias("residual")
    )
    min_residual = F.min("residual")
    max_residual = F.max("residual")
    padding = when(min_residual == max_residual, 0.5).otherwise(0.0)
    low = min_residual - padding
    high = max_residual + padding
    bin_lookup = LookupTable(
        residuals_df.groupBy(*keys).agg(
            low.alias("low"), ((high - low) / n_bins).alias("width")
        ),
        keys,
    )

    group_cols = [*keys, "low", "width"]
    binned_df = bin_lookup.join(residuals_df).selectExpr(
        *group_cols,
        f"int(least(floor((residual - low) / width), {n_bins - 1})) AS bin",
        "1 AS n",
    )
    empty_bins_df = bin_lookup.rows.selectExpr(
        *group_cols, f"explode(sequence(0, {n_bins - 1})) AS bin", "0 AS n"
    )
    counts_df = (
        binned_df.unionByName(empty_bins_df)
        .groupBy(*group_cols, "bin")
        .agg(F.sum("n").alias("n"))
    )
    return counts_df.selectExpr(
        *keys,
        "bin",
        "low + bin * width AS bin_start",
        "low + bin * width + width AS bin_end",
        "n",
    )


def select_longest_series(
    predictions_df: DataFrame,
    keys: Sequence[str],
    max_artists: int = MAX_SERIES_ARTISTS,
) -> DataFrame:
    """Return time-ordered predictions and metrics for each model's top artists by prediction count."""
    series_keys = [*keys, "artist_id"]
    metrics_df = compute_grouped_metrics(predictions_df, series_keys, "n", "mae", "r2")
    top_artists = LookupTable(
        top_k_per_group(
            metrics_df, keys, [desc("n"), asc("artist_id")], max_artists, "artist_rank"
        ),
        series_keys,
    )
    hot_keys = HotKeys(top_artists.rows, series_keys, F.max("n"))
    numbered_df = Series.ordered(
        top_artists.join(predictions_df),
        series_keys,
        ["week", "y_true", "y_pred"],
        hot_keys,
    ).rows
    return numbered_df.selectExpr(
        *series_keys,
        "int(seq - 1) AS position",
        "artist_rank",
        "week",
        "y_true",
        "y_pred",
        "n",
        "mae",
        "r2",
    )


def compute_classification_metrics(
    predictions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each model's accuracy and support-weighted precision, recall and F1.

    Every row counts once towards its true class and once towards its predicted class, so no confusion matrix is
    needed, regardless of the number of classes.
    """
    stacked_df = predictions_df.dropna(subset=["y_true", "y_pred"]).selectExpr(
        *keys,
        "stack(2, y_true, 1, 0, int(y_true = y_pred), y_pred, 0, 1, 0) AS (class, actual, predicted, correct)",
    )
    class_counts_df = stacked_df.groupBy(*keys, "class").agg(
        *(F.sum(name).alias(name) for name in ("actual", "predicted", "correct"))
    )
    metric_exprs = (
        "coalesce(sum(actual), 0) AS n",
        "count_if(actual > 0) AS n_classes",
        "sum(correct) / sum(actual) AS accuracy",
        "sum(actual * (correct / greatest(predicted, 1))) / sum(actual) AS weighted_precision",
        "sum(correct) / sum(actual) AS weighted_recall",
        "sum(actual * (2 * correct / (actual + predicted))) / sum(actual) AS weighted_f1",
    )
    return class_counts_df.groupBy(*keys).agg(*map(expr, metric_exprs))
