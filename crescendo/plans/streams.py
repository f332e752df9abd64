"""Jobs that build artist histories, time series features and chronological splits from the weekly streams feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, when

from crescendo.functions import windows
from crescendo.functions.numeric import total
from crescendo.operators.features import (
    GROWTH_PERIODS,
    growth_columns,
    build_lag_columns,
    with_forward_filled,
    with_momentum,
)
from crescendo.operators.panel import (
    STREAM_COLUMNS,
    build_artist_history,
    with_cumulative_streams,
)
from crescendo.operators.profile import summarise
from crescendo.operators.ranking import (
    MIN_HISTORY_ROWS,
    TOP_ARTISTS,
    select_eligible_artists,
)
from crescendo.operators.series import Series
from crescendo.operators.splits import split_by_global_sort
from crescendo.operators.training import TIME_ORDER
from crescendo.operators.weeks import dated_rows, filter_platform_rows
from crescendo.session import run_concurrently
from crescendo.sources import storage
from crescendo.sources.feeds import read_table
from crescendo.sources.schemas import CUMULATIVE_STREAMS, STREAM_COUNT, STREAMS
from crescendo.sources.sinks import write_json_lines

log = logging.getLogger(__name__)

ROW_ID_COLUMNS = ("artist_id", "seq", "week")
LAGS = (1, 2, 4, 8)
HORIZONS = (1, 4, 8)
ARTISTS_FILE = "artists.json"


def load_weekly_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the main platform's weekly streams, keyed by ISO week, with each artist's running total."""
    raw_df = read_table(spark, data_dir, STREAMS)
    history = with_cumulative_streams(
        build_artist_history(filter_platform_rows(raw_df), STREAM_COUNT)
    )
    streams_df = storage.checkpoint(history.rows.select(*STREAM_COLUMNS))
    log.info(
        "Read %d stream rows and kept %s",
        *run_concurrently(raw_df.count, lambda: summarise(streams_df)),
    )
    return streams_df


def top_artists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = TOP_ARTISTS,
    min_weeks: int = MIN_HISTORY_ROWS,
) -> DataFrame:
    """Return the most streamed artists with enough history, and write them as JSON Lines in rank order."""
    artists_df = storage.checkpoint(
        select_eligible_artists(_read_stream_rows(spark, data_dir), limit, min_weeks)
    )
    artists_df = artists_df.select("artist_id", "rank", "total_streams", "n_rows")
    write_json_lines(
        artists_df,
        storage.join_path(
            storage.output_folder(spark, output_dir, "top_artists"), ARTISTS_FILE
        ),
    )
    return artists_df


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's weekly streams with lags of 1, 2, 4 and 8 rows."""
    lags = build_lag_columns(STREAM_COUNT, LAGS, f"{STREAM_COUNT}_")
    return (
        _history(spark, data_dir)
        .with_windows(lags)
        .rows.select(*ROW_ID_COLUMNS, STREAM_COUNT, *lags)
    )


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's clipped relative stream growth over one and four rows, forward-filling missing values."""
    rates = growth_columns(STREAM_COUNT)
    history = with_forward_filled(_history(spark, data_dir), [STREAM_COUNT])
    return history.with_windows(rates).rows.select(
        *ROW_ID_COLUMNS, STREAM_COUNT, *rates
    )


def log_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stream growth as a clipped log difference, which is robust to zeros and large spikes."""
    rates = {
        f"log_growth_{period}w": windows.log_growth(STREAM_COUNT, period)
        for period in GROWTH_PERIODS
    }
    return (
        _history(spark, data_dir)
        .with_windows(rates)
        .rows.select(*ROW_ID_COLUMNS, STREAM_COUNT, *rates)
    )


def momentum_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's acceleration (change in growth) and momentum (recent versus longer-term mean growth)."""
    df = with_momentum(_history(spark, data_dir), STREAM_COUNT).rows
    return df.select(*ROW_ID_COLUMNS, "acceleration", "momentum_8w", "momentum_12w")


def horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each artist week with the running total of streams one, four and eight rows ahead."""
    targets = {
        f"target_{horizon}w": windows.lead(CUMULATIVE_STREAMS, horizon)
        for horizon in HORIZONS
    }
    df = with_cumulative_streams(_history(spark, data_dir)).with_windows(targets).rows
    return df.select(
        *ROW_ID_COLUMNS, col(CUMULATIVE_STREAMS).alias("cumulative"), *targets
    )


def monthly_stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streams by artist, platform and month, and add running total, lag, rolling mean and growth.

    Each week is assigned entirely to the month in which it starts.
    """
    weekly_df = dated_rows(read_table(spark, data_dir, STREAMS)).where(
        "platform_name IS NOT NULL"
    )
    weekly_df = weekly_df.selectExpr(
        "artist_id",
        "lower(platform_name) AS platform",
        "trunc(week_date, 'month') AS month",
        f"{STREAM_COUNT} AS streams",
    )
    monthly_df = weekly_df.groupBy("artist_id", "platform", "month").agg(
        total("streams")
    )
    features = {
        "lag1": windows.lag("streams", 1),
        "roll4_mean": windows.rolling_mean("streams", 4),
        "growth": windows.growth("streams", 1),
    }
    series = Series.periodic(monthly_df, ["artist_id", "platform"], "month")
    df = (
        series.with_running({"cumulative": windows.running_total("streams")})
        .with_windows(features)
        .rows
    )
    return df.withColumn("month", date_format("month", "yyyy-MM")).drop("seq")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order all stream rows by time and assign the 80/20 split and five expanding-window validation folds."""
    df, split = split_by_global_sort(
        _history(spark, data_dir).rows.select(*ROW_ID_COLUMNS), TIME_ORDER
    )
    fold = when(col("block").between(1, split.n_folds), col("block"))
    return df.select(*ROW_ID_COLUMNS, "ordinal", "split", fold.alias("validation_fold"))


def _read_stream_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_platform_rows(read_table(spark, data_dir, STREAMS))


def _history(spark: SparkSession, data_dir: str) -> Series:
    return build_artist_history(_read_stream_rows(spark, data_dir), STREAM_COUNT)
