"""Jobs that process the market-level (DMA) feeds, which are the largest tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, try_divide

from crescendo.functions.calendar import iso_week
from crescendo.operators.features import (
    GROWTH_OPTIONS,
    growth_columns,
    build_lag_columns,
    rolling_columns,
    with_forward_filled,
)
from crescendo.operators.outliers import winsorize
from crescendo.operators.profile import approx_distinct, approx_quartiles
from crescendo.operators.ranking import (
    MIN_HISTORY_ROWS,
    TOP_ARTISTS,
    order_by_streams_desc,
    compute_stream_totals,
    top_k_per_group,
)
from crescendo.operators.reach import market_reach
from crescendo.operators.series import Series
from crescendo.operators.weeks import ARTIST_MARKET, market_rows
from crescendo.sources.feeds import read_table, read_tables
from crescendo.sources.schemas import MARKET_STREAMS, REACH_SOURCES, STREAM_COUNT
from crescendo.sources.storage import checkpoint

# Each task holds one sketch per market, so use a lower accuracy than for a table-wide sketch.
MARKET_SKETCH_ACCURACY = 1_000


def market_reach_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the markets with streams or ticket sales per artist and week."""
    return market_reach(read_tables(spark, data_dir, REACH_SOURCES)).drop("monday")


def market_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag, rolling and growth features of stream counts per artist and market."""
    streams_df = market_rows(read_table(spark, data_dir, MARKET_STREAMS)).select(
        *ARTIST_MARKET, "week_date", STREAM_COUNT
    )
    features = (
        build_lag_columns(STREAM_COUNT, GROWTH_OPTIONS.lags)
        | rolling_columns(STREAM_COUNT, GROWTH_OPTIONS.rolling_windows)
        | growth_columns(STREAM_COUNT)
    )
    series = with_forward_filled(
        Series.ordered(streams_df, ARTIST_MARKET, ["week_date", STREAM_COUNT]),
        [STREAM_COUNT],
    )
    week = iso_week("week_date").alias("week")
    return series.with_windows(features).rows.select(
        *ARTIST_MARKET, "seq", week, STREAM_COUNT, *features
    )


def market_top_artists(
    spark: SparkSession,
    data_dir: str,
    limit: int = TOP_ARTISTS,
    min_weeks: int = MIN_HISTORY_ROWS,
) -> DataFrame:
    """Return each market's most streamed artists with at least ``min_weeks`` rows, and their share of its streams."""
    artist_totals_df = checkpoint(
        compute_stream_totals(
            market_rows(read_table(spark, data_dir, MARKET_STREAMS)), ARTIST_MARKET
        )
    )
    top_artists_df = top_k_per_group(
        artist_totals_df.where(col("n_rows") >= min_weeks),
        ["dma_id"],
        order_by_streams_desc(),
        limit,
    )
    market_totals_df = artist_totals_df.groupBy("dma_id").agg(
        F.sum("total_streams").alias("market_streams")
    )
    market_share = try_divide("total_streams", "market_streams").alias("market_share")
    return top_artists_df.join(market_totals_df, "dma_id").select(
        "dma_id", "artist_id", "rank", "total_streams", "n_rows", market_share
    )


def approx_market_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each market in one pass: exact row counts, plus approximate distinct artists and stream quartiles."""
    by_market = (
        read_table(spark, data_dir, MARKET_STREAMS)
        .where("dma_id IS NOT NULL")
        .groupBy("dma_id")
    )
    return by_market.agg(
        count("*").alias("n_rows"),
        count_if(isnull(STREAM_COUNT)).alias("n_missing"),
        approx_distinct(col("artist_id")).alias("approx_artists"),
        *approx_quartiles(STREAM_COUNT, MARKET_SKETCH_ACCURACY),
    )


def approx_winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize market stream counts at the approximate 1st and 99th percentiles, without shuffling rows."""
    streams_df = read_table(spark, data_dir, MARKET_STREAMS).select(
        *ARTIST_MARKET, "week_start_date", STREAM_COUNT
    )
    return winsorize(streams_df, STREAM_COUNT, "capped_streams", exact=False)
