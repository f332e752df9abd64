"""Jobs that separate artist-specific from shared effects: baselines, trends, seasonality and the effect of touring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, lit, log1p

from crescendo.models.group_effects import ShrunkenEffects, fit_two_way
from crescendo.models.selection import evaluate_splits
from crescendo.operators.frames import with_sql_columns
from crescendo.operators.ranking import MIN_HISTORY_ROWS
from crescendo.operators.skew import repartition_by_keys
from crescendo.operators.tickets import merge_ticket_feeds
from crescendo.operators.training import LABEL
from crescendo.operators.weeks import (
    ARTIST,
    ARTIST_MONDAY,
    ARTIST_WEEK,
    filter_platform_rows,
    with_week_label,
)
from crescendo.plans.features import load_training
from crescendo.plans.regression import (
    METRICS_FILE,
    MODEL_FOLDER,
    RIDGE_ALPHA,
    get_fit_sizes,
)
from crescendo.plans.streams import ROW_ID_COLUMNS
from crescendo.sources import storage
from crescendo.sources.feeds import read_table, read_tables
from crescendo.sources.schemas import STREAM_COUNT, STREAMS, TICKET_SOURCES
from crescendo.sources.sinks import records_to_dataframe, write_json_document

TOUR_LAGS = (0, 1, 2, 4)

# With less than two years of data, yearly seasonality cannot be distinguished from the trend.
MIN_SEASON_WEEKS = 104


def fit_artist_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alpha: float = RIDGE_ALPHA,
    artist_alpha: float = RIDGE_ALPHA,
) -> DataFrame:
    """Fit weekly growth with shared feature weights and regularized artist effects, and score every prepared row."""
    training_set = load_training(spark, data_dir)
    columns = (*ROW_ID_COLUMNS, "split", LABEL, "effect AS artist_effect", "y_pred")
    if not training_set.split.n_train:
        return (
            with_sql_columns(training_set.rows, {"effect": LABEL, "y_pred": LABEL})
            .selectExpr(*columns)
            .limit(0)
        )
    output_path = storage.output_folder(spark, output_dir, "artist_effects")
    model = ShrunkenEffects.fit(training_set.train, "artist_id", alpha, artist_alpha)
    model.save(spark, storage.join_path(output_path, MODEL_FOLDER))
    predictions_df = storage.checkpoint(
        model.predict(training_set.rows).selectExpr(*columns)
    )
    write_json_document(
        spark,
        storage.join_path(output_path, METRICS_FILE),
        {**get_fit_sizes(training_set), **evaluate_splits(predictions_df)},
    )
    return predictions_df


def estimate_touring_effect(
    spark: SparkSession, data_dir: str, lags: Sequence[int] = TOUR_LAGS
) -> DataFrame:
    """Estimate the lift in log streams in and after weeks with ticket sales, with artist and week fixed effects."""
    sales_df = merge_ticket_feeds(
        read_tables(spark, data_dir, TICKET_SOURCES).values(), ["st_num_tickets"]
    )
    tour_lags_df = sales_df.where("st_num_tickets > 0").select(
        *ARTIST_MONDAY, explode(lit(list(lags))).alias("lag")
    )
    indicator_columns = [f"toured{i}" for i in range(len(lags))]
    indicators_df = tour_lags_df.groupBy(
        *ARTIST, expr("monday + 7 * lag AS monday")
    ).agg(
        *(
            F.max((col("lag") == lag).cast("double")).alias(name)
            for lag, name in zip(lags, indicator_columns)
        )
    )
    panel_df = (
        _load_weekly_log_streams(spark, data_dir)
        .join(indicators_df, list(ARTIST_MONDAY), "left")
        .fillna(0.0, indicator_columns)
    )
    fit = fit_two_way(panel_df, "artist_id", "monday", indicator_columns, "y")
    counts = {"n_obs": fit.n_rows, "n_artists": fit.n_groups, "n_weeks": fit.n_periods}
    records = (
        {
            "lag": lag,
            "effect": fit.weights and fit.weights[i],
            "std_error": fit.errors and fit.errors[i],
            **counts,
        }
        for i, lag in enumerate(lags)
    )
    counts_schema = ", ".join(f"{name} bigint" for name in counts)
    return records_to_dataframe(
        spark, records, f"lag int, effect double, std_error double, {counts_schema}"
    )


def decompose_artist_trends(
    spark: SparkSession, data_dir: str, min_weeks: int = MIN_HISTORY_ROWS
) -> DataFrame:
    """Decompose each artist's weekly log streams into a linear trend, yearly seasonality and a residual.

    Fits least squares per artist. Time is partialled out first, leaving two equations for the sine and cosine terms.
    """
    artist_window = "OVER (PARTITION BY artist_id)"

    def dot_sql(left: str, right: str) -> str:
        return f"sum({left}_rest * {right}_rest) {artist_window}"

    def coefficient_sql(term: str, other: str) -> str:
        determinant = f"{dot_sql('sine', 'sine')} * {dot_sql('cosine', 'cosine')} - pow({dot_sql('sine', 'cosine')}, 2)"
        numerator = f"{dot_sql(term, 'y')} * {dot_sql(other, other)} - {dot_sql(other, 'y')} * {dot_sql('sine', 'cosine')}"
        return f"IF(n < {MIN_SEASON_WEEKS}, 0, coalesce(try_divide({numerator}, {determinant}), 0))"

    weekly_df = repartition_by_keys(_load_weekly_log_streams(spark, data_dir), ARTIST)
    df = with_sql_columns(
        weekly_df,
        {
            "n": f"count(*) {artist_window}",
            "t": f"datediff(monday, min(monday) {artist_window}) / 365.25D",
        },
    )
    df = with_sql_columns(
        df.where(col("n") >= min_weeks),
        {"sine": "sin(2 * pi() * t)", "cosine": "cos(2 * pi() * t)"},
    )
    detrend_columns = ("sine", "cosine", "y")
    steps = (
        {
            f"{name}_slope": f"coalesce(regr_slope({name}, t) {artist_window}, 0)"
            for name in detrend_columns
        },
        {
            f"{name}_rest": f"{name} - avg({name}) {artist_window} - {name}_slope * (t - avg(t) {artist_window})"
            for name in detrend_columns
        },
        {
            "c": coefficient_sql("sine", "cosine"),
            "d": coefficient_sql("cosine", "sine"),
        },
        {
            "seasonal": "c * sine + d * cosine + 0",
            "residual": "y_rest - c * sine_rest - d * cosine_rest",
        },
        {
            "trend": "y - seasonal - residual",
            "yearly_slope": "y_slope - c * sine_slope - d * cosine_slope",
        },
    )
    for step in steps:
        df = with_sql_columns(df, step)
    return with_week_label(df).select(
        *ARTIST_WEEK, "y", "trend", "seasonal", "residual", "yearly_slope"
    )


def _load_weekly_log_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``y`` = ln(1 + mean positive stream count) per artist and week. The weekly grain bounds series length."""
    streams_df = filter_platform_rows(read_table(spark, data_dir, STREAMS)).where(
        col(STREAM_COUNT) > 0
    )
    return streams_df.groupBy(*ARTIST_MONDAY).agg(log1p(avg(STREAM_COUNT)).alias("y"))
