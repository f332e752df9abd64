"""Audit the weekly feeds for duplicate keys and missing weeks, which fan out panel rows and distort lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lag, lit, lower, struct

from crescendo.functions.calendar import iso_week
from crescendo.operators.frames import (
    drop_null_rows,
    get_existing_columns,
    union_by_name,
)
from crescendo.operators.skew import HotKeys, repartition_by_keys, estimate_task_count
from crescendo.operators.weeks import find_date_column, with_week
from crescendo.session import map_concurrently, run_concurrently
from crescendo.sources import storage
from crescendo.sources.feeds import read_feeds
from crescendo.sources.schemas import ACCOUNTS, FEEDS, STREAM_COUNT, TICKET_SALES
from crescendo.sources.sinks import records_to_dataframe, write_parquet

WEEKLY_FEEDS = tuple(feed for feed in FEEDS if feed != ACCOUNTS)
MEASURES = (STREAM_COUNT, "max_following", *TICKET_SALES, "st_avg_price")
SERIES_KEYS = ("feed", "artist_id", "dma_id", "platform")

_AUDIT_METRICS = {
    "n_rows": "sum(n_delivered)",
    "n_unusable": "sum(n_delivered) - coalesce(sum(n_rows), 0)",
    "n_series": "count_if(monday IS NOT NULL AND absent IS NULL)",
    "n_keys": "count(monday)",
    "n_repeated_keys": "count_if(n_rows > 1)",
    "n_restated_keys": "count_if(is_restated)",
    "n_gaps": "count_if(absent > 0)",
    "n_missing_weeks": "sum(absent)",
    "longest_gap": "max(absent)",
}


def audit_feed_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the invalid rows, duplicate keys, restated keys and time series gaps in each weekly feed.

    A series is identified by artist, plus market or platform where available. A key is one week of a series.
    All duplicate keys and gaps are written to ``repeated_keys.parquet`` and ``gaps.parquet``.
    """
    feeds = read_feeds(spark, data_dir, WEEKLY_FEEDS)
    output_path = storage.output_folder(spark, output_dir, "audit")
    keys_by_feed, row_counts = zip(*map_concurrently(_keys, feeds.values()))
    keys_df = union_by_name(
        df.withColumn("feed", lit(name)) for name, df in zip(feeds, keys_by_feed)
    )

    duplicates_df = keys_df.where("n_rows > 1")
    duplicates_df = duplicates_df.select(
        *SERIES_KEYS, iso_week("monday").alias("week"), "n_rows", "is_restated"
    )
    gaps_df = keys_df.where("absent > 0").selectExpr(
        "*", "monday - int(7 * absent) AS first", "monday - 7 AS last"
    )
    gaps_df = gaps_df.select(
        *SERIES_KEYS,
        *(iso_week(bound).alias(f"{bound}_week") for bound in ("first", "last")),
        "absent",
    )
    run_concurrently(
        lambda: write_parquet(
            duplicates_df, storage.join_path(output_path, "repeated_keys.parquet")
        ),
        lambda: write_parquet(
            gaps_df.withColumnRenamed("absent", "n_weeks"),
            storage.join_path(output_path, "gaps.parquet"),
        ),
    )
    count_records = (
        {"feed": name, "n_delivered": count} for name, count in zip(feeds, row_counts)
    )
    feed_counts_df = records_to_dataframe(
        spark, count_records, "feed string, n_delivered bigint"
    )
    metric_exprs = (
        expr(f"coalesce({sql}, 0) AS {name}") for name, sql in _AUDIT_METRICS.items()
    )
    return union_by_name([keys_df, feed_counts_df]).groupBy("feed").agg(*metric_exprs)


def _keys(feed: DataFrame) -> tuple[DataFrame, int]:
    """Return the checkpointed ``_aggregate_series_weeks`` of a feed's valid rows, and the feed's total row count.

    Keys are nearly unique, so map-side aggregation would only widen the rows. Instead, the raw rows are shuffled
    once, by artist. Only hot artist keys are pre-aggregated, to avoid overloading a single task.
    """
    series_keys, measures = get_existing_columns(
        feed, ["artist_id", "dma_id"]
    ), get_existing_columns(feed, MEASURES)
    if "platform_name" in feed.columns:
        feed, series_keys = feed.withColumn("platform", lower("platform_name")), [
            *series_keys,
            "platform",
        ]
    df = (
        with_week(feed)
        if find_date_column(feed)
        else feed.withColumn("monday", lit(None).cast("date"))
    )
    df = drop_null_rows(df, [*series_keys, "monday"]).select(
        *series_keys, "monday", *measures
    )

    partition_key = series_keys[0]
    hot_keys = HotKeys(feed, [partition_key], size=F.count(partition_key))
    n_tasks = estimate_task_count(feed.sparkSession, hot_keys.n_rows, len(df.columns))
    keys_df = _aggregate_series_weeks(
        repartition_by_keys(hot_keys.ordinary(df), [partition_key], n_tasks),
        series_keys,
        measures,
    )
    if hot_keys:
        keys_df = union_by_name(
            [
                keys_df,
                _aggregate_series_weeks(hot_keys.crowded(df), series_keys, measures),
            ]
        )

    optional_key_types = {"dma_id": "bigint", "platform": "string"}
    null_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in optional_key_types.items()
        if name not in series_keys
    }
    return storage.checkpoint(keys_df).withColumns(null_columns), hot_keys.n_rows


def _aggregate_series_weeks(
    df: DataFrame, series_keys: list[str], measures: list[str]
) -> DataFrame:
    """Return each key's row count, whether its measures conflict, and the weeks missing since the previous key."""
    # Spark computes min/max of a struct with a sort aggregate, not a hash aggregate, so the window reuses the sort.
    measures_struct = struct(*measures)
    keys_df = df.groupBy(*series_keys, "monday").agg(
        F.count("*").alias("n_rows"),
        (F.min(measures_struct) < F.max(measures_struct)).alias("is_restated"),
    )
    previous_monday = lag("monday").over(
        Window.partitionBy(*series_keys).orderBy("monday")
    )
    return keys_df.withColumn(
        "absent", (datediff("monday", previous_monday) / 7).cast("bigint") - 1
    )
