"""Ticket demand per artist, market and week, with features derived from prior weeks.

All windows run over data pre-aggregated to one or two rows per week, so each window partition fits in one task.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, isnotnull, lit

from crescendo.functions.calendar import iso_week
from crescendo.operators.frames import union_by_name, with_sql_columns
from crescendo.operators.skew import (
    LookupTable,
    repartition_by_keys,
    estimate_task_count,
)
from crescendo.operators.weeks import ARTIST_MARKET, market_rows
from crescendo.session import run_concurrently
from crescendo.sources.schemas import STREAM_COUNT
from crescendo.sources.storage import checkpoint

RECENT_WEEKS = 4

_PRIOR_WEEKS_WINDOW = "OVER (PARTITION BY {keys} ORDER BY unix_date(monday) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_RECENT_WEEKS_WINDOW = _PRIOR_WEEKS_WINDOW.replace("UNBOUNDED", str(7 * RECENT_WEEKS))

_ARTIST_MARKET_FEATURES = {
    "has_played": f"sign(count(demand) {_PRIOR_WEEKS_WINDOW})",
    "weeks_played": f"log1p(count(demand) {_PRIOR_WEEKS_WINDOW})",
    "last_demand": f"last(demand, true) {_PRIOR_WEEKS_WINDOW}",
    "mean_demand": f"avg(demand) {_PRIOR_WEEKS_WINDOW}",
    "weeks_away": f"log1p(datediff(monday, max(IF(demand IS NULL, NULL, monday)) {_PRIOR_WEEKS_WINDOW}) / 7)",
    "has_listeners": f"sign(count(streams) {_PRIOR_WEEKS_WINDOW})",
    "last_listening": f"log1p(last(streams, true) {_PRIOR_WEEKS_WINDOW})",
    "recent_listening": f"log1p(avg(streams) {_RECENT_WEEKS_WINDOW})",
}


def _build_group_features(prefix: str) -> dict[str, str]:
    return {
        f"{prefix}_has_sold": f"sign(sum(n) {_PRIOR_WEEKS_WINDOW})",
        f"{prefix}_mean_demand": f"try_divide(sum(demand) {_PRIOR_WEEKS_WINDOW}, sum(n) {_PRIOR_WEEKS_WINDOW})",
        f"{prefix}_is_selling": f"sign(sum(n) {_RECENT_WEEKS_WINDOW})",
        f"{prefix}_recent_demand": f"try_divide(sum(demand) {_RECENT_WEEKS_WINDOW}, sum(n) {_RECENT_WEEKS_WINDOW})",
    }


_ARTIST_FEATURES = _build_group_features("artist")
_MARKET_FEATURES = _build_group_features("market")

DEMAND_FEATURES = (*_ARTIST_MARKET_FEATURES, *_ARTIST_FEATURES, *_MARKET_FEATURES)


def aggregate_market_sales(feeds: Iterable[DataFrame]) -> DataFrame:
    """Aggregate ticket feeds by artist, market and ``monday`` into ``tickets`` sold and ``demand``, ln(1 + tickets).

    ``revenue`` and ``priced_tickets`` only include rows where both are positive, so their ratio is an average price.
    """
    sales_df = union_by_name(map(market_rows, feeds))
    is_priced = "st_order_value > 0 AND st_num_tickets > 0"
    return sales_df.groupBy(*ARTIST_MARKET, "monday").agg(
        expr("coalesce(sum(st_num_tickets), 0) AS tickets"),
        expr("log1p(greatest(sum(st_num_tickets), 0)) AS demand"),
        expr(f"sum(st_order_value) FILTER (WHERE {is_priced}) AS revenue"),
        expr(f"sum(st_num_tickets) FILTER (WHERE {is_priced}) AS priced_tickets"),
    )


def aggregate_market_streams(feed_df: DataFrame) -> DataFrame:
    """Sum non-null stream counts by artist, market and ``monday`` into ``streams``, floored at 0.

    Keys are nearly unique, so rows are repartitioned into tasks of bounded size and aggregated only after the shuffle.
    """
    df = (
        market_rows(feed_df)
        .where(isnotnull(STREAM_COUNT))
        .select(*ARTIST_MARKET, "monday", STREAM_COUNT)
    )
    df = repartition_by_keys(
        df,
        ARTIST_MARKET,
        estimate_task_count(feed_df.sparkSession, feed_df.count(), len(df.columns)),
    )
    return df.groupBy(*ARTIST_MARKET, "monday").agg(
        greatest(F.sum(STREAM_COUNT), lit(0)).alias("streams")
    )


def find_last_full_week(history_df: DataFrame) -> date | None:
    """Return the last ``monday`` in the data, ignoring outlier dates, or None if the input is empty.

    Scans forward from the week containing the median row. A week qualifies if it has at least 5% of that week's row
    count and falls within 52 weeks of the previous qualifying week.
    """
    weekly_counts = sorted(history_df.groupBy("monday").count().collect())
    cumulative_counts = list(accumulate(row_count for _, row_count in weekly_counts))
    if not weekly_counts:
        return None
    median_index = bisect_left(cumulative_counts, cumulative_counts[-1] / 2)
    last_monday, baseline_count = weekly_counts[median_index]
    for monday, row_count in weekly_counts[median_index:]:
        if 20 * row_count >= baseline_count and monday - last_monday <= timedelta(
            weeks=52
        ):
            last_monday = monday
    return last_monday


def with_demand_features(sales_df: DataFrame, streams_df: DataFrame) -> DataFrame:
    """Add ``week`` and ``DEMAND_FEATURES`` to ``aggregate_market_sales`` rows, or to future rows with null demand.

    Features are computed per artist-market pair, per artist and per market, using strictly earlier weeks. A feature
    with no history defaults to 0, and the matching ``has_`` indicator flags that case.

    Both inputs are counted first, so they should be read from storage or checkpointed.
    """
    requested_df = sales_df.select(
        *ARTIST_MARKET, "monday", "demand", lit(True).alias("asked")
    )
    combined_df = union_by_name([requested_df, streams_df])
    n_tasks = estimate_task_count(
        combined_df.sparkSession, combined_df.count(), len(combined_df.columns)
    )
    timeline_df = with_sql_columns(
        repartition_by_keys(combined_df, ARTIST_MARKET, n_tasks),
        _format_partition_keys(_ARTIST_MARKET_FEATURES, *ARTIST_MARKET),
    )
    features_df = checkpoint(timeline_df.where("asked").drop("asked", "streams"))

    def build_history_lookup(key: str, features: Mapping[str, str]) -> LookupTable:
        # Decimal sums are exact regardless of row order, which keeps reruns deterministic.
        demand_sum = expr("double(sum(CAST(demand AS DECIMAL(12, 9)))) AS demand")
        totals_df = features_df.groupBy(key, "monday").agg(
            demand_sum, count("demand").alias("n")
        )
        return LookupTable(
            with_sql_columns(totals_df, _format_partition_keys(features, key)).drop(
                "demand", "n"
            ),
            [key, "monday"],
        )

    artist_lookup, market_lookup = run_concurrently(
        lambda: build_history_lookup("artist_id", _ARTIST_FEATURES),
        lambda: build_history_lookup("dma_id", _MARKET_FEATURES),
    )
    return (
        artist_lookup.join(market_lookup.join(features_df))
        .fillna(0.0, DEMAND_FEATURES)
        .withColumn("week", iso_week("monday"))
    )


def _format_partition_keys(features: Mapping[str, str], *keys: str) -> dict[str, str]:
    return {name: sql.format(keys=", ".join(keys)) for name, sql in features.items()}
