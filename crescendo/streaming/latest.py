"""Incrementally maintain each artist's follower features for the next week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    desc_nulls_first,
    inline,
    sort_array,
    struct,
)

from crescendo.functions.calendar import iso_week
from crescendo.functions.windows import get_min_periods
from crescendo.operators.features import GROWTH_OPTIONS
from crescendo.operators.frames import union_by_name, with_sql_columns
from crescendo.operators.ranking import top_k_per_group
from crescendo.operators.weeks import ARTIST, filter_platform_rows
from crescendo.sources import storage
from crescendo.sources.feeds import read_stream
from crescendo.sources.schemas import SOCIAL
from crescendo.streaming.live_table import LiveTable, held

LAGS = GROWTH_OPTIONS.lags
WINDOWS = GROWTH_OPTIONS.rolling_windows
MAX_HISTORY_ROWS = max(*LAGS, *WINDOWS)


class LatestFeatures(LiveTable):
    """Lag and rolling features over each artist's latest rows by event time, regardless of arrival order.

    A row outside an artist's latest ``MAX_HISTORY_ROWS`` can never re-enter that window. Those rows are therefore
    the only state required, and are stored alongside the features in descending date order.
    """

    keys = ARTIST
    schema = ", ".join(
        [
            "artist_id bigint, n_rows bigint, last_week string",
            *(f"lag{lag} bigint" for lag in LAGS),
            *(
                f"roll{window_size}_mean double, roll{window_size}_std double"
                for window_size in WINDOWS
            ),
            "latest array<struct<place: int, week_date: date, max_following: bigint>>",
        ]
    )

    def changes(self, social: DataFrame) -> DataFrame:
        return filter_platform_rows(social).select(
            "artist_id", "week_date", "max_following"
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        with held(batch):
            self.table.commit(batch_id, _with_features(self._latest(batch)))

    def _latest(self, batch: DataFrame) -> DataFrame:
        counts = batch.groupBy(*ARTIST).agg(count("*").alias("n_rows"))
        existing = self.table.read(near=batch).join(counts, list(ARTIST), "left_semi")
        candidates = union_by_name([existing.select(*ARTIST, inline("latest")), batch])
        latest_rows = top_k_per_group(
            candidates,
            ARTIST,
            [desc("week_date"), desc_nulls_first("max_following")],
            MAX_HISTORY_ROWS,
            "place",
        )
        entries = latest_rows.select(
            *ARTIST, struct("place", "week_date", "max_following").alias("entry")
        )
        by_artist = union_by_name(
            [entries, existing.select(*ARTIST, "n_rows"), counts]
        ).groupBy(*ARTIST)
        return by_artist.agg(
            F.sum("n_rows").alias("n_rows"),
            sort_array(collect_list("entry")).alias("latest"),
        )

    def read(self) -> DataFrame:
        return super().read().drop("latest")


def stream_latest_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each artist's lag and rolling follower features for the next week as social rows arrive."""
    table = LatestFeatures(
        spark, storage.output_folder(spark, output_dir, "latest_features")
    )
    return table.follow(read_stream(spark, data_dir, SOCIAL), every=every)


def _with_features(history: DataFrame) -> DataFrame:
    features = {f"lag{lag}": f"get(latest.max_following, {lag - 1})" for lag in LAGS}
    for window_size in WINDOWS:
        values = f"array_compact(slice(latest.max_following, 1, {window_size}))"
        has_min_periods = f"size({values}) >= {get_min_periods(window_size)}"
        mean = (
            f"aggregate({values}, 0D, (total, value) -> total + value) / size({values})"
        )
        sum_squares = (
            f"aggregate({values}, 0D, (squares, x) -> squares + pow(x - {mean}, 2))"
        )
        features[f"roll{window_size}_mean"] = (
            f"CASE WHEN {has_min_periods} THEN {mean} END"
        )
        features[f"roll{window_size}_std"] = (
            f"CASE WHEN {has_min_periods} THEN sqrt(try_divide({sum_squares}, size({values}) - 1)) END"
        )
    features_df = with_sql_columns(
        history, {**features, "last_week": "latest[0].week_date"}
    )
    return features_df.withColumn("last_week", iso_week("last_week"))
