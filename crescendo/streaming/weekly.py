"""Artist-week tables that are incrementally updated from the source feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from crescendo.functions.numeric import total
from crescendo.functions.windows import running_total
from crescendo.operators.frames import union_by_name
from crescendo.operators.reach import (
    BITMAP_PAGE_KEY,
    BITMAP_WORD_COLUMNS,
    count_markets,
    build_market_bitmaps,
)
from crescendo.operators.series import Series
from crescendo.operators.skew import HotKeys, LookupTable, repartition_by_keys
from crescendo.operators.weeks import (
    ARTIST,
    ARTIST_WEEK,
    dated_rows,
    filter_platform_rows,
)
from crescendo.sources import storage
from crescendo.sources.feeds import read_stream
from crescendo.sources.schemas import (
    MARKET_STREAMS,
    SOCIAL,
    STREAM_COUNT,
    STREAMS,
    TICKET_SALES,
    TICKET_SOURCES,
)
from crescendo.sources.versioned import VersionedTable
from crescendo.streaming.live_table import LiveTable, commit_batch, held

_KEY_SCHEMA = "artist_id bigint, week string"


class CumulativeStreams(LiveTable):
    """Weekly stream counts and their running total. A late row updates its week and the artist's subsequent weeks."""

    keys = ARTIST_WEEK
    schema = f"{_KEY_SCHEMA}, n_rows bigint, streams bigint, cumulative_streams bigint"

    def changes(self, streams: DataFrame) -> DataFrame:
        by_artist_week = filter_platform_rows(streams).groupBy(*ARTIST_WEEK)
        return by_artist_week.agg(
            count("*").alias("n_rows"), F.sum(STREAM_COUNT).alias("streams")
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        with held(batch):
            self.table.commit(batch_id, self._moved_weeks(batch))

    def _moved_weeks(self, updates: DataFrame) -> DataFrame:
        existing = (
            self.table.read(near=updates)
            .drop("cumulative_streams")
            .join(updates, list(ARTIST), "left_semi")
        )
        unchanged = existing.join(updates, list(ARTIST_WEEK), "left_anti")
        weeks = union_by_name([unchanged, updates.withColumn("changed", col("week"))])
        history = Series.periodic(weeks, ARTIST, "week").with_running(
            {"cumulative_streams": running_total("streams")}
        )
        affected_weeks = history.with_totals(
            {"first_changed": "min(changed)"}
        ).rows.where("week >= first_changed")
        return affected_weeks.drop("seq", "changed", "first_changed")


class TicketTotals(LiveTable):
    """Ticket sales summed across any number of ticket feeds, regardless of the lag between them."""

    keys = ARTIST_WEEK
    schema = f"{_KEY_SCHEMA}, n_rows bigint, st_event_count bigint, st_num_tickets bigint, st_order_value double"

    def changes(self, *feeds: DataFrame) -> DataFrame:
        by_artist_week = union_by_name(map(dated_rows, feeds)).groupBy(*ARTIST_WEEK)
        return by_artist_week.agg(count("*").alias("n_rows"), *map(total, TICKET_SALES))


class MarketReach(LiveTable):
    """Exact distinct counts of listening markets. The state is one bit per market; see ``build_market_bitmaps``."""

    keys = ARTIST_WEEK
    schema = f"{_KEY_SCHEMA}, dma_count_streams bigint"

    def changes(self, market_streams: DataFrame) -> DataFrame:
        return build_market_bitmaps([market_streams])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        bitmap_ddl = ", ".join(f"{column} bigint" for column in BITMAP_WORD_COLUMNS)
        pages = self._table(
            "pages",
            BITMAP_PAGE_KEY,
            f"artist_id bigint, monday date, feed int, page bigint, {bitmap_ddl}",
        )
        commit_batch(pages, batch, batch_id)
        affected_pages = _read_affected_weeks(pages, batch_id, "monday")
        self.table.commit(
            batch_id,
            count_markets(affected_pages, ["dma_count_streams"]).drop("monday"),
        )


class SocialMatches(LiveTable):
    """Stream counts left-joined to follower counts, regardless of which side arrives first.

    A stream-stream outer join requires a watermark and cannot retract an unmatched row. Instead, both sides are
    appended to a log, and each batch recomputes the join for only the artist-weeks it affects.
    """

    keys = ARTIST_WEEK
    schema = (
        f"{_KEY_SCHEMA}, {STREAM_COUNT} bigint, max_following bigint, matched boolean"
    )

    def changes(self, streams: DataFrame, social: DataFrame) -> DataFrame:
        return union_by_name(
            filter_platform_rows(feed).select(
                *ARTIST_WEEK, measure, lit(feed is social).alias("is_social")
            )
            for feed, measure in ((streams, STREAM_COUNT), (social, "max_following"))
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        input_log = self._table(
            "arrivals",
            (),
            f"{_KEY_SCHEMA}, {STREAM_COUNT} bigint, max_following bigint, is_social boolean",
        )
        commit_batch(input_log, batch, batch_id)
        affected_rows = _read_affected_weeks(input_log, batch_id, "week")

        pair_count = expr(
            "greatest(count_if(is_social), 1D) * greatest(count_if(NOT is_social), 1D)"
        )
        hot_keys = HotKeys(affected_rows, ARTIST_WEEK, pair_count)
        streams, social = self._sides(hot_keys.ordinary(affected_rows))
        joined = repartition_by_keys(streams, ARTIST_WEEK).join(
            social, list(ARTIST_WEEK), "left"
        )
        if hot_keys:
            streams, social = self._sides(hot_keys.crowded(affected_rows))
            joined = joined.unionByName(
                LookupTable(social, ARTIST_WEEK).fan_out(streams)
            )
        self.table.commit(batch_id, joined.fillna(False, ["matched"]))

    @staticmethod
    def _sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return (
            df.where("NOT is_social").select(*ARTIST_WEEK, STREAM_COUNT),
            df.where("is_social").selectExpr(
                *ARTIST_WEEK, "max_following", "true AS matched"
            ),
        )


def stream_cumulative_streams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each artist's weekly stream counts and running total as data arrives, including late data."""
    table = CumulativeStreams(
        spark, storage.output_folder(spark, output_dir, "cumulative_streams")
    )
    return table.follow(read_stream(spark, data_dir, STREAMS), every=every)


def stream_ticket_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert weekly totals from both ticket feeds into one table as their rows arrive."""
    table = TicketTotals(
        spark, storage.output_folder(spark, output_dir, "ticket_totals")
    )
    return table.follow(
        *(read_stream(spark, data_dir, feed) for feed in TICKET_SOURCES.values()),
        every=every,
    )


def stream_market_reach(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each artist's weekly count of distinct listening markets as market rows arrive."""
    table = MarketReach(spark, storage.output_folder(spark, output_dir, "market_reach"))
    return table.follow(read_stream(spark, data_dir, MARKET_STREAMS), every=every)


def stream_social_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally left-join weekly stream counts to follower counts, regardless of arrival order."""
    table = SocialMatches(
        spark, storage.output_folder(spark, output_dir, "social_matches")
    )
    return table.follow(
        read_stream(spark, data_dir, STREAMS),
        read_stream(spark, data_dir, SOCIAL),
        every=every,
    )


def _read_affected_weeks(
    table: VersionedTable, batch_id: int, week_column: str
) -> DataFrame:
    """Read all rows for the artist-weeks that a batch wrote to.

    The scan is pruned to those artists' buckets. Rows arrive roughly in time order, so pushing down the week
    filter also skips most files within those buckets.
    """
    if batch_id == 0:
        return table.read()
    affected_keys = table.read(only=batch_id).select(*ARTIST, week_column).distinct()
    weeks = [row[0] for row in affected_keys.select(week_column).distinct().collect()]
    candidates = table.read(near=affected_keys).where(col(week_column).isin(weeks))
    return candidates.join(affected_keys, [*ARTIST, week_column], "left_semi").hint(
        "rebalance"
    )
