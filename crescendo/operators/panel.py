"""Join the feeds into a weekly artist panel."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, expr

from crescendo.functions.sql import quote, quote_identifiers
from crescendo.functions.windows import running_total
from crescendo.operators.frames import get_existing_columns, union_by_name
from crescendo.operators.ranking import MIN_HISTORY_ROWS
from crescendo.operators.reach import (
    count_markets,
    has_market_columns,
    is_bitmap_encoded,
    build_market_bitmaps,
)
from crescendo.operators.series import Series
from crescendo.operators.skew import (
    HotKeys,
    LookupTable,
    repartition_by_keys,
    estimate_task_count,
)
from crescendo.operators.tickets import merge_ticket_feeds, get_ticket_measures
from crescendo.operators.weeks import (
    ARTIST,
    ARTIST_MONDAY,
    DATE_COLUMNS,
    find_date_column,
    dated_rows,
    filter_platform_rows,
    with_week_keys,
)
from crescendo.session import run_concurrently
from crescendo.sources import schemas
from crescendo.sources.schemas import CUMULATIVE_STREAMS, STREAM_COUNT
from crescendo.sources.storage import checkpoint

log = logging.getLogger(__name__)

STREAM_COLUMNS = (
    "artist_id",
    "seq",
    "week",
    "week_date",
    STREAM_COUNT,
    CUMULATIVE_STREAMS,
)


@dataclass(frozen=True)
class _JoinSide:
    """A feed prepared for joining. ``order`` sorts rows within a join key and is empty if the keys are unique."""

    rows: DataFrame
    keys: Sequence[str]
    measures: Sequence[str]
    suffix: str
    order: Sequence[str] = ()

    @property
    def values(self) -> list[str]:
        return list(dict.fromkeys([*self.order, *self.measures]))

    @property
    def narrow(self) -> DataFrame:
        return self.rows.selectExpr(*self.keys, *map(quote, self.values))

    def apart_from(self, existing_columns: Sequence[str]) -> _JoinSide:
        """Return a copy with ``suffix`` appended to column names that collide with ``existing_columns``."""
        renames = {}
        used_names = {name.lower() for name in existing_columns}
        for name in self.values:
            renames[name] = name
            while renames[name].lower() in used_names or (
                renames[name] != name and renames[name] in self.values
            ):
                renames[name] += self.suffix
            used_names.add(renames[name].lower())
        df = self.narrow.toDF(*self.keys, *renames.values())
        return replace(
            self,
            rows=df,
            measures=[*map(renames.get, self.measures)],
            order=[*map(renames.get, self.order)],
        )


def build_artist_history(
    df: DataFrame,
    measure: str,
    hot_keys: HotKeys | None = None,
    extra_columns: Sequence[str] = (),
    num_partitions: int | None = None,
) -> Series:
    """Build a per-artist series from dated rows, ordered by date, then ``measure``, then any ``extra_columns``."""
    order_by = ["week_date", measure, *map(quote, extra_columns)]
    return Series.ordered(
        df.select(*ARTIST, *order_by), ARTIST, order_by, hot_keys, num_partitions
    ).transform(with_week_keys)


def with_cumulative_streams(history: Series) -> Series:
    """Add each artist's running total to a stream history."""
    return history.with_running({CUMULATIVE_STREAMS: running_total(STREAM_COUNT)})


def build_panel(
    feeds: Mapping[str, DataFrame],
    min_rows: int = MIN_HISTORY_ROWS,
    artists_df: DataFrame | None = None,
) -> Series:
    """Join followers, tickets, market reach and audience data to the main platform's stream rows.

    ``feeds`` maps table names to the available feeds; missing feeds add no columns. Artists must have at least
    ``min_rows`` stream rows and appear in ``artists_df``, if given. Nothing is deduplicated or filled: the result has
    one row per combination of stream row, matching social row and matching account.

    Extra columns in the streams and social feeds are passed through, and all numeric ticket columns are summed.
    Column name collisions are resolved with the suffix ``_social`` or ``_ticket``.
    """
    if artists_df is not None:
        feeds = _filter_feeds_by_artists(
            feeds, LookupTable(artists_df.select(*ARTIST), ARTIST)
        )
    streams_df, feeds = filter_platform_rows(
        feeds[schemas.STREAMS]
    ), _select_feeds_with_dates(feeds)
    extra_columns = _get_extra_columns(
        streams_df, schemas.STREAMS, reserved=STREAM_COLUMNS
    )
    weekly_sides = [*_prepare_social_side(feeds), *_prepare_ticket_side(feeds)]
    account_sides = _prepare_account_side(feeds)
    reach_sides, hot_keys = run_concurrently(
        lambda: _prepare_reach_side(feeds),
        lambda: _find_hot_artists(streams_df, weekly_sides + account_sides),
    )
    sides: list[_JoinSide] = []
    for side in weekly_sides + reach_sides + account_sides:
        sides.append(
            side.apart_from(
                [
                    *STREAM_COLUMNS,
                    *extra_columns,
                    *(name for previous in sides for name in previous.values),
                ]
            )
        )
    columns = [
        *STREAM_COLUMNS,
        *extra_columns,
        *(column for side in sides for column in side.measures),
    ]
    num_partitions = estimate_task_count(
        streams_df.sparkSession, hot_keys.n_rows, len(columns)
    )
    streams, *hot_lookups = run_concurrently(
        lambda: _build_eligible_streams(
            streams_df, hot_keys, min_rows, extra_columns, num_partitions
        ),
        *(
            partial(LookupTable, hot_keys.crowded(side.narrow), side.keys)
            for side in sides
            if hot_keys
        ),
    )
    non_hot_df = _join_non_hot_artists(streams.short, sides, hot_keys, num_partitions)
    hot_df = _join_hot_artists(streams.long, sides, hot_lookups) if hot_keys else None

    side_order = [column for side in sides for column in side.order]
    tie_breakers = [
        column
        for side in sides
        if side.order and side.keys != ARTIST
        for column in side.measures
    ]
    order_by = dict.fromkeys(["stream_seq", *side_order, *tie_breakers])
    panel = Series.from_parts(
        non_hot_df, hot_df, ARTIST, list(map(quote, order_by)), num_partitions
    )
    return panel.transform(
        lambda df: with_week_keys(df).selectExpr(*map(quote, columns))
    )


def _filter_feeds_by_artists(
    feeds: Mapping[str, DataFrame], artist_lookup: LookupTable
) -> dict[str, DataFrame]:
    """Filter each feed to the given artists, pre-aggregating the large market feeds if the join needs a shuffle."""

    def pre_aggregate(name: str, feed: DataFrame) -> DataFrame:
        is_market_feed = name in schemas.MARKET_FEEDS and has_market_columns(feed)
        return (
            build_market_bitmaps([feed])
            if is_market_feed and not artist_lookup.is_small
            else feed
        )

    return {
        name: artist_lookup.join(pre_aggregate(name, feed), "left_semi")
        for name, feed in feeds.items()
    }


def _join_non_hot_artists(
    df: DataFrame, sides: Sequence[_JoinSide], hot_keys: HotKeys, num_partitions: int
) -> DataFrame:
    """Join on the artist key alone, reusing the partitioning from numbering the stream rows.

    Each weekly side is aggregated into one week-to-rows map per artist. Hot artists are excluded.
    """
    for side in sides:
        side_df = repartition_by_keys(
            hot_keys.ordinary(side.narrow), ARTIST, num_partitions
        )
        if side.keys == ARTIST:
            df = df.join(side_df, list(ARTIST), "left")
            continue
        entry = expr(f"struct({quote_identifiers(side.values)})")
        if side.order:
            weekly_df = side_df.groupBy(*side.keys).agg(
                collect_list(entry).alias("entries")
            )
        else:
            weekly_df = side_df.select(*side.keys, array(entry).alias("entries"))
        week_map_df = weekly_df.groupBy(*ARTIST).agg(
            expr("map_from_entries(collect_list((monday, entries))) AS _weeks")
        )
        df = df.join(week_map_df, list(ARTIST), "left").selectExpr(
            "* EXCEPT (_weeks)", "inline_outer(_weeks[monday])"
        )
    return df


def _join_hot_artists(
    df: DataFrame, sides: Sequence[_JoinSide], lookups: Sequence[LookupTable]
) -> DataFrame:
    """Join each side to the hot artists' rows. Weekly fan-out joins run last to avoid reshuffling their output."""
    for side, lookup in sorted(
        zip(sides, lookups), key=lambda pair: (bool(pair[0].order), len(pair[0].keys))
    ):
        df = lookup.fan_out(df) if side.order else lookup.join(df, "left")
    return df


def _build_eligible_streams(
    streams_df: DataFrame,
    hot_keys: HotKeys,
    min_rows: int,
    extra_columns: Sequence[str],
    num_partitions: int,
) -> Series:
    history = build_artist_history(
        streams_df, STREAM_COUNT, hot_keys, extra_columns, num_partitions
    ).with_totals({"_n_rows": "count(*)"})
    eligible = history.transform(lambda df: df.where(col("_n_rows") >= min_rows))
    return with_cumulative_streams(eligible).transform(
        lambda df: df.withColumnRenamed("seq", "stream_seq")
    )


def _find_hot_artists(streams_df: DataFrame, sides: Sequence[_JoinSide]) -> HotKeys:
    """Use pre-join key counts to find artists whose joined history would be too large for one task.

    Per-artist counts need very little shuffling and give an upper bound by treating all rows as a single week.
    Per-week counts are computed only if that bound exceeds the limit for some artist. ``n_rows`` is estimated from
    each artist's largest feed multiplied by their number of accounts.
    """
    non_unique_sides = [
        _JoinSide(streams_df, ARTIST_MONDAY, (), ""),
        *(side for side in sides if side.order),
    ]
    sides_by_alias = {f"n{index}": side for index, side in enumerate(non_unique_sides)}
    keys_df = union_by_name(
        side.rows.selectExpr(*side.keys, f"1 AS {alias}")
        for alias, side in sides_by_alias.items()
    )
    counts = [
        expr(f"greatest(double(count({alias})), 1) AS {alias}")
        for alias in sides_by_alias
    ]
    weekly_product_sql = " * ".join(
        alias for alias, side in sides_by_alias.items() if "monday" in side.keys
    )
    static_factor_sql = "".join(
        f" * max({alias})"
        for alias, side in sides_by_alias.items()
        if "monday" not in side.keys
    )

    def find_hot_keys(grain: Sequence[str]) -> HotKeys:
        estimated_rows = expr(
            f"sum(greatest(1, {', '.join(sides_by_alias)})){static_factor_sql}"
        )
        return HotKeys(
            keys_df.groupBy(*grain).agg(*counts),
            ARTIST,
            expr(f"sum({weekly_product_sql}){static_factor_sql}"),
            estimated_rows,
        )

    return find_hot_keys(ARTIST) and find_hot_keys(ARTIST_MONDAY)


def _select_feeds_with_dates(feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    usable_feeds = {
        name: feed
        for name, feed in feeds.items()
        if name == schemas.ACCOUNTS or find_date_column(feed) or is_bitmap_encoded(feed)
    }
    for name in sorted(feeds.keys() - usable_feeds.keys()):
        log.warning("Skipping %s: it has no date column", name)
    return usable_feeds


def _get_extra_columns(
    feed: DataFrame, table: str, reserved: Sequence[str] = ()
) -> list[str]:
    """Return the columns outside the feed's declared schema, excluding date and ``reserved`` columns."""
    known_columns = {
        *schemas.SCHEMAS[table],
        *DATE_COLUMNS,
        "week_date",
        "monday",
        *reserved,
    }
    return [column for column in feed.columns if column.lower() not in known_columns]


def _prepare_social_side(feeds: Mapping[str, DataFrame]) -> list[_JoinSide]:
    if schemas.SOCIAL not in feeds:
        return []
    social_df = feeds[schemas.SOCIAL]
    measures = [
        *get_existing_columns(social_df, ["max_following"]),
        *_get_extra_columns(social_df, schemas.SOCIAL),
    ]
    return (
        [
            _JoinSide(
                filter_platform_rows(social_df),
                ARTIST_MONDAY,
                measures,
                "_social",
                order=measures[:1],
            )
        ]
        if measures
        else []
    )


def _prepare_ticket_side(feeds: Mapping[str, DataFrame]) -> list[_JoinSide]:
    """Prepare the ticket join side. Multiple feeds are summed per week; a single feed is left unaggregated."""
    ticket_feeds = [
        feeds[name] for name in schemas.TICKET_SOURCES.values() if name in feeds
    ]
    if not ticket_feeds:
        return []
    is_single_feed = len(ticket_feeds) == 1
    tickets_df = (
        dated_rows(ticket_feeds[0])
        if is_single_feed
        else merge_ticket_feeds(ticket_feeds)
    )
    measures = get_ticket_measures(tickets_df)
    return (
        [
            _JoinSide(
                tickets_df,
                ARTIST_MONDAY,
                measures,
                "_ticket",
                order=measures if is_single_feed else (),
            )
        ]
        if measures
        else []
    )


def _prepare_reach_side(feeds: Mapping[str, DataFrame]) -> list[_JoinSide]:
    """Prepare the reach join side. Checkpoint to avoid rescanning the largest feeds for hot artists or on executor loss."""
    market_feeds = {
        count_column: feeds[name]
        for count_column, name in schemas.REACH_SOURCES.items()
        if name in feeds and has_market_columns(feeds[name])
    }
    if not market_feeds:
        return []
    bitmaps_df = checkpoint(build_market_bitmaps(market_feeds.values()))
    return [
        _JoinSide(
            count_markets(bitmaps_df, market_feeds),
            ARTIST_MONDAY,
            list(market_feeds),
            "_reach",
        )
    ]


def _prepare_account_side(feeds: Mapping[str, DataFrame]) -> list[_JoinSide]:
    if schemas.ACCOUNTS not in feeds:
        return []
    accounts_df = feeds[schemas.ACCOUNTS].where("artist_id IS NOT NULL")
    measures = get_existing_columns(
        accounts_df, schemas.ENGAGEMENT + schemas.PANEL_AUDIENCE
    )
    order_by = get_existing_columns(accounts_df, ["account_id"]) or measures
    return (
        [_JoinSide(accounts_df, ARTIST, measures, "_account", order_by)]
        if measures
        else []
    )
