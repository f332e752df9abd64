"""Normalize the dates in weekly feeds to common ISO week keys."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lower, to_date

from crescendo.functions.calendar import (
    parse_date_with_format,
    iso_week,
    parse_iso_date,
)

log = logging.getLogger(__name__)

ARTIST = ("artist_id",)
ARTIST_WEEK = ("artist_id", "week")
ARTIST_MARKET = ("artist_id", "dma_id")

# Large joins and aggregations use the Monday date as the week key: it is cheaper to hash and sort than the label.
ARTIST_MONDAY = ("artist_id", "monday")

MAIN_PLATFORM = "spotify"

# Candidate date columns, in order of preference.
DATE_COLUMNS = ("week_start_date", "start_date", "week", "date")


def find_date_column(
    feed: DataFrame, candidates: Sequence[str] = DATE_COLUMNS
) -> str | None:
    """Return the first candidate date column present in the feed, or None if there is none."""
    return next((column for column in candidates if column in feed.columns), None)


def with_week(
    feed: DataFrame,
    candidates: Sequence[str] = DATE_COLUMNS,
    date_format: str | None = None,
) -> DataFrame:
    """Add ``week_date``, its ISO ``week`` and that week's ``monday``; all null if the date is missing or invalid.

    Date strings must match ``YYYY-MM-DD`` exactly, unless ``date_format`` specifies a Spark datetime pattern.
    """
    column = find_date_column(feed, candidates)
    if column is None:
        raise ValueError(
            f"No date column: expected one of {list(candidates)} among {feed.columns}"
        )
    parsed_date = (
        parse_date_with_format(column, date_format)
        if date_format
        else parse_iso_date(column)
    )
    date_expr = (
        parsed_date if dict(feed.dtypes)[column] == "string" else to_date(column)
    )
    # The explode blocks predicate pushdown, so the date is parsed once instead of again for each filter on it.
    return with_week_keys(feed.withColumn("week_date", explode(array(date_expr))))


def with_week_keys(rows: DataFrame) -> DataFrame:
    """Derive ``week`` and ``monday`` from ``week_date``. Call after a shuffle to avoid shuffling these columns."""
    return rows.withColumns(
        {"week": iso_week("week_date"), "monday": expr("trunc(week_date, 'week')")}
    )


def with_week_label(rows: DataFrame) -> DataFrame:
    """Insert the ISO ``week`` label after ``artist_id`` in a DataFrame keyed by ``ARTIST_MONDAY``."""
    return rows.select(
        "artist_id", iso_week("monday").alias("week"), expr("* EXCEPT (artist_id)")
    )


def dated_rows(feed: DataFrame) -> DataFrame:
    """Add the week columns and keep rows with an artist ID and a valid date. Does not deduplicate."""
    return with_week(feed).where("artist_id IS NOT NULL AND week_date IS NOT NULL")


def filter_platform_rows(feed: DataFrame, platform: str = MAIN_PLATFORM) -> DataFrame:
    """Return ``dated_rows`` for one platform (case-insensitive), or for all if there is no platform column."""
    if "platform_name" not in feed.columns:
        log.warning("The feed has no platform_name column: all platforms count")
        return dated_rows(feed)
    return dated_rows(feed.where(lower("platform_name") == platform.lower()))


def market_rows(feed: DataFrame) -> DataFrame:
    """Return the ``dated_rows`` that have a non-null market (``dma_id``)."""
    return dated_rows(feed).where("dma_id IS NOT NULL")
