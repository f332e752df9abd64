"""Exact counts of the distinct markets an artist reaches each week.

The market feeds are by far the largest tables. A distinct count would shuffle one row per artist, week and
market. Using a bitmap with one bit per market instead deduplicates and combines each page of 256 market ids
before the shuffle, and works for any range of ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from crescendo.operators.frames import union_by_name
from crescendo.operators.weeks import (
    ARTIST_MONDAY,
    find_date_column,
    dated_rows,
    with_week_label,
)

# Each 256-bit bitmap page is stored as four 64-bit words.
BITMAP_WORD_COLUMNS = ("word0", "word1", "word2", "word3")
BITMAP_PAGE_KEY = (*ARTIST_MONDAY, "feed", "page")


def build_market_bitmaps(feeds: Iterable[DataFrame]) -> DataFrame:
    """Build a bitmap of observed markets for each artist, week, feed index and page of market ids.

    A feed may already be bitmap-encoded, such as the stored bitmaps from earlier deliveries.
    """
    bitmaps_df = union_by_name(
        _encode_row_bitmaps(feed).withColumn("feed", lit(index))
        for index, feed in enumerate(feeds)
    )
    return bitmaps_df.groupBy(*BITMAP_PAGE_KEY).agg(
        *(expr(f"bit_or({word}) AS {word}") for word in BITMAP_WORD_COLUMNS)
    )


def is_bitmap_encoded(feed: DataFrame) -> bool:
    """Return whether a market feed has already been encoded by ``build_market_bitmaps``."""
    return set(BITMAP_WORD_COLUMNS) <= set(feed.columns)


def has_market_columns(feed: DataFrame) -> bool:
    """Return whether a feed has the columns required to count its markets."""
    return is_bitmap_encoded(feed) or (
        "dma_id" in feed.columns and find_date_column(feed) is not None
    )


def count_markets(bitmaps_df: DataFrame, count_columns: Iterable[str]) -> DataFrame:
    """Aggregate ``build_market_bitmaps`` output to one row per artist and week, with a count column per feed."""
    bit_count_sql = " + ".join(f"bit_count({word})" for word in BITMAP_WORD_COLUMNS)
    count_exprs = (
        f"sum(IF(feed = {index}, {bit_count_sql}, NULL)) AS {name}"
        for index, name in enumerate(count_columns)
    )
    return with_week_label(
        bitmaps_df.groupBy(*ARTIST_MONDAY).agg(*map(expr, count_exprs))
    )


def market_reach(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count each named feed's distinct markets per artist and week. The count is null where a feed has no rows."""
    return count_markets(build_market_bitmaps(feeds.values()), feeds)


def _encode_row_bitmaps(feed: DataFrame) -> DataFrame:
    if is_bitmap_encoded(feed):
        return feed.selectExpr(*ARTIST_MONDAY, "page", *BITMAP_WORD_COLUMNS)
    bitmask_sql = "shiftleft(1L, int(dma_id & 63))"
    word_exprs = (
        f"IF((shiftright(dma_id, 6) & 3) = {index}, {bitmask_sql}, 0L) AS {word}"
        for index, word in enumerate(BITMAP_WORD_COLUMNS)
    )
    return dated_rows(feed).selectExpr(
        *ARTIST_MONDAY, "coalesce(shiftright(dma_id, 8), 0) AS page", *word_exprs
    )
