"""Combine the resale ticket feeds, which have different schemas and week start days."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, lit

from crescendo.functions.numeric import total
from crescendo.operators.frames import (
    get_numeric_columns,
    get_existing_columns,
    union_by_name,
)
from crescendo.operators.ranking import top_k_per_group
from crescendo.operators.weeks import (
    ARTIST_MONDAY,
    ARTIST_WEEK,
    dated_rows,
    with_week_label,
)
from crescendo.sources.schemas import TICKET_MEASURES


def get_ticket_measures(feed: DataFrame) -> list[str]:
    """Return a ticket feed's numeric columns: the standard measures in their fixed order, then any others."""
    return [
        *get_existing_columns(feed, TICKET_MEASURES),
        *get_numeric_columns(feed, exclude=("artist_id", *TICKET_MEASURES)),
    ]


def merge_ticket_feeds(
    feeds: Iterable[DataFrame], measures: Sequence[str] | None = None
) -> DataFrame:
    """Union the feeds and sum ``measures`` (default: all) per artist and week, skipping any that no feed has."""
    df = union_by_name(map(dated_rows, feeds))
    sum_exprs = [
        total(measure)
        for measure in (
            get_ticket_measures(df)
            if measures is None
            else get_existing_columns(df, measures)
        )
    ]
    return with_week_label(
        df.groupBy(*ARTIST_MONDAY).agg(*sum_exprs)
        if sum_exprs
        else df.select(*ARTIST_MONDAY).distinct()
    )


def deduplicate_ticket_records(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Keep one record per artist and week by source precedence, breaking ties by earliest date, then genre."""
    records_df = union_by_name(
        dated_rows(feed).withColumns(
            {"source": lit(source), "precedence": lit(precedence)}
        )
        for precedence, (source, feed) in enumerate(feeds.items())
    )
    tiebreakers = ["week_date", *(["genre"] if "genre" in records_df.columns else [])]
    order = [asc_nulls_last(column) for column in ("precedence", *tiebreakers)]
    return top_k_per_group(records_df, ARTIST_WEEK, order, 1).select(
        *ARTIST_WEEK, "source", *tiebreakers
    )
