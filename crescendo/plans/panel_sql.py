"""DuckDB SQL for the weekly panel, before and after imputation."""

from crescendo.plans.feeds_sql import (
    ARTIST_WINDOW,
    FOLLOWER_HISTORY,
    forward_fill_sql,
    finite_or_null_sql,
)
from crescendo.plans.markets_sql import MARKET_REACH
from crescendo.plans.streams_sql import STREAMS_WITH_RUNNING_TOTAL, TOP_ARTISTS
from crescendo.plans.tickets_sql import MERGED_TICKETS
from crescendo.sources.schemas import (
    ENGAGEMENT,
    PANEL_AUDIENCE,
    REACH_SOURCES,
    TICKET_MEASURES,
)

AUDIENCE_MEASURES = PANEL_AUDIENCE
TOURING_MEASURES = (*TICKET_MEASURES, *REACH_SOURCES)
SOCIAL_MEASURES = ("max_following", *ENGAGEMENT)
STREAM_MEASURES = ("number_of_streams", "cleaned_cumulative_spotify_streams")

PANEL = f"""
SELECT artist_id,
       row_number() OVER (PARTITION BY artist_id ORDER BY streams.seq, max_following NULLS LAST, account_id) AS seq,
       week, week_date, {", ".join(STREAM_MEASURES)}, max_following, {", ".join(TOURING_MEASURES)},
       {", ".join(f"{finite_or_null_sql(column)} AS {column}" for column in ENGAGEMENT + AUDIENCE_MEASURES)}
FROM (SELECT * FROM ({STREAMS_WITH_RUNNING_TOTAL}) QUALIFY count(*) OVER (PARTITION BY artist_id) >= 20) AS streams
LEFT JOIN (SELECT artist_id, week, max_following FROM {FOLLOWER_HISTORY}) USING (artist_id, week)
LEFT JOIN ({MERGED_TICKETS}) USING (artist_id, week)
LEFT JOIN ({MARKET_REACH}) USING (artist_id, week)
LEFT JOIN artist_instagram USING (artist_id)
"""

TOP_ARTIST_PANEL = f"SELECT * FROM ({PANEL}) WHERE artist_id IN (SELECT artist_id FROM ({TOP_ARTISTS}))"


def _impute_artist_mean_sql(column: str) -> str:
    over_artist = f"({column}) OVER (PARTITION BY artist_id)"
    return f"coalesce({column}, CASE WHEN min{over_artist} = max{over_artist} THEN min{over_artist} ELSE avg{over_artist} END) AS {column}"


FILLED_PANEL = f"""
SELECT * REPLACE (
    {", ".join(f"coalesce({column}, median({column}::DOUBLE) OVER ()) AS {column}" for column in AUDIENCE_MEASURES + SOCIAL_MEASURES)}
)
FROM (
    SELECT * REPLACE (
        {", ".join(map(_impute_artist_mean_sql, AUDIENCE_MEASURES))},
        {", ".join(f"coalesce({column}, 0) AS {column}" for column in TOURING_MEASURES)},
        {", ".join(f"{forward_fill_sql(column)} AS {column}" for column in SOCIAL_MEASURES)}
    )
    FROM ({PANEL}) {ARTIST_WINDOW}
)
"""

MISSING_INDICATORS = f"""
SELECT artist_id, seq, built.week, filled.engagement_rate, filled.st_event_count, filled.max_following,
       (built.engagement_rate IS NULL)::INTEGER AS engagement_rate_was_missing,
       (built.st_event_count IS NULL)::INTEGER AS st_event_count_was_missing,
       (built.max_following IS NULL)::INTEGER AS max_following_was_missing
FROM ({PANEL}) AS built JOIN ({FILLED_PANEL}) AS filled USING (artist_id, seq)
"""
