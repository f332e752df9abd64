"""DuckDB reference queries for the jobs that read the weekly streams feed."""

from crescendo.plans.feeds_sql import (
    ARTIST_WINDOW,
    STREAM_HISTORY,
    forward_fill_sql,
    pct_change_sql,
    clip_growth_sql,
    dated_rows_sql,
    rolling_aggregate_sql,
)

_FORWARD_FILLED_STREAMS = f"(SELECT *, {forward_fill_sql('number_of_streams')} AS bridged FROM {STREAM_HISTORY} {ARTIST_WINDOW})"

STREAMS_WITH_RUNNING_TOTAL = f"""
SELECT *, CASE WHEN number_of_streams IS NOT NULL THEN sum(number_of_streams) OVER history END::BIGINT
          AS cleaned_cumulative_spotify_streams
FROM {STREAM_HISTORY} {ARTIST_WINDOW}
"""

TOP_ARTISTS = f"""
SELECT artist_id, row_number() OVER (ORDER BY total_streams DESC, artist_id)::INTEGER AS rank, total_streams, n_rows
FROM (
    SELECT artist_id, coalesce(sum(number_of_streams), 0)::BIGINT AS total_streams, count(*) AS n_rows
    FROM {STREAM_HISTORY} GROUP BY artist_id HAVING count(*) >= 20
)
QUALIFY rank <= 100
"""

LAG_FEATURES = f"""
SELECT artist_id, seq, week, number_of_streams,
       {", ".join(f"lag(number_of_streams, {k}) OVER history AS number_of_streams_lag{k}" for k in (1, 2, 4, 8))}
FROM {STREAM_HISTORY} {ARTIST_WINDOW}
"""

GROWTH_RATES = f"""
SELECT artist_id, seq, week, number_of_streams,
       {clip_growth_sql(pct_change_sql("bridged", 1))} AS growth_1w, {clip_growth_sql(pct_change_sql("bridged", 4))} AS growth_4w
FROM {_FORWARD_FILLED_STREAMS} {ARTIST_WINDOW}
"""

LOG_GROWTH_RATES = f"""
SELECT artist_id, seq, week, number_of_streams,
       {clip_growth_sql("logged - lag(logged, 1) OVER history")} AS log_growth_1w,
       {clip_growth_sql("logged - lag(logged, 4) OVER history")} AS log_growth_4w
FROM (SELECT *, CASE WHEN number_of_streams >= 0 THEN ln(1 + number_of_streams) END AS logged FROM {STREAM_HISTORY})
{ARTIST_WINDOW}
"""

MOMENTUM_FEATURES = f"""
SELECT artist_id, seq, week,
       {clip_growth_sql("p")} - lag({clip_growth_sql("p")}) OVER history AS acceleration,
       {rolling_aggregate_sql("avg", "p", 4)} - {rolling_aggregate_sql("avg", "p", 8)} AS momentum_8w,
       {rolling_aggregate_sql("avg", "p", 4)} - {rolling_aggregate_sql("avg", "p", 12)} AS momentum_12w
FROM (SELECT *, {pct_change_sql("bridged", 1)} AS p FROM {_FORWARD_FILLED_STREAMS} {ARTIST_WINDOW}) {ARTIST_WINDOW}
"""

HORIZON_TARGETS = f"""
SELECT *, {", ".join(f"lead(cumulative, {horizon}) OVER history AS target_{horizon}w" for horizon in (1, 4, 8))}
FROM (SELECT artist_id, seq, week, cleaned_cumulative_spotify_streams AS cumulative FROM ({STREAMS_WITH_RUNNING_TOTAL}))
{ARTIST_WINDOW}
"""

MONTHLY_FEATURES = f"""
SELECT *, (sum(streams) OVER history)::BIGINT AS cumulative, lag(streams) OVER history AS lag1,
       {rolling_aggregate_sql("avg", "streams", 4)} AS roll4_mean, {clip_growth_sql(pct_change_sql("streams", 1))} AS growth
FROM (
    SELECT artist_id, lower(platform_name) AS platform, strftime(week_date, '%Y-%m') AS month,
           coalesce(sum(number_of_streams), 0)::BIGINT AS streams
    FROM {dated_rows_sql("artist_mstreams_week", "week_start_date")} WHERE platform_name IS NOT NULL GROUP BY ALL
)
WINDOW history AS (PARTITION BY artist_id, platform ORDER BY month)
"""

CHRONOLOGICAL_SPLIT = f"""
SELECT artist_id, seq, week, ordinal, CASE WHEN ordinal < m THEN 'train' ELSE 'test' END AS split,
       CASE WHEN ordinal BETWEEN m - 5 * (m // 6) AND m - 1 THEN 5 - (m - 1 - ordinal) // (m // 6) END::INTEGER
       AS validation_fold
FROM (
    SELECT *, row_number() OVER (ORDER BY week, artist_id, seq) - 1 AS ordinal, count(*) OVER () * 4 // 5 AS m
    FROM {STREAM_HISTORY}
)
"""
