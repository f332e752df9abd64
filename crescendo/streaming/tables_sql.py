"""DuckDB reference queries for each live table's final contents, regardless of arrival order or batching."""

from crescendo.plans.feeds_sql import (
    FOLLOWER_HISTORY,
    MARKET_ROWS,
    STREAM_HISTORY,
    TICKET_ROWS,
    finite_or_null_sql,
)
from crescendo.plans.predictions_sql import MAE, R2, RMSE, SCORABLE_PREDICTIONS

CUMULATIVE_STREAMS = f"""
SELECT *, CASE WHEN streams IS NOT NULL THEN sum(streams) OVER (PARTITION BY artist_id ORDER BY week) END::BIGINT
          AS cumulative_streams
FROM (
    SELECT artist_id, week, count(*) AS n_rows, sum(number_of_streams)::BIGINT AS streams
    FROM {STREAM_HISTORY} GROUP BY ALL
)
"""

TICKET_TOTALS = f"""
SELECT artist_id, week, count(*) AS n_rows,
       coalesce(sum(st_event_count), 0)::BIGINT AS st_event_count,
       coalesce(sum(st_num_tickets), 0)::BIGINT AS st_num_tickets,
       coalesce(sum({finite_or_null_sql("st_order_value")}), 0) AS st_order_value
FROM {TICKET_ROWS} GROUP BY artist_id, week
"""

MARKET_REACH = f"SELECT artist_id, week, count(DISTINCT dma_id) AS dma_count_streams FROM {MARKET_ROWS} GROUP BY ALL"

SOCIAL_MATCHES = f"""
SELECT artist_id, week, number_of_streams, max_following, social.seq IS NOT NULL AS matched
FROM {STREAM_HISTORY} LEFT JOIN {FOLLOWER_HISTORY} AS social USING (artist_id, week)
"""

_LATEST_LAGS = ", ".join(
    f"max(max_following) FILTER (place = {lag}) AS lag{lag}" for lag in (1, 2, 4)
)
_LATEST_WINDOWS = ", ".join(
    f"CASE WHEN count(max_following) FILTER (place <= {window_size}) >= {window_size // 2} "
    f"THEN {aggregate}(max_following) FILTER (place <= {window_size}) END AS roll{window_size}_{name}"
    for window_size in (4, 8)
    for name, aggregate in (("mean", "avg"), ("std", "stddev_samp"))
)

LATEST_FEATURES = f"""
SELECT artist_id, count(*) AS n_rows, max(week) AS last_week, {_LATEST_LAGS}, {_LATEST_WINDOWS}
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY seq DESC) AS place FROM {FOLLOWER_HISTORY})
GROUP BY artist_id
"""

ERROR_MONITOR = f"""
SELECT run_name, model, coalesce(n_scorable, 0) AS n, n_all - n AS n_skipped, mae, rmse, r2
FROM (SELECT run_name, model, count(*) AS n_all FROM saved_predictions GROUP BY ALL)
LEFT JOIN (SELECT run_name, model, count(*) AS n_scorable, {MAE}, {RMSE}, {R2} FROM {SCORABLE_PREDICTIONS} GROUP BY ALL)
USING (run_name, model)
"""
