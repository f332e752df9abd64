"""DuckDB reference queries for the panel quality reports that return exact results."""

from crescendo.plans.panel_sql import (
    AUDIENCE_MEASURES,
    FILLED_PANEL,
    STREAM_MEASURES,
    PANEL,
    SOCIAL_MEASURES,
    TOURING_MEASURES,
)
from crescendo.plans.tickets_sql import MERGED_TICKETS

_MEASURES = STREAM_MEASURES + SOCIAL_MEASURES + TOURING_MEASURES + AUDIENCE_MEASURES


def null_counts_sql(table: str) -> str:
    """Build a subquery that returns each column's null count as ``column_name`` and ``n_missing``."""
    return f"""(
        SELECT * FROM (SELECT count(*) - count(COLUMNS(*)) FROM {table})
        UNPIVOT (n_missing FOR column_name IN (COLUMNS(*)))
    )"""


PANEL_SUMMARY = f"""
WITH panel AS MATERIALIZED ({PANEL})
SELECT column_name, n_missing, 100 * n_missing / nullif((SELECT count(*) FROM panel), 0) AS missing_pct,
       (SELECT count(*) FROM panel) AS n_rows,
       (SELECT count(DISTINCT artist_id) FROM panel) AS n_artists,
       (SELECT count(DISTINCT week) FROM panel) AS n_weeks,
       (SELECT min(week) FROM panel) AS first_week,
       (SELECT max(week) FROM panel) AS last_week
FROM {null_counts_sql("panel")} WHERE column_name <> 'seq'
"""

PANEL_DESCRIPTION = f"WITH panel AS MATERIALIZED ({PANEL})" + " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
           max(x) AS max_value
    FROM (SELECT {column}::DOUBLE AS x FROM panel)""" for column in _MEASURES)

IMPUTATION_REPORT = f"""
SELECT coalesce(kind, 'all') AS column_group, count(*) FILTER (n_before > 0) AS columns_with_gaps,
       sum(n_before)::BIGINT AS missing_before, sum(n_after)::BIGINT AS missing_after,
       100 * (missing_before - missing_after) / nullif(missing_before, 0) AS reduction_pct
FROM (
    SELECT CASE WHEN column_name IN {AUDIENCE_MEASURES} THEN 'audience' WHEN column_name IN {TOURING_MEASURES} THEN 'touring'
                WHEN column_name IN {SOCIAL_MEASURES} THEN 'social' ELSE 'other' END AS kind,
           built.n_missing AS n_before, filled.n_missing AS n_after
    FROM {null_counts_sql(f"({PANEL})")} AS built
    JOIN {null_counts_sql(f"({FILLED_PANEL})")} AS filled USING (column_name)
)
GROUP BY ROLLUP (kind)
"""

TICKET_COVERAGE = f"""
WITH panel AS ({PANEL}), tickets AS ({MERGED_TICKETS}),
kept AS (SELECT * FROM tickets SEMI JOIN panel USING (artist_id))
SELECT *, 100 * rows_with_tickets / nullif(panel_rows, 0) AS pct_with_tickets
FROM (
    SELECT (SELECT count(*) FROM tickets) AS ticket_rows,
           (SELECT count(DISTINCT artist_id) FROM tickets) AS ticket_artists,
           (SELECT count(*) FROM panel) AS panel_rows,
           (SELECT count(DISTINCT artist_id) FROM panel) AS panel_artists,
           (SELECT count(DISTINCT week) FROM panel) AS panel_weeks,
           (SELECT count(DISTINCT artist_id) FROM kept) AS overlap_artists,
           (SELECT count(*) FROM kept) AS kept_ticket_rows,
           (SELECT count(DISTINCT week) FROM panel SEMI JOIN kept USING (week)) AS overlap_weeks,
           (SELECT count(*) FROM panel SEMI JOIN tickets USING (artist_id, week)) AS rows_with_tickets
)
"""
