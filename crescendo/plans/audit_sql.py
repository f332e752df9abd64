"""DuckDB SQL for the weekly feed audit."""

from crescendo.plans.audit import MEASURES, WEEKLY_FEEDS
from crescendo.plans.feeds_sql import dated_rows_sql, finite_or_null_sql
from crescendo.sources.schemas import SCHEMAS


def _build_audit_query(feed: str) -> str:
    columns = SCHEMAS[feed]
    series_key_sql = (
        "dma_id"
        if "dma_id" in columns
        else "lower(platform_name)" if "platform_name" in columns else "0"
    )
    measures_sql = ", ".join(
        finite_or_null_sql(measure) for measure in MEASURES if measure in columns
    )
    return f"""
    SELECT '{feed}' AS feed, (SELECT count(*) FROM {feed}) AS n_rows,
           ((SELECT count(*) FROM {feed}) - coalesce(sum(n), 0))::BIGINT AS n_unusable,
           count(DISTINCT (artist_id, part)) AS n_series, count(*) AS n_keys,
           count(*) FILTER (n > 1) AS n_repeated_keys, count(*) FILTER (versions > 1) AS n_restated_keys,
           count(*) FILTER (gap > 0) AS n_gaps, coalesce(sum(gap), 0)::BIGINT AS n_missing_weeks,
           coalesce(max(gap), 0) AS longest_gap
    FROM (
        SELECT *, date_diff('day', lag(monday) OVER (PARTITION BY artist_id, part ORDER BY monday), monday) // 7 - 1
               AS gap
        FROM (
            SELECT artist_id, {series_key_sql} AS part, date_trunc('week', week_date) AS monday,
                   count(*) AS n, count(DISTINCT [{measures_sql}]) AS versions
            FROM {dated_rows_sql(feed, "start_date" if "start_date" in columns else "week_start_date")}
            WHERE part IS NOT NULL GROUP BY ALL
        )
    )"""


FEED_AUDIT = " UNION ALL ".join(map(_build_audit_query, WEEKLY_FEEDS))
