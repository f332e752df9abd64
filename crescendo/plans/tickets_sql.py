"""DuckDB reference queries for the jobs that read the weekly ticket feeds."""

from crescendo.plans.feeds_sql import TICKET_ROWS, finite_or_null_sql

MERGED_TICKETS = f"""
SELECT artist_id, week,
       coalesce(sum(genre_id), 0)::BIGINT AS genre_id,
       coalesce(sum(st_event_count), 0)::BIGINT AS st_event_count,
       coalesce(sum(st_num_tickets), 0)::BIGINT AS st_num_tickets,
       coalesce(sum({finite_or_null_sql("st_order_value")}), 0) AS st_order_value,
       coalesce(sum({finite_or_null_sql("st_avg_price")}), 0) AS st_avg_price
FROM {TICKET_ROWS} GROUP BY artist_id, week
"""

FIRST_RECORDS = f"""
SELECT artist_id, week, source, week_date, genre FROM {TICKET_ROWS}
QUALIFY row_number() OVER (PARTITION BY artist_id, week ORDER BY source, week_date, genre NULLS LAST) = 1
"""


def _scaled_columns_sql(column: str) -> str:
    def quantile_sql(probability: float) -> str:
        return f"(SELECT quantile_cont({column}::DOUBLE, {probability}) FROM sales WHERE split = 'train')"

    return f"""
        ({column} - {quantile_sql(0.0)}) / coalesce(nullif({quantile_sql(1.0)} - {quantile_sql(0.0)}, 0), 1) AS {column}_minmax,
        ({column} - {quantile_sql(0.5)}) / coalesce(nullif({quantile_sql(0.75)} - {quantile_sql(0.25)}, 0), 1) AS {column}_robust"""


SCALED_SALES = f"""
WITH sales AS (
    SELECT *, CASE WHEN row_number() OVER (ORDER BY week, artist_id) <= count(*) OVER () * 4 // 5
                   THEN 'train' ELSE 'test' END AS split
    FROM ({MERGED_TICKETS})
)
SELECT artist_id, week, split, {_scaled_columns_sql("st_event_count")}, {_scaled_columns_sql("st_num_tickets")}, {_scaled_columns_sql("st_order_value")}
FROM sales
"""

ENCODED_GENRES = """
SELECT artist_id, start_date, genre,
       CASE WHEN genre IS NULL THEN -1 ELSE list_position(genres, genre) - 1 END::INTEGER AS genre_code,
       [(known IS NOT DISTINCT FROM genre)::INTEGER FOR known IN genres] AS one_hot
FROM (
    SELECT *, (SELECT coalesce(list_sort(list_distinct(list(genre))), []) FROM lsecondaryticket_artist_week) AS genres
    FROM lsecondaryticket_artist_week
)
"""
