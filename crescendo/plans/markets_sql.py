"""DuckDB reference queries for the market jobs that return exact results."""

from crescendo.plans.feeds_sql import (
    MARKET_ROWS,
    forward_fill_sql,
    pct_change_sql,
    clip_growth_sql,
    dated_rows_sql,
    rolling,
)

_SERIES_WINDOW = "WINDOW history AS (PARTITION BY artist_id, dma_id ORDER BY seq)"


def _count_markets_sql(table: str, alias: str) -> str:
    return f"(SELECT artist_id, week, count(DISTINCT dma_id) AS {alias} FROM {table} GROUP BY artist_id, week)"


MARKET_REACH = f"""
SELECT artist_id, week, dma_count_streams, dma_count_tickets_l, dma_count_tickets_t
FROM {_count_markets_sql(MARKET_ROWS, "dma_count_streams")}
FULL JOIN {_count_markets_sql(dated_rows_sql("lsecondaryticket_artist_dma_week", "start_date"), "dma_count_tickets_l")}
    USING (artist_id, week)
FULL JOIN {_count_markets_sql(dated_rows_sql("tsecondaryticket_artist_dma_week", "start_date"), "dma_count_tickets_t")}
    USING (artist_id, week)
"""

SERIES_FEATURES = f"""
WITH numbered AS (
    SELECT artist_id, dma_id,
           row_number() OVER (PARTITION BY artist_id, dma_id ORDER BY week_date, number_of_streams NULLS LAST) AS seq,
           week, number_of_streams
    FROM {MARKET_ROWS} WHERE dma_id IS NOT NULL
)
SELECT artist_id, dma_id, seq, week, number_of_streams,
       {", ".join(f"lag(number_of_streams, {periods}) OVER history AS lag{periods}" for periods in (1, 2, 4))},
       {rolling("number_of_streams", (4, 8))},
       {clip_growth_sql(pct_change_sql("bridged", 1))} AS growth_1w, {clip_growth_sql(pct_change_sql("bridged", 4))} AS growth_4w
FROM (SELECT *, {forward_fill_sql("number_of_streams")} AS bridged FROM numbered {_SERIES_WINDOW}) {_SERIES_WINDOW}
"""

MARKET_LEADERS = f"""
WITH totals AS (
    SELECT dma_id, artist_id, coalesce(sum(number_of_streams), 0)::BIGINT AS total_streams, count(*) AS n_rows
    FROM {MARKET_ROWS} WHERE dma_id IS NOT NULL GROUP BY dma_id, artist_id
)
SELECT dma_id, artist_id,
       row_number() OVER (PARTITION BY dma_id ORDER BY total_streams DESC, artist_id)::INTEGER AS rank,
       total_streams, n_rows, market_share
FROM (SELECT *, total_streams / nullif(sum(total_streams) OVER (PARTITION BY dma_id), 0) AS market_share FROM totals)
WHERE n_rows >= 20
QUALIFY rank <= 100
"""
