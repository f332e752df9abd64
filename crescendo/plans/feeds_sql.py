"""DuckDB SQL fragments for reading the feeds.

Each ``*_sql`` module states in plain single-machine SQL what the jobs in the module beside it return. The tests
compare the two; no job runs this SQL.
"""

from __future__ import annotations


def dated_rows_sql(table: str, column: str) -> str:
    """A feed's rows with an artist and a real date, with ``week_date`` and ``week``."""
    return f"""(
        SELECT *, strftime(week_date, '%G-W%V') AS week
        FROM (SELECT *, TRY_CAST({column} AS DATE) AS week_date FROM {table})
        WHERE artist_id IS NOT NULL AND strftime(week_date, '%Y-%m-%d') = {column}
    )"""


def artist_history_sql(table: str, measure: str) -> str:
    """The main platform's dated rows, numbered per artist by date and measure."""
    return f"""(
        SELECT artist_id, row_number() OVER (PARTITION BY artist_id ORDER BY week_date, {measure} NULLS LAST) AS seq,
               week, week_date, {measure}
        FROM {dated_rows_sql(table, "week_start_date")} WHERE lower(platform_name) = 'spotify'
    )"""


def finite_or_null_sql(value: str) -> str:
    """A double, or null if it is not finite."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def clip_growth_sql(value: str) -> str:
    """A growth rate limited to [-10, 10]."""
    return (
        f"CASE WHEN {value} > 10 THEN 10 WHEN {value} < -10 THEN -10 ELSE {value} END"
    )


def forward_fill_sql(column: str) -> str:
    """The latest non-null value so far in the window ``history``."""
    return f"last_value({column} IGNORE NULLS) OVER (history ROWS UNBOUNDED PRECEDING)"


def pct_change_sql(column: str, rows: int) -> str:
    """The relative change over some rows of the window ``history``."""
    return f"({column} / nullif(lag({column}, {rows}) OVER history, 0) - 1)"


def rolling_aggregate_sql(aggregate: str, column: str, rows: int) -> str:
    """An aggregate of the preceding rows of the window ``history``, if half of them have a value."""
    frame = f"({column}) OVER (history ROWS BETWEEN {rows} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count{frame} >= {rows // 2} THEN {aggregate}{frame} END"


def rolling(column: str, sizes: tuple[int, ...], prefix: str = "") -> str:
    """Named trailing means and deviations for each window size."""
    return ", ".join(
        f"{rolling_aggregate_sql(aggregate, column, rows)} AS {prefix}roll{rows}_{name}"
        for rows in sizes
        for name, aggregate in (("mean", "avg"), ("std", "stddev_samp"))
    )


ARTIST_WINDOW = "WINDOW history AS (PARTITION BY artist_id ORDER BY seq)"

STREAM_HISTORY = artist_history_sql("artist_mstreams_week", "number_of_streams")
FOLLOWER_HISTORY = artist_history_sql("artist_social_week", "max_following")

MARKET_ROWS = dated_rows_sql("artist_mstreams_dma_week", "week_start_date")

TICKET_ROWS = f"""(
    SELECT *, 'l' AS source FROM {dated_rows_sql("lsecondaryticket_artist_week", "start_date")}
    UNION ALL BY NAME
    SELECT *, 't' AS source FROM {dated_rows_sql("tsecondaryticket_artist_week", "start_date")}
)"""
