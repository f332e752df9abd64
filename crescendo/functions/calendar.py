"""Date parsing and the ISO week keys used to align the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    greatest,
    least,
    lit,
    nullif,
    try_to_timestamp,
    unix_seconds,
)

from crescendo.functions.sql import quote


def parse_iso_date(column: str) -> Column:
    """Parse a string column strictly as ``YYYY-MM-DD``, returning null for other formats and invalid dates.

    A plain cast also accepts ``2021-1-3``, padding and trailing times. The format check rejects these at a
    fraction of the cost of a regex, which matters because it runs on every raw row.
    """
    quoted_col = quote(column)
    year_sep, month_sep, last_byte = (
        f"substr(binary({quoted_col}), {position}, 1)" for position in (5, 8, 10)
    )
    return expr(
        f"CASE WHEN octet_length({quoted_col}) = 10 AND {year_sep} = binary('-') AND {month_sep} = binary('-') "
        f"AND {last_byte} >= binary('0') AND {last_byte} <= binary('9') THEN try_cast({quoted_col} AS DATE) END"
    )


def parse_date_with_format(column: str, pattern: str) -> Column:
    """Parse a string column as a date using a Spark datetime pattern with no time zone; null if parsing fails.

    The timestamp is parsed and truncated in UTC, so the session time zone cannot shift the date.
    """
    timestamp = try_to_timestamp(
        concat(col(quote(column)), lit(" Z")), lit(f"{pattern} X")
    )
    parsed_date = date_from_unix_date(
        floor(unix_seconds(timestamp) / 86_400).cast("int")
    )
    # Each reference to the date would parse the string again. Instead of a range check, clamp dates outside the years
    # 1 to 9999 to a sentinel one day out of range, then replace the sentinel with null.
    lower_sentinel = expr("DATE '0000-12-31'")
    upper_sentinel = expr("DATE '+10000-01-01'")
    parsed_date = nullif(greatest(parsed_date, lower_sentinel), lower_sentinel)
    return nullif(least(parsed_date, upper_sentinel), upper_sentinel)


def iso_week(column: str) -> Column:
    """Format a date column as an ISO year and week (``YYYY-Www``), which sorts chronologically."""
    quoted_col = quote(column)
    year = f"lpad(string(extract(YEAROFWEEK FROM {quoted_col})), 4, '0')"
    return expr(f"concat({year}, lpad(string(weekofyear({quoted_col})), 4, '-W0'))")
