"""Window features over an entity's time series, for ``Series.with_windows`` and ``Series.with_running``.

Offsets and window sizes are measured in rows, not calendar weeks. Gaps in a series are not filled.
"""

from __future__ import annotations

from dataclasses import dataclass

from crescendo.functions.sql import double, quote

GROWTH_LIMIT = 10.0
MIN_WINDOW_FRACTION = 0.5

_WINDOW_SPEC_PLACEHOLDER = "<history>"


@dataclass(frozen=True)
class WindowExpression:
    """A window expression that reads at most ``behind`` preceding and ``ahead`` following rows.

    These bounds allow a series that is too large for one task to be split into overlapping blocks.
    """

    template: str
    behind: int = 0
    ahead: int = 0

    def over(self, window_spec: str) -> str:
        """Render the expression as SQL for the given ``PARTITION BY ... ORDER BY ...`` window spec."""
        return self.template.replace(_WINDOW_SPEC_PLACEHOLDER, window_spec)


@dataclass(frozen=True)
class CumulativeExpression:
    """A cumulative sum or fill over a whole series, starting from the first row (or the last, if ``backward``)."""

    column: str
    adds_up: bool
    backward: bool = False


def running_total(column: str) -> CumulativeExpression:
    """Return the cumulative sum through the current row. Null values yield null but do not reset the sum."""
    return CumulativeExpression(column, adds_up=True)


def forward_fill(column: str) -> CumulativeExpression:
    """Return the last non-null value at or before the current row."""
    return CumulativeExpression(column, adds_up=False)


def backward_fill(column: str) -> CumulativeExpression:
    """Return the first non-null value at or after the current row."""
    return CumulativeExpression(column, adds_up=False, backward=True)


def lag(column: str, rows: int) -> WindowExpression:
    """Return the value ``rows`` rows before the current row."""
    return WindowExpression(_lag_sql(quote(column), rows), behind=rows)


def lead(column: str, rows: int) -> WindowExpression:
    """Return the value ``rows`` rows after the current row."""
    return WindowExpression(
        f"lead({quote(column)}, {_distance(rows)}) OVER ({_WINDOW_SPEC_PLACEHOLDER})",
        ahead=rows,
    )


def get_min_periods(rows: int, min_share: float = MIN_WINDOW_FRACTION) -> int:
    """Return the minimum number of non-null values required in a trailing window of ``rows`` rows."""
    return max(1, int(rows * min_share))


def rolling_mean(
    column: str, rows: int, min_share: float = MIN_WINDOW_FRACTION
) -> WindowExpression:
    """Return the mean of the preceding ``rows`` rows, or null unless ``min_share`` of them are non-null."""
    return _rolling_aggregate("avg", column, rows, min_share)


def rolling_std(
    column: str, rows: int, min_share: float = MIN_WINDOW_FRACTION
) -> WindowExpression:
    """Return the sample standard deviation over the same window frame as ``rolling_mean``."""
    return _rolling_aggregate("stddev_samp", column, rows, min_share)


def relative_change(column: str, rows: int, delay: int = 0) -> WindowExpression:
    """Return the fractional change over ``rows`` rows, lagged by ``delay`` rows; null if the base value is 0."""
    quoted_col = quote(column)
    latest = _lag_sql(quoted_col, delay) if delay else quoted_col
    return WindowExpression(
        f"(try_divide({latest}, {_lag_sql(quoted_col, rows + delay)}) - 1)",
        behind=rows + delay,
    )


def growth(column: str, rows: int, delay: int = 0) -> WindowExpression:
    """Return ``relative_change`` clipped to ``GROWTH_LIMIT``. Pass a forward-filled column to handle missing values."""
    change = relative_change(column, rows, delay)
    return WindowExpression(_clip_growth(change.template), change.behind)


def propagate_nulls(feature: WindowExpression, column: str) -> WindowExpression:
    """Set ``feature`` to null in rows where ``column`` is null."""
    return WindowExpression(
        f"CASE WHEN {quote(column)} IS NOT NULL THEN {feature.template} END",
        feature.behind,
        feature.ahead,
    )


def log_growth(column: str, rows: int) -> WindowExpression:
    """Return the clipped change in ln(1 + value) over ``rows`` rows; null if either value is null or at most -1."""
    quoted_col = quote(column)
    return WindowExpression(
        _clip_growth(f"(log1p({quoted_col}) - log1p({_lag_sql(quoted_col, rows)}))"),
        behind=rows,
    )


def acceleration(change_col: str) -> WindowExpression:
    """Return the first difference of a relative-change column, clipping both values before subtracting."""
    quoted_col = quote(change_col)
    return WindowExpression(
        f"{_clip_growth(quoted_col)} - {_clip_growth(_lag_sql(quoted_col, 1))}",
        behind=1,
    )


def momentum(change_col: str, rows: int, recent_rows: int = 4) -> WindowExpression:
    """Return a relative-change column's rolling mean over ``recent_rows`` minus its rolling mean over ``rows``."""
    short_mean = rolling_mean(change_col, recent_rows)
    long_mean = rolling_mean(change_col, rows)
    return WindowExpression(
        f"{short_mean.template} - {long_mean.template}", behind=max(rows, recent_rows)
    )


def _distance(rows: int) -> int:
    if rows < 1:
        raise ValueError(f"A distance must be at least one row, not {rows}")
    return rows


def _lag_sql(expression: str, rows: int) -> str:
    return f"lag({expression}, {_distance(rows)}) OVER ({_WINDOW_SPEC_PLACEHOLDER})"


def _rolling_aggregate(
    aggregate: str, column: str, rows: int, min_share: float
) -> WindowExpression:
    frame = f"({quote(column)}) OVER ({_WINDOW_SPEC_PLACEHOLDER} ROWS BETWEEN {_distance(rows)} PRECEDING AND 1 PRECEDING)"
    return WindowExpression(
        f"CASE WHEN count{frame} >= {get_min_periods(rows, min_share)} THEN {aggregate}{frame} END",
        behind=rows,
    )


def _clip_growth(expression: str) -> str:
    # least() ignores nulls, but signum() propagates them, so a null input stays null.
    return f"(signum({expression}) * least(abs({expression}), {double(GROWTH_LIMIT)}))"
