"""Numeric helpers that consistently represent missing values as null instead of raising errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, stddev_samp, try_divide, when

from crescendo.functions.sql import quote


def finite_or_null_sql(expression: str) -> str:
    """Return SQL that replaces NaN and infinite values of a double expression with null."""
    return f"CASE WHEN abs({expression}) < double('inf') THEN {expression} END"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def clip(value: Column, lower: float | None, upper: float | None) -> Column:
    """Clip ``value`` to the given bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return (
        when(value < lit(lower), lower).when(value > lit(upper), upper).otherwise(value)
    )


def total(column: str) -> Column:
    """Sum a column, keeping its name as the alias. Return 0 if there are no non-null values."""
    return expr(f"coalesce(sum({quote(column)}), 0) AS {quote(column)}")


def sample_stddev(column: str) -> Column:
    """Return the sample standard deviation, forced to exactly 0 when all values are equal.

    Merging partial aggregates would otherwise leave a small floating-point error.
    """
    return stddev_samp(column) * (F.min(column) < F.max(column)).cast("int")


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null when ``denominator`` is 0."""
    return try_divide(100.0 * numerator, denominator)
