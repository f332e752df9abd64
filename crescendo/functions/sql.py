"""Helpers for building SQL fragments.

Feature tables and models have hundreds of expressions. Passing them to Spark as SQL strings takes one JVM call,
whereas building them with the Column API takes thousands.
"""

from __future__ import annotations

from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quote, names))


def double(value: float | None) -> str:
    """Format a number as a DOUBLE literal without losing precision."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def double_array_literal(values: Iterable[float | None]) -> str:
    """Format numbers as an ARRAY<DOUBLE> literal."""
    return f"array({', '.join(map(double, values))})"


def typed_literal(value: object, data_type: str) -> str:
    """Format a string, integer or date as a SQL literal of ``data_type``, hex-encoded to avoid escaping."""
    return f"CAST(string(X'{str(value).encode().hex()}') AS {data_type})"
