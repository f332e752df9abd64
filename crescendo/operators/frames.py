"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from crescendo.functions.sql import quote


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_sql_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    return df.withColumns({name: expr(sql) for name, sql in columns.items()})


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``.

    Avoids ``dropna``, which builds a single predicate over all columns. The optimizer infers a variant of that
    predicate for every subset of their aliases, and runs out of memory with dozens of features.
    """
    return df.where(
        " AND ".join(["true", *(f"{quote(column)} IS NOT NULL" for column in columns)])
    )


def get_existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the subset of ``columns`` present in the DataFrame."""
    available = set(df.columns)
    return [column for column in columns if column in available]


def get_numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]
