"""Deterministic categorical encoding, independent of row order and category frequency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, coalesce, col, count, lit, transform

from crescendo.operators.ordinal import with_ordinal
from crescendo.operators.series import Series
from crescendo.operators.skew import LookupTable

NULL_CATEGORY_CODE = -1


def encode_category(
    df: DataFrame, column: str, code_col: str, one_hot_col: str | None = None
) -> DataFrame:
    """Label-encode a column by its sorted distinct values, optionally adding a one-hot array column.

    Nulls are encoded as ``NULL_CATEGORY_CODE`` and an all-zero array.
    """
    categories_df, n_categories = with_ordinal(
        df.select(column).dropna().distinct(), [column], code_col
    )
    encoded_df = LookupTable(categories_df, [column]).join(df, "left")
    encoded_df = encoded_df.select(
        *df.columns,
        coalesce(code_col, lit(NULL_CATEGORY_CODE)).cast("int").alias(code_col),
    )
    if one_hot_col is None:
        return encoded_df
    zeros = array_repeat(lit(0), n_categories)
    return encoded_df.withColumn(
        one_hot_col,
        transform(zeros, lambda _, index: (index == col(code_col)).cast("int")),
    )


def build_category_codes(
    df: DataFrame, group_cols: Sequence[str], column: str, code_col: str
) -> DataFrame:
    """Return one row per group and distinct value, with its zero-based code within the group and its ``n_rows``."""
    counts_df = df.groupBy(*group_cols, column).agg(count("*").alias("n_rows"))
    numbered_df = Series.ordered(counts_df, group_cols, [column]).rows
    return numbered_df.select(
        *group_cols, column, (col("seq") - 1).alias(code_col), "n_rows"
    )
