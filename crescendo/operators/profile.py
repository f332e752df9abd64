"""Profile a table: its size, week range, null counts and measure distributions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    xxhash64,
)

from crescendo.functions.numeric import sample_stddev
from crescendo.functions.sql import quote
from crescendo.operators.outliers import SKETCH_ACCURACY
from crescendo.operators.quantiles import (
    QUARTILES,
    exact_quantiles,
    unpivot_finite_values,
)
from crescendo.session import run_concurrently
from crescendo.sources.sinks import records_to_dataframe

QUARTILE_NAMES = ("p25", "p50", "p75")

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1%.
_DISTINCT_SKETCH_BITS = 14


@dataclass(frozen=True)
class Summary:
    """Size and week range of a weekly artist table, with null counts for selected columns."""

    n_rows: int
    n_artists: int
    n_weeks: int
    first_week: str | None
    last_week: str | None
    missing: dict[str, int]

    def missing_pct(self, column: str) -> float | None:
        """Return the percentage of rows in which ``column`` is null."""
        return 100 * self.missing[column] / self.n_rows if self.n_rows else None

    def __str__(self) -> str:
        missing_suffix = (
            f", {sum(self.missing.values())} missing cells" if self.missing else ""
        )
        return f"{self.n_rows} rows of {self.n_artists} artists from {self.first_week} to {self.last_week}{missing_suffix}"


def summarise(df: DataFrame, columns: Sequence[str] = ()) -> Summary:
    """Summarise rows numbered per artist in one pass. Counting ``seq = 1`` rows avoids a distinct count of artists."""
    null_count_exprs = {
        f"n{index}": f"count_if({quote(column)} IS NULL)"
        for index, column in enumerate(columns)
    }
    count_exprs = {
        "n_rows": "count(*)",
        "n_artists": "count_if(seq = 1)",
        **null_count_exprs,
    }
    weekly_df = df.groupBy("week").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items())
    )
    totals_sql = (
        f"array({', '.join(f'coalesce(sum({name}), 0)' for name in count_exprs)})"
    )
    n_weeks, first_week, last_week, totals = weekly_df.selectExpr(
        "count(week)", "min(week)", "max(week)", totals_sql
    ).first()
    n_rows, n_artists, *null_counts = totals
    return Summary(
        n_rows,
        n_artists,
        n_weeks,
        first_week,
        last_week,
        dict(zip(columns, null_counts)),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample stddev, min, max and exact quartiles. Scans ``df`` several times."""
    aggregates = [
        count("*").alias("n"),
        avg("value").alias("mean"),
        sample_stddev("value").alias("std"),
    ]
    stats, quantiles = run_concurrently(
        lambda: _aggregate_per_column(df, columns, aggregates),
        lambda: exact_quantiles(df, columns, (0.0, *QUARTILES, 1.0)),
    )
    quantile_names = ("min_value", *QUARTILE_NAMES, "max_value")
    return records_to_dataframe(
        df.sparkSession,
        (
            {
                "column_name": name,
                "n": 0,
                **stats.get(name, {}),
                **dict(zip(quantile_names, quantiles[name])),
            }
            for name in columns
        ),
        "column_name string, n bigint, mean double, std double, "
        + ", ".join(f"{name} double" for name in quantile_names),
    )


def approx_describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact count, min and max, and approximate quartiles and distinct count, in one pass."""
    stats = _aggregate_per_column(
        df,
        columns,
        [
            count("*").alias("n"),
            approx_distinct(xxhash64("value")).alias("approx_distinct"),
            F.min("value").alias("min_value"),
            *approx_quartiles("value"),
            F.max("value").alias("max_value"),
        ],
    )
    return records_to_dataframe(
        df.sparkSession,
        (
            {"column_name": name, "n": 0, "approx_distinct": 0, **stats.get(name, {})}
            for name in columns
        ),
        "column_name string, n bigint, approx_distinct bigint, "
        + ", ".join(
            f"{name} double" for name in ("min_value", *QUARTILE_NAMES, "max_value")
        ),
    )


def approx_distinct(column: Column) -> Column:
    """Return a HyperLogLog aggregate that estimates the number of distinct non-null integers or strings."""
    return hll_sketch_estimate(hll_sketch_agg(column, _DISTINCT_SKETCH_BITS))


def approx_quartiles(column: str, accuracy: int = SKETCH_ACCURACY) -> list[Column]:
    """Return ``p25``, ``p50`` and ``p75`` aggregates from one sketch, with relative rank error at most 1/accuracy."""
    estimates = percentile_approx(column, list(QUARTILES), accuracy)
    return [estimates[index].alias(name) for index, name in enumerate(QUARTILE_NAMES)]


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], aggregates: Sequence[Column]
) -> dict[str, dict[str, Any]]:
    stats = (
        unpivot_finite_values(df, columns)
        .groupBy("position")
        .agg(*aggregates)
        .collect()
    )
    return {columns[row.position]: row.asDict() for row in stats}
