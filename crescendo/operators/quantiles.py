"""Compute exact quantiles at scale by iterative histogram refinement.

Spark's ``percentile`` gathers every distinct value of a column in one task. Here each pass only counts values
per bin, and the next pass subdivides the bins that contain a target rank. A few million values take two passes
and a trillion take four. The data collected to the driver depends on the number of bins, not the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from crescendo.functions.sql import quote
from crescendo.sources.sinks import records_to_dataframe

QUARTILES = (0.25, 0.5, 0.75)

BINS_PER_DOUBLING = 32
BINS_PER_REFINEMENT = 2048


@dataclass(frozen=True)
class _ValueRange:
    """An inclusive range from ``low`` to ``high`` with ``count`` of a column's values, including the target ``ranks``."""

    column: int
    low: float
    high: float
    count: int
    first_rank: int
    ranks: tuple[int, ...]


def unpivot_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into one row per finite value, with the column's position and the value as a double."""
    values_sql = ", ".join(f"double({quote(column)})" for column in columns)
    return df.selectExpr(f"posexplode(array({values_sql})) AS (position, value)").where(
        "abs(value) < double('inf')"
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    refinement_bins: int = BINS_PER_REFINEMENT,
) -> dict[str, list[float | None]]:
    """Return each column's linearly interpolated quantile at each probability, or None if it has no finite values.

    ``df`` is scanned several times, so it should be materialised or checkpointed.
    """
    if not columns:
        return {}
    values_df = unpivot_finite_values(df, columns)
    counts, intervals = {}, []
    for column_index, histogram in _collect_histograms(
        values_df, col("position"), _log_scale_bin()
    ):
        counts[column_index] = int(histogram["count"].sum())
        ranks = {
            rank
            for probability in probabilities
            for rank in _get_bounding_ranks(probability, counts[column_index])
        }
        intervals += _find_rank_ranges(histogram, column_index, 0, ranks)

    rank_values = {}
    while intervals:
        rank_values.update(
            {
                (interval.column, rank): interval.low
                for interval in intervals
                if interval.low == interval.high
                for rank in interval.ranks
            }
        )
        intervals = _refine_ranges(
            values_df,
            [interval for interval in intervals if interval.low < interval.high],
            refinement_bins,
        )

    def interpolate_quantile(column_index: int, probability: float) -> float | None:
        if column_index not in counts:
            return None
        lower_rank, upper_rank = _get_bounding_ranks(probability, counts[column_index])
        lower = rank_values[column_index, lower_rank]
        upper = rank_values[column_index, upper_rank]
        return lower + (upper - lower) * (
            probability * (counts[column_index] - 1) - lower_rank
        )

    return {
        name: [
            interpolate_quantile(column_index, probability)
            for probability in probabilities
        ]
        for column_index, name in enumerate(columns)
    }


def _get_bounding_ranks(probability: float, count: int) -> tuple[int, int]:
    position = probability * (count - 1)
    return math.floor(position), math.ceil(position)


def _log_scale_bin() -> Column:
    """Return a log-scale bin expression, which needs no min/max pass and suits values spanning many magnitudes."""
    magnitude_bin_sql = f"floor((log2(abs(value)) + 1100) * {BINS_PER_DOUBLING})"
    return expr(f"coalesce(signum(value) * {magnitude_bin_sql}, 0)")


def _refine_ranges(
    values_df: DataFrame, intervals: Sequence[_ValueRange], refinement_bins: int
) -> list[_ValueRange]:
    """Subdivide each range into ``refinement_bins`` equal-width bins, or one bin per value if it has few values."""
    if not intervals:
        return []
    bounds_df = records_to_dataframe(
        values_df.sparkSession,
        (
            {
                "span": index,
                "position": interval.column,
                "low": interval.low,
                "high": interval.high,
                "n": interval.count,
            }
            for index, interval in enumerate(intervals)
        ),
        "span int, position int, low double, high double, n bigint",
    )
    # Safe to broadcast: there are at most two ranges per column and probability.
    in_range_df = values_df.join(broadcast(bounds_df), "position").where(
        "value >= low AND value <= high"
    )
    bin_expr = expr(
        f"CASE WHEN n <= {refinement_bins} THEN value ELSE floor((value - low) / (high - low) * {refinement_bins}) END"
    )
    return [
        subinterval
        for index, histogram in _collect_histograms(in_range_df, col("span"), bin_expr)
        for subinterval in _find_rank_ranges(
            histogram,
            intervals[index].column,
            intervals[index].first_rank,
            intervals[index].ranks,
        )
    ]


def _collect_histograms(
    values_df: DataFrame, group_key: Column, bin_expr: Column
) -> Iterator[tuple[int, pd.DataFrame]]:
    bins_df = values_df.groupBy(group_key.alias("owner"), bin_expr.alias("bin")).agg(
        F.count("*").alias("count"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    for key, histogram in (
        bins_df.toArrow().to_pandas().sort_values("least").groupby("owner")
    ):
        yield int(key), histogram


def _find_rank_ranges(
    histogram: pd.DataFrame, column_index: int, first_rank: int, ranks: Iterable[int]
) -> list[_ValueRange]:
    counts, lows, highs = (
        histogram[name].tolist() for name in ("count", "least", "greatest")
    )
    end_ranks = first_rank + np.cumsum(counts)
    ranks_by_bin: dict[int, list[int]] = {}
    for rank in ranks:
        ranks_by_bin.setdefault(
            int(np.searchsorted(end_ranks, rank, side="right")), []
        ).append(rank)
    return [
        _ValueRange(
            column_index,
            lows[index],
            highs[index],
            counts[index],
            int(end_ranks[index]) - counts[index],
            tuple(bin_ranks),
        )
        for index, bin_ranks in ranks_by_bin.items()
    ]
