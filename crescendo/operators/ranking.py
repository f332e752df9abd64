"""Top-k selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
    xxhash64,
)

from crescendo.operators.weeks import ARTIST
from crescendo.sources.schemas import STREAM_COUNT

MIN_HISTORY_ROWS = 20
TOP_ARTISTS = 100


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Each partition is first limited to ``k`` rows per group, so no task ever receives a whole group. Spark applies
    this limit automatically before the shuffle, but only for ``k`` up to ``windowGroupLimitThreshold``.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        partition_rank = row_number().over(
            Window.partitionBy(*keys, "_part").orderBy(*order_by)
        )
        df = df.withColumn("_part", spark_partition_id()).withColumn(
            rank_column, partition_rank
        )
        df = df.where(col(rank_column) <= k).drop("_part", rank_column)
    group_rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, group_rank).where(col(rank_column) <= k)


def top_k_overall(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_column: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows overall, ranked from 1. Only these rows reach the single-partition window."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_column, row_number().over(Window.orderBy(*order_by)))
    )


def compute_stream_totals(
    streams_df: DataFrame, keys: Sequence[str] = ARTIST, measure: str = STREAM_COUNT
) -> DataFrame:
    """Compute ``total_streams`` (0 if all values are null) and ``n_rows`` (including duplicates and nulls) per key."""
    return streams_df.groupBy(*keys).agg(
        coalesce(F.sum(measure), lit(0)).alias("total_streams"),
        count("*").alias("n_rows"),
    )


def order_by_streams_desc() -> list[Column]:
    """Return the sort order for ``compute_stream_totals``: most streams first, with ties broken by lowest artist id."""
    return [desc("total_streams"), asc("artist_id")]


def select_eligible_artists(
    streams_df: DataFrame,
    limit: int | None = TOP_ARTISTS,
    min_rows: int = MIN_HISTORY_ROWS,
    measure: str = STREAM_COUNT,
) -> DataFrame:
    """Return artists with at least ``min_rows`` stream rows. If ``limit`` is set, keep and rank the most streamed."""
    eligible_df = compute_stream_totals(streams_df, ARTIST, measure).where(
        col("n_rows") >= min_rows
    )
    return (
        eligible_df
        if limit is None
        else top_k_overall(eligible_df, order_by_streams_desc(), limit)
    )


def uniform_sample(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows without replacement, or return all rows if there are fewer.

    Sampling uses a hash of the unique ``keys``, so the result does not depend on row order or partitioning.
    """
    return df.orderBy(xxhash64(lit(seed), *keys), *keys).limit(size)
