"""Hot key detection and joins that stay balanced under data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from crescendo.functions.sql import quote
from crescendo.sources.storage import checkpoint

MAX_GROUP_ROWS_SETTING = "spark.crescendo.maxGroupRows"
MAX_BROADCAST_BYTES_SETTING = "spark.crescendo.maxBroadcastBytes"
TASK_BYTES_SETTING = "spark.crescendo.taskBytes"

# Per-row sort overhead on top of eight bytes per column: row length, null bits, pointer and key prefix.
_ROW_OVERHEAD_BYTES = 32


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task. Keys above this limit are considered hot and are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, "200000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy shuffles: the configured value, or one per core if unset."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def estimate_task_count(spark: SparkSession, n_rows: int, n_columns: int) -> int:
    """Estimate the task count that keeps each task within ``taskBytes``, with ``get_shuffle_partitions`` as a minimum."""
    total_bytes = n_rows * (_ROW_OVERHEAD_BYTES + 8 * n_columns)
    return max(
        get_shuffle_partitions(spark),
        math.ceil(total_bytes / int(spark.conf.get(TASK_BYTES_SETTING, str(64 << 20)))),
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Hash-partition rows by non-hot keys, unless they are already partitioned that way.

    ``num_partitions`` defaults to ``get_shuffle_partitions``. The count is set explicitly because adaptive query
    execution (AQE) sizes tasks by input bytes, which are a poor proxy for the cost of wide windows.
    """
    return rows.repartition(
        num_partitions or get_shuffle_partitions(rows.sparkSession), *keys
    )


class LookupTable:
    """A checkpointed table of measured size, for joining to rows whose keys may be skewed."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.rows, self.keys = checkpoint(df), list(keys)
        row_bytes_sql = " + ".join(
            [
                "8L",
                *(
                    _byte_size_sql(quote(field.name), field.dataType)
                    for field in df.schema
                ),
            ]
        )
        total_bytes = self.rows.selectExpr(
            f"coalesce(sum({row_bytes_sql}), 0)"
        ).first()[0]
        self.is_empty = total_bytes == 0
        self.is_small = total_bytes <= int(
            df.sparkSession.conf.get(MAX_BROADCAST_BYTES_SETTING, str(64 << 20))
        )

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the table to ``rows``, using a broadcast join if it is small enough and a shuffle join otherwise.

        AQE splits skewed shuffle partitions only if no downstream step relies on the join's partitioning.
        The rebalance hint ensures that none does.
        """
        if self.is_small:
            return rows.join(broadcast(self.rows), self.keys, how)
        return rows.join(self.rows, self.keys, how).hint("rebalance")

    def fan_out(self, rows: DataFrame) -> DataFrame:
        """Perform a many-to-many left join, distributing each key's output across tasks."""
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        if self.is_small:
            return self.join(rows.repartition(num_partitions), "left")
        return _salted_left_join(checkpoint(rows), self.rows, self.keys, num_partitions)


class HotKeys:
    """Keys with too many rows for a single task. Falsy if there are none, which is the usual case."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        size: Column | None = None,
        count: Column | None = None,
    ):
        """Detect the hot keys in ``rows`` and compute the total row count, ``n_rows``, in the same pass.

        ``size`` is the per-key aggregate compared with the hot key threshold, and ``count`` is the per-key aggregate
        summed into ``n_rows``. Both default to the row count.
        """
        size, count = (
            F.count("*") if aggregate is None else aggregate
            for aggregate in (size, count)
        )
        key_stats_df = rows.groupBy(*keys).agg(
            (size > get_max_group_rows(rows.sparkSession)).alias("_hot"),
            count.alias("_n"),
        )
        n_hot, self.n_rows = key_stats_df.selectExpr(
            "count_if(_hot)", "bigint(coalesce(sum(_n), 0))"
        ).first()
        self._keys = (
            LookupTable(key_stats_df.where("_hot").select(*keys), keys)
            if n_hot
            else None
        )

    def __bool__(self) -> bool:
        return self._keys is not None

    def ordinary(self, rows: DataFrame) -> DataFrame:
        """Return the rows with non-hot keys."""
        return self._keys.join(rows, "left_anti") if self else rows

    def crowded(self, rows: DataFrame) -> DataFrame | None:
        """Return the rows with hot keys, or None if there are no hot keys."""
        return self._keys.join(rows, "left_semi") if self else None


def _byte_size_sql(value_sql: str, data_type: DataType) -> str:
    """Return SQL that estimates a value's in-memory size in bytes, including nested values."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, ArrayType):
        item_size_sql = _byte_size_sql("item", data_type.elementType)
        return f"16 + coalesce(aggregate({value_sql}, 0L, (total, item) -> total + {item_size_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _byte_size_sql(f"{value_sql}.{quote(field.name)}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    return "8"


def _salted_left_join(
    left_df: DataFrame, right_df: DataFrame, keys: list[str], num_partitions: int
) -> DataFrame:
    """Left join by salting the larger side of each hot key and replicating its smaller side to every salt bucket.

    AQE cannot do this: it detects skew from input size rather than the number of rows a key will produce,
    and never splits the right side of a left join. Both sides must be checkpointed so that a retried task
    assigns the same salts.
    """
    keys_df = left_df.select(*keys, lit(True).alias("_left")).union(
        right_df.select(*keys, lit(False))
    )
    n_left = count_if("_left")
    n_right = count_if(~col("_left"))
    estimated_rows = greatest(n_left, lit(1.0)) * greatest(n_right, lit(1.0))
    salt_counts_df = keys_df.groupBy(*keys).agg(
        least(
            ceil(estimated_rows / get_max_group_rows(left_df.sparkSession)),
            lit(4 * num_partitions),
        ).alias("_pieces"),
        (n_left >= n_right).alias("_deal_left"),
    )
    hot_key_lookup = LookupTable(salt_counts_df.where("_pieces > 1"), keys)

    def add_salt(side_df: DataFrame, is_larger_side: Column) -> DataFrame:
        salts = (
            when(isnull("_pieces"), expr("array(0L)"))
            .when(is_larger_side, expr("array(pmod(xxhash64(_row), _pieces))"))
            .otherwise(expr("sequence(0L, _pieces - 1)"))
        )
        annotated_df = hot_key_lookup.join(
            side_df.withColumn("_row", monotonically_increasing_id()), "left"
        )
        salted_df = annotated_df.withColumn("_piece", explode(salts)).drop(
            "_row", "_pieces"
        )
        return salted_df.repartition(num_partitions, *keys, "_piece")

    salted_right_df = (
        add_salt(right_df, ~col("_deal_left"))
        .drop("_deal_left")
        .withColumn("_matched", lit(True))
    )
    joined_df = add_salt(left_df, col("_deal_left")).join(
        salted_right_df.hint("merge"), [*keys, "_piece"], "left"
    )
    # A replicated left row always matches in at least one salt bucket, so drop its unmatched replicas.
    return joined_df.where("_matched OR _deal_left IS NOT FALSE").drop(
        "_piece", "_deal_left", "_matched"
    )
