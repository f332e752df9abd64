"""Assign global row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr, monotonically_increasing_id

from crescendo.sources.storage import checkpoint

# Number of low bits that monotonically_increasing_id() uses for the row's position within its partition.
_POSITION_BITS = 33


def with_ordinal(
    df: DataFrame, order_by: Sequence[str], output_col: str = "ordinal"
) -> tuple[DataFrame, int]:
    """Add a zero-based row number by ``order_by`` (ascending, nulls last) and return the result with its row count.

    Rows are range-partitioned and sorted, then numbered by their partition's offset plus their position within it.
    A row ID breaks ties, so even heavily duplicated sort keys span multiple partitions. The data is checkpointed
    before and after, because a retried task could not otherwise reproduce the IDs or the partitioning.
    """
    sort_exprs = [asc_nulls_last(column) for column in (*order_by, "_row")]
    indexed_df = checkpoint(df).withColumn("_row", monotonically_increasing_id())
    sorted_df = indexed_df.repartitionByRange(*sort_exprs).sortWithinPartitions(
        *sort_exprs
    )
    sorted_df = checkpoint(sorted_df.withColumn("_row", monotonically_increasing_id()))

    partition_id_sql = f"int(shiftright(_row, {_POSITION_BITS}))"
    partition_sizes = dict(sorted_df.groupBy(expr(partition_id_sql)).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    return (
        sorted_df.withColumn(
            output_col, expr(f"{offset_sql} + _row % {1 << _POSITION_BITS}")
        ).drop("_row"),
        offsets[-1],
    )
