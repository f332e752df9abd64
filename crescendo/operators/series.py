"""Ordered per-entity histories with skew-tolerant window features."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, explode, expr, row_number

from crescendo.functions.sql import quote, quote_identifiers
from crescendo.functions.windows import CumulativeExpression, WindowExpression
from crescendo.operators.frames import with_sql_columns
from crescendo.operators.ordinal import with_ordinal
from crescendo.operators.skew import (
    HotKeys,
    LookupTable,
    get_max_group_rows,
    repartition_by_keys,
    estimate_task_count,
)
from crescendo.sources.storage import checkpoint

# Keep blocks much smaller than the maximum group size so that hash partitioning distributes them evenly.
_BLOCKS_PER_GROUP = 20


@dataclass(frozen=True)
class Series:
    """Rows with a 1-based sequence number ``seq`` within each entity identified by ``keys``.

    Non-hot histories (``short``) are shuffled and sorted once, and every feature reuses that sort. Histories
    too large for one task (``long``, None if there are none) are split into blocks of consecutive rows: bounded
    windows replicate rows from neighbouring blocks, and cumulative values are carried over from per-block
    aggregates. Both paths give the same results. Shuffles use ``tasks`` partitions, which scales with the row count.
    """

    keys: tuple[str, ...]
    short: DataFrame
    long: DataFrame | None = None
    tasks: int | None = None

    @classmethod
    def ordered(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot_keys: HotKeys | None = None,
        num_partitions: int | None = None,
    ) -> Series:
        """Number each entity's rows by ``order_by`` (ascending, nulls last).

        If ``hot_keys`` is omitted, rows are first counted per key to detect them. If ``num_partitions`` is omitted,
        it is estimated from the total row count.
        """
        hot_keys = HotKeys(df, keys) if hot_keys is None else hot_keys
        num_partitions = num_partitions or estimate_task_count(
            df.sparkSession, hot_keys.n_rows, len(df.columns)
        )
        return cls.from_parts(
            hot_keys.ordinary(df), hot_keys.crowded(df), keys, order_by, num_partitions
        )

    @classmethod
    def periodic(cls, df: DataFrame, keys: Sequence[str], period: str) -> Series:
        """Number rows that are unique per entity and calendar period, and therefore cannot have hot keys."""
        return cls.from_parts(df, None, keys, [period])

    @classmethod
    def from_parts(
        cls,
        short_df: DataFrame,
        long_df: DataFrame | None,
        keys: Sequence[str],
        order_by: Sequence[str],
        num_partitions: int | None = None,
    ) -> Series:
        """Number rows that are already split into short and long histories."""
        window_spec = Window.partitionBy(*keys).orderBy(*map(asc_nulls_last, order_by))
        short_df = repartition_by_keys(short_df, keys, num_partitions).withColumn(
            "seq", row_number().over(window_spec).cast("bigint")
        )
        if long_df is not None:
            long_df, _ = with_ordinal(long_df, [*keys, *order_by], "_ordinal")
            first_ordinals = LookupTable(
                long_df.groupBy(*keys).agg(F.min("_ordinal").alias("_first")), keys
            )
            long_df = (
                first_ordinals.join(long_df)
                .withColumn("seq", expr("_ordinal - _first + 1"))
                .drop("_ordinal", "_first")
            )
        return cls(tuple(keys), short_df, long_df, num_partitions)

    @classmethod
    def numbered(cls, df: DataFrame, keys: Sequence[str]) -> Series:
        """Create a series from rows that already have a gapless ``seq``, such as a stored panel."""
        hot_keys = HotKeys(df, keys)
        num_partitions = estimate_task_count(
            df.sparkSession, hot_keys.n_rows, len(df.columns)
        )
        return cls(
            tuple(keys), hot_keys.ordinary(df), hot_keys.crowded(df), num_partitions
        )

    @property
    def rows(self) -> DataFrame:
        """All histories as one DataFrame."""
        return self.short if self.long is None else self.short.unionByName(self.long)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply a transformation, such as a projection. It must keep or drop each history in full."""
        return self._each(func, func)

    def checkpointed(self) -> Series:
        """Checkpoint the rows to shared storage so that repeated reads do not recompute them."""
        return self.transform(checkpoint)

    def spread(self) -> Series:
        """Repartition stored short histories by key to balance tasks before computing many features."""
        return replace(
            self, short=repartition_by_keys(self.short, self.keys, self.tasks)
        )

    def with_windows(self, features: Mapping[str, WindowExpression]) -> Series:
        """Add window features over a bounded number of preceding or following rows."""

        def add_features(df: DataFrame, *block: str) -> DataFrame:
            window_spec = self._history(*block)
            return with_sql_columns(
                df,
                {name: feature.over(window_spec) for name, feature in features.items()},
            )

        def add_features_by_block(df: DataFrame) -> DataFrame:
            lookback = max(feature.behind for feature in features.values())
            lookahead = max(feature.ahead for feature in features.values())
            first_block = self._block(f"greatest(seq - {lookahead}, 1)")
            last_block = self._block(f"seq + {lookback}")
            target_blocks = expr(f"sequence({first_block}, {last_block})")
            blocks_df = df.withColumn("_block", explode(target_blocks))
            overlapping_df = repartition_by_keys(
                blocks_df, [*self.keys, "_block"], self.tasks
            )
            return (
                add_features(overlapping_df, "_block")
                .where(f"_block = {self._block('seq')}")
                .drop("_block")
            )

        return self._each(add_features, add_features_by_block) if features else self

    def with_running(self, features: Mapping[str, CumulativeExpression]) -> Series:
        """Add running totals and forward or backward fills."""

        def build_running_sql(feature: CumulativeExpression, *block: str) -> str:
            window_spec = self._history(*block, backward=feature.backward)
            return f"{_running_aggregate_sql(feature, quote(feature.column))} OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"

        def add_features(df: DataFrame) -> DataFrame:
            return with_sql_columns(
                df,
                {
                    name: _value(feature, build_running_sql(feature))
                    for name, feature in features.items()
                },
            )

        def add_features_by_block(df: DataFrame) -> DataFrame:
            blocks_df = df.withColumn("_block", expr(self._block("seq")))
            carry_columns = {
                name: f"_carried{index}" for index, name in enumerate(features)
            }
            carry_df = self._carries(
                blocks_df,
                {carry_columns[name]: feature for name, feature in features.items()},
            )
            feature_exprs = {
                name: _value(
                    feature, build_running_sql(feature, "_block"), carry_columns[name]
                )
                for name, feature in features.items()
            }
            block_key = [*self.keys, "_block"]
            joined_df = repartition_by_keys(blocks_df, block_key, self.tasks).join(
                carry_df, block_key
            )
            return with_sql_columns(joined_df, feature_exprs).drop(
                "_block", *carry_columns.values()
            )

        return self._each(add_features, add_features_by_block) if features else self

    def with_totals(self, aggregates: Mapping[str, str]) -> Series:
        """Add per-entity SQL aggregates, such as ``count(*)``, to every row of that entity."""

        def add_totals_by_window(df: DataFrame) -> DataFrame:
            window_spec = f"{self._history()} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
            return with_sql_columns(
                df,
                {
                    name: f"{aggregate} OVER ({window_spec})"
                    for name, aggregate in aggregates.items()
                },
            )

        def add_totals_by_join(df: DataFrame) -> DataFrame:
            totals_df = df.groupBy(*self.keys).agg(
                *(expr(sql).alias(name) for name, sql in aggregates.items())
            )
            return LookupTable(totals_df, self.keys).join(df)

        return (
            self._each(add_totals_by_window, add_totals_by_join) if aggregates else self
        )

    def _each(
        self,
        short_func: Callable[[DataFrame], DataFrame],
        long_func: Callable[[DataFrame], DataFrame],
    ) -> Series:
        return replace(
            self,
            short=short_func(self.short),
            long=None if self.long is None else long_func(self.long),
        )

    def _history(self, *block: str, by: str = "seq", backward: bool = False) -> str:
        return f"PARTITION BY {quote_identifiers(self.keys + block)} ORDER BY {by} {'DESC' if backward else 'ASC'}"

    def _block(self, seq_sql: str) -> str:
        return f"({seq_sql} - 1) DIV {max(1, get_max_group_rows(self.short.sparkSession) // _BLOCKS_PER_GROUP)}"

    def _carries(
        self, blocks_df: DataFrame, features: Mapping[str, CumulativeExpression]
    ) -> DataFrame:
        """Compute the value of each cumulative feature that carries over into each block."""
        block_aggregates_df = blocks_df.groupBy(*self.keys, "_block").agg(
            *(
                expr(_block_aggregate_sql(feature)).alias(name)
                for name, feature in features.items()
            )
        )
        preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return with_sql_columns(
            block_aggregates_df,
            {
                name: f"{_running_aggregate_sql(feature, name)} OVER ({self._history(by='_block', backward=feature.backward)} {preceding_frame})"
                for name, feature in features.items()
            },
        )


def _running_aggregate_sql(feature: CumulativeExpression, value_sql: str) -> str:
    return f"sum({value_sql})" if feature.adds_up else f"last({value_sql}, true)"


def _block_aggregate_sql(feature: CumulativeExpression) -> str:
    value_sql = quote(feature.column)
    if feature.adds_up:
        return f"sum({value_sql})"
    return f"{'min_by' if feature.backward else 'max_by'}({value_sql}, CASE WHEN {value_sql} IS NOT NULL THEN seq END)"


def _value(
    feature: CumulativeExpression, running_sql: str, carry_sql: str = "NULL"
) -> str:
    if feature.adds_up:
        return f"CASE WHEN {quote(feature.column)} IS NOT NULL THEN {running_sql} + coalesce({carry_sql}, 0) END"
    return f"coalesce({running_sql}, {carry_sql})"
