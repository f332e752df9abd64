"""Split rows chronologically into a training set, expanding-window validation folds and a test set."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, struct

from crescendo.functions.sql import typed_literal, quote
from crescendo.operators.ordinal import with_ordinal
from crescendo.operators.series import Series

TEST_FRACTION = 0.2
CV_FOLDS = 5


@dataclass(frozen=True)
class TimeSplit:
    """Sizes and boundaries of the consecutive blocks in a time series split.

    Block 0 is used only for training. Blocks 1 to ``n_folds`` are equal in size and form the rest of the training
    set; fold k trains on all earlier blocks and validates on block k. The last block is the test set.
    """

    n_rows: int
    test_share: float = TEST_FRACTION
    n_folds: int = CV_FOLDS

    def __post_init__(self) -> None:
        if not 0 <= self.test_share < 1 or self.n_folds < 0:
            raise ValueError(
                f"Cannot hold out a share of {self.test_share} and validate on {self.n_folds} folds"
            )

    @property
    def n_train(self) -> int:
        return int(self.n_rows * (1 - Fraction(str(self.test_share))))

    @property
    def n_test(self) -> int:
        return self.n_rows - self.n_train

    @property
    def fold_size(self) -> int:
        return self.n_train // (self.n_folds + 1)

    @property
    def folds(self) -> range:
        """The fold numbers, or an empty range if there are too few rows to populate every fold."""
        return range(1, self.test_block if self.fold_size else 1)

    @property
    def test_block(self) -> int:
        return self.n_folds + 1

    @property
    def boundaries(self) -> list[int]:
        """The starting ordinal of each block after the first."""
        return [self.start(block) for block in range(1, self.test_block + 1)]

    def start(self, block: int) -> int:
        """Return the number of rows before ``block``."""
        return self.n_train - (self.test_block - block) * self.fold_size if block else 0


@dataclass(frozen=True)
class SplitRows:
    """A DataFrame with ``block`` and ``split`` columns, paired with its block sizes."""

    rows: DataFrame
    split: TimeSplit


def split_by_global_sort(
    df: DataFrame,
    order: Sequence[str],
    test_share: float = TEST_FRACTION,
    n_folds: int = CV_FOLDS,
) -> tuple[DataFrame, TimeSplit]:
    """Sort a narrow DataFrame by ``order`` (time column first) and add ``ordinal``, ``block`` and ``split``."""
    indexed_df, n_rows = with_ordinal(df, order)
    split = TimeSplit(n_rows, test_share, n_folds)
    return (
        _with_blocks(
            indexed_df, split, (f"ordinal >= {start}" for start in split.boundaries)
        ),
        split,
    )


def split_by_time_boundaries(
    df: DataFrame,
    order: Sequence[str],
    test_share: float = TEST_FRACTION,
    n_folds: int = CV_FOLDS,
) -> SplitRows:
    """Split a wide DataFrame by ``order``, a unique, non-null sort key (time column first), without shuffling it.

    Row counts per period identify the periods that contain a block boundary, and only their keys are sorted. Each
    row is then assigned to a block by comparing its key with the boundary keys.
    """
    period_counts = sorted(df.groupBy(order[0]).count().collect())
    split = TimeSplit(sum(count for _, count in period_counts), test_share, n_folds)
    boundary_keys = _find_keys_at_ordinals(
        df.select(*order),
        period_counts,
        [start for start in split.boundaries if start < split.n_rows],
    )
    dtypes = dict(df.dtypes)

    def build_boundary_predicate(start: int) -> str:
        predicate = "true"
        for name in reversed(order):
            value = typed_literal(boundary_keys[start][name], dtypes[name])
            predicate = f"({quote(name)} > {value} OR ({quote(name)} = {value} AND {predicate}))"
        return predicate

    boundary_predicates = (
        build_boundary_predicate(start)
        for start in split.boundaries
        if start in boundary_keys
    )
    return SplitRows(_with_blocks(df, split, boundary_predicates), split)


def _find_keys_at_ordinals(
    keys_df: DataFrame, period_counts: Sequence[Row], ordinals: Sequence[int]
) -> dict[int, Row]:
    """Look up the keys at the given ordinals of the global sort order, using the row count of each period."""
    if not ordinals:
        return {}
    period_column = keys_df.columns[0]
    offsets = list(accumulate((count for _, count in period_counts), initial=0))
    period_indices = {
        ordinal: bisect_right(offsets, ordinal) - 1 for ordinal in ordinals
    }
    positions = {
        ordinal: (period_counts[i][0], ordinal - offsets[i] + 1)
        for ordinal, i in period_indices.items()
    }
    periods, row_numbers = map(list, zip(*positions.values()))
    candidates_df = keys_df.where(col(period_column).isin(periods)).select(
        col(period_column).alias("period"), struct("*").alias("key")
    )
    indexed_df = Series.ordered(candidates_df, ["period"], ["key"]).rows
    keys_by_position = {
        (row.period, row.seq): row.key
        for row in indexed_df.where(col("seq").isin(row_numbers)).collect()
    }
    return {
        ordinal: keys_by_position[position] for ordinal, position in positions.items()
    }


def _with_blocks(
    df: DataFrame, split: TimeSplit, boundary_predicates: Iterable[str]
) -> DataFrame:
    """Add ``block``, the number of boundary predicates a row satisfies, and the corresponding ``split``."""
    blocks_df = df.withColumn(
        "block",
        expr(
            " + ".join(
                ["0", *(f"int({predicate})" for predicate in boundary_predicates)]
            )
        ),
    )
    return blocks_df.withColumn(
        "split", expr(f"IF(block < {split.test_block}, 'train', 'test')")
    )


def build_fold_report(df: DataFrame, split: TimeSplit) -> DataFrame:
    """Report the row count, artist count and week range per fold and role. Fold 0 is the train/test split."""
    role_predicates = {
        (0, "train"): f"block < {split.test_block}",
        (0, "test"): f"block = {split.test_block}",
    }
    for fold in range(1, split.test_block):
        role_predicates |= {
            (fold, "train"): f"block < {fold}",
            (fold, "validation"): f"block = {fold}",
        }

    def explode_roles(predicates: dict[tuple[int, str], str]) -> Column:
        structs = (
            f"struct({fold} AS fold, '{role}' AS role, {predicate} AS member)"
            for (fold, role), predicate in predicates.items()
        )
        return expr(f"inline(array({', '.join(structs)}))")

    block_stats_df = df.groupBy("artist_id", "block").agg(
        F.count("*").alias("n_rows"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
    )
    members_df = block_stats_df.select("*", explode_roles(role_predicates)).where(
        "member"
    )
    all_roles_df = df.sparkSession.range(1).select(
        explode_roles(dict.fromkeys(role_predicates, "true")), lit(0).alias("n_rows")
    )
    return (
        members_df.unionByName(all_roles_df, allowMissingColumns=True)
        .groupBy("fold", "role")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count_distinct("artist_id").alias("n_artists"),
            F.min("first_week").alias("first_week"),
            F.max("last_week").alias("last_week"),
        )
    )
