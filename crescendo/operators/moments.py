"""Means and co-moments of numeric columns, computed in a single distributed pass.

These are sufficient statistics for scaling, correlation, PCA and least-squares fits. Moments of disjoint row blocks
can be merged, so one pass also covers every fold and regularization penalty in cross-validation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from crescendo.operators.vectors import (
    VECTOR_COLUMN,
    pack_features,
    reduce_batches,
    register_module_by_value,
)

register_module_by_value(__name__)


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, column means, minima, maxima and co-moments (sums of products of deviations from the mean)."""

    n: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    comoment: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Moments:
        """Return the moments of an empty dataset with ``width`` columns."""
        return cls(
            0,
            np.zeros(width),
            np.zeros(width),
            np.zeros(width),
            np.zeros((width, width)),
        )

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute the moments of a matrix. Constant columns get exactly zero co-moments, with no rounding error."""
        if not len(matrix):
            return cls.empty(matrix.shape[1])
        low, high = matrix.min(axis=0), matrix.max(axis=0)
        mean = np.where(low == high, low, matrix.mean(axis=0))
        deviations = matrix - mean
        return cls(len(matrix), mean, low, high, deviations.T @ deviations)

    def __add__(self, other: Moments) -> Moments:
        """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.comoment
            + other.comoment
            + np.outer(delta, delta) * (self.n * other.n / n),
        )

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(np.diag(self.comoment) / max(self.n, 1))

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation of columns ``i`` and ``j``, or None if either is constant."""
        denominator = math.sqrt(self.comoment[i, i] * self.comoment[j, j])
        return (
            max(-1.0, min(1.0, float(self.comoment[i, j]) / denominator))
            if denominator
            else None
        )

    def flatten(self) -> np.ndarray:
        """Serialize the moments to a flat array."""
        return np.concatenate(
            [[self.n], self.mean, self.low, self.high, self.comoment.ravel()]
        )

    @classmethod
    def from_flat(cls, flat_moments: np.ndarray, width: int) -> Moments:
        """Deserialize moments from an array produced by ``flatten``."""
        rows = flat_moments[1:].reshape(width + 3, width)
        return cls(int(flat_moments[0]), rows[0], rows[1], rows[2], rows[3:])


def compute_feature_moments(
    df: DataFrame, features: Sequence[str], *extra_cols: str
) -> Moments:
    """Compute moments of the features followed by any ``extra_cols``, such as a label. No value may be missing."""
    return compute_block_moments(df, features, extra_cols, lit(0), 1)[0]


def compute_block_moments(
    df: DataFrame,
    features: Sequence[str],
    extra_cols: Sequence[str],
    block: Column,
    n_blocks: int,
) -> list[Moments]:
    """Compute feature moments for each value of ``block`` from 0 to ``n_blocks - 1`` in a single pass."""
    width = len(features) + len(extra_cols)

    def aggregate_batch(block_ids: np.ndarray, *columns: np.ndarray) -> np.ndarray:
        matrix = np.column_stack(columns)
        return np.concatenate(
            [
                Moments.of(matrix[block_ids == block_id]).flatten()
                for block_id in range(n_blocks)
            ]
        )

    def unpack_blocks(flat_moments: np.ndarray) -> list[Moments]:
        return [
            Moments.from_flat(part, width) for part in np.split(flat_moments, n_blocks)
        ]

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                (a + b).flatten()
                for a, b in zip(unpack_blocks(left), unpack_blocks(right))
            ]
        )

    packed_df = pack_features(df, features).select(
        block, VECTOR_COLUMN, *(col(name).cast("double") for name in extra_cols)
    )
    total = reduce_batches(packed_df, aggregate_batch, merge)
    return [Moments.empty(width)] * n_blocks if total is None else unpack_blocks(total)
