"""Exact path-dependent Shapley values for tree ensembles: splits on unknown features are weighted by training counts.

A leaf's contribution to a prediction is its value times one factor per feature on its path. For a known feature, the
factor indicates whether the row meets that feature's split conditions; otherwise it is the fraction of training rows
that did. The Shapley values of such a product are integrals of polynomials (Owen, 1972), which Gauss-Legendre
quadrature evaluates exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Row

from crescendo.operators.vectors import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class Leaf:
    """A leaf's weighted value and path conditions.

    ``tests`` maps each feature on the path to its interval (low, high] and the fraction of training rows that match.
    """

    value: float
    tests: dict[int, tuple[float, float, float]]

    @property
    def expected(self) -> float:
        """The leaf's contribution to the mean prediction over the training rows."""
        return self.value * float(
            np.prod([fraction for _, _, fraction in self.tests.values()])
        )


def extract_leaves(nodes: Iterable[Row], tree_weight: float) -> Iterator[Leaf]:
    """Yield the leaves of one tree, given its nodes in Spark ML's saved model format."""
    nodes_by_id = {node.id: node for node in nodes}
    stack = [(nodes_by_id[0], {})]
    while stack:
        node, conditions = stack.pop()
        if node.leftChild < 0:
            yield Leaf(tree_weight * node.prediction, conditions)
            continue
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        low, high, fraction = conditions.get(feature, (-np.inf, np.inf, 1.0))
        left = nodes_by_id[node.leftChild]
        right = nodes_by_id[node.rightChild]
        fraction_per_row = fraction / (left.rawCount + right.rawCount)
        stack.append(
            (
                left,
                {
                    **conditions,
                    feature: (
                        low,
                        min(high, threshold),
                        fraction_per_row * left.rawCount,
                    ),
                },
            )
        )
        stack.append(
            (
                right,
                {
                    **conditions,
                    feature: (
                        max(low, threshold),
                        high,
                        fraction_per_row * right.rawCount,
                    ),
                },
            )
        )


def shapley_values(leaves: Sequence[Leaf], rows: np.ndarray) -> np.ndarray:
    """Compute each feature's contribution to each row's prediction, relative to the mean prediction."""
    contributions = np.zeros(rows.shape)
    for leaf in filter(lambda leaf: leaf.tests, leaves):
        features, (low, high, fraction) = (
            list(leaf.tests),
            np.array(list(leaf.tests.values())).T,
        )
        in_interval = (rows[:, features] > low) & (rows[:, features] <= high)
        points, weights = np.polynomial.legendre.leggauss((len(features) + 1) // 2)
        for point, weight in zip((points + 1) / 2, weights / 2):
            factors = point * in_interval + (1 - point) * fraction
            leave_one_out_products = factors.prod(axis=1, keepdims=True) / factors
            contributions[:, features] += (
                weight * leaf.value * (in_interval - fraction) * leave_one_out_products
            )
    return contributions
