"""A binary linear-chain conditional random field (Lafferty et al., 2001), vectorized across chains."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from crescendo.llm.batches import RaggedArray

Chain = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ChainModel:
    """A binary linear-chain CRF.

    The score of a label sequence is the sum of the feature ``weights`` at positions labeled 1, plus
    ``transitions[label, next_label]`` for each adjacent pair.
    """

    weights: dict[str, float]
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        chains: Sequence[Chain],
        labels: Sequence[Sequence[bool]],
        l2_penalty: float = 0.5,
        num_iterations: int = 150,
    ) -> ChainModel:
        """Maximize the L2-regularized conditional log-likelihood with resilient backpropagation (Rprop)."""
        pattern_to_id: dict[tuple[str, ...], int] = {}
        pattern_ids = np.array(
            [
                pattern_to_id.setdefault(tuple(item), len(pattern_to_id))
                for chain in chains
                for item in chain
            ],
            np.intp,
        )
        feature_names = sorted(
            {name for features in pattern_to_id for name in features}
        )
        design_matrix = np.array(
            [
                [name in features for name in feature_names]
                for features in pattern_to_id
            ],
            float,
        )
        design_matrix = design_matrix.reshape(len(pattern_to_id), len(feature_names))
        targets = RaggedArray.of_sizes(
            np.array([label for row in labels for label in row], np.intp),
            list(map(len, labels)),
        )
        position_indices = _indices_by_position(targets.bounds)
        successors = np.flatnonzero(targets.positions() > 0)
        observed_transitions = np.bincount(
            2 * targets.values[successors - 1] + targets.values[successors], minlength=4
        )

        params = np.zeros(len(feature_names) + 4)
        step_sizes = np.full(len(params), 0.1)
        prev_signs = np.zeros(len(params))
        for _ in range(num_iterations):
            marginals, expected_transitions = compute_posteriors(
                (design_matrix @ params[:-4])[pattern_ids],
                params[-4:].reshape(2, 2),
                position_indices,
            )
            residuals = np.bincount(
                pattern_ids, targets.values - marginals, len(pattern_to_id)
            )
            signs = np.sign(
                np.append(
                    residuals @ design_matrix,
                    observed_transitions - expected_transitions.ravel(),
                )
                - l2_penalty * params
            )
            sign_changed = signs * prev_signs < 0
            step_sizes = np.minimum(
                step_sizes
                * np.where(sign_changed, 0.5, np.where(prev_signs != 0, 1.2, 1)),
                0.5,
            )
            prev_signs = np.where(sign_changed, 0, signs)
            params += step_sizes * prev_signs
        return cls(dict(zip(feature_names, params.tolist())), params[-4:].reshape(2, 2))

    def decode(self, chain: Chain) -> list[bool]:
        """Return the most likely label sequence (Viterbi). Unknown features have zero weight, and ties resolve to 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        emissions = [
            sum(self.weights.get(name, 0.0) for name in item) for item in chain
        ]
        if not emissions:
            return []
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            backpointers.append(
                (
                    score_1 + trans_10 > score_0 + trans_00,
                    score_1 + trans_11 > score_0 + trans_01,
                )
            )
            score_0, score_1 = (
                max(score_1 + trans_10, score_0 + trans_00),
                max(score_1 + trans_11, score_0 + trans_01) + emission,
            )
        labels = [score_1 > score_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


def compute_posteriors(
    scores: np.ndarray, transitions: np.ndarray, position_indices: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get each item's marginal probability of label 1 and the expected transition counts.

    ``scores`` holds the emission scores for label 1. ``position_indices`` lists the item indices at each chain position.
    """
    transition_potentials = np.exp(transitions)
    emission_probs = np.exp(-np.logaddexp(0, np.column_stack([scores, -scores])))
    forward = emission_probs.copy()
    backward = np.ones_like(emission_probs)
    pair_totals = np.zeros((2, 2))
    scales = np.ones((len(scores), 1))
    for indices in position_indices[1:]:
        unnormalized = (
            forward[indices - 1] @ transition_potentials * emission_probs[indices]
        )
        scales[indices] = unnormalized.sum(axis=1, keepdims=True)
        forward[indices] = unnormalized / scales[indices]
    for indices in position_indices[:0:-1]:
        messages = emission_probs[indices] * backward[indices] / scales[indices]
        backward[indices - 1] = messages @ transition_potentials.T
        pair_totals += forward[indices - 1].T @ messages
    return forward[:, 1] * backward[:, 1], pair_totals * transition_potentials


def _indices_by_position(bounds: np.ndarray) -> list[np.ndarray]:
    sizes = np.diff(bounds)
    return [
        bounds[:-1][sizes > position] + position
        for position in range(sizes.max(initial=0))
    ]
