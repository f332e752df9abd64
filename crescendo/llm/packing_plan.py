"""Build a bin-packing plan from a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

The planner operates on per-length counts and runs of identically packed sequences, so time and memory depend only
on the sequence length, not on the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Stop the LP solver once the solution is provably within this relative gap of the optimum.
_TOLERANCE = 1e-5


class PackingRun(NamedTuple):
    """A run of ``count`` sequences with the same layout, given in ``slots`` as (length, piece count) pairs."""

    count: int
    slots: tuple[tuple[int, int], ...]


def plan_packing(
    histogram: np.ndarray, groups: int, small_length_ratio: float
) -> list[PackingRun]:
    """Plan how to pack ``histogram[length]`` pieces of each length into sequences of ``len(histogram) - 1`` tokens.

    Pieces longer than ``small_length_ratio`` times the capacity are considered large. Their lengths are rounded up
    within ``groups`` equal-frequency groups, the configuration LP is solved for the rounded sizes, and the resulting
    slots are filled with actual lengths. Small pieces, and any left over from rounding down the LP solution, are
    then packed with best-fit decreasing.
    """
    capacity = len(histogram) - 1
    remaining_counts = histogram.astype(np.int64)
    large_lengths = np.flatnonzero(remaining_counts[:capacity])[::-1]
    large_lengths = large_lengths[large_lengths > small_length_ratio * capacity]
    runs = []
    if len(large_lengths):
        length_groups = split_into_linear_groups(
            large_lengths, remaining_counts[large_lengths], groups
        )
        sizes = np.array([lengths[0] for lengths in length_groups])
        demand = np.array(
            [remaining_counts[lengths].sum() for lengths in length_groups]
        )
        for configuration, count in solve_configuration_lp(sizes, demand, capacity):
            runs.extend(
                _fill_slots(
                    np.repeat(sizes, configuration),
                    int(count),
                    remaining_counts,
                    large_lengths[-1],
                )
            )
    return pack_best_fit_decreasing(runs, remaining_counts)


def split_into_linear_groups(
    lengths: np.ndarray, counts: np.ndarray, groups: int
) -> list[np.ndarray]:
    """Split descending lengths into equal-frequency groups. A length spanning a boundary goes in the later group."""
    first_ranks = np.arange(groups) * int(counts.sum()) // groups
    group_starts = np.unique(
        np.searchsorted(np.cumsum(counts), first_ranks, side="right")
    )
    return np.split(lengths, group_starts[1:])


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, float]]:
    """Solve the LP relaxation that minimizes the number of sequences needed to cover ``demand``.

    Returns (pieces per size, fractional sequence count) pairs. Uses column generation (Gilmore and Gomory, 1961),
    with a knapsack subproblem selecting the configuration that enters the basis.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demand slightly: equal demands tie in the ratio test, which can cause cycling.
    solution = basis_inv @ (
        demand + np.random.default_rng(0).uniform(1e-4, 1e-3, len(sizes))
    )
    while True:
        knapsack_value, entering = _solve_knapsack(
            sizes, basis_inv.sum(axis=0), capacity
        )
        if knapsack_value <= 1 + _TOLERANCE:
            return list(zip(basis, np.round(solution, 1)))
        direction = basis_inv @ entering
        candidates = np.flatnonzero(direction > 1e-9)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        step = solution[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        solution -= step * direction
        nonzero_idx = np.flatnonzero(direction)
        basis_inv[nonzero_idx] -= np.outer(direction[nonzero_idx], pivot_row)
        basis[leaving], solution[leaving], basis_inv[leaving] = (
            entering,
            step,
            pivot_row,
        )


def pack_best_fit_decreasing(
    runs: list[PackingRun], remaining_counts: np.ndarray
) -> list[PackingRun]:
    """Assign each remaining piece, longest first, to the fullest sequence that fits it, or start a new sequence."""
    capacity = len(remaining_counts) - 1
    runs_by_free_space: list[list[PackingRun]] = [[] for _ in range(capacity + 1)]
    for run in runs:
        runs_by_free_space[
            capacity - sum(length * copies for length, copies in run.slots)
        ].append(run)
    runs_by_free_space[capacity] = [PackingRun(int(remaining_counts.sum()), ())]
    for length in np.flatnonzero(remaining_counts)[::-1].tolist():
        n_remaining = int(remaining_counts[length])
        while n_remaining:
            free_space = next(
                space
                for space in range(length, capacity + 1)
                if runs_by_free_space[space]
            )
            run = runs_by_free_space[free_space].pop()
            copies = min(free_space // length, n_remaining)
            n_filled = min(run.count, n_remaining // copies)
            runs_by_free_space[free_space - copies * length].append(
                PackingRun(n_filled, (*run.slots, (length, copies)))
            )
            if n_filled < run.count:
                runs_by_free_space[free_space].append(
                    PackingRun(run.count - n_filled, run.slots)
                )
            n_remaining -= n_filled * copies
    return [run for bucket in runs_by_free_space[:capacity] for run in bucket]


def _fill_slots(
    slots: np.ndarray, count: int, remaining_counts: np.ndarray, min_length: int
) -> Iterator[PackingRun]:
    """Fill up to ``count`` sequences, assigning each slot the longest remaining large piece that fits.

    Unused space in a rounded-up slot carries over to the next slot, recovering most of the rounding loss.
    Updates ``remaining_counts`` in place.
    """
    while count > 0:
        used_counts = np.zeros_like(remaining_counts)
        free_space = 0
        for size in slots:
            free_space += size
            candidates = min_length + np.flatnonzero(
                remaining_counts[min_length : free_space + 1]
                > used_counts[min_length : free_space + 1]
            )
            if len(candidates):
                used_counts[candidates[-1]] += 1
                free_space -= candidates[-1]
        used_lengths = np.flatnonzero(used_counts)[::-1]
        if not len(used_lengths):
            return
        n_sequences = min(
            count,
            int((remaining_counts[used_lengths] // used_counts[used_lengths]).min()),
        )
        remaining_counts -= n_sequences * used_counts
        count -= n_sequences
        yield PackingRun(
            n_sequences,
            tuple(zip(used_lengths.tolist(), used_counts[used_lengths].tolist())),
        )


def _solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Solve the unbounded knapsack and return (best value, pieces per size). ``sizes`` must be sorted descending."""
    max_smaller_price = np.append(np.maximum.accumulate(prices[::-1])[-2::-1], 0)
    non_dominated_idx = np.flatnonzero(
        prices > np.maximum(max_smaller_price, 0) + 1e-12
    )
    configuration = np.zeros(len(sizes), np.int64)
    sizes = sizes[non_dominated_idx]
    prices = prices[non_dominated_idx]
    # Negative capacities wrap around to the -inf padding, which rules out items that do not fit.
    best_values = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    for start in range(sizes[-1], capacity + 1, sizes[-1]):
        capacities = np.arange(start, min(start + sizes[-1], capacity + 1))
        best_values[capacities] = (
            best_values[capacities[:, None] - sizes] + prices
        ).max(axis=1)
    free_space = capacity
    while free_space >= sizes[-1]:
        best_idx = np.argmax(best_values[free_space - sizes] + prices)
        configuration[non_dominated_idx[best_idx]] += 1
        free_space -= sizes[best_idx]
    return best_values[capacity], configuration
