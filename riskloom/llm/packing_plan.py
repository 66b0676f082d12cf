"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram of lengths.

Sequences with the same layout are planned together as a run, so plan size and running time depend on
the capacity rather than the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

N_GROUPS = 200
LARGE_PIECE_RATIO = 0.25
# Every simplex basis is a feasible packing, so stopping early at worst uses extra sequences.
MAX_PRICING_ROUNDS = 200
TOLERANCE = 1e-7


class Run(NamedTuple):
    """``n_sequences`` sequences with the same ``(length, copies)`` contents and remaining capacity ``room``."""

    room: int
    n_sequences: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, length: int, copies: int, n_sequences: int) -> Run:
        return Run(
            self.room - length * copies, n_sequences, (*self.contents, (length, copies))
        )


def plan_sequences(
    histogram: Mapping[int, int],
    capacity: int,
    n_groups: int = N_GROUPS,
    large_share: float = LARGE_PIECE_RATIO,
) -> list[Run]:
    """Build a packing plan from a histogram of piece lengths.

    Pieces longer than ``large_share`` of the capacity are rounded up to the maximum length in their group,
    and the few resulting sizes are packed by linear programming. The rounded lengths are then replaced with
    actual ones. Finally, best-fit decreasing adds the small pieces and those left over from rounding down
    the fractional LP solution.
    """
    large_pieces = Counter(
        {
            length: n
            for length, n in histogram.items()
            if large_share * capacity < length < capacity
        }
    )
    other_pieces = Counter(histogram) - large_pieces
    groups = group_lengths_linearly(large_pieces, n_groups)
    runs = []
    group_histograms = list(groups.values())
    for copies, n_sequences in solve_configuration_lp(
        list(groups), [group.total() for group in group_histograms], capacity
    ):
        selected_groups = [
            (group_histograms[i], int(copies[i])) for i in np.flatnonzero(copies)
        ]
        new_runs = [
            Run(
                capacity,
                min(
                    int(n_sequences + TOLERANCE),
                    *(group.total() // n for group, n in selected_groups),
                ),
            )
        ]
        for group in (group for group, n in selected_groups for _ in range(n)):
            new_runs = [
                run.adding(length, 1, n)
                for run in new_runs
                for length, n in _pop_longest(group, run.n_sequences)
            ]
        runs += new_runs
    return pack_best_fit_decreasing(runs, sum(group_histograms, other_pieces), capacity)


def group_lengths_linearly(
    histogram: Counter[int], n_groups: int
) -> dict[int, Counter[int]]:
    """Split the pieces, longest first, into groups of equal count, keyed by each group's maximum length."""
    remaining = histogram.copy()
    group_size = -(-histogram.total() // n_groups)
    groups = {}
    while remaining:
        group = dict(_pop_longest(remaining, group_size))
        groups.setdefault(max(group), Counter()).update(group)
    return groups


def solve_configuration_lp(
    sizes: list[int], demands: list[int], capacity: int
) -> list[tuple[np.ndarray, float]]:
    """Return ``(copies of each size, fractional sequence count)`` pairs that minimize the number of sequences.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961): a knapsack over the dual
    prices finds improving configurations, which avoids enumerating them all.
    """
    if not sizes:
        return []
    sizes = np.array(sizes)
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demands to prevent cycling; equal demands would tie at every pivot.
    amounts = basis_inv @ (
        demands + np.random.default_rng(0).uniform(0, TOLERANCE / 100, len(sizes))
    )
    for _ in range(MAX_PRICING_ROUNDS):
        candidates = _solve_pricing_knapsack(sizes, basis_inv.sum(axis=0), capacity)
        if (candidates @ basis_inv.sum(axis=0)).max() <= 1 + TOLERANCE:
            break
        for _ in sizes:
            values = candidates @ basis_inv.sum(axis=0)
            if values.max() <= 1 + TOLERANCE:
                break
            direction = basis_inv @ candidates[values.argmax()]
            eligible_rows = np.flatnonzero(direction > TOLERANCE)
            leaving = eligible_rows[
                (amounts[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            amount, pivot_row = (
                amounts[leaving] / direction[leaving],
                basis_inv[leaving] / direction[leaving],
            )
            amounts -= amount * direction
            basis_inv -= np.outer(direction, pivot_row)
            basis[leaving], amounts[leaving], basis_inv[leaving] = (
                candidates[values.argmax()],
                amount,
                pivot_row,
            )
    return [
        (copies, amount) for copies, amount in zip(basis, amounts) if amount > TOLERANCE
    ]


def pack_best_fit_decreasing(
    runs: list[Run], histogram: Mapping[int, int], capacity: int
) -> list[Run]:
    """Assign each piece, longest first, to the fullest sequence it fits in, opening a new one if needed."""
    runs = sorted(runs)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_fit_idx = bisect_left(runs, (length,))
            run = (
                runs.pop(best_fit_idx)
                if best_fit_idx < len(runs)
                else Run(capacity, remaining)
            )
            copies = min(run.room // length, remaining)
            n_filled = min(run.n_sequences, remaining // copies)
            insort(runs, run.adding(length, copies, n_filled))
            if run.contents and n_filled < run.n_sequences:
                insort(runs, run._replace(n_sequences=run.n_sequences - n_filled))
            remaining -= copies * n_filled
    return runs


def _pop_longest(histogram: Counter[int], n_pieces: int) -> Iterator[tuple[int, int]]:
    while n_pieces and histogram:
        length = max(histogram)
        n_popped = min(n_pieces, histogram[length])
        n_pieces -= n_popped
        histogram[length] -= n_popped
        if not histogram[length]:
            del histogram[length]
        yield length, n_popped


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return, for each size, the highest-value configuration that contains it."""
    best_values = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    min_size = sizes.min()
    for block_start in range(min_size, capacity - min_size + 1, min_size):
        capacities = np.arange(block_start, min(block_start + min_size, capacity + 1))
        candidate_values = np.where(
            capacities[:, None] >= sizes,
            best_values[capacities[:, None] - sizes] + prices,
            0,
        )
        best_values[capacities] = candidate_values.max(axis=1, initial=0)
        last_added[capacities] = np.where(
            best_values[capacities] > 0, candidate_values.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active := np.flatnonzero(last_added[capacities] >= 0)):
        size_indices = last_added[capacities[active]]
        configurations[active, size_indices] += 1
        capacities[active] -= sizes[size_indices]
    return configurations
