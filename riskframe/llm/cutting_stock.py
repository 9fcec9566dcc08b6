"""Cutting stock solver for a length histogram, using column generation (Gilmore and Gomory, 1961).

Runtime depends on the number of distinct lengths, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

# Piece lengths packed into one sequence, in descending order.
Pattern = tuple[int, ...]

_EPSILON = 1e-7


def solve_cutting_stock(
    demand: Mapping[int, int], capacity: int, tolerance: float = 1e-3
) -> Counter[Pattern]:
    """Return the number of sequences to pack with each pattern so that demand is met exactly.

    The LP solution is rounded down. The residual demand, less than one sequence per
    distinct length, is packed greedily, longest first.
    """
    plan, remaining = Counter(), Counter(demand)
    for pattern, fractional_count in solve_lp_relaxation(demand, capacity, tolerance):
        _apply_pattern(pattern, int(fractional_count + _EPSILON), remaining, plan)
    while remaining:
        pattern = _build_greedy_pattern(remaining, capacity)
        _apply_pattern(pattern, remaining[pattern[0]], remaining, plan)
    return plan


def solve_lp_relaxation(
    demand: Mapping[int, int],
    capacity: int,
    tolerance: float,
    max_iterations: int = 100,
) -> list[tuple[Pattern, float]]:
    """Minimise the number of sequences, allowing fractional pattern counts.

    Each pricing iteration generates up to one candidate simplex column per length. The search stops within
    ``tolerance`` of a lower bound or after ``max_iterations``; either way the solution meets all demand.
    """
    if not demand:
        return []
    basis = _Basis(demand, capacity)
    volume_bound = sum(length * count for length, count in demand.items()) / capacity
    for _ in range(max_iterations):
        best_value, patterns = _solve_pricing_problem(
            basis.lengths, basis.prices, capacity
        )
        num_sequences = basis.shares.sum()
        if num_sequences <= (1 + tolerance + _EPSILON) * max(
            volume_bound, num_sequences / best_value
        ):
            break
        for pattern in patterns:
            basis.offer(pattern)
    return list(zip(basis.patterns, basis.inverse @ basis.demand))


class _Basis:
    """Revised simplex state: one basic pattern per length, the pattern counts, and each length's dual price."""

    def __init__(self, demand: Mapping[int, int], capacity: int) -> None:
        self.row = {length: row for row, length in enumerate(sorted(demand))}
        self.lengths = np.array(list(self.row))
        self.demand = np.array([demand[length] for length in self.row], float)
        # Perturb the demand to break ties so the simplex method does not stall on degenerate pivots.
        perturbed_demand = self.demand + np.random.default_rng(0).uniform(
            1e-6, 1e-5, len(demand)
        )
        self.patterns = list(
            _generate_initial_patterns(
                dict(zip(self.row, perturbed_demand.tolist())), capacity
            )
        )
        columns = [
            np.bincount([self.row[length] for length in pattern], minlength=len(demand))
            for pattern in self.patterns
        ]
        self.inverse = np.linalg.inv(np.column_stack(columns))
        self.shares = np.maximum(self.inverse @ perturbed_demand, 0)
        self.prices = self.inverse.sum(axis=0)

    def offer(self, pattern: Pattern) -> None:
        """Pivot the pattern into the basis if its total dual price exceeds its cost of one sequence."""
        rows = [self.row[length] for length in pattern]
        gain = self.prices[rows].sum() - 1
        if gain <= _EPSILON:
            return
        direction = self.inverse[:, rows].sum(axis=1)
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = candidates[np.argmin(self.shares[candidates] / direction[candidates])]
        step = self.shares[leaving] / direction[leaving]
        pivot_row = self.inverse[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        self.inverse[nonzero_rows] -= direction[nonzero_rows, None] * pivot_row
        self.shares = np.maximum(self.shares - step * direction, 0)
        self.prices = self.prices - gain * pivot_row
        self.patterns[leaving], self.shares[leaving], self.inverse[leaving] = (
            pattern,
            step,
            pivot_row,
        )


def _solve_pricing_problem(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, Iterator[Pattern]]:
    """Solve the unbounded knapsack. Return the optimal value and the best improving pattern containing each length."""
    best_values = np.zeros(capacity + 1)
    last_piece = [0] * (capacity + 1)
    for size in range(lengths[0], capacity + 1):
        num_feasible = np.searchsorted(lengths, size, side="right")
        values = prices[:num_feasible] + best_values[size - lengths[:num_feasible]]
        best_index = num_feasible - 1 - np.argmax(values[::-1])
        if values[best_index] > 0:
            best_values[size], last_piece[size] = values[best_index], int(
                lengths[best_index]
            )

    def reconstruct_pattern(length: int) -> Pattern:
        pieces = [length]
        free_capacity = capacity - length
        while last_piece[free_capacity]:
            pieces.append(last_piece[free_capacity])
            free_capacity -= last_piece[free_capacity]
        return tuple(sorted(pieces, reverse=True))

    values = prices + best_values[capacity - lengths]
    return values.max(), (
        reconstruct_pattern(int(lengths[row]))
        for row in np.argsort(-values)
        if values[row] > 1 + _EPSILON
    )


def _generate_initial_patterns(
    remaining: dict[int, float], capacity: int
) -> Iterator[Pattern]:
    """Yield greedy patterns that each exhaust the demand for one length, forming a feasible basis."""
    while remaining:
        pattern = _build_greedy_pattern(remaining, capacity)
        piece_counts = Counter(pattern)
        count, exhausted_length = min(
            (remaining[length] / copies, length)
            for length, copies in piece_counts.items()
        )
        for length, copies in piece_counts.items():
            remaining[length] -= count * copies
        del remaining[exhausted_length]
        yield pattern


def _build_greedy_pattern(remaining: Mapping[int, float], capacity: int) -> Pattern:
    pattern, free_capacity = [], capacity
    for length in sorted(remaining, reverse=True):
        if length <= free_capacity:
            copies = min(max(int(remaining[length]), 1), free_capacity // length)
            pattern += [length] * copies
            free_capacity -= length * copies
    return tuple(pattern)


def _apply_pattern(
    pattern: Pattern, max_count: int, remaining: Counter[int], plan: Counter[Pattern]
) -> None:
    piece_counts = Counter(pattern)
    count = min(
        max_count,
        *(remaining[length] // copies for length, copies in piece_counts.items()),
    )
    if count > 0:
        plan[pattern] += count
        for length, copies in piece_counts.items():
            remaining[length] -= count * copies
            if not remaining[length]:
                del remaining[length]
