"""Solve the cutting-stock problem for a histogram of sizes using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many items of each size share a bin. A linear program (LP) chooses how often to use each
pattern, and a knapsack over its dual prices finds patterns to add. Runtime depends on the capacity, not the item count.
"""

from collections import Counter

import numpy as np

type Pattern = tuple[int, ...]

# Stop once the LP's bin count is within this relative gap of a proven lower bound.
RELATIVE_GAP = 2e-4

# Until dual prices are available, price items slightly superlinearly in size so that large items are placed first.
_INITIAL_PRICE_EXPONENT = 1.0001

_SMOOTHING = 0.8
_MIN_PIVOT = 1e-7
_EPSILON = 1e-13


def plan_patterns(demand: dict[int, int], capacity: int) -> dict[Pattern, int]:
    """Return the bin count per pattern (a descending tuple of sizes) that packs exactly ``demand[size]`` items.

    The LP solution is rounded, rounding up only where enough items remain. This leaves less than one bin per pattern,
    and the remaining items are packed greedily, one bin at a time.
    """
    if any(not 0 < size <= capacity for size in demand):
        raise ValueError(f"Sizes must be from 1 to {capacity}")
    if not demand:
        return {}
    plan: Counter[Pattern] = Counter()
    sizes = np.array(sorted(demand, reverse=True), np.int64)
    remaining = np.array([demand[size] for size in sizes], np.int64)

    def allocate_bins(pattern: np.ndarray, max_bins: int) -> None:
        if bins := min(
            max_bins, int((remaining[pattern > 0] // pattern[pattern > 0]).min())
        ):
            plan[tuple(np.repeat(sizes, pattern).tolist())] += bins
            remaining[:] -= bins * pattern

    patterns, bin_counts = solve_relaxation(sizes, remaining, capacity)
    for pattern, bin_count in zip(patterns, bin_counts, strict=True):
        allocate_bins(pattern, int(bin_count))
    for row in np.argsort(-(bin_counts % 1), kind="stable"):
        if bin_counts[row] % 1 >= 0.5:
            allocate_bins(patterns[row], 1)
    while remaining.any():
        allocate_bins(_find_fullest_bin(sizes, remaining, capacity), 1)
    return dict(sorted(plan.items(), reverse=True))


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning patterns (rows of counts by descending size) and their fractional bin counts."""
    # Perturb the demand slightly to keep the simplex method from cycling on degenerate solutions.
    perturbed_demand = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    basis = _SimplexBasis(sizes, perturbed_demand, capacity)
    best_prices = sizes / capacity
    lower_bound = perturbed_demand @ sizes / capacity
    smoothing = 0.0
    while True:
        prices = smoothing * best_prices + (1 - smoothing) * np.maximum(basis.prices, 0)
        candidates = _price_patterns(sizes, prices, capacity)
        feasible_prices = prices / (candidates @ prices).max()
        if feasible_prices @ perturbed_demand > lower_bound:
            best_prices = feasible_prices
            lower_bound = feasible_prices @ perturbed_demand
        improved = basis.improve(candidates)
        if not (improved or smoothing) or basis.uses.sum() <= max(
            lower_bound * (1 + RELATIVE_GAP), np.ceil(lower_bound)
        ):
            return basis.patterns.astype(np.int64), basis.uses
        # Dual prices oscillate, so smooth them towards those of the best bound as long as the basis keeps improving.
        smoothing = _SMOOTHING if improved else 0.0


class _SimplexBasis:
    """Revised simplex state: one basic pattern per size, the inverse of the basis matrix, and the dual prices."""

    def __init__(self, sizes: np.ndarray, demand: np.ndarray, capacity: int) -> None:
        """Build a triangular basis, using the best pattern for the largest remaining size until a size is exhausted."""
        self.patterns = np.zeros((len(sizes), len(sizes)))
        self.uses = np.zeros(len(sizes))
        remaining = demand.copy()
        is_active = np.ones(len(sizes), bool)
        for row, pattern in enumerate(self.patterns):
            pattern[is_active] = _price_patterns(
                sizes[is_active],
                sizes[is_active] ** _INITIAL_PRICE_EXPONENT,
                capacity,
                1,
            )[0]
            size_indices = np.flatnonzero(pattern)
            exhausted = size_indices[
                np.argmin(remaining[size_indices] / pattern[size_indices])
            ]
            self.uses[row], is_active[exhausted] = (
                max(remaining[exhausted], 0) / pattern[exhausted],
                False,
            )
            remaining -= self.uses[row] * pattern
        self._inverse = np.linalg.inv(self.patterns.T)
        self.prices = self._inverse.sum(axis=0)

    def improve(self, candidates: np.ndarray) -> bool:
        """Pivot in candidate patterns while any has a negative reduced cost. Return whether the basis changed."""
        improved = False
        while (values := candidates @ self.prices).max(
            initial=0
        ) > 1 + RELATIVE_GAP / 2:
            self._pivot(candidates[values.argmax()], values.max())
            candidates = candidates[values > 1 + RELATIVE_GAP / 2]
            improved = True
        return improved

    def _pivot(self, entering: np.ndarray, entering_value: float) -> None:
        direction = self._inverse[:, entering > 0] @ entering[entering > 0]
        eligible_rows = np.flatnonzero(direction > _MIN_PIVOT)
        leaving = eligible_rows[
            np.argmin(self.uses[eligible_rows] / direction[eligible_rows])
        ]
        pivot_row = self._inverse[leaving] / direction[leaving]
        step = self.uses[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
        self._inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        self.uses = np.maximum(self.uses - step * direction, 0)
        self.patterns[leaving], self._inverse[leaving], self.uses[leaving] = (
            entering,
            pivot_row,
            step,
        )
        self.prices = self.prices + (1 - entering_value) * pivot_row


def _price_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int, limit: int | None = None
) -> np.ndarray:
    """Return the highest-value pattern containing each size (or the first ``limit``), via one unbounded knapsack."""
    free_space = capacity - sizes[:limit]
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = prices
    best_values = np.zeros(capacity + 1)
    chosen_sizes = np.zeros(capacity + 1, np.int64)
    for space in range(1, free_space.max() + 1):
        values = best_values[:space] + price_by_size[space:0:-1]
        remainder = values.argmax()
        best_values[space], chosen_sizes[space] = values[remainder], space - remainder

    counts = np.zeros((len(free_space), capacity + 1))
    while free_space.any():
        counts[np.arange(len(free_space)), chosen_sizes[free_space]] += (
            price_by_size[chosen_sizes[free_space]] > 0
        )
        free_space = free_space - chosen_sizes[free_space]
    return counts[:, sizes] + np.eye(len(free_space), len(sizes))


def _find_fullest_bin(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the fullest pattern that contains the largest remaining item, using a bitset subset sum."""
    largest, *others = np.repeat(
        np.arange(len(sizes)), np.minimum(demand, capacity // sizes)
    ).tolist()
    reachable = [1 << int(sizes[largest])]
    for item in others:
        reachable.append(
            (reachable[-1] | reachable[-1] << int(sizes[item])) & ((2 << capacity) - 1)
        )
    chosen = [largest]
    total_size = reachable.pop().bit_length() - 1
    for item, reachable_without_item in zip(
        reversed(others), reversed(reachable), strict=True
    ):
        if not reachable_without_item >> total_size & 1:
            chosen.append(item)
            total_size -= int(sizes[item])
    return np.bincount(chosen, minlength=len(sizes))
