"""Cutting stock by column generation (Gilmore and Gomory, 1961), on a histogram of item sizes.

A *pattern* gives the number of items of each size in one bin. The linear program chooses how often
to use each pattern. Its size depends only on the bin capacity, not on the number of items.
"""

from collections import Counter
from itertools import takewhile

import numpy as np

_EPSILON = 1e-9

# Degenerate pivots can stall the simplex method. Stopping early is safe: every basis is feasible.
_MAX_PIVOTS = 1000

# The item sizes in one bin, in descending order.
Pattern = tuple[int, ...]


def _price_patterns(
    dual_prices: np.ndarray, sizes: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value pattern containing each size."""
    no_item = len(sizes)
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, no_item)
    n_fitting = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for space in range(sizes[0], capacity + 1):
        values = (
            dual_prices[: n_fitting[space]]
            + best_value[space - sizes[: n_fitting[space]]]
        )
        item = values.argmax()
        if values[item] > 0:
            best_value[space], best_item[space] = values[item], item

    patterns = np.eye(len(sizes), len(sizes) + 1)
    free_space = capacity - sizes
    padded_sizes = np.append(sizes, 0)
    while ((items := best_item[free_space]) != no_item).any():
        patterns[np.arange(len(sizes)), items] += 1
        free_space = free_space - padded_sizes[items]
    return patterns[:, :no_item]


def _greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, maximise_fill: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial solution: fill bins largest first, repeating each pattern as demand allows.

    With ``maximise_fill``, skip items that would prevent the fullest possible bin. Each pattern
    exhausts the demand for one size, so together the patterns form a basis.
    """
    basis = np.zeros((len(sizes), len(sizes)), np.int32)
    usage = np.zeros(len(sizes))
    remaining = demand.astype(float)
    available = dict(enumerate(sizes.tolist()))
    for pattern_idx, pattern in enumerate(basis):
        largest = max(available)
        free_space = capacity - available[largest]
        subset_sums = 1 if maximise_fill else (2 << free_space) - 1
        for size in takewhile(free_space.__ge__, available.values()):
            if not subset_sums >> size & 1:
                for _ in range(free_space // size):
                    subset_sums |= subset_sums << size & (2 << free_space) - 1
        pattern[largest], free_space = 1, subset_sums.bit_length() - 1
        for item, size in reversed(available.items()):
            while size <= free_space and subset_sums >> free_space - size & 1:
                pattern[item], free_space = pattern[item] + 1, free_space - size
        nonzero = np.flatnonzero(pattern)
        limiting_item = nonzero[(remaining[nonzero] / pattern[nonzero]).argmin()]
        usage[pattern_idx] = remaining[limiting_item] / pattern[limiting_item]
        remaining = (remaining - usage[pattern_idx] * pattern).clip(min=0)
        del available[limiting_item]
    return basis, usage


def _invert_basis(basis: np.ndarray) -> np.ndarray:
    """Invert a greedy basis by substitution: each pattern has a size that no later pattern uses."""
    last_pattern_idx = len(basis) - 1 - (basis[::-1] > 0).argmax(axis=0)
    inverse = np.zeros(basis.shape)
    for pattern_idx, item in enumerate(np.argsort(last_pattern_idx)):
        prior_rows = np.flatnonzero(basis[:pattern_idx, item])
        inverse[pattern_idx, item] = 1
        inverse[pattern_idx] -= basis[prior_rows, item] @ inverse[prior_rows]
        inverse[pattern_idx] /= basis[pattern_idx, item]
    return inverse


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation for the patterns and fractional counts that minimise bins used.

    Runs revised simplex from a greedy basis. A knapsack over the dual prices generates patterns,
    which enter the basis while their reduced cost is negative. Stops when the lower bound shows no
    whole bin can be saved, or the relative optimality gap is within ``gap``. Sizes must be ascending.
    """
    initial_solutions = (
        _greedy_basis(sizes, demand, capacity, maximise_fill)
        for maximise_fill in (True, False)
    )
    basis, usage = min(initial_solutions, key=lambda solution: solution[1].sum())
    inverse = _invert_basis(basis)
    lower_bound = float(sizes @ demand.astype(float)) / capacity
    n_pivots = 0
    while n_pivots < _MAX_PIVOTS:
        dual_prices = inverse.sum(axis=0)
        columns = _price_patterns(dual_prices, sizes, capacity)
        pattern_values = columns @ dual_prices
        lower_bound = max(lower_bound, usage.sum() / max(pattern_values.max(), 1))
        if (
            usage.sum()
            <= max(np.ceil(lower_bound - 1e-6), lower_bound * (1 + gap)) + 1e-6
        ):
            break
        reprice_threshold = 1 + max(_EPSILON, (pattern_values.max() - 1) / 8)
        for n_pivots in range(n_pivots + 1, _MAX_PIVOTS + 1):
            entering = columns[pattern_values.argmax()]
            nonzero = np.flatnonzero(entering)
            direction = inverse[:, nonzero] @ entering[nonzero]
            eligible_rows = np.flatnonzero(direction > 1e-7)
            leaving = eligible_rows[
                (usage[eligible_rows] / direction[eligible_rows]).argmin()
            ]

            step = usage[leaving] / direction[leaving]
            pivot_row = inverse[leaving] / direction[leaving]
            changed_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            inverse[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
            usage = (usage - step * direction).clip(min=0)
            basis[leaving], inverse[leaving], usage[leaving] = entering, pivot_row, step
            pattern_values -= (pattern_values.max() - 1) * np.einsum(
                "ij,j->i", columns, pivot_row
            )
            if pattern_values.max() <= reprice_threshold:
                break
    return basis, usage


def _best_fit_decreasing(item_sizes: np.ndarray, capacity: int) -> list[Pattern]:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    bins: list[list[int]] = []
    free_space = np.full(len(item_sizes), capacity)
    for size in sorted(item_sizes.tolist(), reverse=True):
        candidates = free_space[: len(bins) + 1]
        best_bin = np.where(candidates >= size, candidates, capacity + 1).argmin()
        if best_bin == len(bins):
            bins.append([])
        bins[best_bin].append(size)
        free_space[best_bin] -= size
    return [tuple(bin_items) for bin_items in bins]


def plan_bins(
    histogram: dict[int, int], capacity: int, gap: float = 5e-4
) -> Counter[Pattern]:
    """Return the number of bins per pattern that packs every item in the histogram exactly once.

    Fractional counts are rounded down, then rounded up while demand remains, largest fraction
    first. The remaining items, less than one bin per pattern, are packed by best-fit decreasing.
    """
    plan: Counter[Pattern] = Counter()
    if not histogram:
        return plan
    sizes, remaining = np.array(sorted(histogram.items()), np.int64).T
    patterns, usage = solve_relaxation(sizes, remaining, capacity, gap)
    floor_usage = np.floor(usage + 1e-6).astype(np.int64)
    round_ups = [
        (i, 1)
        for i in np.argsort(floor_usage - usage)
        if usage[i] - floor_usage[i] > 0.5
    ]
    for i, n_requested in [*enumerate(floor_usage), *round_ups]:
        nonzero = np.flatnonzero(patterns[i])
        n_bins = int(
            min(n_requested, (remaining[nonzero] // patterns[i, nonzero]).min())
        )
        if n_bins:
            plan[tuple(np.repeat(sizes, patterns[i])[::-1].tolist())] += n_bins
            remaining = remaining - n_bins * patterns[i].astype(np.int64)
    plan.update(_best_fit_decreasing(np.repeat(sizes, remaining), capacity))
    return plan
