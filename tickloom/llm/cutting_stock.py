"""Plan sequence packing from a histogram of piece lengths.

Uses the column generation method of Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem"
(1961). A *pattern* gives the number of pieces of each length class in one sequence. The problem size depends on
the capacity and the number of classes, not on the number of pieces.
"""

from collections import Counter, deque

import numpy as np

# Stop when the sequence count is within this relative gap of the lower bound, or stalls for this many iterations.
_OPTIMALITY_GAP = 1e-4
_MAX_STALLED_ITERATIONS = 50
_EPSILON = 1e-7


def select_length_classes(histogram: np.ndarray, max_classes: int) -> np.ndarray:
    """Return up to ``max_classes`` ascending lengths that pieces are rounded up to.

    Starts with every observed length. While there are too many, greedily merges the class that adds the least padding
    into the next longer one.
    """
    sizes = np.flatnonzero(histogram)
    counts = histogram[sizes].astype(np.float64)
    while len(sizes) > max_classes:
        merge_idx = np.argmin(counts[:-1] * np.diff(sizes))
        counts[merge_idx + 1] += counts[merge_idx]
        sizes = np.delete(sizes, merge_idx)
        counts = np.delete(counts, merge_idx)
    return sizes


def plan_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, sequence count) pairs that together meet ``demand`` exactly.

    The LP solution is rounded down. Its patterns are then used once more, largest fractional part first, where enough
    pieces remain. The remaining pieces are packed longest first, filling each sequence as much as possible.
    """
    if not len(sizes):
        return []
    patterns, amounts = solve_relaxation(sizes, demand, capacity)
    remaining, plan = demand.copy(), Counter()

    def apply_pattern(pattern: np.ndarray, max_count: int) -> None:
        count = min(
            max_count, int((remaining[pattern > 0] // pattern[pattern > 0]).min())
        )
        remaining[:] -= count * pattern
        plan[tuple(pattern.tolist())] += count

    for pattern, amount in zip(patterns, amounts):
        apply_pattern(pattern, int(amount))
    for pattern in patterns[np.argsort(-(amounts % 1), kind="stable")]:
        if pattern @ sizes >= demand @ sizes / amounts.sum():
            apply_pattern(pattern, 1)
    while remaining.any():
        apply_pattern(
            _find_min_waste_pattern(sizes, remaining, capacity), int(remaining.max())
        )
    return [(np.array(pattern), count) for pattern, count in plan.items() if count]


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (rows) and fractional amounts that meet the demand with the fewest sequences.

    Solves the LP relaxation with the revised simplex method, starting from first-fit patterns. A knapsack subproblem
    uses the dual prices to find patterns with negative reduced cost. The solution is feasible at every step.
    """
    # Perturb the demand to avoid ties in the ratio test, so the simplex method cannot cycle.
    demand = demand + np.random.default_rng(0).uniform(1e-4, 2e-4, len(sizes)) * max(
        1, demand.max() * 1e-6
    )
    basis = _SimplexBasis(sizes, demand, capacity)
    costs = deque([np.inf], _MAX_STALLED_ITERATIONS)
    while True:
        candidates = _solve_pricing_problem(sizes, basis.prices, capacity)
        costs.append(basis.amounts.sum())
        lower_bound = max(
            costs[-1] / _single_threaded_matvec(candidates, basis.prices).max(),
            (demand * sizes).sum() / capacity,
        )
        if costs[-1] <= lower_bound * (1 + _OPTIMALITY_GAP) or costs[0] <= costs[-1] * (
            1 + _OPTIMALITY_GAP
        ):
            return basis.patterns, basis.amounts
        for _ in candidates:
            values = _single_threaded_matvec(candidates, basis.prices)
            if values.max() <= 1 + _OPTIMALITY_GAP / 2:
                break
            basis.admit(candidates[values.argmax()])


class _SimplexBasis:
    """A simplex basis with one pattern per class, the primal solution ``amounts`` and the dual ``prices``."""

    def __init__(self, sizes: np.ndarray, demand: np.ndarray, capacity: int):
        """Start with one piece per sequence, then pivot in first-fit decreasing patterns."""
        self.patterns = np.eye(len(sizes), dtype=np.int64)
        self._inverse = np.eye(len(sizes))
        self.amounts = demand.copy()
        self.prices = np.ones(len(sizes))
        is_singleton = np.ones(len(sizes), bool)
        for _ in sizes:
            pattern = np.zeros(len(sizes))
            free_space = capacity
            for class_idx in np.flatnonzero(is_singleton)[::-1]:
                pattern[class_idx], free_space = divmod(free_space, sizes[class_idx])
            is_singleton[self.admit(pattern)] = False

    def admit(self, pattern: np.ndarray) -> int:
        """Pivot ``pattern`` into the basis and return the index of the leaving row, chosen by the ratio test."""
        nonzero = np.flatnonzero(pattern)
        direction = _single_threaded_matvec(self._inverse[:, nonzero], pattern[nonzero])
        leaving = np.argmin(
            np.where(
                direction > _EPSILON,
                self.amounts / np.maximum(direction, _EPSILON),
                np.inf,
            )
        )
        pivot_row = self._inverse[leaving] / direction[leaving]
        amount = self.amounts[leaving] / direction[leaving]
        self._inverse -= np.outer(direction, pivot_row)
        self.amounts = np.maximum(self.amounts - amount * direction, 0)
        self.prices -= (direction.sum() - 1) * pivot_row
        self.patterns[leaving], self._inverse[leaving], self.amounts[leaving] = (
            pattern,
            pivot_row,
            amount,
        )
        return int(leaving)


def _single_threaded_matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute a matrix-vector product in the calling thread, avoiding BLAS thread contention on busy machines."""
    return np.einsum("ij,j->i", matrix, vector)


def _solve_pricing_problem(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each class, using unbounded-knapsack dynamic programming."""
    best_value = np.zeros(capacity + 1)
    last_class = np.full(capacity + 1, -1)
    for class_idx, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        copies = 1 if price > best_value[size] else capacity + 1
        while copies * size <= capacity:
            candidate_value = (
                best_value[: capacity + 1 - copies * size] + copies * price
            )
            last_class[copies * size :][
                candidate_value > best_value[copies * size :]
            ] = class_idx
            np.maximum(
                best_value[copies * size :],
                candidate_value,
                out=best_value[copies * size :],
            )
            copies *= 2

    patterns = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active_rows := np.flatnonzero(last_class[free_space] >= 0)):
        added_classes = last_class[free_space[active_rows]]
        patterns[active_rows, added_classes] += 1
        free_space[active_rows] -= sizes[added_classes]
    return patterns


def _find_min_waste_pattern(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the fullest pattern that contains the longest remaining piece, solving subset sum with bitsets."""
    pattern = np.zeros_like(remaining)
    pattern[np.flatnonzero(remaining)[-1]] = 1
    free_space = capacity - int(pattern @ sizes)
    pieces = np.repeat(
        np.arange(len(sizes)), np.minimum(remaining - pattern, free_space // sizes)
    )[::-1]
    reachable = [1]
    capacity_mask = (2 << free_space) - 1
    for size in sizes[pieces].tolist():
        reachable.append((reachable[-1] | reachable[-1] << size) & capacity_mask)
    total = reachable.pop().bit_length() - 1
    for piece in pieces[::-1]:
        if not reachable.pop() >> total & 1:
            pattern[piece] += 1
            total -= int(sizes[piece])
    return pattern
