"""Solve the cutting-stock problem with column generation (Gilmore and Gomory, 1961).

A *pattern* specifies how many items of each length are packed into one sequence. A linear program
chooses how often to use each pattern so that a histogram of lengths is covered by the fewest
sequences. Its size depends only on the number of distinct lengths, not on the number of items.
"""

from dataclasses import dataclass

import numpy as np

_EPSILON = 1e-9
_PIVOTS_PER_PRICING = 40


@dataclass(frozen=True)
class CuttingPlan:
    """A packing plan in which `patterns[p]` (item counts by length) is used `uses[p]` times."""

    patterns: np.ndarray
    uses: np.ndarray


def solve_cutting_stock(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> CuttingPlan:
    """Return an integer plan that meets `demand` exactly. `lengths` must be sorted ascending.

    The LP solution is rounded down, and the few remaining items are packed greedily.
    """
    relaxed_plan = solve_relaxation(lengths, demand, capacity)
    patterns, uses, remaining = [], [], demand.copy()

    def add_pattern(pattern: np.ndarray, max_uses: float) -> None:
        num_uses = int(
            min(max_uses, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        )
        if num_uses > 0:
            patterns.append(pattern)
            uses.append(num_uses)
            remaining[:] -= num_uses * pattern

    for pattern, fractional_uses in zip(relaxed_plan.patterns, relaxed_plan.uses):
        add_pattern(pattern, fractional_uses + 1e-6)
    while remaining.any():
        add_pattern(_greedy_pattern(lengths, remaining, capacity), np.inf)
    shape = len(uses), len(lengths)
    return CuttingPlan(
        np.array(patterns, np.int64).reshape(shape), np.array(uses, np.int64)
    )


def solve_relaxation(
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    tolerance: float = 1e-4,
    pricings: int = 100,
) -> CuttingPlan:
    """Solve the LP relaxation (fractional uses) with the revised simplex method.

    Stops once a lower bound proves the plan is within `tolerance` of the optimum, or after
    `pricings` rounds of column generation. Every intermediate plan meets the demand exactly.
    """
    basis, uses = _greedy_basis(lengths, demand, capacity)
    basis_inv = np.linalg.inv(basis.T.astype(float))
    lower_bound = float(lengths @ demand) / capacity
    for _ in range(pricings):
        if uses.sum() <= lower_bound * (1 + tolerance) + _EPSILON:
            break
        dual_prices = basis_inv.sum(axis=0)
        columns = _price_patterns(lengths, dual_prices, capacity)
        lower_bound = max(lower_bound, uses.sum() / (columns @ dual_prices).max())
        for _ in range(_PIVOTS_PER_PRICING):
            entering = columns[(columns @ dual_prices).argmax()]
            gain = entering @ dual_prices - 1
            if gain <= _EPSILON:
                break
            leaving = _pivot(basis_inv, uses, entering)
            basis[leaving] = entering
            dual_prices -= gain * basis_inv[leaving]
    return CuttingPlan(basis, uses)


def _greedy_pattern(
    lengths: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a pattern by repeatedly adding the longest available item that still fits."""
    pattern = np.zeros(len(lengths), np.int64)
    while len(
        candidates := ((available > pattern) & (lengths <= capacity)).nonzero()[0]
    ):
        longest = candidates[-1]
        pattern[longest] = min(available[longest], capacity // lengths[longest])
        capacity -= pattern[longest] * lengths[longest]
    return pattern


def _greedy_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a greedy initial basis. Each pattern exhausts one length, making it invertible."""
    basis = np.zeros((len(lengths), len(lengths)), np.int64)
    uses = np.zeros(len(lengths))
    remaining = demand.astype(float)
    available = np.full(len(lengths), capacity)
    for row, pattern in enumerate(basis):
        pattern[:] = _greedy_pattern(lengths, available, capacity)
        used = pattern.nonzero()[0]
        bottleneck = used[(remaining[used] / pattern[used]).argmin()]
        uses[row] = max(remaining[bottleneck], 0) / pattern[bottleneck]
        remaining -= uses[row] * pattern
        available[bottleneck] = 0
    return basis, uses


def _price_patterns(
    lengths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each length, using a single knapsack table."""
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(lengths)))
    for size in range(lengths[0], capacity + 1):
        num_feasible = lengths.searchsorted(size, "right")
        candidate_values = (
            values[size - lengths[:num_feasible]] + dual_prices[:num_feasible]
        )
        if candidate_values[best := candidate_values.argmax()] > 0:
            values[size], patterns[size] = (
                candidate_values[best],
                patterns[size - lengths[best]],
            )
            patterns[size, best] += 1
    return patterns[capacity - lengths] + np.eye(len(lengths))


def _pivot(basis_inv: np.ndarray, uses: np.ndarray, entering: np.ndarray) -> int:
    """Pivot on `entering`, updating `basis_inv` and `uses` in place. Return the leaving row."""
    nonzero = entering.nonzero()[0]
    direction = basis_inv[:, nonzero] @ entering[nonzero]
    candidates = (direction > 1e-7).nonzero()[0]
    leaving = candidates[
        ((uses[candidates] + _EPSILON) / direction[candidates]).argmin()
    ]
    step = max(uses[leaving], 0) / direction[leaving]
    row = basis_inv[leaving] / direction[leaving]
    changed = (np.abs(direction) > 1e-12).nonzero()[0]
    basis_inv[changed] -= np.outer(direction[changed], row)
    uses -= step * direction
    basis_inv[leaving], uses[leaving] = row, step
    return leaving
