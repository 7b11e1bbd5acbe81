"""The configuration linear program (LP) for bin packing with a small number of distinct item sizes.

A configuration specifies how many items of each size share a bin. The LP chooses how often to use each so that
all items are packed in the fewest bins. It is solved by the simplex method with column generation, where each new
configuration comes from a knapsack problem over the current dual prices (Gilmore and Gomory, 1961).
"""

import numpy as np

# Stop once the solution is proven to be within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_SIZE = 40


def solve_configuration_lp(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, float]]:
    """Return at most one configuration per size, each with the fractional number of bins that use it.

    The solution packs exactly ``counts`` after every pivot, so reaching the pivot limit never drops an item.
    """
    items_per_bin = capacity // sizes
    basis = np.diag(items_per_bin)
    basis_inverse = np.diag(1 / items_per_bin)
    # Groups of equal cardinality tie in every ratio test; perturb the demands to avoid degenerate pivots.
    bin_counts = (
        counts + np.random.default_rng(0).uniform(0, 1e-3, len(sizes))
    ) / items_per_bin
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _OPTIMALITY_GAP:
            break
        direction = basis_inverse @ entering
        candidate_rows = np.flatnonzero(direction > 1e-7)
        leaving = candidate_rows[
            np.argmin(bin_counts[candidate_rows] / direction[candidate_rows])
        ]
        step = bin_counts[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        bin_counts = np.maximum(bin_counts - step * direction, 0)
        basis_inverse -= np.outer(direction, pivot_row)
        basis[leaving], bin_counts[leaving], basis_inverse[leaving] = (
            entering,
            step,
            pivot_row,
        )
    return list(zip(basis, bin_counts.tolist()))


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack by dynamic programming, vectorized over blocks of independent capacities."""
    # The left half represents negative remaining capacity, so items that don't fit are never selected.
    best_values = np.concatenate([np.full(capacity, -np.inf), np.zeros(capacity + 1)])
    min_size = int(sizes.min())
    for block_start in range(capacity + min_size, len(best_values), min_size):
        capacity_indices = np.arange(
            block_start, min(block_start + min_size, len(best_values))
        )
        best_values[capacity_indices] = (
            best_values[capacity_indices - sizes[:, None]] + prices[:, None]
        ).max(axis=0, initial=0)

    item_counts = np.zeros(len(sizes), np.int64)
    capacity_index = 2 * capacity
    while best_values[capacity_index] > 0:
        item = np.argmax(best_values[capacity_index - sizes] + prices)
        item_counts[item] += 1
        capacity_index -= sizes[item]
    return item_counts
