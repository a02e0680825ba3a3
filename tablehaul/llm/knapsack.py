"""Bounded subset-sum solver that chooses how many documents of each length to select for a budget."""

import numpy as np


def fill_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, table_size: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each positive length to select, up to ``counts``, for a total closest to ``budget``.

    Any budget above ``table_size`` is allocated proportionally, which preserves the length distribution.
    The remainder is solved by dynamic programming, so the result is optimal for budgets up to ``table_size``.
    """
    selected = _allocate_proportionally(lengths, counts, max(budget - table_size, 0))
    return selected + _solve_subset_sum(
        lengths, counts - selected, budget - int(selected @ lengths), seed
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of documents at each length within ``budget``, carrying rounding error to shorter lengths."""
    selected = np.zeros_like(counts)
    fraction = budget / max(int(lengths @ counts), 1)
    carry = 0.0
    for index in np.argsort(-lengths):
        length = int(lengths[index])
        count = int(counts[index])
        carry += fraction * length * count
        selected[index] = num_docs = min(
            max(round(carry / length), 0), count, budget // length
        )
        carry = carry - num_docs * length
        budget = budget - num_docs * length
    return selected


def _solve_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the counts whose total length is closest to the budget, preferring the smaller total on ties.

    Binary splitting turns each count into bundles of 1, 2, 4, ... documents that can sum to any value up to it. A seeded
    shuffle of the bundles avoids length bias, and each sum records the bundle that first reached it for backtracking.
    """
    bundles = [
        (index, size)
        for index, count in enumerate(counts.tolist())
        for size in _bundle_sizes(count)
    ]
    # Cap the table at twice the budget: any larger sum is further from the budget than an empty selection.
    reachable = np.zeros(2 * budget + 1, bool)
    backpointers = np.zeros(2 * budget + 1, np.int32)
    reachable[0] = True
    for bundle_id in np.random.default_rng(seed).permutation(len(bundles)):
        if reachable[budget]:
            break
        index, size = bundles[bundle_id]
        weight = int(lengths[index]) * size
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], backpointers[new_sums] = True, bundle_id

    sums = np.flatnonzero(reachable)
    selected = np.zeros_like(counts)
    total = sums[np.abs(sums - budget).argmin()]
    while total:
        index, size = bundles[backpointers[total]]
        selected[index] += size
        total -= lengths[index] * size
    return selected


def _bundle_sizes(count: int) -> list[int]:
    sizes = [1 << power for power in range((count + 1).bit_length() - 1)]
    return sizes + [count - sum(sizes)] * (count > sum(sizes))
