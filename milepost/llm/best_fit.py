"""Task-local bin packing: best-fit decreasing, and a lower bound for evaluating the result."""

from typing import NamedTuple

import numpy as np

# Maximum number of steps the lower bound's rounding functions divide the capacity into.
_MAX_DUAL_FEASIBLE_STEPS = 20


class Packing(NamedTuple):
    """The ``bin`` and ``offset`` of each item, and the used capacity (``fill``) of each bin."""

    bin: np.ndarray
    offset: np.ndarray
    fill: np.ndarray


class _OpenBins:
    """Bins indexed by free space, with a segment tree for best-fit lookups.

    A leaf stores its free space if any bin has exactly that much; a node stores its subtree maximum
    (Ding et al., "Fewer Truncations Improve Language Modeling", ICML 2024).
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _refresh(self, free_space: int) -> None:
        tree, node = self._tree, self._leaves + free_space
        value = free_space if self._bins[free_space] else 0
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node >>= 1

    def put(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._refresh(free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` and return its ID and free space, or None if none fits."""
        tree, node = self._tree, 1
        if tree[node] < size:
            return None
        while node < self._leaves:
            node = 2 * node + (tree[2 * node] < size)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        self._refresh(free_space)
        return bin_id, free_space


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> Packing:
    """Pack items largest first, with ties in input order, each into the fullest bin that fits."""
    if len(sizes) and not 1 <= sizes.min() <= sizes.max() <= capacity:
        raise ValueError(f"Sizes must lie between 1 and the capacity, {capacity}.")
    order = np.argsort(-sizes, kind="stable")
    open_bins, fill = _OpenBins(capacity), []
    bins, offsets = np.empty((2, len(sizes)), dtype=np.int64)
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = open_bins.take_tightest(size) or (len(fill), capacity)
        if bin_id == len(fill):
            fill.append(0)
        bins[item], offsets[item] = bin_id, fill[bin_id]
        fill[bin_id] += size
        open_bins.put(bin_id, free_space - size)
    return Packing(bins, offsets, np.array(fill, dtype=np.int64))


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bin count (Fekete and Schepers, Math. Program. 91, 2001).

    A dual-feasible function maps sizes so that any items that fit in a bin still do, making the
    mapped total divided by the capacity a lower bound. Two families are composed. One drops items
    below a threshold and counts items that leave less free space than it as a full bin. The other
    rounds down to steps of ``1 / (k + 1)`` and counts each as ``1 / k``. Uses integer arithmetic.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    large_item_counts = np.append(0, np.cumsum(counts[::-1]))[thresholds]

    roundings = [(size, capacity)]
    for k in range(1, _MAX_DUAL_FEASIBLE_STEPS):
        steps, remainder = np.divmod(size * (k + 1), capacity)
        roundings.append(
            (np.where(remainder == 0, size * k, steps * capacity), capacity * k)
        )

    bound = 0
    for mapped_sizes, mapped_capacity in roundings:
        prefix_sums = np.append(0, np.cumsum(mapped_sizes * counts))
        medium_item_totals = (
            prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        )
        bound = max(
            bound,
            int((large_item_counts + -(-medium_item_totals // mapped_capacity)).max()),
        )
    return bound
