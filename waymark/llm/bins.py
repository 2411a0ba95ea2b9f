"""Bin packing within a single task: best fit followed by swap-based local search.

The search maximises the sum of squared bin loads (the objective used by Fleszar and Hindi, 2002).
Moving load into a bin from one that is no fuller increases that sum, which concentrates free space
in fewer bins until they are empty. A bin is a list of sizes, since items of equal size are
interchangeable.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from itertools import chain, combinations

import numpy as np

Bin = list[int]

MAX_SWEEPS = 24


def pack_bins(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset in that bin. Sizes must be from 1 to ``capacity``."""
    descending_order = np.argsort(-sizes, kind="stable")
    bins = improve_packing(
        best_fit(sizes[descending_order].tolist(), capacity), capacity
    )
    packed_sizes = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_ids = np.arange(len(bins)).repeat(list(map(len, bins)))
    starts = packed_sizes.cumsum() - packed_sizes
    offsets = starts - starts[bin_ids.searchsorted(bin_ids)]
    packed_indices = np.empty(len(sizes), np.int64)
    packed_indices[descending_order] = np.argsort(-packed_sizes, kind="stable")
    return bin_ids[packed_indices], offsets[packed_indices]


def best_fit(sizes: list[int], capacity: int) -> list[Bin]:
    """Assign each item, in order, to the fullest bin with enough free space."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for size in sizes:
        # Bit r of ``free_space_mask`` is set when some bin has exactly r units of free space.
        if feasible_mask := free_space_mask >> size:
            free_space = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_mask |= 1 << free_space - size
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap items between underfull bins while the packing improves, and return non-empty bins."""
    min_bins = -(-sum(map(sum, bins)) // capacity)
    for _ in range(MAX_SWEEPS):
        if len(bins) == min_bins or not _sweep(
            [b for b in bins if sum(b) < capacity], capacity
        ):
            break
        bins = [items for items in bins if items]
    return bins


def _subsets_by_total(items: Bin) -> dict[int, tuple[int, ...]]:
    """Map each sum reachable with one or two items to a subset with that sum."""
    counts = Counter(items)
    pairs = [
        *combinations(counts, 2),
        *((size, size) for size, n in counts.items() if n > 1),
    ]
    return {size: (size,) for size in counts} | {sum(pair): pair for pair in pairs}


class _SwapIndex:
    """Swap candidates from unprocessed bins, indexed by total size."""

    def __init__(self) -> None:
        self.totals = 0
        self.offers: defaultdict[int, dict[int, tuple[int, ...]]] = defaultdict(dict)
        self._listed: dict[int, dict[int, tuple[int, ...]]] = {}

    def enter(self, bin_id: int, items: Bin) -> None:
        self._listed[bin_id] = _subsets_by_total(items)
        for total, subset in self._listed[bin_id].items():
            self.offers[total][bin_id] = subset
            self.totals |= 1 << total

    def leave(self, bin_id: int) -> None:
        for total in self._listed.pop(bin_id):
            del self.offers[total][bin_id]
            if not self.offers[total]:
                self.totals ^= 1 << total

    def __contains__(self, bin_id: int) -> bool:
        return bin_id in self._listed

    def best_gain(self, outgoing_size: int, free_space: int) -> int:
        """Return the largest load gain that fits when swapping out ``outgoing_size``, or 0."""
        return (self.totals >> outgoing_size + 1 & (1 << free_space) - 1).bit_length()


def _sweep(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, by swapping with the others. Return whether any bin changed."""
    swap_index, changed = _SwapIndex(), False
    for bin_id, items in enumerate(bins):
        swap_index.enter(bin_id, items)
    queue = sorted((capacity - sum(items), bin_id) for bin_id, items in enumerate(bins))
    while queue:
        free_space, bin_id = heapq.heappop(queue)
        items = bins[bin_id]
        if bin_id not in swap_index or free_space != capacity - sum(items):
            continue
        swap_index.leave(bin_id)
        while free_space:
            # Break ties by swapping out more items, since small items can fill gaps later.
            gain, _, outgoing = max(
                (swap_index.best_gain(total, free_space), len(subset), subset)
                for total, subset in [(0, ()), *_subsets_by_total(items).items()]
            )
            if not gain:
                break
            source_id, incoming = next(
                reversed(swap_index.offers[sum(outgoing) + gain].items())
            )
            swap_index.leave(source_id)
            _move_items(incoming, bins[source_id], items)
            _move_items(outgoing, items, bins[source_id])
            free_space, changed = free_space - gain, True
            if bins[source_id]:
                swap_index.enter(source_id, bins[source_id])
                heapq.heappush(queue, (capacity - sum(bins[source_id]), source_id))
    return changed


def _move_items(sizes: tuple[int, ...], source: Bin, target: Bin) -> None:
    for size in sizes:
        source.remove(size)
        target.append(size)
