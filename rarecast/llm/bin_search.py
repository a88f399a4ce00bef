"""Bin packing within a single task: best-fit decreasing, followed by a local search over underfull bins.

An exchange swaps up to two items from one bin for zero to two items from another. It is accepted if it increases the
sum of squared bin loads. This moves load from emptier bins to fuller ones, and terminates because the sum is bounded.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import combinations

import numpy as np

Bins = list[list[int]]


def pack(sizes: Sequence[int], capacity: int) -> Bins:
    """Pack items into bins, returned as lists of indexes into ``sizes``. Sizes must be from 1 to ``capacity``."""
    return improve_packing(best_fit_decreasing(sizes, capacity), sizes, capacity)


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    bins: Bins = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        best_fit = bisect_left(open_bins, (sizes[item], 0))
        free_space, bin_index = (
            open_bins.pop(best_fit)
            if best_fit < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        if free_space > sizes[item]:
            insort(open_bins, (free_space - sizes[item], bin_index))
    return bins


def improve_packing(bins: Bins, sizes: Sequence[int], capacity: int) -> Bins:
    """Exchange items until no exchange improves the packing or the bin count reaches its lower bound."""
    search = _ExchangeSearch([list(items) for items in bins], sizes, capacity)
    min_bins = -(-sum(search.fills) // capacity)
    while sum(map(bool, search.bins)) > min_bins:
        if not search.sweep():
            break
    return [items for items in search.bins if items]


class _ExchangeSearch:
    """Local search that stores the candidates of all underfull bins in arrays to find a bin's best exchange in one pass.

    A candidate (offer) is a set of items that could move out of a bin. ``table`` has one column per candidate: its bin
    index, its size, and the bin's residual load without it. Swapping a candidate for one that is ``d`` larger gains
    ``2 * d`` times the difference in residual loads.
    """

    def __init__(self, bins: Bins, sizes: Sequence[int], capacity: int) -> None:
        self.bins = bins
        self.sizes = sizes
        self.capacity = capacity
        self.fills = [sum(sizes[item] for item in items) for items in bins]
        self.table = self._tabulate(self._underfull())

    def sweep(self) -> bool:
        """Apply all improving exchanges from each underfull bin, emptiest first. Return whether any were applied."""
        changed = False
        for source in sorted(self._underfull(), key=self.fills.__getitem__):
            while self._is_underfull(source) and self._give(source):
                changed = True
        return changed

    def _give(self, source: int) -> bool:
        candidates = self._offers(source)
        size_lookup = np.zeros(self.capacity + 1, np.int64)
        size_lookup[list(candidates)] = list(candidates)
        targets, incoming_sizes, residual_loads = self.table
        outgoing_sizes = np.maximum.accumulate(size_lookup)[
            self.capacity - residual_loads
        ]
        gains = (
            (outgoing_sizes - incoming_sizes).clip(min=0)
            * (residual_loads - self.fills[source] + outgoing_sizes)
            * (targets != source)
        )
        best = gains.argmax()
        if gains[best] <= 0:
            return False
        target = int(targets[best])
        self._move(self._offers(target)[incoming_sizes[best]], target, source)
        self._move(candidates[outgoing_sizes[best]], source, target)
        unchanged = self.table.compress(
            (targets != source) & (targets != target), axis=1
        )
        self.table = np.hstack(
            [
                unchanged,
                self._tabulate(list(filter(self._is_underfull, (source, target)))),
            ]
        )
        return True

    def _move(self, items: tuple[int, ...], source: int, target: int) -> None:
        for item in items:
            self.bins[source].remove(item)
            self.bins[target].append(item)
            self.fills[source] -= self.sizes[item]
            self.fills[target] += self.sizes[item]

    def _offers(self, bin_index: int) -> dict[int, tuple[int, ...]]:
        """Return candidates of zero to two items, keyed by total size. Two items per size cover every total."""
        first_by_size = {
            self.sizes[item]: item for item in reversed(self.bins[bin_index])
        }
        last_by_size = {self.sizes[item]: item for item in self.bins[bin_index]}
        pairs = combinations(
            sorted({*first_by_size.values(), *last_by_size.values()}), 2
        )
        candidates = {
            self.sizes[left] + self.sizes[right]: (left, right) for left, right in pairs
        }
        return (
            candidates
            | {size: (item,) for size, item in first_by_size.items()}
            | {0: ()}
        )

    def _tabulate(self, bin_indexes: list[int]) -> np.ndarray:
        candidates = [
            (index, size, self.fills[index] - size)
            for index in bin_indexes
            for size in self._offers(index)
        ]
        return np.ascontiguousarray(np.array(candidates, np.int64).reshape(-1, 3).T)

    def _underfull(self) -> list[int]:
        return list(filter(self._is_underfull, range(len(self.bins))))

    def _is_underfull(self, bin_index: int) -> bool:
        return 0 < self.fills[bin_index] < self.capacity
