"""Bin packing by bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002).

Items of equal size are interchangeable, so a bin is just a list of sizes.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bin = list[int]

STEPS_PER_ITEM = 40
_MIN_STEPS = 200_000
_STEPS_PER_RANKING = 2_000


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, into the fullest bin with enough free space."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        if position == len(open_bins):
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        else:
            free_space, bin_index = open_bins.pop(position)
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, based on total size plus unavoidable waste.

    Items larger than half the capacity each need their own bin. The gaps of size at most ``s`` in
    those bins can only hold items of size at most ``s``; any space those items cannot fill is waste.
    """
    size = np.arange(capacity + 1)
    counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
    below_half = slice((capacity + 1) // 2)
    waste = np.cumsum(((counts[::-1] - counts) * size)[below_half]).max()
    num_large_items = counts[capacity // 2 + 1 :].sum()
    return int(max(num_large_items, -(-(counts @ size + waste) // capacity)))


class _BinCompletionSearch:
    """Search state that tracks unpacked items and enumerates bin completions."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int):
        self.capacity, self.steps = capacity, steps
        self.counts = Counter(sizes)
        self.sizes = sorted(self.counts)

    def take(self, items: Bin) -> None:
        for size in items:
            self.counts[size] -= 1
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def put_back(self, items: Bin) -> None:
        for size in items:
            if not self.counts[size]:
                insort(self.sizes, size)
            self.counts[size] += 1

    def completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins that contain the largest item and waste at most ``max_waste``.

        Full bins are yielded immediately. Partial bins are buffered and flushed periodically,
        fullest first.
        """
        partial_bins: list[Bin] = []
        for step, (items, waste) in enumerate(self._fillings(), 1):
            self.steps -= 1
            if self.steps <= 0:
                return
            if waste <= max_waste and not self._is_dominated(items, waste):
                if waste:
                    partial_bins.append(list(items))
                else:
                    yield list(items)
            if step % _STEPS_PER_RANKING == 0:
                yield from sorted(partial_bins, key=sum, reverse=True)
                partial_bins = []
        yield from sorted(partial_bins, key=sum, reverse=True)

    def _fillings(self) -> Iterator[tuple[Bin, int]]:
        """Yield each feasible bin containing the largest item, sorted descending, and its waste."""
        items: Bin = []
        used: Counter = Counter()
        free_space = self.capacity
        candidate_stack = [iter([self.sizes[-1]])]
        while candidate_stack:
            size = next(candidate_stack[-1], None)
            if size is None:
                candidate_stack.pop()
                if items:
                    used[items[-1]] -= 1
                    free_space += items.pop()
            elif used[size] < self.counts[size]:
                items.append(size)
                used[size] += 1
                free_space -= size
                for exact_fit in self._exact_endings(
                    free_space, size, used, len(items) == 1
                ):
                    yield items + exact_fit, 0
                yield items, free_space
                num_candidates = bisect_right(self.sizes, min(size, free_space - 1))
                candidate_stack.append(
                    map(self.sizes.__getitem__, reversed(range(num_candidates)))
                )

    def _exact_endings(
        self, free_space: int, max_size: int, used: Counter, allow_single: bool
    ) -> Iterator[Bin]:
        """Yield single items or pairs, each at most ``max_size``, that fill ``free_space`` exactly.

        Pairs of similar size come first, which saves the smallest items for the last bins. A
        single item is tried only when the bin holds just the largest item; at deeper levels it has
        already been covered as part of a pair.
        """
        if allow_single and used[free_space] < self.counts[free_space]:
            yield [free_space]
        for index in range(
            bisect_left(self.sizes, (free_space + 1) // 2), len(self.sizes)
        ):
            larger = self.sizes[index]
            smaller = free_space - larger
            if larger > max_size or smaller < self.sizes[0]:
                return
            num_available = self.counts[smaller] - used[smaller] - (smaller == larger)
            if num_available > 0 and used[larger] < self.counts[larger]:
                yield [larger, smaller]

    def _is_dominated(self, items: Bin, waste: int) -> bool:
        """Check whether an excluded item could be added, or replace a subset no larger than it."""
        single_sums_mask = multi_sums_mask = 0
        for size in items[1:]:
            multi_sums_mask |= (multi_sums_mask | single_sums_mask) << size
            single_sums_mask |= 1 << size
        used = Counter(items)
        for sums_mask, min_gain in ((single_sums_mask | 1, 1), (multi_sums_mask, 0)):
            while sums_mask:
                subset_sum = (sums_mask & -sums_mask).bit_length() - 1
                sums_mask &= sums_mask - 1
                start = bisect_left(self.sizes, subset_sum + min_gain)
                for index in range(start, bisect_right(self.sizes, subset_sum + waste)):
                    if used[self.sizes[index]] < self.counts[self.sizes[index]]:
                        return True
        return False


def pack(
    sizes: Sequence[int], capacity: int, steps_per_item: int = STEPS_PER_ITEM
) -> list[Bin]:
    """Pack items with sizes from 1 to ``capacity`` into as few bins as the search can find.

    Best fit decreasing provides the initial incumbent. The branch-and-bound search fills one bin at
    a time and prunes a branch once it has too much waste to beat the incumbent. It stops when the
    incumbent is proven optimal or the step budget is exhausted; in the latter case best fit
    decreasing completes the current branch. Every item is always packed.
    """
    best_bins = best_fit_decreasing(sizes, capacity)
    total_size = sum(sizes)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    search = _BinCompletionSearch(
        sizes, capacity, _MIN_STEPS + steps_per_item * len(sizes)
    )
    current_bins: list[Bin] = []
    current_waste = 0

    def get_waste_budget() -> int:
        return (len(best_bins) - 1) * capacity - total_size - current_waste

    branches = [search.completions(get_waste_budget())]
    while branches and len(best_bins) > lower_bound:
        items = (
            next(branches[-1], None)
            if search.sizes and get_waste_budget() >= 0
            else None
        )
        if search.steps <= 0:
            remaining_bins = best_fit_decreasing(search.counts.elements(), capacity)
            return min(best_bins, current_bins + remaining_bins, key=len)
        if items is None:
            branches.pop()
            if current_bins:
                current_waste -= capacity - sum(current_bins[-1])
                search.put_back(current_bins.pop())
        elif capacity - sum(items) <= get_waste_budget():
            search.take(items)
            current_bins.append(items)
            current_waste += capacity - sum(items)
            branches.append(search.completions(get_waste_budget()))
            if not search.sizes:
                best_bins = list(current_bins)
    return best_bins
