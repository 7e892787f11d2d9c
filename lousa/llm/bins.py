"""Bin packing for a single shard: best-fit decreasing followed by an exchange-based local search.

An exchange between two underfull bins moves one item, swaps one for one, or swaps two for one. It
is accepted if it increases the load of the fuller bin, which raises the sum of squared loads. Free
space therefore accumulates in the least loaded bins until they are empty.
"""

import heapq
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations

# A bin is a list of items, where each item is an index into the list of lengths.
Bin = list[int]


def merge_best_fit(bins: list[Bin], lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Merge bins using best-fit decreasing, treating each input bin as an indivisible item."""
    merged: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    free_sizes: list[int] = []
    for items in sorted(bins, key=lambda items: -_total_length(items, lengths)):
        load = _total_length(items, lengths)
        best_fit_index = bisect_left(free_sizes, load)
        if best_fit_index == len(free_sizes):
            free_space, target = capacity, []
            merged.append(target)
        else:
            free_space = free_sizes[best_fit_index]
            target = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_sizes[best_fit_index]
        target += items
        if not bins_by_free_space[free_space - load]:
            insort(free_sizes, free_space - load)
        bins_by_free_space[free_space - load].append(target)
    return merged


def improve_packing(
    bins: list[Bin], lengths: Sequence[int], capacity: int
) -> list[Bin]:
    """Apply exchanges until none remain or the bin count reaches its lower bound."""
    bins = [list(items) for items in bins]
    min_bins = -(-sum(_total_length(items, lengths) for items in bins) // capacity)
    while len(bins) > min_bins and _top_up_bins(bins, lengths, capacity):
        bins = [items for items in bins if items]
    return bins


def _top_up_bins(bins: list[Bin], lengths: Sequence[int], capacity: int) -> bool:
    """Fill underfull bins from pending ones, fullest first, and return whether any changed."""
    donors = _DonorIndex(bins, lengths)
    pending_loads = {}
    for bin_id, items in enumerate(bins):
        if (load := _total_length(items, lengths)) < capacity:
            pending_loads[bin_id] = load
            donors.add(bin_id)
    heap = sorted((-load, bin_id) for bin_id, load in pending_loads.items())
    has_changed = False
    while heap:
        negative_load, bin_id = heapq.heappop(heap)
        if pending_loads.get(bin_id) != -negative_load:
            continue
        free_space = capacity - pending_loads.pop(bin_id)
        donors.remove(bin_id)
        while free_space and (
            exchange := donors.best_exchange(bins[bin_id], free_space)
        ):
            gain, outgoing, donor_id, incoming = exchange
            donors.remove(donor_id)
            bins[bin_id] = [
                *(item for item in bins[bin_id] if item not in outgoing),
                *incoming,
            ]
            bins[donor_id] = [
                *(item for item in bins[donor_id] if item not in incoming),
                *outgoing,
            ]
            donors.add(donor_id)
            free_space -= gain
            pending_loads[donor_id] -= gain
            heapq.heappush(heap, (-pending_loads[donor_id], donor_id))
            has_changed = True
    return has_changed


class _DonorIndex:
    """Index of the single items and pairs available in donor bins, keyed by count and total length."""

    def __init__(self, bins: list[Bin], lengths: Sequence[int]):
        self._bins, self._lengths = bins, lengths
        self._offers: dict[tuple[int, int], dict[int, tuple[int, ...]]] = defaultdict(
            dict
        )
        # For each item count, a bitset of the available total lengths.
        self._totals = {1: 0, 2: 0}

    def add(self, bin_id: int) -> None:
        """Add a bin's swap candidates to the index."""
        for (n_items, total), items in _swap_candidates(
            self._bins[bin_id], self._lengths
        ).items():
            self._offers[n_items, total][bin_id] = items
            self._totals[n_items] |= 1 << total

    def remove(self, bin_id: int) -> None:
        """Remove a bin's swap candidates from the index."""
        for n_items, total in _swap_candidates(self._bins[bin_id], self._lengths):
            del self._offers[n_items, total][bin_id]
            if not self._offers[n_items, total]:
                self._totals[n_items] ^= 1 << total

    def best_exchange(
        self, items: Bin, free_space: int
    ) -> tuple[int, tuple, int, tuple] | None:
        """Return ``(gain, outgoing, donor_id, incoming)`` for the largest gain that fits, or None."""
        best, best_gain = None, 0
        gain_mask = (2 << free_space) - 1
        for (n_outgoing, total), outgoing in {
            (0, 0): (),
            **_swap_candidates(items, self._lengths),
        }.items():
            for n_incoming in (1, 2) if n_outgoing == 1 else (1,):
                gain = (self._totals[n_incoming] >> total & gain_mask).bit_length() - 1
                if gain > best_gain:
                    donor_id, incoming = next(
                        reversed(self._offers[n_incoming, total + gain].items())
                    )
                    best = (gain, outgoing, donor_id, incoming)
                    best_gain = gain
        return best


def _swap_candidates(
    items: Bin, lengths: Sequence[int]
) -> dict[tuple[int, int], tuple[int, ...]]:
    """Map each (item count, total length) to one representative item or pair of items."""
    length_counts = Counter()
    candidates = []
    for item in items:
        length_counts[lengths[item]] += 1
        if length_counts[lengths[item]] <= 2:
            candidates.append(item)
    singles = {(1, lengths[item]): (item,) for item in candidates}
    return singles | {
        (2, lengths[a] + lengths[b]): (a, b) for a, b in combinations(candidates, 2)
    }


def _total_length(items: Bin, lengths: Sequence[int]) -> int:
    return sum(lengths[item] for item in items)
