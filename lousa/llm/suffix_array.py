"""Blockwise suffix array construction for one text shard, yielding one bucket at a time.

This follows Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting" (2007). Only a sample
of the suffixes is ranked up front: those that start on a *difference cover*. For any two positions,
some shift below ``PERIOD`` moves both onto the sample. Suffixes whose first ``PERIOD`` bytes (their
*heads*) are equal can therefore be ordered by two ranks, regardless of their common prefix length.
"""

from collections.abc import Iterator

import numpy as np

from lousa.llm.batches import find_run_starts

PERIOD = 64
# Every remainder modulo the period is the difference of two of these.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
BUCKET_SIZE = 32_768

_SAMPLES_PER_BUCKET = 32


class SuffixSorter:
    """Sorts any subset of a text's suffixes. A suffix precedes longer ones that start with it."""

    def __init__(self, text: bytes):
        self._random = np.random.default_rng(0)
        self._heads = np.ndarray(
            len(text), f"S{PERIOD}", text + bytes(PERIOD), strides=1
        )
        remainders = np.arange(PERIOD)
        is_sampled = np.isin(
            (remainders[:, None] + remainders) % PERIOD, DIFFERENCE_COVER
        )
        self._shifts = (is_sampled[:, None] & is_sampled).argmax(axis=2)
        self._slots = np.searchsorted(DIFFERENCE_COVER, remainders)
        # Pad with decreasing sentinel ranks past the end of the text so shorter suffixes sort first.
        self._ranks = np.append(
            self._rank_sample(), -1 - np.arange(len(DIFFERENCE_COVER))
        )

    def sorted_buckets(
        self, positions: np.ndarray, bucket_size: int = BUCKET_SIZE
    ) -> Iterator[np.ndarray]:
        """Yield ``positions`` (must be distinct) in suffix order, about ``bucket_size`` at a time.

        Bucket boundaries are sampled suffixes, which keeps the buckets balanced for any text.
        """
        n_samples = min(
            len(positions), len(positions) // bucket_size * _SAMPLES_PER_BUCKET
        )
        sample = self._random.choice(positions, n_samples, replace=False)
        splitters = self._sort(sample)[_SAMPLES_PER_BUCKET // 2 :: _SAMPLES_PER_BUCKET]
        bucket_ids = np.empty(len(positions), np.min_scalar_type(len(splitters)))
        for start in range(0, len(positions), bucket_size):
            chunk = slice(start, start + bucket_size)
            bucket_ids[chunk] = self._count_smaller(splitters, positions[chunk])
        for bucket_id in range(len(splitters) + 1):
            yield self._sort(positions[bucket_ids == bucket_id])

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by their heads, then break ties by prefix doubling."""
        period_starts = np.arange(0, len(self._heads), PERIOD)
        sample = (period_starts[:, None] + DIFFERENCE_COVER).ravel()
        heads = self._heads[sample[sample < len(self._heads)]]
        n = len(heads)
        order = heads.argsort()
        ranks = np.empty(n, np.int64)
        pending = np.arange(n)
        keys = heads[order]
        stride = len(DIFFERENCE_COVER)
        while len(pending):
            starts, sizes = _find_runs(keys)
            ranks[order[pending]] = np.repeat(pending[starts], sizes)
            pending = pending[np.repeat(sizes > 1, sizes)]
            tied = order[pending]
            next_ranks = np.where(
                tied + stride < n, ranks.take(tied + stride, mode="clip"), -1 - tied
            )
            keys = ranks[tied] * 2 * n + next_ranks
            key_order = keys.argsort()
            order[pending], keys, stride = tied[key_order], keys[key_order], 2 * stride
        return ranks

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes with equal heads: -1 where ``left`` is smaller, 1 where it is larger."""
        shift = self._shifts[left % PERIOD, right % PERIOD]
        return np.sign(self._rank_at(left + shift) - self._rank_at(right + shift))

    def _rank_at(self, sampled: np.ndarray) -> np.ndarray:
        return self._ranks[
            sampled // PERIOD * len(DIFFERENCE_COVER) + self._slots[sampled % PERIOD]
        ]

    def _sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort suffixes by head, then run a vectorized quicksort on all groups of equal heads."""
        heads = self._heads[positions]
        head_order = heads.argsort()
        order = positions[head_order]
        keys = heads[head_order]
        pending = np.arange(len(positions))
        while len(pending):
            _, sizes = _find_runs(keys)
            pending = pending[np.repeat(sizes > 1, sizes)]
            sizes = sizes[sizes > 1]
            tied = order[pending]
            pivots = tied[sizes.cumsum() - 1 - self._random.integers(sizes)]
            comparisons = self._compare_tied(tied, np.repeat(pivots, sizes))
            keys = np.repeat(3 * np.arange(len(sizes)), sizes) + comparisons
            key_order = keys.argsort()
            order[pending], keys = tied[key_order], keys[key_order]
        return order

    def _count_smaller(
        self, splitters: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Count the sorted ``splitters`` that precede each suffix, using binary search."""
        heads = self._heads[positions]
        splitter_heads = self._heads[splitters]
        low, high = (
            splitter_heads.searchsorted(heads, side) for side in ("left", "right")
        )
        while len(tied := (low < high).nonzero()[0]):
            middle = (low[tied] + high[tied]) // 2
            is_smaller = self._compare_tied(splitters[middle], positions[tied]) < 0
            low[tied] = np.where(is_smaller, middle + 1, low[tied])
            high[tied] = np.where(is_smaller, high[tied], middle)
        return low


def _find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = find_run_starts(keys)
    return starts, np.diff(starts, append=len(keys))
