"""Word shingling and circulant MinHash signatures.

Classic MinHash needs one permutation per coordinate. C-MinHash needs only two (Li and Li,
"C-MinHash: Improving Minwise Hashing with Circulant Permutation", 2022): the first randomizes the
shingles, and coordinate k is their minimum under the second, circularly shifted by k positions.
"""

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

_SLOT_BITS = 20
_SHINGLES_PER_BATCH = 256


def shingle_set(text: bytes, n_words: int) -> np.ndarray:
    """Return the distinct shingles of ``n_words`` words as sorted 64-bit hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``n_words`` yields a
    single shingle of all its words, and a text with no words yields none.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    width = min(n_words, len(word_hashes))
    n_shingles = len(word_hashes) - width + 1
    shingles = word_hashes[:n_shingles]
    for offset in range(1, width):
        shingles = _splitmix64(shingles) + word_hashes[offset : offset + n_shingles]
    shingles = np.sort(shingles)
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


class CirculantMinHash:
    """Computes MinHash signatures of length ``n_bands * band_width`` and their LSH band hashes."""

    def __init__(self, n_bands: int, band_width: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self._n_coordinates = n_bands * band_width
        permutation = rng.permutation(1 << _SLOT_BITS).astype(np.uint32)
        self._ring = np.append(permutation, permutation[: self._n_coordinates - 1])
        self._factors = rng.integers(
            1 << 64, size=(n_bands, band_width), dtype=np.uint64
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty shingle set.

        Two sets match in each coordinate with probability equal to their Jaccard similarity.
        A shingle's values for all shifts are contiguous, so they are looked up rather than computed.
        """
        shifts = sliding_window_view(self._ring, self._n_coordinates)
        slots = (_splitmix64(shingles) >> 64 - _SLOT_BITS).astype(np.intp)
        batch_starts = range(0, len(slots), _SHINGLES_PER_BATCH)
        minima = [
            shifts[slots[start : start + _SHINGLES_PER_BATCH]].min(axis=0)
            for start in batch_starts
        ]
        return np.minimum.reduce(minima)

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH bucket per band. Equal values in different bands hash differently."""
        by_band = self.signature(shingles).reshape(self._factors.shape)
        return (by_band * self._factors).sum(axis=1).view(np.int64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a fixed permutation of the 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
