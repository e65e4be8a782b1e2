"""NumPy utilities for hashing and ragged arrays (variable-length rows stored in one flat array)."""

import itertools
from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def hash64(values: np.ndarray) -> np.ndarray:
    """Return a well-distributed unsigned 64-bit hash of each integer."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine each hash with an integer into a new, order-sensitive hash."""
    return hash64(
        hashes * GOLDEN_RATIO_64 + np.asarray(values).astype(np.uint64, copy=False)
    )


class SpanHashes:
    """Polynomial rolling hashes for arbitrary spans of ``values``, computed from a single prefix sum."""

    def __init__(self, values: np.ndarray):
        self.count = len(values)
        self.powers = np.cumprod(np.full(self.count + 1, GOLDEN_RATIO_64))
        self.sums = np.zeros(self.count + 1, np.uint64)
        np.cumsum(self.powers[:-1] * values, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of each ``values[start:end]``."""
        mod_inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -self.count, 1 << 64))
        return hash64(
            (self.sums[ends] - self.sums[starts])
            * self.powers[self.count - starts]
            * mod_inverse
        )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row in the flat array."""
    return np.cumsum(lengths) - lengths


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and its position within that row."""
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return rows, np.arange(len(rows)) - start_offsets(lengths)[rows]


def batch_slices(sizes: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Slice rows into consecutive batches whose total size, excluding the last row, is below ``batch_size``."""
    boundaries = np.flatnonzero(
        np.diff(start_offsets(sizes) // batch_size, prepend=-1, append=-1)
    )
    return itertools.starmap(slice, itertools.pairwise(boundaries.tolist()))


def find_sorted(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(queries), -1)
    indices = np.searchsorted(sorted_keys, queries).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == queries, indices, -1)


class HashIndex:
    """A ``find_sorted`` lookup over sorted unsigned hashes, with a bitmap prefilter to reject misses quickly."""

    _DROPPED_BITS = 44

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        self.occupied = np.zeros(1 << (64 - self._DROPPED_BITS), bool)
        self.occupied[sorted_hashes >> self._DROPPED_BITS] = True

    def match(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matching hashes in ``queries`` and in the index."""
        candidates = np.flatnonzero(
            self.occupied[(queries >> self._DROPPED_BITS).view(np.int64)]
        )
        indices = find_sorted(self.hashes, queries[candidates])
        return candidates[indices >= 0], indices[indices >= 0]


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    return np.unique(values, return_counts=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -logits))
