"""Numerical routines for the chosen-path similarity join: signatures, path sampling, recall and local comparisons."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from spokewise.llm.arrays import (
    combine_hashes,
    hash64,
    batch_slices,
    ragged_indices,
    value_counts,
)
from spokewise.llm.texts import hash_shingles

SIGNATURE_TOKENS = 128
LEVELS_PER_SPLIT = 4

_PAIR_BATCH_SIZE = 1 << 15
_COLUMN_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class JoinSettings:
    """Match criteria, target recall and per-task size limits for the similarity join.

    ``recall`` applies to pairs exactly at ``threshold``; more similar pairs are missed far less often. The bucket
    and block sizes affect performance but not the recall guarantee.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_texts: int = 250
    block_texts: int = 160
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        if (
            min(
                self.shingle_words,
                self.bucket_texts,
                self.block_texts,
                self.block_shingles,
            )
            < 1
        ):
            raise ValueError("sizes must be at least 1")

    @property
    def agreement_odds(self) -> np.ndarray:
        """The binomial probabilities of 0, 1, 2 ... matching signature tokens for a pair at the threshold."""
        n, p = SIGNATURE_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching tokens for a candidate pair. Uses 10% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self.agreement_odds), (1 - self.recall) / 10)
        )

    def recall_of(self, depths: Sequence[int]) -> float:
        """Return a lower bound on recall at the threshold for runs that split to the given ``depths``.

        A pair's shared paths form a branching process, and the pair is found if that process survives.
        """
        agreement = np.arange(SIGNATURE_TOKENS + 1) / SIGNATURE_TOKENS
        extra_prob, n_branches = math.modf(1 / self.threshold)
        survival = [np.ones_like(agreement)]
        for _ in range(max(depths, default=0)):
            extinction = 1 - agreement * survival[-1]
            survival.append(
                1 - extinction**n_branches * (1 - extra_prob + extra_prob * extinction)
            )
        miss_prob = math.prod(
            (1 - survival[depth] for depth in depths), start=survival[0]
        )
        return float(
            (self.agreement_odds * (1 - miss_prob))[self.least_agreement :].sum()
        )

    def further_runs(self, depths: Sequence[int], depth: int) -> int:
        """Return the number of additional runs to ``depth`` needed to reach the target recall."""
        runs = 0
        while self.recall_of([*depths, *[depth] * runs]) < self.recall:
            runs += 1
        return runs


def compute_minhash_signatures(
    texts: Sequence[str], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle count and fixed-length MinHash signature of each text."""
    rows, hashes = hash_shingles(texts, shingle_words)
    offsets = np.searchsorted(rows, np.arange(len(texts)))
    hashes32 = (hashes >> 32).astype(np.uint32)
    multipliers = (hash64(np.arange(SIGNATURE_TOKENS)) | 1).astype(np.uint32)
    min_hashes = np.column_stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, offsets)
            for multiplier in multipliers
        ]
    )
    return np.bincount(rows), (hash64(min_hashes) >> 48).astype("<u2")


def extend_paths(
    rows: np.ndarray, paths: np.ndarray, signatures: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each row's paths by ``LEVELS_PER_SPLIT`` levels.

    A path samples 1 / ``threshold`` signature positions on average, the same for all sets on it. Each set extends the
    path with its own tokens at those positions, so a pair at the threshold keeps one shared path on average.
    """
    extra_prob, n_branches = math.modf(1 / threshold)
    for _ in range(LEVELS_PER_SPLIT):
        parent_idx, child_idx = ragged_indices(
            int(n_branches) + (hash64(paths) < np.uint64(extra_prob * 2**64))
        )
        rows = rows[parent_idx]
        branch_hashes = combine_hashes(paths[parent_idx], child_idx)
        paths = combine_hashes(
            branch_hashes,
            signatures[rows, (branch_hashes % SIGNATURE_TOKENS).view(np.int64)],
        )
    return rows, paths


def find_candidate_pairs(
    bucket_sizes: np.ndarray, signatures: np.ndarray, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all row pairs in each contiguous bucket and return those with at least ``min_matches`` equal tokens."""
    bucket_idx, positions = ragged_indices(bucket_sizes)
    pair_counts = bucket_sizes[bucket_idx] - positions - 1
    candidates = []
    for batch in batch_slices(pair_counts, _PAIR_BATCH_SIZE):
        left, offsets = ragged_indices(pair_counts[batch])
        left += batch.start
        right = left + offsets + 1
        is_candidate = (signatures[left] == signatures[right]).sum(
            axis=1, dtype=np.uint8
        ) >= min_matches
        candidates.append(np.stack([left[is_candidate], right[is_candidate]]))
    return tuple(np.concatenate(candidates, axis=1))


def compute_exact_adjacency(
    rows: np.ndarray, differences: np.ndarray, sizes: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the adjacency matrix of sets with Jaccard similarity of at least ``threshold``, excluding self-pairs.

    Each set is encoded as its size and its symmetric difference from a shared, possibly empty, reference set. The
    symmetric difference of two sets is then exactly the elements listed for only one of them.
    """
    n_sets = len(sizes)
    diff_counts = np.bincount(rows, minlength=n_sets)
    cols, rows = np.divmod(
        np.sort(np.unique(differences, return_inverse=True)[1] * n_sets + rows), n_sets
    )

    is_shared = np.bincount(cols) > 1
    rows = rows[is_shared[cols]]
    cols = (np.cumsum(is_shared) - 1)[cols[is_shared[cols]]]
    distances = np.add.outer(diff_counts, diff_counts).astype(float)
    for start in range(0, is_shared.sum(), _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(cols, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros((n_sets, cols[batch][-1] - start + 1), np.float32)
        incidence[rows[batch], cols[batch] - start] = 1
        distances -= 2 * (incidence @ incidence.T)
    size_sums = np.add.outer(sizes, sizes)
    return ((size_sums - distances) / (size_sums + distances) >= threshold) & ~np.eye(
        n_sets, dtype=bool
    )
