"""Word shingle sets, MinHash signatures and exact all-pairs comparison within small groups."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skytally.llm.tasks import counts_to_offsets, concat_ranges, slice_bounds
from skytally.llm.words import SPLIT_ON_WHITESPACE, GOLDEN_GAMMA, mix64, split_words

MINWISE_TOKENS = 128

_PERMUTATIONS = mix64(
    np.arange(1, MINWISE_TOKENS + 1, dtype=np.uint64) * GOLDEN_GAMMA
) | np.uint64(1)
_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class ShingleSets:
    """Sets of distinct 64-bit shingle hashes. Set ``i`` is ``hashes[offsets[i]:offsets[i+1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build each text's set of shingles of ``width`` consecutive words.

        A shorter text produces one shingle, or none if it has no words.
        """
        chunks = [
            _distinct_shingles(texts[bounds], width) for bounds in slice_bounds(texts)
        ]
        hashes, sizes = map(np.concatenate, zip(*chunks))
        return cls(hashes, counts_to_offsets(sizes))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit checksums per set. Equal sets match, and collisions are negligible."""
        sums = [
            self._reduced(np.add, hashes)
            for hashes in (self.hashes, mix64(self.hashes))
        ]
        return np.stack(sums, axis=1)

    def minwise_tokens(self) -> np.ndarray:
        """Return each set's MinHash signature of ``MINWISE_TOKENS`` 32-bit tokens.

        The probability that two sets agree on a token equals their Jaccard similarity.
        """
        permuted = np.empty_like(self.hashes)
        min_hashes = [
            self._reduced(np.minimum, np.multiply(self.hashes, factor, out=permuted))
            for factor in _PERMUTATIONS
        ]
        return mix64(np.stack(min_hashes, axis=1)).astype(np.int32)

    def intersections(self) -> np.ndarray:
        """Return a matrix of exact pairwise intersection sizes, valid only off the diagonal."""
        n_sets = len(self.sizes)
        order = np.argsort(self.hashes)
        sorted_hashes = self.hashes[order]
        is_first = np.concatenate(
            [[True], sorted_hashes[1:] != sorted_hashes[:-1], [True]]
        )
        is_shared = ~(is_first[:-1] & is_first[1:])
        set_ids = np.repeat(np.arange(n_sets, dtype=np.int32), self.sizes)[
            order[is_shared]
        ]
        columns = np.cumsum(is_first[:-1][is_shared]) - 1

        overlap_counts = np.zeros((n_sets, n_sets))
        step = _CELLS_PER_BATCH // n_sets
        splits = np.searchsorted(
            columns, np.arange(step, columns.max(initial=0) + 1, step)
        )
        for row_ids, col_ids in zip(
            np.split(set_ids, splits), np.split(columns % step, splits)
        ):
            incidence = np.zeros((n_sets, col_ids.max(initial=0) + 1), np.float32)
            incidence[row_ids, col_ids] = 1
            overlap_counts += incidence @ incidence.T
        return overlap_counts

    def _reduced(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        non_empty = self.offsets[1:] > self.offsets[:-1]
        reduced = np.zeros(len(non_empty), np.uint64)
        reduced[non_empty] = operation.reduceat(values, self.offsets[:-1][non_empty])
        return reduced


def merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge components connected by edges ``a``-``b``, labeling each with its lowest index."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
    return roots


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, SPLIT_ON_WHITESPACE)
    counts = words.counts
    # Zero-pad each text so that a short text still fills one shingle.
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(counts))
    padded = np.zeros(len(words.hashes) + (width - 1) * (len(counts) + 1), np.uint64)
    padded[concat_ranges(starts, counts)] = words.hashes
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[i : i + len(rolling_hashes)]

    n_shingles = np.maximum(counts - width + 1, counts > 0)
    shingles = mix64(rolling_hashes[concat_ranges(starts, n_shingles)])
    offsets = counts_to_offsets(n_shingles)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))
