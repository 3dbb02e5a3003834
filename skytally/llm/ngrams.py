"""Build a sparse TF-IDF matrix of hashed character n-grams for a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skytally.llm.words import SPLIT_ON_NON_LETTERS, text_bytes

MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
# The row index and hash bucket are packed into one 32-bit key.
MAX_ROWS = 1 << (32 - BUCKET_BITS)

# Fibonacci hashing: this odd multiplier (2^32 / golden ratio) spreads code points across buckets.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``values`` and ``columns``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entries, self.offsets[:-1])


def ngram_counts(texts: pa.Array) -> SparseRows:
    """Count n-grams per hash bucket over each full, lowercased text.

    Non-letter ASCII characters are treated as spaces. Texts are padded with spaces so that word
    boundaries become features and no row is empty.
    """
    if len(texts) > MAX_ROWS:
        raise ValueError(f"at most {MAX_ROWS} texts can be counted at once")
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    padded = [
        padding + text.translate(SPLIT_ON_NON_LETTERS).decode(errors="replace").lower()
        for text in text_bytes(texts)
    ]
    code_points = np.frombuffer("".join([*padded, padding]).encode("utf-32-le"), "<u4")
    row_keys = np.arange(len(texts), dtype=np.uint32) << BUCKET_BITS
    char_row_keys = np.repeat(row_keys, [len(text) for text in padded])

    keys = np.empty((MAX_NGRAM_LENGTH, len(char_row_keys)), np.uint32)
    hashes = np.zeros(len(char_row_keys), np.uint32)
    for i in range(MAX_NGRAM_LENGTH):
        hashes ^= hashes >> 15
        hashes += code_points[i : i + len(char_row_keys)]
        hashes *= _HASH_MULTIPLIER
        np.bitwise_or(char_row_keys, hashes >> (32 - BUCKET_BITS), out=keys[i])
    keys = keys.ravel()
    keys.sort()

    run_bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    unique_keys = keys[run_bounds[:-1]]
    offsets = np.append(np.searchsorted(unique_keys, row_keys), len(unique_keys))
    return SparseRows(
        offsets, (unique_keys & (BUCKETS - 1)).astype(np.int64), np.diff(run_bounds)
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalized TF-IDF rows with log-scaled term frequencies."""
    counts = ngram_counts(texts)
    values = (1 + np.log(counts.values.astype(np.float32))) * idf[counts.columns]
    values /= np.repeat(
        np.sqrt(counts.row_sums(values * values)), np.diff(counts.offsets)
    )
    return SparseRows(counts.offsets, counts.columns, values)
