"""Split a batch of texts into words, each identified by a 64-bit hash of its bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skytally.llm.tasks import counts_to_offsets, concat_ranges

# An odd multiplier for combining hashes: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")
_WHITE_SPACE = b" \t\n\v\f\r"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_split_table(separators: bytes, fold_case: bool = True) -> bytes:
    """Build a ``bytes.translate`` table that maps the separators to spaces."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


# Split tables. Non-ASCII characters are always part of a word; A-Z are lowercased unless noted.
SPLIT_ON_WHITESPACE = _build_split_table(_WHITE_SPACE)
SPLIT_ON_WHITESPACE_KEEP_CASE = _build_split_table(_WHITE_SPACE, fold_case=False)
SPLIT_ON_NON_ALPHANUMERICS = _build_split_table(
    bytes(c for c in range(128) if not chr(c).isalnum())
)
SPLIT_ON_NON_LETTERS = _build_split_table(
    bytes(c for c in range(128) if not chr(c).isalpha())
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts. Text ``i`` spans word indices ``offsets[i]:offsets[i + 1]``.

    The bytes of word ``j`` are ``spelling[starts[j]:ends[j]]``.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    spelling: bytes
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of_text(self, index: int) -> np.ndarray:
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]


def text_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_words(texts: pa.Array, split_table: bytes) -> Words:
    """Split each text into words, without truncation. A null text produces no words."""
    encoded = text_bytes(texts)
    buffer = b" ".join([b"", *encoded, b" " * 8]).translate(split_table)
    in_word = np.frombuffer(buffer, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    offsets = np.searchsorted(
        starts, counts_to_offsets([len(text) + 1 for text in encoded])
    )
    return Words(
        _hash_ranges(buffer, starts, ends - starts), offsets, buffer, starts, ends
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def _hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte ranges eight bytes at a time, so that most words take a single step."""
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_windows[offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        return mix64(chunks + remaining.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_word_indices] - 1) // 8
    word_idx = np.repeat(long_word_indices, n_tail_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
    tail_hashes = hash_chunks(
        starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
    )
    hashes[long_word_indices] += np.add.reduceat(
        tail_hashes, counts_to_offsets(n_tail_chunks)[:-1]
    )
    return hashes
