"""Exact n-gram and phrase matching of a batch of texts against a small set of reference texts."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np

from skytally.llm.tasks import counts_to_offsets, concat_ranges
from skytally.llm.words import GOLDEN_GAMMA, Words

_FILTER_BITS = 22
_SPACE = ord(" ")
# Scripts written without spaces between words: Thai, Lao, Tibetan, Myanmar, Khmer and kana.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    "[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\uff66-\uff9f]"
)


class NgramIndex:
    """Index of the n-grams in zero-padded rows of word hashes. Shorter rows are indexed whole."""

    def __init__(self, rows: np.ndarray, ngram_size: int):
        word_counts = np.count_nonzero(rows, axis=1)
        sizes = np.minimum(word_counts, max(1, ngram_size))
        self._by_length = {}
        for size in np.unique(sizes).tolist():
            row_indices = np.flatnonzero(sizes == size)
            starts = concat_ranges(
                row_indices * rows.shape[1], word_counts[row_indices] - size + 1
            )
            hashes = _ngram_hashes(rows.ravel(), size)[starts]
            order = np.argsort(hashes)
            source_rows = starts[order] // rows.shape[1]
            self._by_length[size] = (_HashBitmap(hashes), hashes[order], source_rows)

    def find(
        self, word_hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield matches as (start positions, n-gram size, source rows).

        Hash collisions can cause rare false positives.
        """
        for size, (bitmap, hashes, source_rows) in self._by_length.items():
            query_hashes = _ngram_hashes(word_hashes, size)
            starts = bitmap.places_in(query_hashes)
            first = np.searchsorted(hashes, query_hashes[starts])
            counts = np.searchsorted(hashes, query_hashes[starts], "right") - first
            if counts.any():
                yield np.repeat(starts, counts), size, source_rows[
                    concat_ranges(first, counts)
                ]


class PhraseIndex:
    """Exact-match index of non-empty phrases, keyed by id and formatted by :func:`join_words`."""

    def __init__(self, phrases: Mapping[int, str]):
        self._numbers: dict[bytes, list[int]] = {}
        for phrase_id, phrase in phrases.items():
            self._numbers.setdefault(add_word_boundaries(phrase), []).append(phrase_id)
        self._opening = min([16, *map(len, self._numbers)])
        self._lengths: dict[bytes, set[int]] = {}
        for pattern in self._numbers:
            self._lengths.setdefault(pattern[: self._opening], set()).add(len(pattern))
        self._known = _HashBitmap(
            self._opening_hashes(b"".join(self._lengths))[:: self._opening]
        )

    def find(self, words: Words) -> Iterator[tuple[int, int, int, memoryview]]:
        """Yield matches in order as (text index, first word index, phrase id, remaining text)."""
        if not self._numbers:
            return
        buffer = np.frombuffer(words.spelling, np.uint8)
        in_word = buffer != _SPACE
        joined = b" " + buffer[1:][in_word[1:] | in_word[:-1]].tobytes()
        space_offsets = counts_to_offsets(words.ends - words.starts + 1)
        for start in self._known.places_in(self._opening_hashes(joined)).tolist():
            for length in self._lengths.get(joined[start : start + self._opening], ()):
                for phrase_id in self._numbers.get(joined[start : start + length], ()):
                    word_idx = np.searchsorted(space_offsets, start, "right") - 1
                    text_idx = (
                        int(np.searchsorted(words.offsets, word_idx, "right")) - 1
                    )
                    text_end = space_offsets[words.offsets[text_idx + 1]] + 1
                    if start + length <= text_end:
                        suffix = memoryview(joined)[start + length - 1 : text_end]
                        yield text_idx, int(
                            word_idx - words.offsets[text_idx]
                        ), phrase_id, suffix

    def _opening_hashes(self, data: bytes) -> np.ndarray:
        """Hash a window the size of the phrase prefix at each byte offset in ``data``."""
        uint64_windows = np.ndarray(
            len(data) + 8, "<u8", data + bytes(16), strides=(1,)
        )
        hashes = uint64_windows[: len(data)] << 8 * max(0, 8 - self._opening)
        if self._opening > 8:
            hashes *= GOLDEN_GAMMA
            hashes += uint64_windows[self._opening - 8 :][: len(data)]
        hashes *= GOLDEN_GAMMA
        return hashes


def join_words(words: Words, text_idx: int) -> str:
    """Join the words of one text with single spaces."""
    indices = range(*words.offsets[text_idx : text_idx + 2])
    return b" ".join(
        words.spelling[words.starts[i] : words.ends[i]] for i in indices
    ).decode()


def add_word_boundaries(phrase: str) -> bytes:
    """Encode the phrase, padding each end with a space if the script there is space-delimited."""
    prefix, suffix = (
        "" if _UNSPACED_SCRIPT_PATTERN.match(char) else " "
        for char in (phrase[:1], phrase[-1:])
    )
    return f"{prefix}{phrase}{suffix}".encode()


def begins_within(phrase: str, max_gap: int, suffix: memoryview) -> bool:
    """Check whether the phrase occurs in ``suffix`` after at most ``max_gap`` words.

    ``suffix`` is the remaining text yielded by :meth:`PhraseIndex.find`.
    """
    search_window = re.match(
        rb"(?:[^ ]* ){0,%d}" % (max_gap + phrase.count(" ") + 2), suffix
    )
    return add_word_boundaries(phrase) in bytes(search_window[0])


class _HashBitmap:
    """Bitmap prefilter that rejects most non-matching hashes faster than a full lookup."""

    def __init__(self, hashes: np.ndarray):
        bitmap = np.zeros(1 << _FILTER_BITS, bool)
        bitmap[hashes >> (64 - _FILTER_BITS)] = True
        self._bits = np.packbits(bitmap, bitorder="little")

    def places_in(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> (64 - _FILTER_BITS)).view(np.int64)
        return np.flatnonzero(
            self._bits.take(slots >> 3) >> (slots.astype(np.uint8) & 7) & 1
        )


def _ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full window of ``ngram_size`` consecutive words."""
    hashes = np.zeros(max(0, len(word_hashes) - ngram_size + 1), np.uint64)
    for offset in range(ngram_size):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
    return hashes
