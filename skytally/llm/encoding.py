"""Encode texts as token ids using a serialized ``tokenizers`` tokenizer."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from skytally.llm.tasks import counts_to_offsets, concat_ranges
from skytally.llm.words import (
    SPLIT_ON_WHITESPACE_KEEP_CASE,
    Words,
    split_words,
    text_bytes,
)

# Number of token ids a worker caches before resetting its word cache. About 60 MB.
MAX_CACHED_IDS = 8_000_000

_TEXTS_PER_BATCH = 2048
# Encoding this word by word gives different ids if a tokenizer keeps whitespace or merges across it.
_PROBE_TEXT = " It's  a test,\tof\n\nNew York's 12 345 e \u0301x ΟΔΟΣ Σ 漢 字\r\nto\vget\fher . ' s end "


class Encoder:
    """Produces exactly the tokenizer's ids, without special tokens, truncation or padding.

    If the tokenizer discards whitespace, a word's ids do not depend on its context. Each distinct
    word is then tokenized once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str, remembered_ids: int = MAX_CACHED_IDS):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_ids = remembered_ids
        self._forget()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + " ".join(token.content for token in added_tokens)
        self._by_word = np.array_equal(
            self._ask([probe])[0], self._ask(probe.split())[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and ``len(texts) + 1`` offsets. Nulls are treated as empty."""
        if not self._by_word:
            ids, counts = self._ask(
                [text.decode(errors="replace") for text in text_bytes(texts)]
            )
            return ids, counts_to_offsets(counts)
        words = split_words(texts, SPLIT_ON_WHITESPACE_KEEP_CASE)
        starts, counts = self._look_up(words)
        return (
            self._ids[concat_ranges(starts, counts)],
            counts_to_offsets(counts)[words.offsets],
        )

    def _look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache offset and token count, tokenizing and caching any misses."""
        if len(self._ids) > self._remembered_ids:
            self._forget()
        codes, hashes = pd.factorize(words.hashes, sort=True)
        positions = np.searchsorted(self._hashes, hashes)
        is_new = positions == len(self._hashes)
        is_new[~is_new] = self._hashes[positions[~is_new]] != hashes[~is_new]

        word_idx = np.empty(len(hashes), np.int64)
        word_idx[codes] = np.arange(len(codes))
        spans = zip(
            words.starts[word_idx[is_new]].tolist(),
            words.ends[word_idx[is_new]].tolist(),
        )
        ids, counts = self._ask(
            [words.spelling[a:b].decode(errors="replace") for a, b in spans]
        )
        starts = len(self._ids) + counts_to_offsets(counts)[:-1]
        self._hashes = np.insert(self._hashes, positions[is_new], hashes[is_new])
        self._starts = np.insert(self._starts, positions[is_new], starts)
        self._counts = np.insert(self._counts, positions[is_new], counts)
        self._ids = np.concatenate([self._ids, ids])

        positions += np.cumsum(is_new) - is_new
        return self._starts[positions][codes], self._counts[positions][codes]

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._starts = np.empty(0, np.int32)
        self._counts = np.empty(0, np.int32)
        self._ids = np.empty(0, np.uint32)

    def _ask(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.empty(0, np.uint32)], []
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = texts[start : start + _TEXTS_PER_BATCH]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            counts += map(len, batch_ids)
        return np.concatenate(ids), np.array(counts, np.int64)
