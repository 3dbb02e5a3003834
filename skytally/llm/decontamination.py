"""Detect verbatim and paraphrased benchmark items in a corpus using latent semantic retrieval.

A 32-word window slides over each full text with a stride of 16. Each window is projected into the
space of :mod:`skytally.llm.latent` and compared with all benchmark passages by cosine similarity.
An excerpt surrounded by other prose can have any similarity, so word n-grams are also looked up by
hash. Candidates are then verified using the IDF-weighted longest common subsequence (LCS) of the
passage and the window's context, and by checking whether the item's answer follows.

The corpus is scanned in place and never shuffled. The benchmark is sent to tasks in shards of
bounded size, each with its own latent space and corpus scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.corpus import DOCUMENT_KEY, select_keyed_texts, exclude_documents
from skytally.llm.latent import (
    PASSAGE_WORDS,
    SvdConfig,
    PassageFrequencies,
    LatentSpace,
    fit_latent_space,
    to_padded_rows,
    l2_normalize,
    tokenize_words,
)
from skytally.llm.tasks import slice_batches, concat_ranges
from skytally.llm.verbatim import PhraseIndex, NgramIndex, begins_within, join_words
from skytally.llm.words import Words
from skytally.operators.joins import union_all
from skytally.sources.scratch import materialize

_WINDOW_STRIDE = PASSAGE_WORDS // 2
# Stride-sized chunks to search for a passage's words, relative to the window's first chunk.
_CONTEXT_OFFSETS = np.arange(-1, 3)
# Number of trailing words used as the answer when an item has no explicit one.
_CLOSING_WORDS = 3
# A question with at least this many characters is a leak without its answer, at any word count.
_LONG_QUESTION_THRESHOLD = 64
_COSINES_PER_BATCH = 1 << 19
_CANDIDATES_PER_BATCH = 2048
_MARKS_PER_REGION = 1 << 10
# Upper bound on the rounding error in an overlap score.
_OVERLAP_TOLERANCE = 0.001


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for selecting candidate windows and verifying them as leaks.

    A window is a candidate if its similarity to a benchmark passage reaches ``min_cosine``. For a
    passage shorter than a window, the threshold is scaled by the square root of the length ratio.
    It is skipped if the window's context contains the passage or ``min_run`` consecutive words of it.

    A candidate's *overlap* is the fraction of the passage's weight in their common subsequence. It
    is a leak if it reaches ``min_overlap``, reaches ``min_overlap_with_answer`` and contains the
    answer verbatim, or contains an excerpt of ``min_run`` consecutive passage words.

    Fuzzy matches of fewer than ``min_words`` words occur by chance, so such items must appear in
    full, followed within 32 words by their answer, if any. If item and answer together reach
    neither ``min_words`` nor ``min_characters``, they must make up the entire document.
    """

    min_cosine: float = 0.6
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_run: int = 13
    min_words: int = 8
    shard_bytes: int = 1 << 20
    fitting: SvdConfig = field(default_factory=SvdConfig)
    min_characters: int = 20


DEFAULT_CRITERIA = LeakCriteria()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the best match for each document and each ``item_id`` found in it.

    Each row has the window's starting ``word``, its ``cosine`` and ``overlap``, and an
    ``answer_found`` flag. ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Case
    and ASCII punctuation are ignored. An item found only by exact phrase match has a cosine of 1.

    Null or empty texts on either side never match. Null ids are treated as ordinary ids. Duplicate
    documents are each reported, while duplicate items are reported once. Overlap ties go to the
    first window. Other columns are ignored, and the result is empty if either input is empty.
    """
    texts = select_keyed_texts(docs)
    frequencies = PassageFrequencies.of(texts)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        "item_id", "text", answer.cast("string").alias("answer")
    ).distinct()
    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", *items.columns)))).first()[0]
        or 0
    )
    n_shards = max(1, math.ceil(n_bytes / criteria.shard_bytes))
    schema = (
        f"doc_id bigint, text_hash bigint, item_id {dict(items.dtypes)['item_id']}, "
        "word bigint, cosine double, overlap double, answer_found boolean"
    )

    def find_shard_leaks(shard_id: int) -> DataFrame:
        shard_items = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_shards)) == shard_id
        )
        shard = shard_items.toArrow().sort_by("text")
        space = fit_latent_space(
            texts, frequencies, shard["text"].combine_chunks(), criteria.fitting
        )
        detector = _LeakDetector(shard, space, criteria)
        return materialize(
            texts.mapInArrow(lambda b: map(detector.leaks, slice_batches(b)), schema)
        )

    return union_all(map(find_shard_leaks, range(n_shards)))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, leaving other rows unchanged."""
    return exclude_documents(docs, find_leaks(docs, benchmark, criteria))


def weighted_lcs(
    passages: np.ndarray, weights: np.ndarray, regions: np.ndarray
) -> np.ndarray:
    """Return the maximum weight of a common subsequence for each passage-region pair."""
    regions = np.ascontiguousarray(regions.T)
    scores = np.zeros((len(regions) + 1, len(passages)), np.float32)
    for words, weight in zip(passages.T, weights.T):
        np.maximum(
            scores[1:], scores[:-1] + weight * (regions == words), out=scores[1:]
        )
        np.maximum.accumulate(scores, axis=0, out=scores)
    return scores[-1]


def longest_common_run(passages: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Return the length of the longest shared word n-gram for each passage-region pair."""
    regions = np.ascontiguousarray(regions.T)
    run_lengths = np.zeros((len(regions) + 1, len(passages)), np.uint8)
    max_lengths = run_lengths.copy()
    for words in np.ascontiguousarray(passages.T):
        run_lengths[1:] = (run_lengths[:-1] + 1) * ((regions == words) & (words != 0))
        np.maximum(max_lengths, run_lengths, out=max_lengths)
    return max_lengths.max(axis=0)


def passes_overlap_prefilter(
    passages: np.ndarray,
    weights: np.ndarray,
    regions: np.ndarray,
    criteria: LeakCriteria,
) -> np.ndarray:
    """Return a mask that is False only where a region has too few passage words, ignoring order.

    Words are compared on a few hash bits, so collisions can only cause false positives.
    """
    row_offsets = np.arange(len(regions))[:, None] * _MARKS_PER_REGION
    bitmap = np.zeros(len(regions) * _MARKS_PER_REGION, bool)
    bitmap[row_offsets + (regions.view(np.int64) & (_MARKS_PER_REGION - 1))] = True
    is_present = bitmap.take(
        row_offsets + (passages.view(np.int64) & (_MARKS_PER_REGION - 1))
    )
    is_present &= passages != 0
    positions = np.arange(1, passages.shape[1] + 1)
    run_lengths = positions - np.maximum.accumulate(positions * ~is_present, axis=1)
    threshold = (
        min(criteria.min_overlap, criteria.min_overlap_with_answer) - _OVERLAP_TOLERANCE
    )
    meets_overlap = (weights * is_present).sum(axis=1) >= threshold * weights.sum(
        axis=1
    )
    return meets_overlap | (run_lengths.max(axis=1) >= criteria.min_run)


def _context_regions(chunks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return chunks.take(windows[:, None] + _CONTEXT_OFFSETS, axis=0).reshape(
        len(windows), -1
    )


class _LeakDetector:
    """Splits one benchmark shard into passages and searches document batches for them."""

    def __init__(self, items: pa.Table, space: LatentSpace, criteria: LeakCriteria):
        self._space, self._criteria = space, criteria
        self._item_ids = items["item_id"].combine_chunks()
        words = tokenize_words(items["text"].combine_chunks())
        answers = tokenize_words(items["answer"].combine_chunks())
        self._item_words = words.counts
        self._answers = [
            (
                answers.of_text(item)
                if answer_length
                else words.of_text(item)[-_CLOSING_WORDS:]
            )
            for item, answer_length in enumerate(answers.counts)
        ]

        # Passages start at every stride, except the last, which is aligned to the end of the item.
        last_start = np.maximum(words.counts - PASSAGE_WORDS, 0)
        counts = (1 - -last_start // _WINDOW_STRIDE) * (
            words.counts >= max(1, criteria.min_words)
        )
        self._items = np.repeat(np.arange(len(counts)), counts)
        starts = np.minimum(
            _WINDOW_STRIDE * concat_ranges(np.zeros_like(counts), counts),
            last_start[self._items],
        )
        lengths = np.minimum(words.counts, PASSAGE_WORDS)[self._items]
        self._passages = np.zeros((len(starts), PASSAGE_WORDS), np.uint64)
        self._passages[np.arange(PASSAGE_WORDS) < lengths[:, None]] = words.hashes[
            concat_ranges(words.offsets[self._items] + starts, lengths)
        ]
        self._weights = space.weights(self._passages)
        self._bars = (criteria.min_cosine * np.sqrt(lengths / PASSAGE_WORDS)).astype(
            np.float32
        )
        self._directions = l2_normalize(space.embed(self._passages)).T.copy()
        self._runs = NgramIndex(self._passages, criteria.min_run)

        # In a script without spaces, an item's first and last word may merge with their neighbours.
        has_ngram = (counts > 0) & (words.counts - 2 >= criteria.min_run)
        short_items = np.flatnonzero((words.counts > 0) & ~has_ngram).tolist()
        self._short = {
            item: (join_words(words, item), join_words(answers, item))
            for item in short_items
        }
        self._phrases = PhraseIndex(
            {item: text for item, (text, _) in self._short.items()}
        )

    def leaks(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize_words(batch["text"])
        chunks, doc_offsets = to_padded_rows(words, _WINDOW_STRIDE, margin=2)
        best_matches: dict[tuple[int, int], tuple] = {}
        for window, passage, cosine, overlap, is_leak in self._overlapping(chunks):
            doc = int(np.searchsorted(doc_offsets, window, "right")) - 1
            item = self._items[passage]
            word_offset = (window - doc_offsets[doc]) * _WINDOW_STRIDE
            answer_found = self._answer_follows(words, doc, word_offset, item)
            if (is_leak or answer_found) and (
                (doc, item) not in best_matches or overlap > best_matches[doc, item][2]
            ):
                best_matches[doc, item] = (word_offset, cosine, overlap, answer_found)
        for doc, item, word_offset, answer_found in self._short_leaks(words):
            best_matches.setdefault((doc, item), (word_offset, 1.0, 1.0, answer_found))

        doc_indices, item_indices = (
            np.array(list(best_matches), np.int64).reshape(-1, 2).T
        )
        fields = [
            ("word", "i8"),
            ("cosine", "f8"),
            ("overlap", "f8"),
            ("answer_found", "?"),
        ]
        match_details = np.array(list(best_matches.values()), fields)
        return pa.record_batch(
            {
                **{name: batch[name].take(doc_indices) for name in DOCUMENT_KEY},
                "item_id": self._item_ids.take(item_indices),
                **{name: match_details[name].copy() for name, _ in fields},
            }
        )

    def _short_leaks(self, words: Words) -> Iterator[tuple[int, int, int, bool]]:
        """Yield ``(doc, item, word_offset, answer_found)`` for exact matches of short items."""
        criteria = self._criteria
        for doc, word_offset, item, suffix in self._phrases.find(words):
            question, answer = self._short[item]
            item_text = f"{question} {answer}" if answer else question
            n_words = item_text.count(" ") + 1
            meets_min_length = (
                n_words >= criteria.min_words
                or len(item_text) >= criteria.min_characters
            )
            if meets_min_length or (
                len(words.of_text(doc)) == n_words
                and join_words(words, doc) == item_text
            ):
                answer_found = not answer or begins_within(
                    answer, PASSAGE_WORDS, suffix
                )
                has_passages = self._item_words[item] >= criteria.min_words
                if (
                    answer_found
                    or has_passages
                    or len(question) >= _LONG_QUESTION_THRESHOLD
                ):
                    yield doc, item, word_offset, answer_found

    def _answer_follows(
        self, words: Words, doc: int, word_offset: int, item: int
    ) -> bool:
        """Check for the answer between the start of a window's context and the item's likely end."""
        answer = self._answers[item]
        stop = word_offset + 2 * PASSAGE_WORDS + self._item_words[item] + len(answer)
        return (
            answer.tobytes()
            in words.of_text(doc)[max(0, word_offset - _WINDOW_STRIDE) : stop].tobytes()
        )

    def _overlapping(
        self, chunks: np.ndarray
    ) -> Iterator[tuple[int, int, float, float, bool]]:
        """Yield possible leaks with their overlap and whether they qualify without the answer."""
        criteria = self._criteria
        for windows, passages, cosines in self._promising(chunks):
            regions = _context_regions(chunks, windows)
            weights = self._weights[passages]
            lcs_weights = weighted_lcs(self._passages[passages], weights, regions)
            overlaps = np.round((lcs_weights / weights.sum(axis=1)).astype(float), 4)
            is_excerpt = (
                longest_common_run(self._passages[passages], regions)
                >= criteria.min_run
            )
            is_leak = is_excerpt | (overlaps >= criteria.min_overlap)
            is_possible_leak = is_leak | (overlaps >= criteria.min_overlap_with_answer)
            columns = (
                windows,
                passages,
                np.round(cosines.astype(float), 4),
                overlaps,
                is_leak,
            )
            yield from zip(*(values[is_possible_leak].tolist() for values in columns))

    def _promising(self, chunks: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Filter candidates with :func:`passes_overlap_prefilter` and batch them for alignment."""
        buffer, n_buffered = [], 0
        for windows, passages, cosines in self._candidates(chunks):
            words = self._passages[passages]
            weights = self._weights[passages]
            regions = _context_regions(chunks, windows)
            selected = np.flatnonzero(
                passes_overlap_prefilter(words, weights, regions, self._criteria)
            )
            if len(selected):
                buffer.append(
                    (windows[selected], passages[selected], cosines[selected])
                )
                n_buffered += len(selected)
            if 2 * n_buffered >= _CANDIDATES_PER_BATCH:
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer, n_buffered = [], 0
        if buffer:
            yield tuple(map(np.concatenate, zip(*buffer)))

    def _candidates(self, chunks: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of ``(windows, passages, cosines)`` matched by similarity or by n-gram.

        A window is identified by the index of its first chunk.
        """
        non_empty = chunks[:, 0] != 0
        # A text's last chunk starts a window only if it is also the first.
        is_window_start = non_empty & (np.roll(non_empty, -1) | ~np.roll(non_empty, 1))
        batch_size = max(64, _COSINES_PER_BATCH // max(512, len(self._passages)))
        for offset in range(0, len(chunks) - 1, batch_size):
            embeddings = self._space.embed(chunks[offset : offset + batch_size + 1])
            windows = np.flatnonzero(
                is_window_start[offset : offset + len(embeddings) - 1]
            )
            embeddings = (embeddings[:-1] + embeddings[1:]).take(windows, axis=0)
            cosines = l2_normalize(embeddings) @ self._directions
            is_candidate = cosines >= self._bars
            for rows, passages in self._quoting(chunks, offset + windows):
                is_candidate[rows, passages] = True
            hits = np.flatnonzero(is_candidate)
            for start in range(0, len(hits), _CANDIDATES_PER_BATCH):
                batch_hits = hits[start : start + _CANDIDATES_PER_BATCH]
                rows, passages = np.divmod(batch_hits, len(self._passages))
                yield offset + windows[rows], passages, cosines.ravel()[batch_hits]

    def _quoting(
        self, chunks: np.ndarray, windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield indices into ``windows`` and the passages that share an n-gram with their context.

        ``windows`` must be sorted in ascending order.
        """
        if not len(windows):
            return
        first = windows[0] + _CONTEXT_OFFSETS[0]
        last = windows[-1] + _CONTEXT_OFFSETS[-1]
        region_starts = (windows - windows[0]) * _WINDOW_STRIDE
        region_ends = region_starts + len(_CONTEXT_OFFSETS) * _WINDOW_STRIDE
        for starts, length, passages in self._runs.find(
            chunks[first : last + 1].ravel()
        ):
            first_regions = np.searchsorted(region_ends, starts + length)
            counts = np.searchsorted(region_starts, starts, "right") - first_regions
            yield concat_ranges(first_regions, counts), np.repeat(passages, counts)
