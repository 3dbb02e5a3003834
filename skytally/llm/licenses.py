"""Detect licence names and notices, including reworded ones, with a generalised suffix automaton.

Each text is streamed through a single automaton built from all templates, which gives the longest
template match ending at each word. Long matches that appear in the same order in the text and a
template are chained, and the fraction of the template a chain covers is its confidence score. The
scan is map-only and needs no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skytally.llm.automaton import SuffixAutomaton
from skytally.llm.license_texts import TEMPLATES, LicenseTemplate
from skytally.llm.tasks import Batches, slice_batches
from skytally.llm.words import (
    SPLIT_ON_NON_ALPHANUMERICS,
    GOLDEN_GAMMA,
    Words,
    split_words,
)

_SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "template": pa.string(),
        "label": pa.string(),
        "coverage": pa.float64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "spans": pa.list_(_SPAN_TYPE)}
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_match: int = 4,
    max_gap: int = 12,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Scan each row's full ``text`` and return its ``doc_id``, ``n_words`` and licence ``spans``.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. Each span
    has zero-based ``first_word`` and ``last_word`` positions, a ``template``, a ``label`` and the
    template ``coverage``. A span is either a full match of a verbatim template, or a chain of
    matches of at least ``min_match`` words each, at most ``max_gap`` words apart, with coverage of
    at least ``min_coverage``. Spans may overlap and are sorted by their fields.

    Null or empty texts have no words and no spans. Every input row produces one output row,
    including duplicates and rows with a null ID. Other columns are ignored.
    """
    scanner = _LicenseScanner(templates, min_match, max_gap, min_coverage)

    def scan_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words = split_words(batch["text"], SPLIT_ON_NON_ALPHANUMERICS)
            spans = pa.array(scanner.spans(words), pa.list_(_SPAN_TYPE))
            yield pa.record_batch(
                [batch["doc_id"], words.counts, spans], schema=_RESULT_SCHEMA
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(scan_partition, from_arrow_schema(_RESULT_SCHEMA))


class _MatchChain(NamedTuple):
    """A chain of matches against one template. ``end`` and ``template_end`` are exclusive."""

    covered: int
    start: int
    end: int
    template_end: int


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        self._templates = templates
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        texts = pa.array([template.text for template in templates], pa.string())
        words = split_words(texts, SPLIT_ON_NON_ALPHANUMERICS)
        self._lengths = words.counts.tolist()
        if not all(self._lengths):
            raise ValueError("every template needs at least one word")
        self._automaton = SuffixAutomaton(
            [words.of_text(i).tolist() for i in range(len(texts))]
        )
        is_verbatim = np.array([template.verbatim for template in templates], bool)
        self._pairs = _HashFilter(_bigram_hashes(words.hashes))
        self._openers = _HashFilter(words.hashes[words.offsets[:-1][is_verbatim]])

    def spans(self, words: Words) -> list[list[tuple]]:
        grouped_matches: dict[tuple[int, int], list[_MatchChain]] = defaultdict(list)
        for text_idx, start, stop in self._promising_runs(words):
            run = words.hashes[start:stop].tolist()
            for template_idx, match in self._matches(
                run, start - int(words.offsets[text_idx])
            ):
                grouped_matches[text_idx, template_idx].append(match)

        spans: list[list[tuple]] = [[] for _ in words.counts]
        for (text_idx, template_idx), matches in grouped_matches.items():
            template = self._templates[template_idx]
            for chain in (
                matches if template.verbatim else _chain_matches(matches, self._max_gap)
            ):
                if (
                    coverage := chain.covered / self._lengths[template_idx]
                ) >= self._min_coverage:
                    span = (
                        chain.start,
                        chain.end - 1,
                        template.name,
                        template.label,
                        coverage,
                    )
                    spans[text_idx].append(span)
        return [sorted(text_spans) for text_spans in spans]

    def _promising_runs(self, words: Words) -> Iterable[tuple[int, int, int]]:
        """Return the candidate word runs that may contain a match, as (text index, start, stop).

        A match cannot span a bigram that appears in no template, so texts are split there. A run
        only needs scanning if it has at least ``min_match`` words or contains the first word of a
        verbatim template.
        """
        may_continue = np.zeros(len(words.hashes) + 1, bool)
        may_continue[1:-1] = self._pairs.may_hold(_bigram_hashes(words.hashes))
        may_continue[words.offsets] = False
        boundaries = np.flatnonzero(~may_continue)
        verbatim_starts = np.flatnonzero(self._openers.may_hold(words.hashes))
        runs = np.union1d(
            np.flatnonzero(np.diff(boundaries) >= self._min_match),
            np.searchsorted(boundaries, verbatim_starts, "right") - 1,
        )
        text_indices = np.searchsorted(words.offsets, boundaries[runs], "right") - 1
        return zip(
            text_indices.tolist(),
            boundaries[runs].tolist(),
            boundaries[runs + 1].tolist(),
        )

    def _matches(
        self, run: list[int], word_offset: int
    ) -> Iterator[tuple[int, _MatchChain]]:
        """Yield (template index, match) pairs found in ``run``.

        Verbatim templates must match in full. Other templates yield their maximal matches of at
        least ``min_match`` words.
        """
        statistics = list(self._automaton.matching_statistics(run))
        for position, (state, length) in enumerate(statistics, 1):
            end = word_offset + position
            for template_idx, full_length in self._automaton.endings[state]:
                if full_length <= length and self._templates[template_idx].verbatim:
                    yield template_idx, _MatchChain(
                        full_length, end - full_length, end, full_length
                    )
            can_extend = position < len(run) and statistics[position][1] > length
            if length >= self._min_match and not can_extend:
                for template_idx, template_end in self._automaton.places[state]:
                    if not self._templates[template_idx].verbatim:
                        yield template_idx, _MatchChain(
                            length, end - length, end, template_end
                        )


def _chain_matches(matches: Sequence[_MatchChain], max_gap: int) -> list[_MatchChain]:
    """Chain matches in text order and return the highest-coverage chain for each start position."""
    best_by_start: dict[int, _MatchChain] = {}
    active_chains: list[_MatchChain] = []
    for match in matches:
        active_chains = [
            chain for chain in active_chains if match.start - chain.end <= max_gap
        ]
        candidates = [match]
        for chain in active_chains:
            template_advance = match.template_end - chain.template_end
            gain = min(match.covered, template_advance, match.end - chain.end)
            if gain > 0 and template_advance - match.covered <= max_gap:
                candidates.append(
                    match._replace(covered=chain.covered + gain, start=chain.start)
                )
        longest = max(candidates)
        active_chains.append(longest)
        best_by_start[longest.start] = max(
            longest, best_by_start.get(longest.start, longest)
        )
    return list(best_by_start.values())


def _bigram_hashes(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1] * GOLDEN_GAMMA + hashes[1:]


class _HashFilter:
    """A single-hash Bloom filter with about 1 in 250 false positives and no false negatives."""

    def __init__(self, hashes: np.ndarray):
        bits = min(max(len(hashes).bit_length() + 8, 18), 26)
        self._shift = 64 - bits
        self._taken = np.zeros(1 << bits, bool)
        self._taken[hashes >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self._taken.take((hashes >> self._shift).view(np.int64))
