"""Tests for the suffix automaton and license scanning."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.automaton import SuffixAutomaton
from skytally.llm.license_texts import NOTICES, verbatim_template
from skytally.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

SEQUENCE_STRATEGY = st.lists(st.integers(0, 2), max_size=12)
MIT = next(notice.text for notice in NOTICES if notice.label == "mit")
LGPL = next(notice.text for notice in NOTICES if notice.label == "lgpl")
# License notices modified for testing.
REWORDED_MIT = MIT.replace("any person", "ANYBODY at all").replace(
    " and associated", "\n * or related"
)
FRAGMENTED_MIT = f" {generate_text(3, 30)} ".join(re.findall(r"(?:\S+ ){8}", MIT))
CASES = {
    "quoted": f"{generate_text(1, 20)} {MIT} {generate_text(2, 20)}",
    "reworded": REWORDED_MIT,
    "scattered": FRAGMENTED_MIT,
    "backwards": " ".join(reversed(re.findall(r"(?:\S+ ){8}", MIT))),
    "twice": f"{MIT} {MIT}",
    "lesser": LGPL,
    "long": generate_text(4, 200_000) + " (CC-BY-NC)",
    "ends with a half": "under the Apache",
    "begins with the other": "License.",
}


@given(sequences=st.lists(SEQUENCE_STRATEGY, max_size=4), text=SEQUENCE_STRATEGY)
@settings(deadline=None, database=None, max_examples=300)
def test_matching_statistics_and_positions_match_brute_force(sequences, text):
    def find_occurrences(pattern):
        return [
            (index, end)
            for index, sequence in enumerate(sequences)
            for end in range(len(pattern), len(sequence) + 1)
            if pattern and sequence[end - len(pattern) : end] == pattern
        ]

    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        assert length == max(
            (n for n in range(end + 1) if find_occurrences(text[end - n : end])),
            default=0,
        )
        assert automaton.places[state] == find_occurrences(text[end - length : end])


@pytest.fixture(scope="module")
def spans(spark):
    results = collect_dicts(scan_licenses(documents(spark, list(CASES.values()))))
    return {list(CASES)[row["doc_id"]]: row["spans"] for row in results}


def test_verbatim_notice_yields_one_span_with_full_coverage(spans):
    last_word = 19 + len(re.findall(r"\w+", MIT))
    assert [tuple(span.values()) for span in spans["quoted"]] == [
        (20, last_word, "MIT grant", "mit", 1.0)
    ]
    assert [span["coverage"] for span in spans["twice"]] == [1.0, 1.0]


def test_matches_are_chained_across_changed_words(spans):
    n_words = len(re.findall(r"\w+", MIT))
    assert [(span["label"], span["coverage"]) for span in spans["reworded"]] == [
        ("mit", (n_words - 4) / n_words)
    ]


def test_matches_far_apart_or_out_of_order_are_not_chained(spans):
    assert spans["scattered"] == spans["backwards"] == []


def test_notice_is_not_misclassified_as_similar_license(spans):
    assert [span["label"] for span in spans["lesser"]] == ["lgpl", "lgpl"]


def test_scans_long_texts_fully_without_crossing_document_boundaries(spans):
    assert [(span["first_word"], span["label"]) for span in spans["long"]] == [
        (200_000, "cc-by"),
        (200_000, "cc-by-nc"),
    ]
    assert spans["ends with a half"] == spans["begins with the other"] == []


def test_finds_all_occurrences_of_overlapping_phrases(spark):
    rng = random.Random(1)
    phrases = ["a", "a b", "a b a", "b a b a b", "c c"]
    texts = [rng.choices("abcd", k=rng.randrange(30)) for _ in range(200)]
    docs_df = documents(spark, ["-".join(text).upper() for text in texts])
    for row in collect_dicts(
        scan_licenses(docs_df, [verbatim_template(text, "any") for text in phrases])
    ):
        text = texts[row["doc_id"]]
        expected = [
            (start, phrase)
            for start in range(len(text))
            for phrase in phrases
            if text[start : start + len(phrase.split())] == phrase.split()
        ]
        assert [
            (span["first_word"], span["template"]) for span in row["spans"]
        ] == expected


def test_scans_edge_case_rows_without_shuffle(spark):
    rows = [*EDGE_CASE_TEXTS, (None, "mit license"), (None, "mit license")]
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows), "spans", "n_words")
    )
    results = collect_dicts(scanned_df)
    assert [row["n_words"] for row in results] == [0, 0, 0, 1, 0, 1, 7, 1, 2, 2]
    assert [len(row["spans"]) for row in results] == [0] * len(EDGE_CASE_TEXTS) + [1, 1]
    assert "Exchange" not in get_physical_plan(scanned_df)
    assert collect_dicts(scan_licenses(documents(spark, [None])))[0]["spans"] == []
    assert scan_licenses(documents(spark, [])).count() == 0
