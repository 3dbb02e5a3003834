"""Tests for secret scanning. All keys and passwords here are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skytally.llm.jobs import secret_findings
from skytally.llm.secret_scan import peak_entropy, scan_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows

# kind -> (pattern, capture group, minimum length)
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
TEXT_FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "APIKEY",
    "ſecret",
    ": ",
    "=",
    '"',
    " ",
    "\n",
    "😀",
    "é",
]
TEXT_FRAGMENTS += ["AKIA", "Q7X2M9P4", "09af3c5b77e1", "x", "token=", "secret: "]
NON_SECRET_TEXTS = [
    "a" * 9 + "B" * 40,
    "Donaudampfschifffahrtsgesellschaftskapitaen",
    "AbstractSingletonProxyFactoryBean2",
    "org/questions/48213/how-to-fix-my-jumpy-windows",
    "MAXIMUM_NUMBER_OF_JOBS_WAITING",
    "3F2504E0-4F89-41D3-9A0C-0305E82C3301",
    "sha256-q8Zr2LmX0vB7kYt5NcW1uHs9JdF4gPa3",
    "q8Zr2LmX0vB7kYt5NcW1uHs9EXAMPLE",
    "31415926535897932384626433832795",
]


def get_spans(row: dict, by_entropy: bool) -> list[tuple]:
    spans = [
        span for span in row["secrets"] if (span["kind"] == "entropy") == by_entropy
    ]
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token: token: abcdefg",
        "token=" + "ab" * 12,
        "😀 passwd=123456 " * 3000,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, (None, texts[-2]), (None, texts[-2])]), "secrets"
    )
    scanned_df = scan_secrets(docs_df)
    rows = collect_dicts(scanned_df)
    for row in rows:
        expected = sorted(
            (match.start(group), order, kind, match.end(group))
            for order, (kind, (pattern, group, min_length)) in enumerate(
                REFERENCE_PATTERNS.items()
            )
            for match in re.finditer(pattern, row["text"] or "")
            if len(match[group]) >= min_length
        )
        assert get_spans(row, False) == [
            (kind, start, end) for start, _, kind, end in expected
        ]
    assert len(rows) == len(texts) + 2
    assert {
        span["kind"] for row in rows for span in row["secrets"]
    } >= REFERENCE_PATTERNS.keys()
    assert not re.search("Exchange|Python|MapInArrow", get_physical_plan(scanned_df))


def test_secret_findings_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = ["😀 Token: '" + "ab" * 12, "password=12345 passwd=123456", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (0, 1, 0, 1, "assign:2:34,hex:10:34"),
        (1, 1, 0, 0, "assign:15:28"),
        (2, 0, 0, 0, ""),
    ]
    assert sorted(
        collect_rows(secret_findings(spark, str(tmp_path)).drop("n_entropy"))
    ) == [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in expected
    ]


def test_peak_entropy_matches_naive_sliding_window(spark):
    def entropy(window: str) -> float:
        return -sum(n / 8 * math.log2(n / 8) for n in Counter(window).values())

    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdef"[: 1 + n % 6], k=n % 40)) for n in range(240)]
    peaks_df = documents(spark, texts).select(
        "text", peak_entropy(F.col("text"), "abcdef", 8).alias("bits")
    )
    for text, bits in collect_rows(peaks_df):
        expected = max(
            (entropy(text[i : i + 8]) for i in range(len(text) - 7)), default=None
        )
        assert bits == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits,
    ],
)
def test_detects_padded_random_keys_for_each_alphabet(spark, alphabet):
    rng = random.Random(3)
    keys = ["A" * 60 + "".join(rng.choices(alphabet, k=40)) for _ in range(100)]
    rows = collect_dicts(
        scan_secrets(documents(spark, [f"é😀 {key}." for key in keys]))
    )
    assert sum(get_spans(row, True) == [("entropy", 3, 103)] for row in rows) >= 98


@pytest.mark.parametrize(
    ("prefix", "alphabet", "lengths", "least"),
    [
        ("", string.ascii_letters + string.digits + "+/", [20, 21, 22, 23], 0.9),
        ("", "0123456789ABCDEF", [20, 21, 22, 23], 0.95),
        ("sk_", "0123456789ABCDEF", [32], 0.98),
    ],
    ids=["short base64", "short hex", "prefixed hex"],
)
def test_detects_short_and_prefixed_keys(spark, prefix, alphabet, lengths, least):
    rng = random.Random(4)
    keys = [
        prefix + "".join(rng.choices(alphabet, k=rng.choice(lengths)))
        for _ in range(400)
    ]
    rows = collect_dicts(scan_secrets(documents(spark, [f"é {key}" for key in keys])))
    n_detected = sum(
        get_spans(row, True) == [("entropy", 2, len(row["text"]))] for row in rows
    )
    assert n_detected >= least * len(keys)


def test_entropy_scan_ignores_repetitive_strings_and_digit_runs(spark):
    docs_df = documents(spark, ["aB3" * 7, "x_31415926535897932384626433832795"])
    assert not any(get_spans(row, True) for row in collect_dicts(scan_secrets(docs_df)))


def test_allow_list_suppresses_entropy_false_positives(spark):
    docs_df = documents(spark, NON_SECRET_TEXTS)
    assert not any(get_spans(row, True) for row in collect_dicts(scan_secrets(docs_df)))
    assert (
        sum(
            bool(get_spans(row, True))
            for row in collect_dicts(scan_secrets(docs_df, allow_list=()))
        )
        >= 4
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).count() == 0
