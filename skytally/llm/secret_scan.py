"""Detect credentials by regex patterns and sliding-window entropy, using only SQL functions.

Any long run of characters used in keys is a candidate. Runs within it are scored separately for
each character class, because random hex cannot reach the entropy of random Base64. A window slides
over each run, and the Shannon entropy is updated incrementally from the counts of the incoming and
outgoing characters. The scan is a single projection and requires no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.expressions import let, find_regex_matches

ENTROPY_KIND = "entropy"


@dataclass(frozen=True)
class SecretPattern:
    """Regex for a known secret format. Capture ``group`` holds the secret and must end the match.

    The reported span covers only the secret, or also its matched prefix if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


@dataclass(frozen=True)
class CharacterClass:
    """Entropy threshold for strings drawn from ``alphabet``.

    A string is flagged if any ``window`` consecutive characters reach ``min_bits`` per character.
    Shorter strings, down to the smallest window of any class, are scored as a whole. Their
    threshold scales with the logarithm of their length, as the maximum possible entropy does.
    """

    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Each threshold is slightly below the entropy of a random window of that class.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=24, min_bits=3.0),
    CharacterClass(string.ascii_uppercase + string.digits, window=20, min_bits=3.5),
    CharacterClass(string.ascii_lowercase + string.digits, window=20, min_bits=3.5),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=24, min_bits=4.0
    ),
)

# High-entropy false positives. These patterns apply to candidates and to the runs within them.
ALLOW_LIST = (
    # Words, names and paths, optionally followed by numbers
    r"^(?:[A-Z]?[a-z]{2,}+|[0-9]++(?![a-z])|[+/_-])++$",
    # Uppercase constants
    r"^[A-Z_-]++[0-9]*+$",
    # UUIDs
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Integrity digests of packages and scripts
    r"^sha(?:1|256|384|512)-",
    # Documentation placeholders and sequential letters or digits
    r"(?i)example|placeholder|dummy|xxxxxx|abcdefgh|0123456789",
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``, with the ``kind``, ``start`` and ``end`` of every finding in ``text``.

    Offsets are zero-based code point positions, and the end is exclusive. Findings may overlap.
    They are sorted by start, then by position in ``rules``, with ``entropy`` findings last. Only
    entropy findings have ``bits`` (peak entropy per character) and are subject to the allow list.

    Null or empty text has no findings. Each row is scanned independently, including duplicates.
    Other columns are preserved, and an existing ``secrets`` column is replaced.
    """
    text = F.col("text")
    spans = [_find_pattern_spans(text, rule, order) for order, rule in enumerate(rules)]
    if classes:
        spans.append(
            _find_high_entropy_spans(text, classes, allow_list, order=len(rules))
        )
    findings = F.sort_array(F.concat(*spans))
    return docs.withColumn(
        "secrets", F.transform(findings, lambda span: span.dropFields("order"))
    )


def peak_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy over all sliding windows, in bits per character.

    The result is null for strings shorter than ``window``. All characters must be in ``alphabet``.
    """
    # Entropy is log2(window) - weight / window, where weight sums c * log2(c) over the counts.
    weights = [0.0] + [count * math.log2(count) for count in range(1, window + 2)]
    weight_deltas = F.lit(
        [after - before for before, after in zip(weights, weights[1:])]
    )

    def make_state(counts: Column, weight: Column, min_weight: Column) -> Column:
        return F.struct(
            counts.alias("counts"), weight.alias("weight"), min_weight.alias("lowest")
        )

    def find_min_weight(symbols: Column) -> Column:
        def slide_window(state: Column, pos: Column) -> Column:
            counts = state["counts"]
            incoming = symbols[pos]
            outgoing = F.get(symbols, pos - window)
            removed = F.when(
                pos >= window, weight_deltas[counts[outgoing] - 1]
            ).otherwise(0.0)
            added = weight_deltas[
                counts[incoming] - incoming.eqNullSafe(outgoing).cast("int")
            ]
            weight = state["weight"] - removed + added
            new_counts = F.transform(
                counts,
                lambda count, symbol: (
                    count
                    + (symbol == incoming).cast("int")
                    - symbol.eqNullSafe(outgoing).cast("int")
                ),
            )
            min_weight = F.when(pos >= window - 1, F.least(state["lowest"], weight))
            return make_state(new_counts, weight, min_weight)

        initial = make_state(
            F.array_repeat(F.lit(0), len(alphabet)),
            F.lit(0.0),
            F.lit(None).cast("double"),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial, slide_window
        )["lowest"]

    symbols = F.transform(
        F.split(value, ""), lambda char: F.position(char, F.lit(alphabet)) - 1
    )
    entropy = math.log2(window) - let(symbols, find_min_weight) / window
    return F.when(F.length(value) >= window, entropy)


def _shannon_entropy(value: Column) -> Column:
    """Return the Shannon entropy of a non-empty string, in bits per character."""

    def add_term(acc: Column, char: Column) -> Column:
        probability = 1 - F.length(F.replace(value, char)) / F.length(value)
        return acc - probability * F.log2(probability)

    return F.aggregate(F.array_distinct(F.split(value, "")), F.lit(0.0), add_term)


def _make_span(
    kind: str, order: int, value: Column, end: Column, bits: Column
) -> Column:
    return F.struct(
        (end - F.length(value)).alias("start"),
        F.lit(order).alias("order"),
        end.alias("end"),
        F.lit(kind).alias("kind"),
        bits.cast("double").alias("bits"),
    )


def _find_pattern_spans(text: Column, rule: SecretPattern, order: int) -> Column:
    def extract_secret(match: Column) -> Column:
        full_match = match["value"]
        return (
            F.regexp_extract(full_match, rule.pattern, rule.group)
            if rule.group
            else full_match
        )

    def to_span(match: Column) -> Column:
        span_text = match["value"] if rule.whole_match else extract_secret(match)
        return _make_span(rule.kind, order, span_text, match["end"], F.lit(None))

    matches = find_regex_matches(text, rule.pattern)
    valid_matches = F.filter(
        matches, lambda m: F.length(extract_secret(m)) >= rule.min_length
    )
    return F.transform(valid_matches, to_span)


def _find_high_entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    order: int,
) -> Column:
    min_window = min(char_class.window for char_class in classes)
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)

    def build_run_pattern(alphabet: str) -> str:
        return f"[{re.escape(alphabet)}]{{{min_window},}}"

    def is_suspect(value: Column) -> Column:
        return ~value.rlike(allow_pattern) if allow_pattern else F.lit(True)

    def score_run(run: Column, char_class: CharacterClass) -> Column:
        length = F.least(F.length(run), F.lit(char_class.window))
        bits = F.coalesce(
            peak_entropy(run, char_class.alphabet, char_class.window),
            _shannon_entropy(run),
        )
        threshold = F.round(
            char_class.min_bits * F.log(float(char_class.window), length), 6
        )
        return let(
            F.round(bits, 6), lambda entropy: F.when(entropy >= threshold, entropy)
        )

    def score_runs(value: Column, char_class: CharacterClass) -> Column:
        runs = F.regexp_extract_all(
            value, F.lit(build_run_pattern(char_class.alphabet)), 0
        )
        return F.transform(
            F.filter(runs, is_suspect), lambda run: score_run(run, char_class)
        )

    def to_span(match: Column) -> Column:
        value = match["value"]
        bits = F.array_max(
            F.concat(*(score_runs(value, char_class) for char_class in classes))
        )
        return _make_span(
            ENTROPY_KIND, order, value, match["end"], F.when(is_suspect(value), bits)
        )

    characters = "".join(
        sorted({char for char_class in classes for char in char_class.alphabet})
    )
    candidates = find_regex_matches(text, build_run_pattern(characters))
    return F.filter(
        F.transform(candidates, to_span), lambda span: span["bits"].isNotNull()
    )
