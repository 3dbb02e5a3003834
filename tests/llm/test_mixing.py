"""Tests for mixing data sources according to target weights."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from skytally.llm import mixing
from tests.llm.support import collect_dicts, with_conflicting_columns
from tests.support import create_dataframe

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
RNG = random.Random(1)
SIZES = {doc_id: RNG.choice([1, 5, 40]) for doc_id in range(3000)}
ROWS = [(i, "hot" if i % 3 else f"s{i % 2}", "w " * size) for i, size in SIZES.items()]
RECIPE = mixing.MixConfig(
    mixing.fixed_weights({"hot": 8, "s0": 1, "s1": 2.5}), share=1.2, fan_in=16
)


@pytest.fixture(scope="module")
def plan(spark):
    return collect_dicts(
        mixing.plan_mix(create_dataframe(spark, ROWS, DOCUMENT_SCHEMA), RECIPE)
    )


def test_each_source_is_within_half_a_document_of_target_size(plan):
    words_by_target = Counter()
    for entry in plan:
        words_by_target[entry["target"]] += entry["copies"] * entry["size"]
    assert sum(words_by_target) == pytest.approx(1.2 * sum(SIZES.values()))
    assert len(words_by_target) == 3 and all(
        abs(n_words - target) <= 20 for target, n_words in words_by_target.items()
    )


def test_sampling_rate_is_independent_of_document_length(plan):
    copies = defaultdict(list)
    for entry in (entry for entry in plan if entry["source"] == "hot"):
        copies[entry["size"], entry["target"] / entry["source_size"]].append(
            entry["copies"]
        )
    for (_, rate), counts in copies.items():
        assert set(counts) == {1, 2} and sum(counts) / len(counts) == pytest.approx(
            rate, abs=0.06
        )


def test_plan_depends_on_seed_but_not_partitioning(spark, plan):
    def get_copy_counts(entries):
        return {entry["doc_id"]: entry["copies"] for entry in entries}

    shuffled_df = create_dataframe(spark, ROWS[::-1], DOCUMENT_SCHEMA).repartition(5)
    assert get_copy_counts(
        collect_dicts(mixing.plan_mix(shuffled_df, RECIPE))
    ) == get_copy_counts(plan)
    assert get_copy_counts(
        collect_dicts(mixing.plan_mix(shuffled_df, replace(RECIPE, seed=1)))
    ) != get_copy_counts(plan)


def test_redistributes_excess_budget_from_capped_sources(spark):
    # In code point order the weights are B=3, a=1, b=2, é=3, null=1; the budget is 300 words. B is capped
    # immediately and é is empty, so their excess pushes b to its cap. a and null split the remaining 140.
    sizes = {"a": 70, "B": 10, None: 50, "é": 0, "b": 70}
    rows = [(i, source, "w\t" * size) for i, (source, size) in enumerate(sizes.items())]
    config = mixing.MixConfig(mixing.cycling_weights((3, 1, 2)), share=1.5)
    plan_rows = collect_dicts(
        mixing.plan_mix(create_dataframe(spark, rows, DOCUMENT_SCHEMA), config)
    )
    targets = {entry["source"]: entry["target"] for entry in plan_rows}
    assert targets == pytest.approx({"B": 20, "a": 70, "b": 140, "é": 0, None: 70})


def test_distributes_copies_across_duplicate_rows(spark):
    rows = [(1, "a", "one two")] * 10 + [(None, "a", None), (2, "a", " \n")]
    config = mixing.MixConfig(mixing.fixed_weights({}, others=1), share=1.5)
    plan_df = mixing.plan_mix(create_dataframe(spark, rows, DOCUMENT_SCHEMA), config)
    actual = Counter(
        (row["doc_id"], row["copies"])
        for row in collect_dicts(mixing.copies_per_row(plan_df))
    )
    assert actual == {(1, 2): 5, (1, 1): 5, (None, 0): 1, (2, 0): 1}


def test_upsamples_full_rows_with_conflicting_column_names(spark):
    long_text = "word " * 100_000
    rows = [
        (1, "a", long_text),
        (None, None, "x y"),
        (2, "a", ""),
        (3, "unweighted", "z"),
    ]
    rows += [(4, "a", "again")] * 3 + [(4, "a", "same id")]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, rows, DOCUMENT_SCHEMA),
        "copies",
        "size",
        "fingerprint",
        "a.b",
    )
    mixed_df = mixing.mix_sources(
        docs_df, mixing.MixConfig(mixing.fixed_weights({"a": 1, None: 1}), share=9)
    )
    assert mixed_df.columns == docs_df.columns
    mixed_rows = collect_dicts(mixed_df)
    assert Counter(row["text"] for row in mixed_rows) == {
        long_text: 2,
        "x y": 2,
        "again": 6,
        "same id": 2,
    }
    assert all(row["copies"] == [("own", "copies")] for row in mixed_rows)


def test_empty_input_returns_no_rows(spark):
    config = mixing.MixConfig(mixing.cycling_weights((1,)))
    assert (
        mixing.mix_sources(create_dataframe(spark, [], DOCUMENT_SCHEMA), config).count()
        == 0
    )
