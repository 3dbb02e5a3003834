"""Tests that broadcast, Bloom-filtered and shuffle joins return the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skytally.llm.sieve import drop_matches, fetch_matches, split_by_key_filter
from tests.llm.support import limit_broadcast_rows
from tests.support import assert_rows, create_dataframe, get_physical_plan, collect_rows


@pytest.mark.parametrize(
    "limit", [100_000, 5, 0], ids=["broadcast", "filter", "shuffle"]
)
def test_all_join_strategies_handle_null_and_duplicate_keys(spark, limit):
    rows = [(i % 300 or None, f"row {i}") for i in range(600)]
    join_keys = [None, 7, 7, -1, *range(10, 300, 3)]
    df = create_dataframe(spark, rows, "key long, text string")
    keys_df = create_dataframe(spark, [(key,) for key in join_keys], "key long")
    with limit_broadcast_rows(spark, limit):
        expected = [row for row in rows for key in join_keys if key == row[0]]
        assert_rows(fetch_matches(df, keys_df, ["key"]), expected)
        assert_rows(
            fetch_matches(df, keys_df, ["key"], "left_semi"), list(set(expected))
        )
        assert_rows(
            drop_matches(df, keys_df), [row for row in rows if row[0] not in join_keys]
        )


def test_bloom_filter_rejects_most_unmatched_rows_without_shuffle(spark):
    df = spark.range(20_000).withColumn("text", F.hex("id"))
    keys_df = spark.range(0, 20_000, 10)
    with limit_broadcast_rows(spark, 1000):
        candidates_df, rejected_df = split_by_key_filter(df, keys_df)
        passed_keys = {key for key, _ in collect_rows(candidates_df)}
        assert (
            passed_keys >= set(range(0, 20_000, 10))
            and len(passed_keys) < 2000 + 0.02 * 18_000
        )
        assert rejected_df.count() == 20_000 - len(passed_keys)
        assert "hashpartitioning(id" not in get_physical_plan(rejected_df)


def test_bloom_filter_is_skipped_for_too_many_keys_or_type_mismatch(spark):
    df = spark.range(1000)
    with limit_broadcast_rows(spark, 10):
        for keys_df in (
            spark.range(500),
            spark.range(20).select(F.col("id").cast("int")),
        ):
            assert [
                split_df.count() for split_df in split_by_key_filter(df, keys_df)
            ] == [1000, 0]
