"""Tests for exact top-k search against a brute-force reference."""

from __future__ import annotations

import math
import random

import pytest

from skytally.llm.search import quantize, top_k
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, create_dataframe, get_physical_plan, collect_rows

INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<bigint>"
FLOAT_VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    hits = []
    for query_id, query in {(query_id, tuple(query)) for query_id, query in queries}:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        hits += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked]
    return hits


@pytest.mark.parametrize(("k", "tile_components"), [(5, 100), (500, 1 << 20)])
def test_top_k_matches_brute_force_with_ties_and_duplicates(spark, k, tile_components):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.randint(-2, 2) for _ in range(4)]) for vec_id in range(-20, 200)
    ]
    rows += [(300, [2, 2, 2, 2])] * 100 + [(303, []), (306, [1]), (0, [0, 0, 0, 0, 7])]
    vectors_df = with_conflicting_columns(
        create_dataframe(spark, rows, INTEGER_VECTOR_SCHEMA),
        "score",
        "shard",
        "repeats",
    )
    hits_df = top_k(
        vectors_df.filter("vec_id % 3 = 0"),
        vectors_df,
        k,
        tile_components=tile_components,
        fan_in=4,
    )
    assert sorted(collect_rows(hits_df)) == sorted(
        brute_force_top_k([r for r in rows if r[0] % 3 == 0], rows, k)
    )
    assert "Join" not in get_physical_plan(
        hits_df
    ) and "Cartesian" not in get_physical_plan(hits_df)


def test_large_integer_scores_are_exact_and_saturate_at_int64_max(spark):
    queries_df = create_dataframe(spark, [(0, [2**30, 1])], INTEGER_VECTOR_SCHEMA)
    candidates_df = create_dataframe(
        spark,
        [(0, [2**30, 0]), (1, [2**30, 1]), (2, [2**62, 0])],
        INTEGER_VECTOR_SCHEMA,
    )
    expected = [(0, 1, 2, 2**63 - 1), (0, 2, 1, 2**60 + 1), (0, 3, 0, 2**60)]
    assert_rows(top_k(queries_df, candidates_df, 3, skip_own_id=False), expected)


def test_excludes_invalid_vectors(spark):
    invalid_rows = [
        (2, None),
        (3, [None, 1.0]),
        (4, [math.nan, 1.0]),
        (5, [-math.inf, 1.0]),
        (None, [9.0]),
    ]
    vectors_df = create_dataframe(
        spark,
        [(0, [0.5, -0.001]), (1, [0.25, 0.0]), *invalid_rows],
        FLOAT_VECTOR_SCHEMA,
    )
    assert collect_rows(quantize(vectors_df)) == [(0, [128, -1]), (1, [64, 0])]
    assert_rows(top_k(vectors_df, vectors_df, 5), [(0, 1, 1, 0.125), (1, 1, 0, 0.125)])


def test_empty_queries_or_candidates_return_no_hits(spark):
    single_row_df = create_dataframe(spark, [(1, [1])], INTEGER_VECTOR_SCHEMA)
    empty_df = create_dataframe(spark, [], INTEGER_VECTOR_SCHEMA)
    assert (
        top_k(single_row_df, empty_df, 3).count()
        == top_k(empty_df, single_row_df, 3).count()
        == 0
    )
