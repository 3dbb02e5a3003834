"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.operators import components, ordered
from skytally.operators.asof import asof_join_forward
from skytally.operators.components import connected_components
from skytally.operators.copies import deduplicate_sorted, repeat_rows
from skytally.operators.joins import (
    BROADCAST_ROWS_SETTING,
    broadcast_if_small,
    null_safe_join,
    prefilter,
)
from skytally.operators.ordered import OrderedGroups
from skytally.operators.pagerank import pagerank
from skytally.operators.paths import shortest_paths
from skytally.operators.quantiles import build_cumulative_histogram, quantile
from skytally.operators.skew import SLICE_ROWS_SETTING, clear_skew_cache, has_skewed_key
from tests.support import (
    INITIAL_PARTITIONS_SETTING,
    assert_rows,
    create_dataframe,
    get_physical_plan,
    collect_rows,
    session_settings,
    get_shuffled_columns,
)


@pytest.fixture(params=["whole", "sliced"])
def sliced(request) -> bool:
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")
    return request.param == "sliced"


def reference_scan(group: list[tuple]) -> list[tuple]:
    group = sorted(group, key=lambda row: (row[1] is not None, row[1] or "", row[2]))
    values = [row[3] for row in group]
    results = []
    for index, row in enumerate(group):
        preceding, running, following, group_values = (
            [value for value in frame if value is not None]
            for frame in (
                values[:index],
                values[: index + 1],
                values[index + 1 :],
                values,
            )
        )
        results.append(
            (
                row[2],
                index + 1,
                sum(running) if running else None,
                min(running, default=None),
                sum(group_values) if group_values else None,
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
        )
    return results


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "one group"])
def test_ordered_scan_matches_reference_implementation(spark, sliced, keys):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot"] * 20 + [None] * 10 + [f"cold {i}" for i in range(20)]),
            rng.choice(["", "a", 'b"\n', "я", "😀", "￿", None]),
            i,
            rng.choice([None] * 30 + list(range(-5, 6))),
        )
        for i in range(500)
    ]
    groups = defaultdict(list)
    for row in rows:
        groups[row[0] if keys else None].append(row)

    df = create_dataframe(
        spark, rows, "key string, word string, id int, value int"
    ).repartition(3)
    ordered_groups = OrderedGroups.of(df, keys, ["word", "id"])
    measures = {
        "position": ordered.RowNumber(),
        "so_far": ordered.RunningSum("value"),
        "lowest": ordered.RunningMin("value"),
        "overall": ordered.GroupSum("value"),
        "previous": ordered.PreviousValue("value"),
        "following": ordered.NextValue("value"),
    }
    assert ordered_groups.is_sliced == sliced
    assert_rows(
        ordered_groups.scan(df, **measures).select("id", *measures),
        [row for group in groups.values() for row in reference_scan(group)],
    )


def test_skewed_group_is_split_across_partitions(spark):
    df = spark.range(60_000).withColumn("key", F.greatest("id", F.lit(20_000)))
    settings = {
        SLICE_ROWS_SETTING: "100",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        numbered_df = OrderedGroups.of(df, ["key"], ["id"]).scan(
            df, line=ordered.RowNumber()
        )
        partition_stats = collect_rows(
            numbered_df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("line"))
        )
    assert max(size for _, size, _ in partition_stats) < 60_000 / 8
    assert max(row_number for _, _, row_number in partition_stats) == 20_001


def test_ordered_scan_runs_with_max_slice_boundaries(spark, tiny_slices):
    df = spark.range(60_000)
    with session_settings(spark, {INITIAL_PARTITIONS_SETTING: "10000"}):
        ordered_groups = OrderedGroups.of(df, [], ["id"])
    numbered_df = ordered_groups.scan(df, line=ordered.RowNumber())
    [slice_column] = set(numbered_df.columns) - {"id", "line"}
    stats_df = numbered_df.agg(
        F.count_if(F.col("line") == F.col("id") + 1), F.max(slice_column)
    )
    assert collect_rows(stats_df) == [(60_000, ordered.MAX_SLICE_BOUNDARIES)]


def test_detects_skew_caused_by_duplicate_rows(spark):
    uniform_df = spark.range(900_000)
    assert not has_skewed_key(uniform_df, ["id"])
    assert has_skewed_key(
        uniform_df.select(F.greatest("id", F.lit(400_000)).alias("id")), ["id"]
    )


def test_asof_join_forward_matches_first_row_at_or_after(spark, sliced):
    rng = random.Random(6)

    def generate_rows():
        keys = ["a", "a", "a", "b", "c", None]
        times = [*range(60), None]
        return [(rng.choice(keys), rng.choice(times), row_id) for row_id in range(120)]

    left_rows = generate_rows()
    right_rows = generate_rows()
    candidates = [right_row for right_row in right_rows if None not in right_row]

    def find_first_match(key, time):
        matches = [
            (t, v)
            for k, t, v in candidates
            if k == key and time is not None and t >= time
        ]
        return min(matches)[1] if matches else None

    joined_df = asof_join_forward(
        create_dataframe(spark, left_rows, "key string, time int, id int"),
        create_dataframe(spark, right_rows, "key string, time int, offer int"),
        on=["key"],
        at="time",
        take="offer",
        row_key=["id"],
    )
    assert_rows(joined_df, [(*row, find_first_match(*row[:2])) for row in left_rows])


def test_quantiles_use_exact_nearest_rank(spark, sliced):
    rng = random.Random(7)
    groups = {
        size: sorted(rng.choices(range(-40, 40), k=size))
        for size in (1, 2, 10, 11, 300)
    }
    counts = [
        (key, *item)
        for key, values in groups.items()
        for item in Counter(values).items()
    ]
    probabilities = [Fraction(1, 10), Fraction(1, 2), Fraction(9, 10), Fraction(1)]
    histogram_df = create_dataframe(spark, counts, "key int, value int, weight int")
    cumulative_df = build_cumulative_histogram(histogram_df, ["key"], "value", "weight")
    assert_rows(
        cumulative_df.groupBy("key").agg(
            *(quantile("value", p) for p in probabilities)
        ),
        [
            (n, *(values[math.ceil(p * n) - 1] for p in probabilities))
            for n, values in groups.items()
        ],
    )


def test_rows_are_repeated_across_chunks_and_deduplicated(spark):
    counts = {"none": 0, "one": 1, "full chunk": 10, "many": 35, None: 11}
    repeated_df = repeat_rows(
        create_dataframe(spark, list(counts.items()), "name string, n long"),
        "n",
        chunk=10,
    )
    assert Counter(name for (name,) in collect_rows(repeated_df)) == Counter(counts)
    deduped_df = deduplicate_sorted(
        repeated_df.withColumn("key", F.length("name") > 3), ["key"], ["name"]
    )
    assert_rows(
        deduped_df.select("name"), [("one",), ("full chunk",), ("many",), (None,)]
    )


def test_deduplicate_sorted_shuffles_once_and_preserves_null_rows(spark):
    distinct_rows = [
        ("a", None, None),
        ("a", None, 1),
        ("a", 1, 1),
        (None, None, None),
        (None, 1, None),
    ]
    df = create_dataframe(spark, distinct_rows * 2, "key string, first int, second int")
    deduped_df = deduplicate_sorted(df, ["key"], ["first", "second"])
    assert get_shuffled_columns(deduped_df) == [{"key", "first", "second"}]
    assert_rows(deduped_df, distinct_rows)


@pytest.mark.usefixtures("tiny_slices")
def test_skew_detection_is_cached_per_key_until_cleared(spark, tmp_path):
    def is_skewed(key: str) -> bool:
        return has_skewed_key(spark.read.parquet(str(tmp_path)), [key])

    df = spark.range(100, numPartitions=1).withColumn("constant", F.lit(1))
    df.write.mode("append").parquet(str(tmp_path))
    assert is_skewed("constant") and not is_skewed("id")
    df.withColumn("id", F.col("id") * 0).write.mode("append").parquet(str(tmp_path))
    assert not is_skewed("id")
    clear_skew_cache(spark)
    assert is_skewed("id")


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_dataframe(
        spark, [(None, 1), ("a", 2), ("b", 3)], "key string, x int"
    )
    right_df = create_dataframe(spark, [(None, 4), ("a", 5)], "key string, y int")
    assert_rows(null_safe_join(left_df, right_df, ["key"]), [(None, 1, 4), ("a", 2, 5)])


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (11, False)])
def test_broadcasts_only_within_row_count_threshold(spark, size, is_broadcast):
    df, keys_df = spark.range(100), spark.range(size)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_ROWS_SETTING: "10",
    }
    with session_settings(spark, settings):
        joined_df = df.join(broadcast_if_small(keys_df), "id")
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert prefilter(df, keys_df).count() == (size if is_broadcast else 100)


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    nodes = list(range(4000))
    random.Random(8).shuffle(nodes)
    chain = nodes[:2500]
    star = nodes[2500:3990]
    isolated = nodes[3990:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(isolated, isolated),
    ]
    edges_df = create_dataframe(
        spark, edges + edges[:50], "a long, b long"
    ).repartition(12)

    nodes_by_component = defaultdict(set)
    with session_settings(spark, {SLICE_ROWS_SETTING: "10"}):
        for node, component in collect_rows(connected_components(edges_df)):
            nodes_by_component[component].add(node)
    expected = [set(chain), set(star), *({isolated_node} for isolated_node in isolated)]
    assert sorted(nodes_by_component.values(), key=min) == sorted(expected, key=min)


def test_connected_components_batches_long_node_ids_by_byte_size(spark):
    def pad_node_id(id_col):
        return F.lpad(id_col.cast("string"), 400, "0")

    id_col = F.col("id")
    chain_df = (
        spark.range(0, 50_000, 1, 1)
        .select(pad_node_id(id_col), pad_node_id(id_col + 1))
        .toDF("a", "b")
    )
    # One partition holds 40 MB of edges, so it is split into batches with separate representatives.
    assert (
        components._find_local_representatives(chain_df, seed=0)
        .select("best")
        .distinct()
        .count()
        >= 3
    )
    sizes_df = connected_components(chain_df).groupBy("component").count()
    assert collect_rows(sizes_df.select("count")) == [(50_001,)]


def test_shortest_paths_match_floyd_warshall(spark):
    rng = random.Random(9)
    nodes = range(14)
    edges = {
        pair: rng.randrange(10) for pair in rng.sample(list(product(nodes, nodes)), 30)
    }
    dist = defaultdict(lambda: math.inf, edges)
    for via, start, end in product(nodes, repeat=3):
        dist[start, end] = min(dist[start, end], dist[start, via] + dist[via, end])

    rows = [(*pair, length) for pair, length in edges.items()]
    assert_rows(
        shortest_paths(
            create_dataframe(spark, rows, "origin int, destination int, length int")
        ),
        [
            (a, b, length)
            for (a, b), length in dist.items()
            if a != b and length < math.inf
        ],
    )


def test_pagerank_handles_directed_cycle_dangling_node_and_disconnected_component(
    spark,
):
    edges = [(node, (node + 1) % 10, 2) for node in range(10)]
    edges += [(0, 10, 1), (11, 3, 5), (12, 13, 1), (13, 12, 7)]
    weights = np.zeros((14, 14))
    for origin, destination, weight in edges:
        weights[origin, destination] = weight
    out_weights = weights.sum(axis=1)
    weights[out_weights == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(14) - 0.85 * transition_matrix, np.full(14, 0.15 / 14)
    )

    ranks_df = pagerank(
        create_dataframe(spark, edges, "origin int, destination int, weight long")
    )
    assert_rows(
        ranks_df,
        list(zip(range(14), map(int, out_weights), map(float, scores))),
        tolerance=1e-11,
    )
