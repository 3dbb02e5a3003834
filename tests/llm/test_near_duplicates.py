"""Tests for the Chosen Path similarity join against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from skytally.llm.chosen_path import SimilarityConfig, text_load
from skytally.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from skytally.llm.shingles import ShingleSets
from skytally.llm.tiles import compute_group_stats, assign_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    limit_broadcast_rows,
    collect_dicts,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_dataframe


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(texts: list[str | None]) -> list[tuple[int, int]]:
    shingle_sets, components = list(map(shingles, texts)), list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and components[i] != components[j] and 100 * len(a & b) >= 75 * len(a | b):
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    return list(zip(map(len, shingle_sets), components))


def grouped(spark, texts: list[str | None], **settings) -> list[tuple[int, int]]:
    groups_df = near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(**settings)
    )
    return [
        (row["n_shingles"], row["component_id"])
        for row in collect_dicts(groups_df.orderBy("doc_id"))
    ]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def generate_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def test_clusters_match_brute_force(spark):
    long_text = generate_text(1, 60_000)
    texts = [
        generate_numbered_words(0, 79),
        generate_numbered_words(0, 104),
        generate_numbered_words(200, 278),
        generate_numbered_words(200, 304),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB\n",
        "a b c",
        "É",
        "é",
        "ha " * 9,
        "ha " * 50,
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 1, 100),
        long_text[:200_000] + generate_text(2, 30_000),
    ]
    texts += [
        generate_numbered_words(1000 + 10 * step, 1100 + 10 * step)
        for step in reversed(range(30))
    ]
    texts += [
        apply_random_edits(generate_text(seed % 40, 120), seed, seed % 7)
        for seed in range(200)
    ]
    actual = grouped(spark, texts)
    assert actual[:4] == [(75, 0), (100, 0), (74, 2), (100, 3)]
    assert actual == brute_force_clusters(texts)


@pytest.fixture
def no_broadcasts(spark):
    with limit_broadcast_rows(spark, 0):
        yield


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("max_depth", [1, 4])
def test_clusters_match_brute_force_with_skew_and_shared_passage(spark, max_depth):
    base_text = generate_text(1, 150)
    shared_passage = generate_text(2, 60)
    texts = [
        apply_random_edits(base_text, seed, 1 if seed % 10 else 5)
        for seed in range(200)
    ]
    texts += [
        f"{shared_passage} {apply_random_edits(generate_text(10 + seed // 2, 60), seed, seed % 4)}"
        for seed in range(120)
    ]
    actual = grouped(
        spark,
        texts,
        leaf_size=24,
        block_shingles=3000,
        max_depth=max_depth,
        recall=0.9999,
    )
    assert actual == brute_force_clusters(texts)


@pytest.mark.parametrize("limit", [100_000, 1], ids=["broadcast", "filter"])
def test_keeps_one_row_per_cluster_regardless_of_ids_and_column_names(spark, limit):
    a, b, c = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (5, f"{a} more"),
        (None, a),
        (9, a),
        (9, b),
        (None, c),
        (None, c),
    ]
    rows += [(1, None), (2, None), (3, "")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "member", "first", "text_hash", "component_id"
    )
    with limit_broadcast_rows(spark, limit):
        deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row["doc_id"], (row["text"] or "")[:50])
        for row in collect_dicts(deduplicated_df)
    ) == Counter([(5, a[:50]), (9, b[:50]), (None, c[:50]), (1, ""), (2, ""), (3, "")])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_tiles_are_bounded_and_cover_all_cross_cluster_pairs(spark):
    clusters = {member: min(member, 30) for member in range(330)}
    rows = [(7, member, cluster, 0.1) for member, cluster in clusters.items()]
    members_df = create_dataframe(
        spark, rows, "group long, member long, cluster long, load double"
    )
    tiles = defaultdict(list)
    for row in collect_dicts(
        assign_tiles(members_df.join(compute_group_stats(members_df), "group"))
    ):
        tiles[row["tile"]].append(row["member"])
    candidate_pairs = {
        pair for tile in tiles.values() for pair in combinations(sorted(tile), 2)
    }
    assert candidate_pairs >= {
        (a, b) for a, b in combinations(clusters, 2) if clusters[a] != clusters[b]
    }
    assert (
        max(map(len, tiles.values())) <= 40 and len(candidate_pairs) < 330 * 329 / 2 / 4
    )


def test_tile_load_accounts_for_long_texts_with_few_shingles(spark):
    sizes = [(100, 700), (250_000, 2_000_000), (20, 8_000_000), (20, 90_000_000)]
    sketches_df = create_dataframe(spark, sizes, "n_shingles long, n_bytes long")
    loads = collect_dicts(
        sketches_df.select(text_load(SimilarityConfig()).alias("load"))
    )
    assert [row["load"] for row in loads] == [1 / 512, 0.25, 0.5, 1]


def test_minhash_collisions_match_binomial_recall_model():
    texts = [
        generate_numbered_words(1000 * n, 1000 * n + size)
        for n in range(1000)
        for size in (79, 104)
    ]
    tokens = ShingleSets.of(pa.array(texts), 5).minwise_tokens()
    match_counts = (tokens[0::2] == tokens[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(128 * 0.75, abs=0.5)
    assert match_counts.var() == pytest.approx(128 * 0.75 * 0.25, rel=0.15)
    assert match_counts.min() > SimilarityConfig().screen_tokens


def test_tree_count_increases_with_target_recall():
    config = SimilarityConfig()
    assert config.miss_chance(config.trees, config.max_depth) <= 0.01
    assert config.miss_chance(config.trees, 1) < 1e-9
    assert (
        SimilarityConfig(recall=0.9).trees
        < config.trees
        < SimilarityConfig(recall=0.999).trees
    )
