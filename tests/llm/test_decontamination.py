"""Tests for decontamination by latent semantic retrieval. All benchmark items are synthetic."""

from __future__ import annotations

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skytally.llm import decontamination, latent
from skytally.llm.decontamination import (
    LeakCriteria,
    weighted_lcs,
    drop_contaminated,
    find_leaks,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_dataframe

BENCHMARK_SCHEMA = "item_id long, text string, answer string"
BENCHMARK_ITEMS = [
    generate_text(1000 + item_id, 10 + item_id % 70) for item_id in range(300)
]
QUESTION_WORDS = [f"question{i}" for i in range(20)]
PERTURBED_QUESTION = " ".join(
    word if i % 5 > 1 else "else" for i, word in enumerate(QUESTION_WORDS)
)


def surround_with_random_text(seed: int, text: str) -> str:
    return f"{generate_text(seed, seed % 97)} {text} {generate_text(-seed - 5000, seed % 61)}"


def reworded(text: str) -> str:
    """Replace every eighth word, insert one word, and change the case and punctuation."""
    words = ["other" if i % 8 == 7 else word for i, word in enumerate(text.split())]
    return ", ".join([*words[:5], "indeed", *words[5:]]).upper()


@pytest.fixture(scope="module")
def leaks(spark):
    rows = [
        (i, surround_with_random_text(20_000 + i, text))
        for i, text in enumerate(BENCHMARK_ITEMS)
    ]
    rows += [
        (1000 + i, surround_with_random_text(30_000 + i, reworded(text)))
        for i, text in enumerate(BENCHMARK_ITEMS)
    ]
    rows += [(2000 + seed, generate_text(40_000 + seed, 300)) for seed in range(300)]
    rows += [(3000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (4000, " ".join(sorted(BENCHMARK_ITEMS[30].split()))),
        (4001, surround_with_random_text(50_001, f"{PERTURBED_QUESTION} so forty two")),
        (
            4002,
            surround_with_random_text(50_002, f"{PERTURBED_QUESTION} so forty three"),
        ),
        (4003, f"{generate_text(50_003, 100_000)} {BENCHMARK_ITEMS[7]}"),
        (4004, " ".join(BENCHMARK_ITEMS[10].split()[:9])),
        (4005, " ".join(BENCHMARK_ITEMS[10].split()[12:])),
        (
            4006,
            surround_with_random_text(
                50_006, " ".join(BENCHMARK_ITEMS[60].split()[25:45])
            ),
        ),
        (
            4007,
            surround_with_random_text(
                50_007, " ".join(BENCHMARK_ITEMS[60].split()[25:33])
            ),
        ),
        (None, BENCHMARK_ITEMS[8]),
        (None, BENCHMARK_ITEMS[8]),
    ]
    items = [(item_id, text, None) for item_id, text in enumerate(BENCHMARK_ITEMS)]
    items += [
        items[7],
        (500, " ".join(QUESTION_WORDS), "Forty-two"),
        (501, None, None),
        (502, "ka", ""),
    ]
    leaks_df = find_leaks(
        with_conflicting_columns(documents(spark, rows), "item_id"),
        create_dataframe(spark, items, BENCHMARK_SCHEMA),
    )
    return [(row["doc_id"], row["item_id"], row) for row in collect_dicts(leaks_df)]


def pairs(leaks, min_doc_id: int, max_doc_id: int) -> list[tuple]:
    return sorted(
        (doc_id, item_id)
        for doc_id, item_id, _ in leaks
        if doc_id is not None and min_doc_id <= doc_id <= max_doc_id
    )


def test_detects_verbatim_items_with_full_overlap(leaks):
    assert pairs(leaks, 0, 999) == [
        (item_id, item_id) for item_id in range(len(BENCHMARK_ITEMS))
    ]
    assert {row["overlap"] for doc_id, item_id, row in leaks if doc_id == item_id} == {
        1.0
    }


def test_detects_reworded_items(leaks):
    matches = pairs(leaks, 1000, 1999)
    assert all(doc_id == 1000 + item_id for doc_id, item_id in matches) and len(
        matches
    ) >= 0.97 * len(BENCHMARK_ITEMS)


def test_ignores_clean_edge_case_and_reordered_texts(leaks):
    assert pairs(leaks, 2000, 4000) == []


def test_low_overlap_match_requires_answer(leaks):
    assert pairs(leaks, 4001, 4002) == [(4001, 500)]


def test_scans_long_texts_fully_without_crossing_document_boundaries(leaks):
    assert pairs(leaks, 4003, 4005) == [(4003, 7)]


def test_flags_long_excerpt_but_not_short_phrase(leaks):
    assert pairs(leaks, 4006, 4007) == [(4006, 60)]


def test_detects_all_excerpts_and_short_items_in_large_benchmark(spark):
    items = [
        generate_text(item_id, 8 + item_id % 5, "ba fe gi ho ju wa ye zi co xu")
        for item_id in range(50)
    ]
    items += [generate_text(60_000 + item_id, 60) for item_id in range(50, 2000)]
    rows = [
        (item_id, surround_with_random_text(70_000 + item_id, items[item_id]))
        for item_id in range(50)
    ]
    for item_id in range(50, 250):
        excerpt = items[item_id].split()[item_id % 48 :][:13]
        rows.append(
            (item_id, surround_with_random_text(70_000 + item_id, " ".join(excerpt)))
        )
        rows.append(
            (
                -item_id,
                surround_with_random_text(
                    80_000 + item_id, " ".join(["else", *excerpt[1:], "else"])
                ),
            )
        )
    benchmark_df = create_dataframe(
        spark, [(*item, None) for item in enumerate(items)], BENCHMARK_SCHEMA
    )
    matches = collect_dicts(find_leaks(documents(spark, rows), benchmark_df))
    assert sorted((row["doc_id"], row["item_id"]) for row in matches) == [
        (n, n) for n in range(250)
    ]


def find_contaminated_pairs(spark, texts: list[str], items: list[tuple]) -> list[tuple]:
    leaks_df = find_leaks(
        documents(spark, texts).coalesce(1),
        create_dataframe(spark, items, BENCHMARK_SCHEMA),
    )
    return sorted((row["doc_id"], row["item_id"]) for row in collect_dicts(leaks_df))


def test_short_items_require_full_match_and_answer(spark):
    items = [
        (0, "Which river runs through old Vandel town?", "the Orsa"),
        (1, "Name the seven moons of Quill.", None),
        (2, "Is the Orsa wide or narrow?", "narrow"),
        (3, "Why not?", None),
    ]
    texts = [
        surround_with_random_text(
            1, "WHICH river, runs through\n old Vandel town? Answer: The Orsa."
        ),
        surround_with_random_text(2, "name the seven moons of quill"),
        "Is the Orsa wide or narrow? Narrow",
        "Why not",
        surround_with_random_text(3, "why not"),
        surround_with_random_text(4, "Is the Orsa wide or narrow?"),
        surround_with_random_text(
            5, "rename the seven moons of Quill, name the seven moons of Quillon"
        ),
        f"Which river runs through old Vandel town? {generate_text(6, 33)} the Orsa",
        "Which river runs through old Vandel town?",
        "The Orsa. Name the seven",
        "moons of Quill",
    ]
    assert find_contaminated_pairs(spark, [*texts, *EDGE_CASE_TEXTS], items) == [
        (n, n) for n in range(4)
    ]


def test_detects_embedded_items_in_scripts_without_spaces(spark):
    chinese = "一列火车每小时行驶八十公里，从甲城到乙城需要五个小时，两城相距多少公里"
    japanese = "太郎は毎朝七時に家を出て、駅まで歩いて十五分かかります"
    kana = "たろうくんはりんごをいくつもっていますか"
    thai = "แม่น้ำสายใดไหลผ่านเมืองเก่าแห่งนี้"
    mixed = "どうして空は青く海は広いのですか"
    texts = [
        f"老师今天问我们{chinese}大家都算了很久",
        f"これは{japanese}という問題です",
        f"さてここで{kana}とききました",
        f"ครูถามว่า{thai}แล้วก็ยิ้ม",
        f"ところで{mixed}とききました",
        f"请问{chinese.replace('火车', '客车').replace('，', ' ')}呢",
        "今天天气很好，我们坐火车去乡下看望朋友。",
    ]
    items = [
        (*item, None) for item in enumerate([chinese, japanese, kana, thai, mixed])
    ]
    assert find_contaminated_pairs(spark, texts, items) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 0),
    ]


def test_reports_each_duplicate_row_with_null_id(leaks):
    assert [item_id for doc_id, item_id, _ in leaks if doc_id is None] == [8, 8]


def test_cosine_search_recall_against_exhaustive_search(spark):
    rng, texts = random.Random(2), []
    for seed, item in enumerate(BENCHMARK_ITEMS[:80]):
        words = [word if rng.random() > 0.25 else "other" for word in item.split()]
        texts.append(surround_with_random_text(seed, " ".join(words)))
    docs_df = documents(spark, texts)
    benchmark_df = create_dataframe(
        spark,
        [(*item, None) for item in enumerate(BENCHMARK_ITEMS[:100])],
        BENCHMARK_SCHEMA,
    )
    retrieved, exhaustive = (
        {
            (row["doc_id"], row["item_id"])
            for row in collect_dicts(find_leaks(docs_df, benchmark_df, criteria))
        }
        for criteria in (LeakCriteria(), LeakCriteria(min_cosine=-2))
    )
    assert retrieved <= exhaustive and len(retrieved) >= 0.95 * len(exhaustive) > 50


def test_latent_space_fitted_on_small_sample_preserves_recall(spark):
    texts = [
        surround_with_random_text(seed, reworded(item))
        for seed, item in enumerate(BENCHMARK_ITEMS[:80])
    ]
    texts += [
        surround_with_random_text(n, " ".join(BENCHMARK_ITEMS[n].split()[-13:]))
        for n in range(80, 160)
    ]
    docs_df = documents(spark, texts)
    benchmark_df = create_dataframe(
        spark, [(*item, None) for item in enumerate(BENCHMARK_ITEMS)], BENCHMARK_SCHEMA
    )
    svd_config = latent.SvdConfig(sample_passages=50)
    assert (
        latent.PassageFrequencies.of(docs_df).passages > 8 * svd_config.sample_passages
    )
    retrieved, exhaustive = (
        {
            (row["doc_id"], row["item_id"])
            for row in collect_dicts(find_leaks(docs_df, benchmark_df, criteria))
        }
        for criteria in (
            LeakCriteria(fitting=svd_config),
            LeakCriteria(min_cosine=-2, fitting=svd_config),
        )
    )
    assert retrieved <= exhaustive and len(retrieved) >= 0.99 * len(exhaustive) > 150


def test_latent_space_covers_every_document_in_large_corpus(spark):
    rare_texts = [f"rare{i}" for i in range(40)]
    common_texts = [f"common{i % 10} " * (3200 + i) for i in range(600)]
    docs_df = documents(spark, [*common_texts, *rare_texts])
    frequencies = latent.PassageFrequencies.of(docs_df)
    assert frequencies.passages > 60_000
    space = latent.fit_latent_space(
        docs_df, frequencies, pa.array(["a question"]), latent.SvdConfig()
    )
    hashes = latent.tokenize_words(pa.array(rare_texts)).hashes
    norms = np.linalg.norm(space.embed(hashes[:, None]), axis=1)
    assert norms == pytest.approx(space.weights(hashes), rel=0.01)


def test_drops_only_contaminated_rows_with_sharded_benchmark(spark):
    benchmark_df = create_dataframe(
        spark,
        [(f"q{i}", BENCHMARK_ITEMS[i]) for i in range(8)],
        "item_id string, text string",
    )
    rows = [
        (i % 2 or None, surround_with_random_text(i, BENCHMARK_ITEMS[i]))
        for i in range(8)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (1, "clean"), (None, None)]), "text_hash"
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, LeakCriteria(shard_bytes=400))
    assert clean_df.columns == docs_df.columns
    assert {(row["doc_id"], row["text"]) for row in collect_dicts(clean_df)} == {
        (1, "clean"),
        (None, None),
    }


def test_empty_inputs_return_no_leaks(spark):
    assert find_leaks(
        documents(spark, []),
        create_dataframe(spark, [(1, BENCHMARK_ITEMS[0], None)], BENCHMARK_SCHEMA),
    ).isEmpty()
    assert find_leaks(
        documents(spark, [None, ""]), create_dataframe(spark, [], BENCHMARK_SCHEMA)
    ).isEmpty()


def test_randomised_svd_matches_exact_svd(spark):
    rng = random.Random(1)
    topics = [[f"t{topic}w{word}" for word in range(12)] for topic in range(4)]
    texts = [" ".join(rng.choices(topics[int(n**0.5) // 5], k=32)) for n in range(400)]
    buckets = latent.hashes_to_buckets(
        latent.tokenize_words(pa.array(texts)).hashes
    ).reshape(400, 32)
    terms = np.zeros(latent.BUCKETS, np.int32)
    terms[np.unique(buckets)] = np.arange(1, 49)
    idf = np.linspace(0, 1, 49, dtype=np.float32) ** 0.1
    matrix = np.stack([np.bincount(row, minlength=49) for row in terms[buckets]]) * idf
    _, exact_values, exact_vectors = np.linalg.svd(latent.l2_normalize(matrix))

    weighted_df = documents(spark, texts).withColumn("weight", F.lit(1.0))
    approx_values, approx_vectors = latent.randomised_svd(
        weighted_df, terms, idf, latent.SvdConfig(rank=4)
    )
    assert approx_values == pytest.approx(exact_values[:4], rel=0.001)
    assert np.abs(exact_vectors[:4] @ approx_vectors) == pytest.approx(
        np.eye(4), abs=0.01
    )


@pytest.mark.parametrize("n_rows", [0, 1, 700])
def test_dense_and_sparse_term_products_match_numpy(n_rows):
    rng = np.random.default_rng(1)
    rows = (
        rng.zipf(1.2, (n_rows, 32)) % 900 * (rng.random((n_rows, 32)) < 0.7)
    ).astype("u2")
    rows[5::50] = 0
    matrix = np.zeros((n_rows, 1000), np.float32)
    np.add.at(matrix, (np.arange(n_rows)[:, None], rows), rows > 0)
    term_factors, row_factors = (
        rng.integers(9, size=(n, 6)).astype(np.float32) for n in (1000, n_rows)
    )

    counts = latent.TermCounts(rows)
    sums = term_factors.copy()
    counts.add_transposed_times(row_factors[counts.order], sums)
    assert np.array_equal(
        counts.times(term_factors), (matrix @ term_factors)[counts.order]
    )
    assert np.array_equal(sums, term_factors + matrix.T @ row_factors)


def test_overlap_prefilter_prunes_candidates_without_false_negatives():
    rng = np.random.default_rng(1)
    criteria = LeakCriteria()
    passages, regions = (rng.integers(1, 2**64, (3000, n), np.uint64) for n in (32, 64))
    passages[::3, 20:] = 0
    weights = rng.random(passages.shape, np.float32) * (passages != 0)
    copy_mask = rng.random(passages.shape) < np.linspace(-0.5, 1, 3000)[:, None]
    copy_mask[900:1000, 3:16] = True
    regions[:, 9:41][copy_mask] = passages[copy_mask]

    overlaps = weighted_lcs(passages, weights, regions) / weights.sum(axis=1)
    is_match = overlaps.round(4) >= criteria.min_overlap_with_answer
    is_match |= (
        decontamination.longest_common_run(passages, regions) >= criteria.min_run
    )
    is_candidate = decontamination.passes_overlap_prefilter(
        passages, weights, regions, criteria
    )
    assert (
        is_match.sum() > 1000
        and is_candidate[is_match].all()
        and not is_candidate[:900].any()
    )


def test_weighted_lcs_matches_brute_force():
    rng = np.random.default_rng(1)
    passages = rng.integers(4, size=(50, 7))
    regions = rng.integers(4, size=(50, 11))
    weights = (passages + 1).astype(np.float32)

    @cache
    def lcs_score(a: tuple, b: tuple) -> int:
        if not a or not b:
            return 0
        return max(
            lcs_score(a[1:], b),
            lcs_score(a, b[1:]),
            (a[0] == b[0]) * (a[0] + 1) + lcs_score(a[1:], b[1:]),
        )

    expected = [lcs_score(tuple(a), tuple(b)) for a, b in zip(passages, regions)]
    assert weighted_lcs(passages, weights, regions).tolist() == expected
