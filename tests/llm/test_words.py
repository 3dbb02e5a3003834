"""Tests for word splitting, word hashing and shared task helpers."""

from __future__ import annotations

import re
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from skytally.llm import words
from skytally.llm.tasks import slice_bounds, sum_over_tasks

TEXT_LISTS_STRATEGY = st.lists(
    st.none() | st.text("abAB09 \t\n,_é😀\x00\u00a0", max_size=60), max_size=6
)


@pytest.mark.parametrize(
    ("splitting", "word"),
    [
        (words.SPLIT_ON_WHITESPACE, r"[^\x20\x09-\x0D]+"),
        (words.SPLIT_ON_NON_ALPHANUMERICS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["white space", "non-alphanumerics"],
)
@given(texts=TEXT_LISTS_STRATEGY)
@settings(deadline=None, database=None)
def test_split_matches_regex_and_hashes_map_one_to_one_to_words(splitting, word, texts):
    result = words.split_words(pa.array(texts, pa.string()), splitting)
    expected = [
        re.findall(word, (text or "").encode().lower().decode()) for text in texts
    ]
    assert result.counts.tolist() == list(map(len, expected))
    all_words = [word for text_words in expected for word in text_words]
    assert (
        len(set(zip(all_words, result.hashes)))
        == len(set(all_words))
        == len(set(result.hashes))
    )


def test_long_word_hash_depends_on_every_byte_and_position():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    hashes = words.split_words(pa.array(variants), words.SPLIT_ON_WHITESPACE).hashes
    assert len(set(hashes)) == len(variants)


def test_slice_bounds_keeps_texts_intact_and_isolates_oversized_text():
    texts = pa.array(["a" * 30, None, "b" * 900, "c" * 30, "d" * 30, "e" * 30])
    assert [(s.start, s.stop) for s in slice_bounds(texts, 200)] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_sums_arrays_across_tasks_and_blocks(spark):
    def compute_histograms(batches):
        for batch in batches:
            yield np.bincount(batch["id"].to_numpy() * 997 % 40_000, minlength=40_000)

    total = sum_over_tasks(
        spark.range(0, 100_000, 1, 3), compute_histograms, (200, 200)
    )
    assert np.array_equal(total.ravel(), np.bincount(np.arange(100_000) * 997 % 40_000))


def test_pickled_task_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        lambda texts: words.split_words(texts, words.SPLIT_ON_WHITESPACE).counts
    )
    worker_script = (
        "import pickle, sys, pyarrow; sys.modules['skytally'] = None; "
        "print(pickle.load(sys.stdin.buffer)(pyarrow.array(['a b c'])))"
    )
    result = subprocess.run(
        [sys.executable, "-c", worker_script],
        input=pickled_task,
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert result.stdout.strip() == b"[3]"
