"""Round-trip tests for encoding, writing and reading token IDs."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from skytally.llm.encoding import Encoder
from skytally.llm.planes import PlaneCodec
from skytally.llm.token_files import TokenFolder, write_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import session_settings

TEXT_FRAGMENTS = [
    *"aZ9'. \t\n\v\x1c\x85\u00a0\u0301Σİ漢😀\x00",
    "'s",
    "hello",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=5
)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS, -3),
    *((doc_id, generate_text(doc_id, doc_id % 50)) for doc_id in range(10, 200)),
    *[(200, "a much repeated row")] * 150,
    (201, generate_text(1, 5000)),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def word_tokenizer() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request, word_tokenizer):
    tokenizer_json = word_tokenizer.with_name(request.param).read_text(encoding="utf-8")
    return Encoder(tokenizer_json, remembered_ids=200), Tokenizer.from_str(
        tokenizer_json
    )


@given(texts=TEXTS_STRATEGY)
@settings(deadline=None, database=None, max_examples=200)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@given(
    ids=st.lists(st.integers(0, 2**32 - 1), min_size=1), bits=st.sampled_from([1, 8])
)
@settings(deadline=None, database=None)
def test_plane_codec_round_trips_ids(ids, bits):
    codec = PlaneCodec(plane_bits=bits)
    assert codec.unpack(codec.pack(np.array(ids, np.uint32)), len(ids)).tolist() == ids


def test_plane_codec_compresses_better_than_plain_zstd_and_detects_corruption():
    ids = (np.random.default_rng(1).pareto(0.5, 100_000) * 100 % 50_000).astype(
        np.uint32
    )
    low_plane, high_plane = PlaneCodec().pack(ids)
    assert len(low_plane) + len(high_plane) < 0.9 * len(
        zstandard.compress(ids.tobytes())
    )
    # Flip one bit to simulate corruption.
    corrupted = low_plane[:500] + bytes([low_plane[500] ^ 1]) + low_plane[501:]
    with pytest.raises(zstandard.ZstdError):
        PlaneCodec().unpack([corrupted, high_plane], len(ids))


@pytest.fixture(scope="module")
def target(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("tokens"))


@pytest.fixture(scope="module")
def folder(spark, target, word_tokenizer) -> TokenFolder:
    docs_df = with_conflicting_columns(
        documents(spark, ROWS[::-1]), "origin", "text_hash", "start"
    )
    multi_shard_settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, multi_shard_settings):
        write_tokens(
            docs_df, target, word_tokenizer, end_id=1, codec=PlaneCodec(block_ids=500)
        )
    return TokenFolder(spark, target)


@pytest.fixture(scope="module")
def expected(word_tokenizer) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(word_tokenizer))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in ROWS
    ]


def test_round_trip_preserves_document_tokens_and_order(folder, expected):
    rows = sorted(collect_dicts(folder.documents()), key=lambda row: row["start"])
    assert [row["doc_id"] for row in rows] == [doc_id for doc_id, _ in ROWS]
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in rows] == expected
    end_offsets = np.cumsum([len(ids) for ids in expected]).tolist()
    assert [row["start"] + row["n_tokens"] for row in rows] == end_offsets
    assert folder.manifest["n_ids"] == end_offsets[-1]


def test_only_last_block_in_shard_can_be_partial(folder, target):
    index = sorted(collect_dicts(folder.index), key=lambda row: row["start"])
    assert len({row["shard"] for row in index}) > 2
    for block, next_block in zip(index, index[1:]):
        assert block["start"] + block["n_ids"] == next_block["start"]
        assert block["n_ids"] == 500 or block["shard"] != next_block["shard"]
        assert Path(target, "blocks", block["file"]).is_file()


@pytest.mark.parametrize(("start", "stop"), [(777, 20_000), (10**9, 10**9 + 1)])
def test_between_returns_tokens_in_offset_range(folder, expected, start, stop):
    chunks = sorted(
        collect_dicts(folder.between(start, stop)), key=lambda row: row["start"]
    )
    actual = np.frombuffer(b"".join(row["ids"] for row in chunks), "<u4")
    assert np.array_equal(actual, np.concatenate(expected)[start:stop])


def test_rejects_overwrite_and_reading_incomplete_folder(
    spark, folder, target, tmp_path, word_tokenizer
):
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, ["again"]), target, word_tokenizer, end_id=1)
    with pytest.raises(FileNotFoundError):
        TokenFolder(spark, str(tmp_path))


def test_empty_input_writes_no_blocks(spark, tmp_path, word_tokenizer):
    token_folder = write_tokens(
        documents(spark, []), str(tmp_path), word_tokenizer, end_id=1
    )
    assert token_folder.manifest["n_blocks"] == token_folder.documents().count() == 0
