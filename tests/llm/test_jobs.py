"""Integration tests for the jobs and the pipeline on the sample corpus."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from skytally.llm import jobs, latent
from skytally.llm.__main__ import main
from skytally.llm.token_files import TokenFolder
from skytally.statements import get_job_sql
from tests.llm.support import collect_dicts, documents, run_corpus_sql
from tests.support import assert_rows, stored


@pytest.fixture(scope="module")
def docs(sample) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def leaking(sample, docs) -> set[int]:
    """Return the IDs of documents whose normalized text contains a complete benchmark item."""

    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text)
        for text in pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    ]
    texts = {doc_id: normalize(doc["text"]) for doc_id, doc in docs.items()}
    return {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }


@pytest.mark.parametrize(
    ("job", "table"),
    [(jobs.near_duplicates, "documents"), (jobs.nearest_vectors, "embeddings")],
)
def test_job_matches_reference_sql(spark, sample, job, table):
    actual = job(spark, sample).toArrow()
    expected = run_corpus_sql(get_job_sql(job), sample, table)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, expected)


def test_license_findings_report_name_counts_and_positions(spark, sample, docs):
    labels_by_name = {"gnu general public license": "gpl", "apache license": "apache"}
    labels_by_name |= {"cc by": "cc-by", "mit license": "mit"}
    for row in collect_dicts(jobs.license_findings(spark, sample)):
        words = re.findall(r"\w+", docs[row["doc_id"]]["text"].lower())
        labels_by_position = {
            start: label
            for name, label in labels_by_name.items()
            for start, word in enumerate(words)
            if name.startswith(word)
            and words[start : start + len(name.split())] == name.split()
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(labels_by_position))
        assert row["first_word"] == min(labels_by_position, default=None)
        assert row["last_word"] == max(labels_by_position, default=None)
        assert row["base_labels"] == ",".join(sorted(set(labels_by_position.values())))
        assert set(labels_by_position.values()) <= set(row["labels"].split(","))


def test_flags_only_contaminated_documents(spark, sample, docs, leaking):
    results = collect_dicts(jobs.benchmark_contamination(spark, sample))
    assert len(results) == len(docs) and leaking
    assert {row["doc_id"] for row in results if row["contaminated"]} == leaking


def test_predicts_language_of_held_out_documents(spark, sample, docs):
    held_out = [
        row
        for row in collect_dicts(jobs.document_languages(spark, sample))
        if row["held_out"]
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean([row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in held_out])
        > 0.98
    )


def test_secrets_digest_excludes_entropy_spans(spark, sample):
    findings = collect_dicts(jobs.secret_findings(spark, sample))
    assert any(row["n_entropy"] for row in findings)
    for row in findings:
        base_spans = re.findall(r"(?:assign|access|hex):\d+:\d+", row["spans"])
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(base_spans)


def test_reputation_blocks_only_spam_hosts(spark, large_sample):
    unmatched_rows = [
        row
        for row in collect_dicts(jobs.url_verdicts(spark, large_sample))
        if not row["rule"]
    ]
    blocked_hosts = {row["host"] for row in unmatched_rows if row["verdict"] == "block"}
    assert blocked_hosts and all(
        re.search("adult|bets|casino|pills|spam", host) for host in blocked_hosts
    )


def test_cli_writes_job_output(spark, sample, tmp_path):
    main(["formatted_chats", sample, "--output", str(tmp_path / "chats")])
    conv_ids = pq.read_table(f"{sample}/conversations.parquet")["conv_id"].to_pylist()
    assert sorted(pq.read_table(tmp_path / "chats")["conv_id"].to_pylist()) == sorted(
        set(conv_ids)
    )


def test_pipeline_fits_latent_space_on_every_document(spark, sample):
    original_svd = latent.randomised_svd
    doc_counts = []

    def spy_on_svd(weighted_df, *args):
        doc_counts.append(weighted_df.filter("text LIKE 'filler%'").count())
        return original_svd(weighted_df, *args)

    # Synthetic documents of 100 passages each
    corpus_df = documents(spark, [f"filler{i} " * 3200 for i in range(400)])
    with mock.patch.object(latent, "randomised_svd", spy_on_svd):
        assert corpus_pipeline.decontaminate(spark, corpus_df, sample).count() == 400
    assert doc_counts == [400]


def test_pipeline_applies_each_stage_and_skips_completed_stages_on_rerun(
    spark, sample, docs, leaking, tmp_path
):
    index_rows = collect_dicts(
        corpus_pipeline.run(spark, sample, target=str(tmp_path)).orderBy("start")
    )
    stage_outputs = [
        collect_dicts(stored(spark, tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(row == docs[row["doc_id"]] for rows in stage_outputs for row in rows)
    language_filtered, deduplicated, decontaminated, mixed = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs
    )

    assert len(language_filtered) > 0.99 * len(docs)
    assert (
        len({docs[doc_id]["text"] for doc_id in deduplicated})
        == deduplicated.total()
        > 0.85 * len(docs)
    )
    assert set(decontaminated) == set(deduplicated) - leaking != set(deduplicated)
    assert set(mixed) < set(decontaminated) and set(mixed.values()) == {1, 2}
    word_counts = [
        sum(len(row["text"].split()) for row in rows) for rows in stage_outputs[2:]
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    )
    assert [row["doc_id"] for row in index_rows] == sorted(mixed.elements())
    for row in index_rows[::20]:
        token_ids = [
            *tokenizer.encode(
                docs[row["doc_id"]]["text"], add_special_tokens=False
            ).ids,
            1,
        ]
        assert (row["n_tokens"], row["ids_crc32"]) == (
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
        )
    manifest = TokenFolder(spark, str(tmp_path / "tokens-1")).manifest
    assert manifest["n_ids"] == sum(row["n_tokens"] for row in index_rows)

    failing_stages = [
        (name, mock.Mock(side_effect=AssertionError))
        for name, _ in corpus_pipeline.STAGES
    ]
    with mock.patch.object(corpus_pipeline, "STAGES", failing_stages):
        assert corpus_pipeline.run(spark, sample, target=str(tmp_path)).count() == len(
            index_rows
        )
