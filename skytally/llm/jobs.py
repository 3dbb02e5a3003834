"""Jobs of the form ``(spark, folder) -> DataFrame`` that run each operator on a full corpus table.

These jobs use the production parameters, which are shared with the corpus pipeline.
"""

from __future__ import annotations

import os
from dataclasses import replace
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import (
    chat,
    language,
    licenses,
    mixing,
    search,
    secret_scan,
    token_files,
    urls,
)
from skytally.llm.corpus import DOCUMENT_KEY, select_keyed_texts, read_table
from skytally.llm.decontamination import find_leaks
from skytally.llm.license_texts import COMMON_NAMES
from skytally.llm.near_duplicates import near_duplicate_groups
from skytally.operators.joins import null_safe_join
from skytally.sources.scratch import materialize, resolve_output_folder

MIX = mixing.MixConfig(mixing.cycling_weights((3, 1, 2)), share=1.5, max_epochs=2)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

URL_RULES = (
    urls.Rule(urls.ALLOW, "com"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)


def source_mix(
    spark: SparkSession, folder: str, *, recipe: mixing.MixConfig = MIX
) -> DataFrame:
    """Return each document's sampled word count (``taken``) with its source's size and target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.copies_per_row(mixing.plan_mix(docs, recipe)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences each document names or quotes, with the highest coverage as ``score``.

    *Base* findings are name matches for the four common licence families. The result includes their
    count, the starting word positions of the first and last match, and their labels.
    """
    common_names = [template.name for template in COMMON_NAMES]
    base_spans = F.filter("spans", lambda span: span["template"].isin(common_names))

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    return licenses.scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["first_word"]).alias("first_word"),
        F.array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum overlap."""
    docs = read_table(spark, folder, "documents")
    leaks = find_leaks(docs, read_table(spark, folder, "benchmark"))
    item_ids = F.sort_array(F.collect_set("item_id"))
    max_overlap = F.max("overlap")
    leaks_by_doc = materialize(
        leaks.groupBy(*DOCUMENT_KEY).agg(
            item_ids.alias("items"), max_overlap.alias("overlap")
        )
    )
    return null_safe_join(
        select_keyed_texts(docs), leaks_by_doc, DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        F.col("items").isNotNull().alias("contaminated"),
        F.coalesce(F.array_size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.concat_ws(",", F.col("items").cast("array<string>")).alias("items"),
        F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant's turns."""
    return chat.format_conversations(read_table(spark, folder, "conversations"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the minimum id in its near-duplicate group, flagging that id ``kept``."""
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", is_canonical)


def stored_tokens(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Write all documents as token ids and return per-document metadata from the output files."""
    return store_and_list_tokens(read_table(spark, folder, "documents"), target)


def store_and_list_tokens(
    docs: DataFrame, target: str | None = None, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write the token files, then read back each document's offset, length and checksum.

    ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = (
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )
    target = resolve_output_folder(docs.sparkSession, target, "tokens")
    stored_docs = token_files.write_tokens(
        docs, target, tokenizer_path, END_OF_DOCUMENT
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's reputation."""
    pages = read_table(spark, folder, "pages")
    reputation = urls.fit_reputation(urls.label_pages(pages))
    return urls.classify_urls(
        pages.select("page_id", "url"), reputation, URL_RULES
    ).select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_at_least"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of documents are ``held_out`` from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return language.identify_languages(docs, corpus_language_model(docs)).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def corpus_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train a language classifier on the ``lang`` labels, excluding held-out documents."""
    return language.train_language_model(docs.filter(~_is_held_out()))


def nearest_vectors(
    spark: SparkSession, folder: str, *, k: int = 5, every: int = 50
) -> DataFrame:
    """Return the top ``k`` inner-product matches for vectors whose id is divisible by ``every``."""
    vectors = search.quantize(read_table(spark, folder, "embeddings"))
    return search.top_k(vectors.filter(F.col("vec_id") % every == 0), vectors, k)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts by kind.

    An assignment's span runs from its keyword to the end of its value. ``base_sha256`` is the
    digest of the span list, excluding entropy-based findings.
    """
    patterns = [
        replace(pattern, whole_match=True) for pattern in secret_scan.SECRET_PATTERNS
    ]
    kinds = [*(pattern.kind for pattern in patterns), secret_scan.ENTROPY_KIND]
    base_spans = F.filter(
        "secrets", lambda span: span["kind"] != secret_scan.ENTROPY_KIND
    )

    def count_secrets(kind: str) -> Column:
        matching_spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    *base_counts, entropy_count = map(count_secrets, kinds)
    return secret_scan.scan_secrets(
        read_table(spark, folder, "documents"), patterns
    ).select(
        "doc_id",
        *base_counts,
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        entropy_count,
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
