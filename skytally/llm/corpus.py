"""Helpers for reading corpus tables and filtering documents by key."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.sieve import drop_matches, fetch_matches

# Composite key that identifies a document even if its id is null or shared by several texts.
DOCUMENT_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the Parquet file or directory named ``<table>.parquet``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")


def text_hash() -> Column:
    return F.xxhash64("text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key columns and ``text``."""
    return docs.select(
        F.col("doc_id").cast("long"), text_hash().alias("text_hash"), "text"
    )


def spare_name(purpose: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().hex}"


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``keys`` on the document key, preserving all columns.

    ``keys`` is read more than once, so it should be materialized.
    """
    docs, keys = _alias_join_keys(docs, keys)
    return drop_matches(docs, keys).drop(*keys.columns)


def select_distinct_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``docs`` with the materialized ``keys``, keeping one full row per document key."""
    docs, keys = _alias_join_keys(docs, keys)
    matched_docs = fetch_matches(docs, keys, keys.columns, "left_semi")
    return matched_docs.dropDuplicates(keys.columns).drop(*keys.columns)


def _alias_join_keys(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    id_col, hash_col = map(spare_name, DOCUMENT_KEY)
    keyed_docs = docs.withColumns(
        {id_col: F.col("doc_id").cast("long"), hash_col: text_hash()}
    )
    return keyed_docs, keys.select(*DOCUMENT_KEY).toDF(id_col, hash_col)
