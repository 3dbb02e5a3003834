"""Pipeline that turns raw documents into training tokens. Part of :mod:`skytally.llm`.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
Every stage except the last returns rows of the documents table.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from skytally.llm import jobs
from skytally.llm.corpus import read_table
from skytally.llm.decontamination import drop_contaminated
from skytally.llm.language import filter_by_language
from skytally.llm.mixing import mix_sources
from skytally.llm.near_duplicates import drop_near_duplicates
from skytally.sources.filesystem import SharedPath
from skytally.sources.scratch import resolve_output_folder
from skytally.sources.stored import StoredTable


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a probability above 0.5 of being in one of the corpus languages."""
    return filter_by_language(docs, jobs.corpus_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word count."""
    return mix_sources(docs, jobs.MIX)


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the mixed corpus as token IDs and return each document's location in the files.

    Each attempt writes to the next unused directory in ``target``: ``tokens-1``, ``tokens-2``, etc.
    """
    output_root = SharedPath(
        spark, resolve_output_folder(spark, target, "corpus-pipeline")
    )
    candidate_dirs = (output_root / f"tokens-{attempt}" for attempt in count(1))
    output_dir = next(path for path in candidate_dirs if not path.exists())
    return jobs.store_and_list_tokens(docs, str(output_dir))


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str, *, target: str | None = None) -> DataFrame:
    """Run the stages in order on the corpus documents, checkpointing each stage's output.

    Checkpoints are Parquet tables under ``target``, named after their stages. Rerunning with the
    same ``target`` resumes an interrupted run from its first incomplete stage.
    """
    target = resolve_output_folder(spark, target, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint = StoredTable(spark, f"{target}/{name}")
        if not checkpoint.exists():
            options = {"target": target} if stage is tokenize else {}
            checkpoint.replace(stage(spark, docs, sf_dir, **options))
        docs = checkpoint.read()
    return docs
