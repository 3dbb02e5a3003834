"""Ingest a database export."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.concurrency import run_concurrently
from skytally.operators.joins import union_all
from skytally.sources.schemas import SNAPSHOT_TABLES, TEXT
from skytally.sources.scratch import resolve_output_folder
from skytally.sources.stored import StoredTable
from skytally.sources.tables import Source, Tables


def load_snapshot(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    by_flight: bool = False,
) -> DataFrame:
    """Validate an export's eight tables, load them into a working copy and profile their columns.

    A missing or mistyped column in any file fails the job before anything is written. A table is
    skipped if its source fingerprint (file names, sizes and timestamps) is unchanged, so an
    interrupted job resumes when rerun. Downstream jobs use :func:`working_copy` as their source.

    ``by_flight`` clusters rows by flight. This costs one shuffle at load time, but every job that
    aggregates legs per flight then shuffles one row per flight instead of nearly one per leg.
    """
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, target, "load_snapshot")

    def load_table(name: str) -> DataFrame:
        stored = StoredTable(spark, f"{folder}/{name}")
        fingerprint = tables.fingerprint(name)
        if fingerprint is None or stored.current.notes.get("origin") != fingerprint:
            df = tables.read(name)
            if by_flight and "flight_id" in df.columns:
                df = df.hint("rebalance", "flight_id").sortWithinPartitions("flight_id")
            stored.replace(df, origin=fingerprint)
        return profile_columns(name, stored.read())

    run_concurrently(spark, *(partial(tables.check, name) for name in SNAPSHOT_TABLES))
    return union_all(
        run_concurrently(
            spark, *(partial(load_table, name) for name in SNAPSHOT_TABLES)
        )
    )


def working_copy(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Read the tables that :func:`load_snapshot` wrote to ``target``."""
    return {
        name: StoredTable(spark, f"{target}/{name}").read() for name in SNAPSHOT_TABLES
    }


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and maximum string length in a single pass."""
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(field.name)).alias("n_nulls"),
            (F.max(F.length(field.name)) if field.dataType == TEXT else F.lit(None))
            .cast("int")
            .alias("max_length"),
        )
        for field in df.schema
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
