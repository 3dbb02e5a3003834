"""Synthetic text and edge-case documents for testing the training data operators."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.joins import BROADCAST_ROWS_SETTING
from tests.support import create_dataframe, session_settings

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "\x00",
    "12345 !!! ---",
    "İSTANBUL Straße ΟΔΟΣ e\u0301 漢字 😀 no\u00a0break\u2003space",
    "y" * 5000,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka to mi ru se na lo pi de vu"
) -> str:
    """Generate ``n_words`` words, each with one to four random syllables."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark, texts: list[str | None] | list[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``; plain texts use their list index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_dataframe(spark, rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add non-comparable map columns whose names collide with those an operator uses."""
    return df.withColumns(
        {name: F.create_map(F.lit("own"), F.lit(name)) for name in names}
    )


def limit_broadcast_rows(spark, max_rows: int):
    """Return a context manager that limits broadcasts to force large-corpus join strategies."""
    settings = {
        BROADCAST_ROWS_SETTING: str(max_rows),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return session_settings(spark, settings)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_corpus_sql(statement: str, folder: str, table: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(folder) / f"{table}.parquet")).create_view(
            table
        )
        return connection.sql(statement).to_arrow_table()
