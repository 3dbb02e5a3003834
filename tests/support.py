"""Test helpers for comparing results and inspecting query plans."""

from __future__ import annotations

import math
import re
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.operators.skew import SLICE_ROWS_SETTING
from skytally.sources.filesystem import SharedPath
from skytally.sources.schemas import SCHEMAS
from skytally.sources.stored import StoredTable

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Session settings that trigger skew handling for groups of only a few dozen rows.
SMALL_PARTITION_SETTINGS = {SLICE_ROWS_SETTING: "1", INITIAL_PARTITIONS_SETTING: "32"}
# Disable automatic broadcast joins so small tables use the same join strategy as large ones.
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_commit(table: str):
    """Return a patch that crashes a job after it writes to ``table`` but before it commits."""
    original_create_text = SharedPath.create_text

    def create_text_or_crash(path: SharedPath, text: str) -> None:
        if f"/{table}/commits/" in str(path):
            raise SimulatedCrash(table)
        original_create_text(path, text)

    return mock.patch.object(SharedPath, "create_text", create_text_or_crash)


def stored(spark, path) -> DataFrame:
    return StoredTable(spark, path).read()


def create_dataframe(spark, rows: list[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_duckdb_query(query: str, export_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``export_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            table_path = Path(export_dir) / f"{table}.parquet"
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    actual, expected, ordered: bool = False, tolerance: float = 1e-9
) -> None:
    """Assert that two results contain the same rows, comparing doubles with a tolerance."""
    actual, expected = (
        r if isinstance(r, list) else collect_rows(r) for r in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, query: str, export_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB, including order for sorted queries."""
    actual = df.toArrow()
    expected = run_duckdb_query(query, export_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, expected, ordered="\nORDER BY" in query)


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text (the final executed plan once ``df`` has been collected)."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]$", plan, re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 100
        )
    return actual == expected


def _sort_key(row: tuple) -> list[tuple[str, object]]:
    """Build a sort key with exact values first, so floating-point error does not drive ordering."""
    exact_first = sorted(row, key=lambda value: isinstance(value, float))
    return [
        ("", value) if isinstance(value, (int, float, Decimal)) else (repr(value), 0)
        for value in exact_first
    ]
