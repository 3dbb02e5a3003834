"""Data sources for the airline tables.

A job's ``source`` is one of:

* a path to the folder containing ``flights.parquet``, ``airports.parquet`` and so on;
* a :class:`Folder`, for other file formats;
* a :class:`Catalog`, for a database in Spark's catalog;
* a mapping from table names to DataFrames, for any other Spark source, such as JDBC, or for
  running one job on the output of another;
* a :class:`Tables`, so that several jobs share the same cached file listing.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.sources.filesystem import SharedPath
from skytally.sources.footers import find_schemas_to_validate
from skytally.sources.schemas import SCHEMAS, SNAPSHOT_TABLES, check_schema

# Text formats are untyped, so fail fast on malformed values instead of reading them as null.
TEXT_FORMAT_OPTIONS = {
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
    },
    "json": {"mode": "FAILFAST"},
}


@dataclass(frozen=True)
class Folder:
    """A folder with one file or subfolder per table, named ``<table>.<format>``."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def location(self, table: str) -> str:
        return f"{str(self.path).rstrip('/')}/{table}.{self.format}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return (
            self._configured(spark.read)
            .schema(SCHEMAS[table])
            .load(self.location(table))
        )

    def stream(
        self, spark: SparkSession, table: str, options: Mapping[str, str]
    ) -> DataFrame:
        location = self.location(table)
        if SharedPath(spark, location).is_file():
            # File streams require a directory or glob, so convert a single file's path to a glob.
            location = f"{location[:-1]}[{location[-1]}]"
        reader = self._configured(spark.readStream).options(**options)
        return reader.schema(SCHEMAS[table]).load(location)

    def check(self, spark: SparkSession, table: str) -> None:
        """Raise ``SchemaError`` if a Parquet or ORC file has a missing column or a type mismatch.

        For text formats, only column names are validated here; values are validated on read.
        """
        location = self.location(table)
        expected_schema = SCHEMAS[table]
        if self.format in TEXT_FORMAT_OPTIONS:
            names = self._configured(spark.read).load(location).columns
            check_schema(
                table,
                StructType(
                    [column for column in expected_schema if column.name in names]
                ),
            )
            return
        for actual_schema in find_schemas_to_validate(
            lambda: self._configured(spark.read), location, expected_schema
        ):
            check_schema(table, actual_schema)

    def fingerprint(self, spark: SparkSession, *tables: str) -> str:
        """Return a digest of the path, size and modification time of every file in these tables."""
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        files = reader.load([self.location(table) for table in tables])
        digest = F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        return "{} files, digest {}".format(*files.agg(F.count("*"), digest).first())

    def _configured(self, reader):
        defaults = TEXT_FORMAT_OPTIONS.get(self.format, {})
        return reader.format(self.format).options(**{**defaults, **self.options})


@dataclass(frozen=True)
class Catalog:
    """A database in Spark's catalog that contains the tables under their standard names."""

    database: str


def _table_property(name: str) -> property:
    return property(lambda tables: tables.read(name))


class Tables:
    """A source's tables, exposed as lazy DataFrames with their declared columns."""

    airports = _table_property("airports")
    aircrafts = _table_property("aircrafts")
    seats = _table_property("seats")
    flights = _table_property("flights")
    flight_updates = _table_property("flight_updates")
    bookings = _table_property("bookings")
    tickets = _table_property("tickets")
    ticket_flights = _table_property("ticket_flights")
    boarding_passes = _table_property("boarding_passes")

    def __init__(self, spark: SparkSession, source: Source):
        self._spark = spark
        self._opened: dict[str, DataFrame] = {}
        if isinstance(source, Tables):
            source, self._opened = source._source, source._opened
        is_path = isinstance(source, (str, os.PathLike))
        self._source = Folder(os.fspath(source)) if is_path else source

    def read(self, table: str) -> DataFrame:
        """Read a table. Files are listed once and not validated; use :meth:`check` for that."""
        if table not in SCHEMAS:
            raise ValueError(
                f"unknown table {table!r}; choose from {', '.join(SCHEMAS)}"
            )
        if table not in self._opened:
            self._opened.setdefault(table, self._open(table))
        return self._opened[table]

    def stream(self, table: str, options: Mapping[str, str]) -> DataFrame:
        """Read a table as a stream. A mapping source must provide a streaming DataFrame for it."""
        if isinstance(self._source, Folder):
            return self._source.stream(self._spark, table, options)
        if isinstance(self._source, Catalog):
            reader = self._spark.readStream.options(**options)
            return _select_declared_columns(
                table, reader.table(f"{self._source.database}.{table}")
            )
        if not self._source[table].isStreaming:
            raise ValueError(f"{table} must be a streaming DataFrame")
        return self.read(table)

    def register_views(self, *tables: str) -> None:
        """Register the given tables as temp views, defaulting to the eight snapshot tables."""
        for table in tables or SNAPSHOT_TABLES:
            self.read(table).createOrReplaceTempView(table)

    def check(self, table: str) -> None:
        """Raise ``SchemaError`` unless the stored table has its declared columns and types."""
        if isinstance(self._source, Folder):
            self._source.check(self._spark, table)
        else:
            self.read(table)

    def fingerprint(self, *tables: str) -> str | None:
        """Return a fingerprint of this export of the tables, or None for a non-file source."""
        if not isinstance(self._source, Folder):
            return None
        return self._source.fingerprint(self._spark, *tables)

    def _open(self, table: str) -> DataFrame:
        if isinstance(self._source, Folder):
            return self._source.read(self._spark, table)
        if isinstance(self._source, Catalog):
            return _select_declared_columns(
                table, self._spark.table(f"{self._source.database}.{table}")
            )
        return _select_declared_columns(table, self._source[table])


Source = str | os.PathLike | Folder | Catalog | Mapping[str, DataFrame] | Tables


def _select_declared_columns(table: str, df: DataFrame) -> DataFrame:
    check_schema(table, df.schema)
    return df.select(SCHEMAS[table].names)
