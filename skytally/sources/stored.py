"""Parquet output tables with atomic commits.

Spark's ``overwrite`` mode deletes before it writes, so a job that fails midway leaves a corrupt
table, and a job cannot overwrite a table it also reads. Here each write goes to a new folder and
becomes visible only when a small commit file lists the folders that make up the table::

    <table>/data/write=<id>/[<partition column>=<value>/]*.parquet
    <table>/commits/<version>.json

Files are never deleted, so existing DataFrames stay valid after later commits. Concurrent writers
are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.operators.partitions import small_partitions
from skytally.sources.filesystem import SharedPath

APPENDS_PER_MERGE = 16


@dataclass(frozen=True)
class Commit:
    """The manifest of one table version. ``notes`` holds metadata set by the writing job."""

    version: int
    schema: dict
    folders: list[str]
    notes: dict


class StoredTable:
    """A job's output table, optionally partitioned by a date column such as ``month``.

    ``sort_by`` sorts the rows in each file of a partition, enabling data skipping on lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._partition_by = partition_by
        self._sort_by = sort_by
        self._data = SharedPath(spark, f"{path}/data")
        self._commits = SharedPath(spark, f"{path}/commits")
        commit_files = self._commits.children()
        self._current = (
            self._load(commit_files[-1]) if commit_files else Commit(0, {}, [], {})
        )

    @property
    def current(self) -> Commit:
        """The latest commit at initialization, or the last one written by this instance."""
        return self._current

    def exists(self) -> bool:
        return self._current.version > 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally restricted to the given partitions."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been committed in {self._commits}")
        folders = self._current.folders
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        return self._read(folders)

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite the entire table with ``rows``."""
        self._commit(rows, [], notes)

    def append(
        self,
        rows: DataFrame,
        condense: Callable[[DataFrame], DataFrame] | None = None,
        **notes,
    ) -> None:
        """Append ``rows`` to the table, with tiered compaction.

        Every ``APPENDS_PER_MERGE`` appends are compacted into one folder, applying ``condense`` if
        given, and compacted folders are merged in the same way. This keeps both the folder count
        and write amplification low.
        """
        count = self._current.notes.get("appends", 0) + 1
        self._commit(rows, self._current.folders, {**notes, "appends": count})
        while count % APPENDS_PER_MERGE == 0:
            recent_rows = self._read(self._current.folders[-APPENDS_PER_MERGE:])
            older_folders = self._current.folders[:-APPENDS_PER_MERGE]
            self._commit(
                condense(recent_rows) if condense else recent_rows, older_folders, {}
            )
            count //= APPENDS_PER_MERGE

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], **notes
    ) -> None:
        """Overwrite the given partitions with ``rows``, dropping any that receive no rows."""
        retained_folders = [
            f
            for f in self._current.folders
            if _parse_partition_value(f) not in partitions
        ]
        self._commit(rows, retained_folders, notes)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the partition values in ``rows``. They are dates, so cardinality is low."""
        values = rows.select(F.col(self._partition_by).cast("string")).distinct()
        return {value for (value,) in values.collect()}

    def superseded_folders(self) -> list[str]:
        """List folders unused by the current version. Delete them only while no job is running."""
        referenced = {folder.partition("/")[0] for folder in self._current.folders}
        return [
            f"{self._data}/{name}"
            for name in self._data.children()
            if name not in referenced
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._current.schema)
        reader = self._spark.read.schema(schema).option("basePath", str(self._data))
        return reader.parquet(*(f"{self._data}/{name}" for name in folders)).select(
            schema.names
        )

    def _commit(
        self, rows: DataFrame, retained_folders: list[str], notes: Mapping
    ) -> None:
        commit = Commit(
            version=self._current.version + 1,
            schema=rows.schema.jsonValue(),
            folders=retained_folders + self._write(rows),
            notes={**self._current.notes, **notes},
        )
        (self._commits / _format_commit_filename(commit.version)).create_text(
            json.dumps(asdict(commit))
        )
        self._current = commit

    def _write(self, rows: DataFrame) -> list[str]:
        name = f"write={self._current.version + 1}-{uuid.uuid4().hex}"
        folder = self._data / name
        if self._partition_by is None:
            rows.write.parquet(str(folder))
            return [name]
        # Rebalance to write few files per partition while still splitting skewed partitions.
        rebalanced = rows.hint("rebalance", self._partition_by)
        sorted_rows = rebalanced.sortWithinPartitions(
            self._partition_by, *self._sort_by
        )
        with small_partitions(self._spark):
            sorted_rows.write.partitionBy(self._partition_by).parquet(str(folder))
        return [f"{name}/{partition}" for partition in folder.children()]

    def _load(self, commit_file: str) -> Commit:
        return Commit(**json.loads((self._commits / commit_file).read_text()))


def _format_commit_filename(version: int) -> str:
    return f"{version:012d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
