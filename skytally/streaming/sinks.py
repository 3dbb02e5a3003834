"""Streaming sink tables. Writes are idempotent when Spark replays a micro-batch after a failure."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from skytally.operators.joins import null_safe_join
from skytally.operators.lookup import look_up
from skytally.operators.ranking import top_per_group
from skytally.sources.scratch import staged
from skytally.sources.stored import StoredTable


class StreamTable(ABC):
    """Base class for sinks that store the new and updated rows of each micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.table = StoredTable(spark, path)

    @abstractmethod
    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the table."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.outputMode("update").foreachBatch(self.write_batch)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current rows. If ``schema`` is given, a table not yet created reads as empty."""
        if schema is not None and not self.table.exists():
            return self._spark.createDataFrame([], schema)
        return self._current_rows()

    def _current_rows(self) -> DataFrame:
        return self.table.read()


class AppendTable(StreamTable):
    """Append-only sink that writes each micro-batch exactly once."""

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        last_batch_id = self.table.current.notes.get("batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the stream is at batch {batch_id}, but its table already at {last_batch_id}"
            )
        if batch_id == last_batch_id:
            # The replayed batch must still be evaluated so that Spark updates the streaming state.
            df.write.format("noop").mode("append").save()
        else:
            self._append(df, batch_id)

    def _append(self, df: DataFrame, batch_id: int) -> None:
        self.table.append(df, batch=batch_id)


class KeyedAppendTable(AppendTable):
    """Append-only sink that skips keys already stored. Keys must be unique within each batch.

    Files are sorted by the first key column, an integer, so lookups for a small batch skip most data.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self._key = list(key)

    def _append(self, df: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            if self.table.exists():
                df = self._not_yet_stored(stack.enter_context(staged(self._spark, df)))
            self.table.append(
                self._in_file_order(df), condense=self._in_file_order, batch=batch_id
            )

    def _not_yet_stored(self, df: DataFrame) -> DataFrame:
        sort_col = self._key[0]
        existing_keys = self.table.read().select(self._key)
        candidate_keys = look_up(existing_keys, df.select(sort_col).dropna().distinct())
        candidate_keys = candidate_keys.unionByName(
            existing_keys.filter(F.isnull(sort_col))
        )
        return null_safe_join(df, candidate_keys, self._key, "left_anti")

    def _in_file_order(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self._key[0])


class UpsertTable(StreamTable):
    """Merge-on-read upsert sink with one row per key.

    Each batch is appended, so its write cost does not depend on the table size. Reads return the
    latest version of each key, and compaction drops superseded rows.
    Replays are idempotent because a replayed batch supersedes its earlier write.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self._key = list(key)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        self.upsert(df)

    def upsert(self, df: DataFrame, remove: Column | bool = False) -> None:
        """Upsert ``df``, which must contain at most one row per key.

        Rows where ``remove`` is true are written as tombstones that delete their key.
        """
        version = F.lit(self.table.current.version + 1).cast("bigint")
        versioned_df = df.withColumns({"_version": version, "_removed": F.lit(remove)})
        self.table.append(versioned_df, condense=self._latest)

    def _current_rows(self) -> DataFrame:
        df = self.table.read()
        if len(self.table.current.folders) > 1:
            df = self._latest(df)
        return df.filter("_removed IS NOT TRUE").drop("_version", "_removed")

    def _latest(self, df: DataFrame) -> DataFrame:
        return top_per_group(df, self._key, [F.desc("_version")], 1).drop("position")
