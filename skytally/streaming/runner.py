"""Utilities for configuring, deduplicating and running streaming queries."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter

from skytally.operators.skew import get_shuffle_partitions
from skytally.session import is_local_mode, apply_default_settings

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# State grows with key cardinality, so keep it on disk and use changelog checkpointing.
ROCKSDB_STATE_SETTINGS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_ROWS_PACKED_AT_ONCE = 400_000
# Each task holds one bucket of a micro-batch in memory at a time.
_MIN_BUCKETS = 1024
_BUCKETS_PER_PARTITION = 16


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a stream.

    By default a job processes all available data and then stops. A large backlog is split into
    batches of ``bytes_per_batch`` to limit the work lost on interruption. Set ``every`` to a
    processing-time interval, such as ``"1 minute"``, to poll for new rows until stopped.
    """

    files_per_batch: int | None = None
    bytes_per_batch: int = 256 * 2**30
    every: str | None = None

    def read_options(self) -> dict[str, str]:
        if self.files_per_batch:
            return {"maxFilesPerTrigger": str(self.files_per_batch)}
        return {"maxBytesPerTrigger": str(self.bytes_per_batch)}

    def trigger(self) -> dict[str, object]:
        return {"processingTime": self.every} if self.every else {"availableNow": True}


DEFAULT_TRIGGER = TriggerConfig()


def run_streams(
    spark: SparkSession,
    folder: str,
    pace: TriggerConfig,
    writers: Mapping[str, DataStreamWriter],
) -> None:
    """Run the named writers concurrently until all terminate. If one fails, stop them all."""
    with ExitStack() as stack:
        with _stream_settings(spark):
            active_queries = []
            for name, writer in writers.items():
                checkpoint_path = f"{folder}/progress/{name}"
                active_queries.append(
                    writer.trigger(**pace.trigger()).start(
                        checkpointLocation=checkpoint_path
                    )
                )
                stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def deduplicate_stream(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how far apart the duplicates arrive.

    Streaming deduplication shuffles all rows for a key to one task. Exact duplicates are first
    dropped within each Arrow batch to limit skew from rows that are resent many times.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates(list(key))


def aggregate_max_per_batch(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key and micro-batch with the maximum of each non-key column.

    Unlike a streaming aggregation, this is stateless. Rows are hash-bucketed by key and shuffled as
    Arrow blocks. Map-side pre-aggregation limits skew from rows that are resent many times.
    """
    key, schema, flush_threshold = (
        list(key),
        to_arrow_schema(rows.schema),
        _ROWS_PACKED_AT_ONCE,
    )
    max_aggs = [(name, "max") for name in schema.names if name not in key]
    result_columns = [name if name in key else f"{name}_max" for name in schema.names]
    n_buckets = max(
        _MIN_BUCKETS, _BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    )

    # Nested so that these functions are pickled by value for the executors.
    def build_bucket_blocks(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        groups = pa.Table.from_batches(batches).group_by(
            ["_bucket", *key], use_threads=False
        )
        aggregated = groups.aggregate(max_aggs).combine_chunks().sort_by("_bucket")
        buckets, sizes = aggregated["_bucket"].value_counts().flatten()
        combined_batch = pa.record_batch(
            [aggregated[name].combine_chunks() for name in result_columns],
            schema=schema,
        )
        bounds = pairwise(accumulate(sizes.to_pylist(), initial=0))
        blocks = [
            combined_batch[start:stop].serialize().to_pybytes()
            for start, stop in bounds
        ]
        return pa.record_batch(
            {"bucket": buckets, "block": pa.array(blocks, pa.binary())}
        )

    def preaggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += batch.num_rows
            if row_count >= flush_threshold:
                yield build_bucket_blocks(buffer)
                buffer, row_count = [], 0
        if row_count:
            yield build_bucket_blocks(buffer)

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        batches = [
            pa.ipc.read_record_batch(block, schema)
            for block in bucket["block"].to_pylist()
        ]
        groups = (
            pa.Table.from_batches(batches)
            .combine_chunks()
            .group_by(key, use_threads=False)
        )
        return (
            groups.aggregate(max_aggs)
            .select(result_columns)
            .rename_columns(schema.names)
        )

    bucketed = rows.withColumn(
        "_bucket", F.pmod(F.xxhash64(*key), F.lit(n_buckets)).cast("int")
    )
    blocks = bucketed.mapInArrow(preaggregate_partition, "bucket int, block binary")
    return blocks.groupBy("bucket").applyInArrow(aggregate_bucket, rows.schema)


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults without overriding explicit session settings."""
    defaults = (
        {}
        if spark.conf.get(STATE_STORE_SETTING, None)
        else dict(ROCKSDB_STATE_SETTINGS)
    )
    if is_local_mode(spark):
        # Each partition has its own state store, and streaming does not coalesce small partitions.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    applied = apply_default_settings(spark, defaults)
    try:
        yield
    finally:
        for name in applied:
            spark.conf.unset(name)
