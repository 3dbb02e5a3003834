"""Helpers for tasks that work on Arrow batches with NumPy."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from skytally.operators.skew import get_shuffle_partitions

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

# Bytes of text per slice, small enough for the derived arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19
# Per-row overhead added to the text size, which also caps the number of rows per slice.
ROW_BYTES = 64

_SUM_BLOCK_SIZE = 1 << 14
_SUMMING_TASKS_PER_CORE = 4


def slice_bounds(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row ranges of at most ``max_bytes``. A longer text gets its own range."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    offsets = counts_to_offsets(lengths + ROW_BYTES)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_batches(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches by the size of their ``text`` column, using :func:`slice_bounds`."""
    for batch in batches:
        for bounds in slice_bounds(batch["text"], max_bytes):
            yield batch[bounds]


def iter_tuples(batches: Batches) -> Iterator[tuple]:
    """Yield rows as tuples, converting one slice at a time. Requires a ``text`` column."""
    for batch in slice_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def counts_to_offsets(counts: Iterable[int]) -> np.ndarray:
    """Convert lengths of consecutive ranges to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter for tasks that lazily evaluates ``factory(*args)`` once per Python worker.

    Suitable for caches, which a new worker can simply rebuild. The arguments must be bounded in size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def sum_over_tasks(
    df: DataFrame,
    compute_arrays: Callable[[Batches], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays that ``compute_arrays`` produces from ``df``. All must have the given shape.

    Each task computes a partial sum, and these are merged block by block across the cluster.
    Shuffle volume scales with cluster size, not row count. Only one array is collected.
    """
    size = math.prod(shape)
    schema = "start bigint, numbers binary"

    def serialize_block(start: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"start": [start], "numbers": [values.tobytes()]})

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(size)
        for array in compute_arrays(batches):
            total += array.ravel()
        for start in range(0, size, _SUM_BLOCK_SIZE):
            if (values := total[start : start + _SUM_BLOCK_SIZE]).any():
                yield serialize_block(start, values)

    def merge_partial_sums(batches: Batches) -> Batches:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["numbers"]):
                totals[start] = totals.get(start, 0) + np.frombuffer(values.as_py())
        yield from map(serialize_block, totals, totals.values())

    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        _SUMMING_TASKS_PER_CORE * n_cores, get_shuffle_partitions(df.sparkSession)
    )
    partial_sums = (
        df.coalesce(n_tasks).mapInArrow(sum_partition, schema).repartition("start")
    )
    total = np.zeros(size)
    for start, values in partial_sums.mapInArrow(merge_partial_sums, schema).collect():
        total[start : start + _SUM_BLOCK_SIZE] = np.frombuffer(values)
    return total.reshape(shape)
