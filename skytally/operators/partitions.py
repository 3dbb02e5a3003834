"""Partition sizing that bounds the data each task sorts, regardless of table size."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.skew import get_shuffle_partitions

ROWS_PER_PARTITION = 500_000

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MAX_BYTES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 << 20,
}
_MAX_SCAN_BYTES = {"spark.sql.files.maxPartitionBytes": 8 << 20}
_settings_lock = Lock()


@contextmanager
def small_partitions(
    spark: SparkSession, *shuffled: DataFrame, scans: bool = False
) -> Iterator[None]:
    """Limit partition sizes for actions run in this context, keeping any stricter session settings.

    Adaptive query execution sizes partitions by compressed bytes, and narrow rows take about ten
    times as much space in a sort. It also cannot split window partitions, so the ``shuffled`` tables
    are counted and shuffles start with enough partitions for all their rows.

    ``scans`` also limits the file split size, for jobs that shuffle every row they read. A task that
    writes to more than 200 shuffle partitions buffers all its rows until it ends, or spills them.
    """
    limits = _MAX_BYTES | _MAX_SCAN_BYTES if scans else _MAX_BYTES
    min_partitions = math.ceil(
        sum(table.count() for table in shuffled) / ROWS_PER_PARTITION
    )
    with ExitStack() as stack:
        with _settings_lock:
            overrides = {
                name: limit
                for name, limit in limits.items()
                if _get_conf_bytes(spark, name) > limit
            }
            if min_partitions > get_shuffle_partitions(spark):
                overrides[_INITIAL_PARTITIONS] = min_partitions
            for name, value in overrides.items():
                if (previous_value := spark.conf.get(name, None)) is None:
                    stack.callback(spark.conf.unset, name)
                else:
                    stack.callback(spark.conf.set, name, previous_value)
                spark.conf.set(name, str(value))
        yield


def _get_conf_bytes(spark: SparkSession, setting: str) -> int:
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(setting).lower()
    ).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
