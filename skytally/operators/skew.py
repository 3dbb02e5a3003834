"""Detection of skewed keys that have too many rows for one task."""

from __future__ import annotations

import time
from collections.abc import Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session setting: the minimum average number of rows per slice when splitting a skewed group.
SLICE_ROWS_SETTING = "spark.skytally.sliceRows"
DEFAULT_SLICE_ROWS = 25_000
# A group is skewed when it would fill at least this many slices.
SKEW_THRESHOLD_SLICES = 8

_SAMPLES_PER_SLICE = 3
# Cached results expire because the source files may be replaced during a session.
_SKEW_CACHE_TTL_SECONDS = 1800


class _SkewCacheEntry(NamedTuple):
    oversized: bool
    expires: float


# Per-session cache, keyed by the semantic hash of the sampling plan.
_skew_cache: WeakKeyDictionary[SparkSession, dict[int, _SkewCacheEntry]] = (
    WeakKeyDictionary()
)


def get_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def has_skewed_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate from a sample whether any key is skewed, counting duplicate rows.

    This scans the key columns once and caches the result for later jobs on the same data in the
    session. Use it to choose between plans that give the same result.
    """
    spark, now = df.sparkSession, time.monotonic()
    slice_rows = get_slice_rows(spark)
    fraction = min(1.0, _SAMPLES_PER_SLICE / slice_rows)
    # PySpark ignores the seed keyword unless the fraction is also passed by keyword.
    sample_counts = (
        df.select(*keys).sample(fraction=fraction, seed=0).groupBy(*keys).count()
    )
    skewed_keys = sample_counts.filter(
        F.col("count") >= SKEW_THRESHOLD_SLICES * slice_rows * fraction
    )
    cache = {
        plan_hash: entry
        for plan_hash, entry in _skew_cache.get(spark, {}).items()
        if entry.expires > now
    }
    if (plan_hash := skewed_keys.semanticHash()) not in cache:
        cache[plan_hash] = _SkewCacheEntry(
            not skewed_keys.isEmpty(), time.monotonic() + _SKEW_CACHE_TTL_SECONDS
        )
        _skew_cache[spark] = cache
    return cache[plan_hash].oversized


def clear_skew_cache(spark: SparkSession) -> None:
    """Clear the session's skew cache so later jobs resample, for example after a new export."""
    _skew_cache.pop(spark, None)
