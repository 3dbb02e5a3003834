"""Helpers for the flight change feed, whose messages can be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Order updates by event time, regardless of when they were received.
UPDATE_ORDER = ("updated_at", "update_id")


def get_latest_per_flight(versions: DataFrame) -> DataFrame:
    """Return the full latest record for each flight, treating a null update time as the oldest.

    Partial aggregation keeps one row per flight per task, so frequently updated flights are cheap.
    """
    value_columns = [name for name in versions.columns if name != "flight_id"]
    latest_record = F.max_by(F.struct(*value_columns), F.struct(*UPDATE_ORDER)).alias(
        "newest"
    )
    return (
        versions.groupBy("flight_id").agg(latest_record).select("flight_id", "newest.*")
    )
