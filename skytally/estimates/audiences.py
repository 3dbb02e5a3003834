"""Approximate distinct passenger counts using HyperLogLog sketches.

Only tickets with a valid passenger ID are counted. Sketches merge without double counting, so each
task shuffles one sketch per group instead of individual passenger IDs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import day_of
from skytally.plans.flights import ROUTE_KEY, filter_operated
from skytally.plans.legs import (
    deduplicate_legs_for_ticket_join,
    with_duplicate_counts,
    with_passenger,
)
from skytally.sources.scratch import resolve_output_folder
from skytally.sources.stored import StoredTable
from skytally.sources.tables import Source, Tables

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14


def approx_route_passengers(spark: SparkSession, source: Source) -> DataFrame:
    """Count legs ``sold`` and estimate distinct ``passengers`` per route and year."""
    tables = Tables(spark, source)
    return (
        with_passenger(with_duplicate_counts(tables.ticket_flights), tables.tickets)
        .join(filter_operated(tables.flights), "flight_id")
        .groupBy(*ROUTE_KEY, F.year("scheduled_departure").alias("year"))
        .agg(
            F.sum("copies").alias("sold"),
            F.hll_sketch_estimate(_passenger_sketch()).alias("passengers"),
        )
    )


def approx_rolling_passengers(
    spark: SparkSession, source: Source, *, target: str | None = None, days: int = 30
) -> DataFrame:
    """Count daily boardings and estimate distinct passengers over a rolling window of ``days``.

    Writes daily aggregates to the ``daily_boardings`` table in ``target`` and computes the result
    from that table alone. Use :func:`estimate_passengers_between` to query other date ranges.
    """
    tables = Tables(spark, source)
    daily_table = _daily_boardings_table(
        spark, resolve_output_folder(spark, target, "approx_rolling_passengers")
    )
    daily_table.replace(
        with_passenger(
            deduplicate_legs_for_ticket_join(tables.boarding_passes), tables.tickets
        )
        .join(tables.flights.dropna(subset="actual_departure"), "flight_id")
        .groupBy(day_of("actual_departure").alias("day"))
        .agg(F.count("*").alias("boardings"), _passenger_sketch().alias("people"))
    )
    window_end = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    return (
        daily_table.read()
        .withColumn("span_end", window_end)
        .groupBy("span_end")
        .agg(
            F.max(F.when(F.col("day") == F.col("span_end"), F.col("boardings"))).alias(
                "boardings"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("people")).alias(
                f"passengers_{days}d"
            ),
        )
        .dropna(subset="boardings")
        .withColumnRenamed("span_end", "day")
    )


def estimate_passengers_between(
    spark: SparkSession, target: str, start: date, end: date
) -> DataFrame:
    """Count boardings and estimate distinct passengers from ``start`` to ``end``, inclusive."""
    return (
        _daily_boardings_table(spark, target)
        .read()
        .filter(F.col("day").between(start, end))
        .agg(
            F.sum("boardings").alias("boardings"),
            F.hll_sketch_estimate(F.hll_union_agg("people")).alias("passengers"),
        )
        .fillna(0)
    )


def _daily_boardings_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/daily_boardings")


def _passenger_sketch() -> Column:
    """Aggregate passenger IDs into an HLL sketch, hashing first so empty strings are counted."""
    return F.hll_sketch_agg(F.xxhash64("passenger_id"), SKETCH_BITS)
