"""Single-table filters and projections."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.text import contains_any
from skytally.functions.times import (
    MINUTE,
    WINTER_MONTHS,
    between_midnights,
    in_months,
    whole,
)
from skytally.plans.flights import (
    ARRIVED,
    DEPARTED,
    LATE_THRESHOLD,
    arrival_delay,
    has_status,
    filter_operated,
    scheduled_duration,
)
from skytally.sources.tables import Source, Tables


def table_rows(
    spark: SparkSession, source: Source, *, table: str = "flights"
) -> DataFrame:
    """Read all rows of ``table`` with its declared schema."""
    return Tables(spark, source).read(table)


def timetable(spark: SparkSession, source: Source) -> DataFrame:
    """Return the passenger-facing timetable, with each flight's scheduled duration in minutes."""
    return Tables(spark, source).flights.select(
        "flight_id",
        F.col("departure_airport").alias("origin"),
        F.col("arrival_airport").alias("destination"),
        F.col("scheduled_departure").alias("departs_at"),
        F.col("scheduled_arrival").alias("arrives_at"),
        whole(MINUTE, scheduled_duration()).alias("scheduled_minutes"),
    )


def flights_with_status(
    spark: SparkSession, source: Source, *, status: str = DEPARTED
) -> DataFrame:
    """Return flights with the given status; defaults to departed (airborne) flights."""
    return Tables(spark, source).flights.filter(has_status(status))


def operated_flights(spark: SparkSession, source: Source) -> DataFrame:
    """Return flights that are not cancelled, excluding those with a null status."""
    return filter_operated(Tables(spark, source).flights)


def season_flights(
    spark: SparkSession, source: Source, *, months: Collection[int] = WINTER_MONTHS
) -> DataFrame:
    """Return flights scheduled to depart in the given months of any year."""
    return Tables(spark, source).flights.filter(
        in_months("scheduled_departure", months)
    )


def late_season_arrivals(
    spark: SparkSession, source: Source, *, months: Collection[int] = WINTER_MONTHS
) -> DataFrame:
    """Return completed flights scheduled to depart in ``months`` that arrived over 15 minutes late."""
    return Tables(spark, source).flights.filter(
        has_status(ARRIVED)
        & in_months("scheduled_departure", months)
        & (arrival_delay() > LATE_THRESHOLD)
    )


def landings_between(
    spark: SparkSession,
    source: Source,
    *,
    start: str = "01.04.2017",
    end: str = "01.09.2017",
) -> DataFrame:
    """Return flights that landed from ``start`` 00:00 to ``end`` 00:00 inclusive (day.month.year)."""
    return Tables(spark, source).flights.filter(
        between_midnights("actual_arrival", start, end)
    )


def tickets_with_requests(
    spark: SparkSession,
    source: Source,
    *,
    keywords: Collection[str] = ("meal", "pet", "médical"),
) -> DataFrame:
    """Return tickets whose remarks contain any of the given service request keywords."""
    matching_tickets = Tables(spark, source).tickets.filter(
        contains_any("remarks", keywords)
    )
    return matching_tickets.select("ticket_no", "book_ref", "passenger_id")
