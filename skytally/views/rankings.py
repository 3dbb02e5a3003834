"""Sorted and top-k views. Every sort has a tie-breaker and explicit null ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import SECOND, whole
from skytally.operators.ranking import value_counts
from skytally.plans.flights import ROUTE_KEY, actual_duration
from skytally.sources.tables import Source, Tables


def departure_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return all flights ordered by actual departure time, nulls last."""
    flights = Tables(spark, source).flights
    return flights.orderBy(F.asc_nulls_last("actual_departure"), "flight_id").select(
        "flight_id", *ROUTE_KEY, "status"
    )


def busiest_airports(spark: SparkSession, source: Source) -> DataFrame:
    """Return all departure airports ordered by flight count, descending."""
    return value_counts(Tables(spark, source).flights, "departure_airport", "flights")


def dearest_bookings(spark: SparkSession, source: Source, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` bookings by total amount."""
    bookings = Tables(spark, source).bookings
    return bookings.orderBy(F.desc_nulls_last("total_amount"), "book_ref").limit(k)


def longest_flights(spark: SparkSession, source: Source, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` flights by actual duration, nulls first."""
    return (
        Tables(spark, source)
        .flights.orderBy(actual_duration().desc_nulls_first(), "flight_id")
        .select(
            "flight_id",
            *ROUTE_KEY,
            whole(SECOND, actual_duration()).alias("actual_seconds"),
        )
        .limit(k)
    )


def most_flown_types(spark: SparkSession, source: Source, *, k: int = 3) -> DataFrame:
    """Return the top ``k`` aircraft types by flight count."""
    return value_counts(
        Tables(spark, source).flights, "aircraft_code", "flights"
    ).limit(k)
