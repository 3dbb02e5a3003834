"""Global and grouped aggregations: counts, sums and means."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.amounts import (
    fare_mean,
    fare_sum,
    money_sum,
    ratio,
    zero_unless,
)
from skytally.functions.times import MINUTE, interval_to_units, month_of
from skytally.plans.fleet import FARE_CLASSES, is_fare_class
from skytally.plans.flights import (
    ROUTE_KEY,
    arrival_delay,
    departure_delay,
    filter_operated,
)
from skytally.plans.legs import filter_identified_tickets
from skytally.sources.tables import Source, Tables


def served_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct (departure, arrival) airport pairs in the timetable."""
    return Tables(spark, source).flights.select(*ROUTE_KEY).distinct()


def recorded_movements(spark: SparkSession, source: Source) -> DataFrame:
    """Count flights, recorded take-offs and recorded landings."""
    return Tables(spark, source).flights.agg(
        F.count("flight_id").alias("flights"),
        F.count("actual_departure").alias("take_offs"),
        F.count("actual_arrival").alias("landings"),
    )


def passenger_count(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact count of distinct ticketed passengers."""
    distinct_count = F.count_distinct("passenger_id").alias("passengers")
    return filter_identified_tickets(Tables(spark, source).tickets).agg(distinct_count)


def lowest_paid_fare(spark: SparkSession, source: Source) -> DataFrame:
    """Return the minimum paid fare, excluding free and refunded legs."""
    paid_legs = Tables(spark, source).ticket_flights.filter(F.col("amount") > 0)
    return paid_legs.agg(F.min("amount").alias("lowest_fare"))


def mean_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean departure and arrival delays in minutes, ignoring nulls."""
    return Tables(spark, source).flights.agg(
        F.avg(interval_to_units(MINUTE, departure_delay())).alias("departure_minutes"),
        F.avg(interval_to_units(MINUTE, arrival_delay())).alias("arrival_minutes"),
    )


def flights_per_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count flights per raw status value, including misspelt and null values."""
    return (
        Tables(spark, source)
        .flights.groupBy("status")
        .agg(F.count("*").alias("flights"))
    )


def fleet_assignment(spark: SparkSession, source: Source) -> DataFrame:
    """Count flights per route and aircraft type."""
    assignments = Tables(spark, source).flights.groupBy(*ROUTE_KEY, "aircraft_code")
    return assignments.agg(F.count("*").alias("flights"))


def route_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each route's share of the operated flights from its departure airport."""
    flights = filter_operated(Tables(spark, source).flights).dropna(
        subset="departure_airport"
    )
    route_counts = flights.groupBy(*ROUTE_KEY).agg(F.count("*").alias("flights"))
    airport_totals = route_counts.groupBy("departure_airport").agg(
        F.sum("flights").alias("departures")
    )
    return route_counts.join(airport_totals, "departure_airport").select(
        *ROUTE_KEY, "flights", ratio("flights", "departures").alias("share")
    )


def monthly_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate booking count and revenue by booking month."""
    by_month = Tables(spark, source).bookings.groupBy(
        month_of("book_date").alias("month")
    )
    return by_month.agg(
        F.count("*").alias("bookings"), money_sum("total_amount").alias("amount")
    )


def party_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return bookings that have more than one ticket, with their ticket count."""
    tickets = Tables(spark, source).tickets.dropna(subset="book_ref")
    ticket_counts = tickets.groupBy("book_ref").agg(F.count("*").alias("tickets"))
    return ticket_counts.filter(F.col("tickets") > 1)


def legs_by_class(spark: SparkSession, source: Source) -> DataFrame:
    """Count legs per flight, pivoted by fare class."""
    return _pivot_by_fare_class(Tables(spark, source).ticket_flights, F.count_if)


def revenue_by_class(spark: SparkSession, source: Source) -> DataFrame:
    """Sum revenue per flight, pivoted by fare class."""
    return _pivot_by_fare_class(
        Tables(spark, source).ticket_flights,
        lambda is_class: fare_sum(zero_unless(is_class, "amount")),
    )


def mean_fare_by_class(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each fare class's contribution to a flight's mean fare; other legs count as zero."""
    return _pivot_by_fare_class(
        Tables(spark, source).ticket_flights,
        lambda is_class: fare_mean(zero_unless(is_class, "amount")),
    )


def _pivot_by_fare_class(
    legs: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    return legs.groupBy("flight_id").agg(
        *(
            agg_func(is_fare_class(fare_class)).alias(fare_class.lower())
            for fare_class in FARE_CLASSES
        )
    )
