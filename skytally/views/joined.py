"""Views that enrich or filter a table by joining it to other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.copies import enrich_with_duplicate_skew
from skytally.operators.joins import where_not_in
from skytally.plans.flights import (
    HUB_CITY,
    ROUTE_KEY,
    get_city_airport_codes,
    with_airport,
    with_airports,
)
from skytally.plans.legs import LEG_KEY, aggregate_sales_per_flight, deduplicate_legs
from skytally.sources.tables import Source, Tables


def departure_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Return the departure city of each flight from a known airport."""
    tables = Tables(spark, source)
    return with_airport(tables.flights, tables.airports, "departure").select(
        "flight_id", "departure_airport", "departure_city"
    )


def city_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the departure and arrival cities of each flight between known airports."""
    tables = Tables(spark, source)
    return with_airports(tables.flights, tables.airports).select(
        "flight_id", "departure_city", "arrival_city"
    )


def boarded_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated sold legs that have a boarding pass, with their fare and seat."""
    tables = Tables(spark, source)
    legs = deduplicate_legs(tables.ticket_flights)
    passes = deduplicate_legs(tables.boarding_passes)
    return legs.join(passes, list(LEG_KEY))


def leg_details(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each stored leg with passenger, departure and aircraft model; drop unmatched legs."""
    tables = Tables(spark, source)

    def with_details(legs: DataFrame) -> DataFrame:
        legs = legs.join(tables.tickets, "ticket_no").join(tables.flights, "flight_id")
        legs_with_airport = with_airport(legs, tables.airports, "departure")
        return legs_with_airport.join(tables.aircrafts, "aircraft_code")

    return enrich_with_duplicate_skew(
        tables.ticket_flights, LEG_KEY, with_details
    ).select(
        *LEG_KEY,
        "passenger_id",
        "departure_city",
        "scheduled_departure",
        "model",
        "amount",
    )


def sold_flights(spark: SparkSession, source: Source) -> DataFrame:
    """Return flights that have sold legs, with their leg count and revenue."""
    tables = Tables(spark, source)
    flights = tables.flights.select("flight_id", *ROUTE_KEY, "status")
    return flights.join(aggregate_sales_per_flight(tables.ticket_flights), "flight_id")


def boarded_flights(spark: SparkSession, source: Source) -> DataFrame:
    """Return flights with at least one boarding pass, regardless of status."""
    tables = Tables(spark, source)
    boarded_ids = tables.boarding_passes.select("flight_id").distinct()
    return tables.flights.join(boarded_ids, "flight_id", "left_semi").select(
        "flight_id", *ROUTE_KEY, "status"
    )


def flights_not_to_city(
    spark: SparkSession, source: Source, *, city: str = HUB_CITY
) -> DataFrame:
    """Return flights whose arrival airport is known not to be one of the airports of ``city``."""
    tables = Tables(spark, source)
    flights = where_not_in(
        tables.flights, "arrival_airport", get_city_airport_codes(tables.airports, city)
    )
    return flights.select("flight_id", *ROUTE_KEY)
