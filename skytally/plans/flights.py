"""Flight filters and enrichment with airport locations and route lengths.

Airports are joined without a broadcast hint: Spark broadcasts them automatically based on file
size, and would fall back to a shuffle join if the table ever exceeded the broadcast threshold.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import FLIGHT_RADIUS_KM, coordinate, great_circle_km
from skytally.functions.times import elapsed

ARRIVED = "Arrived"
CANCELLED = "Cancelled"
DEPARTED = "Departed"
SCHEDULED = "Scheduled"
UPCOMING_STATUSES = (SCHEDULED, "On Time", "Delayed")
STATUSES = (*UPCOMING_STATUSES, DEPARTED, ARRIVED, CANCELLED)

HOME_CITY = "Anapa"
HUB_CITY = "Moscow"
ROUTE_KEY = ("departure_airport", "arrival_airport")
CITY_PAIR_KEY = ("departure_city", "arrival_city")
TIMETABLE_ORDER = ("scheduled_departure", "flight_id")

# A flight counts as late when its delay exceeds this threshold.
LATE_THRESHOLD = timedelta(minutes=15)
# The minimum scheduled time between connecting flights.
MIN_CONNECTION_TIME = timedelta(minutes=45)


def has_status(status: str) -> Column:
    return F.col("status") == status


def arrived(flights: DataFrame) -> DataFrame:
    """Return the completed flights."""
    return flights.filter(has_status(ARRIVED))


def filter_operated(flights: DataFrame) -> DataFrame:
    """Return flown and upcoming flights: those whose status is neither null nor ``Cancelled``."""
    return flights.filter(~has_status(CANCELLED))


def scheduled_duration() -> Column:
    return elapsed("scheduled_departure", "scheduled_arrival")


def actual_duration() -> Column:
    return elapsed("actual_departure", "actual_arrival")


def departure_delay() -> Column:
    return elapsed("scheduled_departure", "actual_departure")


def arrival_delay() -> Column:
    return elapsed("scheduled_arrival", "actual_arrival")


def get_city_airport_codes(
    airports: DataFrame, city: str, output_col: str = "airport_code"
) -> DataFrame:
    """Return a city's airport codes in a single column named ``output_col``."""
    return airports.filter(F.col("city") == city).select(
        F.col("airport_code").alias(output_col)
    )


def filter_by_departure_city(
    flights: DataFrame, airports: DataFrame, city: str
) -> DataFrame:
    """Return the flights departing from any airport in the city."""
    codes = get_city_airport_codes(airports, city, "departure_airport")
    return flights.join(codes, "departure_airport", "left_semi")


def filter_by_arrival_city(
    flights: DataFrame, airports: DataFrame, city: str
) -> DataFrame:
    """Return the flights arriving at any airport in the city."""
    codes = get_city_airport_codes(airports, city, "arrival_airport")
    return flights.join(codes, "arrival_airport", "left_semi")


def alias_airport_columns(airports: DataFrame, endpoint: str) -> DataFrame:
    """Select the airport columns, prefixed with a flight ``endpoint``: departure or arrival."""
    return airports.select(
        F.col("airport_code").alias(f"{endpoint}_airport"),
        F.col("city").alias(f"{endpoint}_city"),
        F.col("timezone").alias(f"{endpoint}_timezone"),
        coordinate("latitude").alias(f"{endpoint}_latitude"),
        coordinate("longitude").alias(f"{endpoint}_longitude"),
    )


def with_airport(
    df: DataFrame, airports: DataFrame, endpoint: str, how: str = "inner"
) -> DataFrame:
    """Add one endpoint's city, time zone and coordinates. An inner join drops unmatched rows."""
    return df.join(
        alias_airport_columns(airports, endpoint), f"{endpoint}_airport", how
    )


def with_airports(df: DataFrame, airports: DataFrame, how: str = "inner") -> DataFrame:
    """Add the city, time zone and coordinates of the departure and arrival airports."""
    return with_airport(
        with_airport(df, airports, "departure", how), airports, "arrival", how
    )


def with_route_length(
    df: DataFrame,
    airports: DataFrame,
    radius_km: float = FLIGHT_RADIUS_KM,
    how: str = "inner",
) -> DataFrame:
    """Add both airports and ``route_length`` in km, which is null if a coordinate is missing."""
    distance_km = great_circle_km(
        "departure_latitude",
        "departure_longitude",
        "arrival_latitude",
        "arrival_longitude",
        radius_km,
    )
    return with_airports(df, airports, how).withColumn("route_length", distance_km)


def with_known_route_length(
    df: DataFrame, airports: DataFrame, radius_km: float = FLIGHT_RADIUS_KM
) -> DataFrame:
    """Add both airports and ``route_length``, dropping rows where the length is unknown."""
    has_coordinates = (
        coordinate("latitude").isNotNull() & coordinate("longitude").isNotNull()
    )
    return with_route_length(df, airports.filter(has_coordinates), radius_km)
