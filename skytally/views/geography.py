"""Routes, coordinates and distances for individual flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.geo import FLIGHT_RADIUS_KM
from skytally.functions.text import route_label, world_part
from skytally.plans.flights import (
    ROUTE_KEY,
    with_airport,
    with_airports,
    with_route_length,
)
from skytally.sources.tables import Source, Tables


def route_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each flight's route label, e.g. ``AAQ - SVO``, or null if either airport is unknown."""
    return Tables(spark, source).flights.select(
        "flight_id", route_label(*ROUTE_KEY).alias("route")
    )


def departure_world_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the region of each flight's departure time zone, dropping flights without one."""
    region = world_part("departure_timezone").alias("world_part")
    return (
        _get_flights_with_departure_airport(Tables(spark, source))
        .select("flight_id", region)
        .dropna()
    )


def departure_radians(spark: SparkSession, source: Source) -> DataFrame:
    """Return each flight's departure coordinates in radians, for use in mapping tools."""
    return _get_flights_with_departure_airport(Tables(spark, source)).select(
        "flight_id",
        F.radians("departure_latitude").alias("latitude"),
        F.radians("departure_longitude").alias("longitude"),
    )


def departure_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Return each flight's origin as a unit vector, which is continuous across the antimeridian."""
    x, y, z = _unit_vector("departure")
    return _get_flights_with_departure_airport(Tables(spark, source)).select(
        "flight_id", x.alias("x"), y.alias("y"), z.alias("z")
    )


def flight_arcs(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the central angle in degrees for each flight between known airports."""
    tables = Tables(spark, source)
    origin = _unit_vector("departure")
    destination = _unit_vector("arrival")
    half_chord = F.sqrt(sum((a - b) ** 2 for a, b in zip(origin, destination))) / 2
    midpoint_norm = F.sqrt(sum((a + b) ** 2 for a, b in zip(origin, destination))) / 2
    # acos loses precision near 1, so apply it to the smaller of the two values.
    half_arc = F.when(
        half_chord < midpoint_norm, F.pi() / 2 - F.acos(half_chord)
    ).otherwise(F.acos(midpoint_norm))
    return with_airports(tables.flights, tables.airports).select(
        "flight_id", F.degrees(2 * half_arc).alias("arc_degrees")
    )


def flight_distances(
    spark: SparkSession, source: Source, *, radius_km: float = FLIGHT_RADIUS_KM
) -> DataFrame:
    """Compute the great-circle distance in km for each flight between known airports."""
    tables = Tables(spark, source)
    return with_route_length(tables.flights, tables.airports, radius_km).select(
        "flight_id", *ROUTE_KEY, "route_length"
    )


def _get_flights_with_departure_airport(tables: Tables) -> DataFrame:
    return with_airport(tables.flights, tables.airports, "departure")


def _unit_vector(endpoint: str) -> tuple[Column, Column, Column]:
    latitude = F.radians(f"{endpoint}_latitude")
    longitude = F.radians(f"{endpoint}_longitude")
    return (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
