"""Reachability and shortest paths in the flight network.

Flights are first reduced to distinct edges, so each search iteration processes far less data than
the full timetable.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import WINTER_MONTHS, in_months, timestamp_literal
from skytally.operators.paths import find_min_cost_labels, shortest_paths
from skytally.plans.flights import (
    CITY_PAIR_KEY,
    HOME_CITY,
    MIN_CONNECTION_TIME,
    ROUTE_KEY,
    get_city_airport_codes,
    filter_by_departure_city,
    with_known_route_length,
    filter_operated,
    with_airports,
)
from skytally.sources.scratch import materialize
from skytally.sources.tables import Source, Tables


def city_reachability(
    spark: SparkSession, source: Source, *, months: Collection[int] = WINTER_MONTHS
) -> DataFrame:
    """Return the minimum number of flights between each pair of cities connected in ``months``.

    Times of day are ignored, and transfers between airports in the same city have no cost.
    """
    tables = Tables(spark, source)
    flights = filter_operated(tables.flights).filter(
        in_months("scheduled_departure", months)
    )
    edges = (
        with_airports(flights, tables.airports)
        .select(*CITY_PAIR_KEY, F.lit(1))
        .distinct()
    )
    return shortest_paths(edges.toDF("origin", "destination", "length")).toDF(
        "origin_city", "destination_city", "flights"
    )


def shortest_network_distances(
    spark: SparkSession, source: Source, *, city: str = HOME_CITY
) -> DataFrame:
    """Return shortest-path and direct km from each airport in ``city`` to all reachable airports."""
    tables = Tables(spark, source)
    routes = filter_operated(tables.flights).select(*ROUTE_KEY).distinct()
    edges = with_known_route_length(routes, tables.airports).select(
        *ROUTE_KEY, "route_length"
    )
    paths = shortest_paths(
        edges.toDF("origin", "destination", "length"),
        get_city_airport_codes(tables.airports, city, "origin"),
    )
    return (
        with_known_route_length(paths.toDF(*ROUTE_KEY, "network_km"), tables.airports)
        .select(*ROUTE_KEY, "network_km", "route_length")
        .toDF("origin", "destination", "network_km", "direct_km")
    )


def earliest_arrivals(
    spark: SparkSession,
    source: Source,
    *,
    city: str = HOME_CITY,
    start: str = "2017-01-01 00:00",
    min_connection_time: timedelta = MIN_CONNECTION_TIME,
) -> DataFrame:
    """Return the earliest scheduled arrival from ``city`` at every reachable airport outside it.

    Itineraries depart from any of the city's airports at or after ``start``, an ISO timestamp, with
    no limit on layover time or connections. ``last_flight_id`` is the itinerary's final flight.
    """
    tables = Tables(spark, source)
    origin_airports = get_city_airport_codes(tables.airports, city, "arrival_airport")
    # Prune flights that cannot improve an arrival time: those returning to the origin city, and all
    # but the earliest to arrive for each route and departure time.
    timetable = materialize(
        filter_operated(tables.flights)
        .dropna(subset=ROUTE_KEY)
        .filter(F.col("scheduled_departure") >= timestamp_literal(start))
        .filter(F.col("scheduled_arrival") > F.col("scheduled_departure"))
        .join(origin_airports, "arrival_airport", "left_anti")
        .groupBy(*ROUTE_KEY, "scheduled_departure")
        .agg(F.min(F.struct("scheduled_arrival", "flight_id")).alias("landing"))
    )

    def find_connecting_flights(arrivals: DataFrame) -> DataFrame:
        ready_times = arrivals.select(
            F.col("arrival_airport").alias("departure_airport"),
            (F.col("landing.scheduled_arrival") + min_connection_time).alias(
                "ready_at"
            ),
        )
        return timetable.join(ready_times, "departure_airport").filter(
            "scheduled_departure >= ready_at"
        )

    direct_flights = filter_by_departure_city(timetable, tables.airports, city)
    return (
        find_min_cost_labels(
            direct_flights, find_connecting_flights, ["arrival_airport"], "landing"
        )
        .select("arrival_airport", "landing.*")
        .toDF("airport_code", "earliest_arrival", "last_flight_id")
    )
