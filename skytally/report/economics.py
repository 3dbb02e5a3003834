"""Fuel cost versus ticket revenue for one city's low-season flights.

The report shows which flights are worth operating in winter. Each stage is also a standalone job,
so any metric can be traced back to its inputs.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.geo import FLIGHT_RADIUS_KM
from skytally.functions.times import WINTER_MONTHS, clock_minutes, in_months
from skytally.plans.fleet import REPORTED_CLASSES, with_aircraft
from skytally.plans.flights import (
    HOME_CITY,
    ROUTE_KEY,
    actual_duration,
    filter_by_departure_city,
    filter_operated,
    with_airport,
    with_route_length,
)
from skytally.plans.fuel import DEFAULT_FUEL_MODEL, FuelModel
from skytally.plans.legs import (
    full_load_revenue,
    prefilter_legs,
    aggregate_sales_by_class,
)
from skytally.sources.tables import Source, Tables

CLASS_COLUMNS = tuple(
    f"{metric}_{tag}"
    for tag in REPORTED_CLASSES
    for metric in ("cnt", "seats", "pay", "plan")
)


def flight_economics(
    spark: SparkSession,
    source: Source,
    *,
    city: str = HOME_CITY,
    months: Collection[int] = WINTER_MONTHS,
    radius_km: float = FLIGHT_RADIUS_KM,
    fuel: FuelModel = DEFAULT_FUEL_MODEL,
) -> DataFrame:
    """Return distance, planned fuel cost, seats sold and revenue per in-season flight from a city.

    For Economy and Business, ``cnt_`` is the legs sold, ``seats_`` the cabin capacity, ``pay_`` the
    revenue and ``plan_`` the full-load revenue at the actual mean fare. A flight is excluded if it
    is cancelled, has no legs, or has no matching destination, aircraft type or seat map. Rows are
    ordered by actual departure, nulls last.
    """
    tables = Tables(spark, source)
    flights = _filter_report_flights(tables, city, months)
    legs = prefilter_legs(tables.ticket_flights, flights)
    return (
        with_economics(flights, legs, tables, radius_km, fuel)
        .orderBy(F.asc_nulls_last("actual_departure"), "flight_id")
        .select(
            "flight_id",
            clock_minutes(actual_duration()).alias("flight_time"),
            "route_length",
            "departure_city",
            "arrival_city",
            "model",
            "range",
            fuel.burn().alias("fuel_l_km"),
            fuel.tank().alias("fuel_tank_l"),
            "fuel_r_plan",
            *CLASS_COLUMNS,
        )
    )


def flights_in_scope(
    spark: SparkSession,
    source: Source,
    *,
    city: str = HOME_CITY,
    months: Collection[int] = WINTER_MONTHS,
) -> DataFrame:
    """Return the city's non-cancelled departures scheduled in the given months of any year."""
    return _filter_report_flights(Tables(spark, source), city, months).select(
        "flight_id", *ROUTE_KEY, "aircraft_code", "status", "scheduled_departure"
    )


def routes_in_scope(
    spark: SparkSession,
    source: Source,
    *,
    city: str = HOME_CITY,
    months: Collection[int] = WINTER_MONTHS,
) -> DataFrame:
    """Return the report's distinct routes that have a known arrival airport."""
    tables = Tables(spark, source)
    routes = _filter_report_flights(tables, city, months).select(*ROUTE_KEY).distinct()
    return with_airport(routes, tables.airports, "arrival").select(*ROUTE_KEY)


def route_lengths(
    spark: SparkSession,
    source: Source,
    *,
    city: str = HOME_CITY,
    months: Collection[int] = WINTER_MONTHS,
    radius_km: float = FLIGHT_RADIUS_KM,
) -> DataFrame:
    """Return the report's routes with both cities and the great-circle distance in km."""
    tables = Tables(spark, source)
    routes = _filter_report_flights(tables, city, months).select(*ROUTE_KEY).distinct()
    return with_route_length(routes, tables.airports, radius_km).select(
        *ROUTE_KEY, "departure_city", "arrival_city", "route_length"
    )


def fleet_in_scope(
    spark: SparkSession,
    source: Source,
    *,
    city: str = HOME_CITY,
    months: Collection[int] = WINTER_MONTHS,
) -> DataFrame:
    """Return the distinct raw aircraft codes of the report's flights."""
    return (
        _filter_report_flights(Tables(spark, source), city, months)
        .select("aircraft_code")
        .distinct()
    )


def aircraft_profile(
    spark: SparkSession,
    source: Source,
    *,
    city: str = HOME_CITY,
    months: Collection[int] = WINTER_MONTHS,
    fuel: FuelModel = DEFAULT_FUEL_MODEL,
) -> DataFrame:
    """Return fuel metrics and cabin capacities for each known aircraft type in the report."""
    tables = Tables(spark, source)
    fleet = fleet_in_scope(spark, tables, city=city, months=months)
    return with_aircraft(fleet, tables.aircrafts, tables.seats).select(
        "aircraft_code",
        "model",
        "range",
        F.lit(fuel.roubles_per_litre).alias("cost_r_l"),
        fuel.burn().alias("fuel_l_km"),
        fuel.tank().alias("fuel_tank_l"),
        *(f"seats_{tag}" for tag in REPORTED_CLASSES),
    )


def ticket_sales(
    spark: SparkSession,
    source: Source,
    *,
    city: str = HOME_CITY,
    months: Collection[int] = WINTER_MONTHS,
) -> DataFrame:
    """Return legs sold, revenue and revenue per leg, by class, for each report flight with sales.

    ``avg_`` divides a class's revenue by the leg count of all classes, so it is not a mean fare.
    """
    tables = Tables(spark, source)
    flights = _filter_report_flights(tables, city, months).select("flight_id")
    legs = prefilter_legs(tables.ticket_flights, flights)
    return aggregate_sales_by_class(legs).join(flights, "flight_id", "left_semi")


def fuel_cost(
    spark: SparkSession,
    source: Source,
    *,
    city: str = HOME_CITY,
    months: Collection[int] = WINTER_MONTHS,
    radius_km: float = FLIGHT_RADIUS_KM,
    fuel: FuelModel = DEFAULT_FUEL_MODEL,
) -> DataFrame:
    """Return planned fuel cost and its three factors per report flight, with or without sales."""
    tables = Tables(spark, source)
    return with_route_length(
        _filter_report_flights(tables, city, months), tables.airports, radius_km
    ).select(
        "flight_id",
        "route_length",
        fuel.burn().alias("fuel_l_km"),
        F.lit(fuel.roubles_per_litre).alias("cost_r_l"),
        fuel.cost().alias("fuel_r_plan"),
    )


def full_load_potential(
    spark: SparkSession,
    source: Source,
    *,
    city: str = HOME_CITY,
    months: Collection[int] = WINTER_MONTHS,
) -> DataFrame:
    """Return actual and full-load revenue, by class, for each report flight with sales."""
    tables = Tables(spark, source)
    flights = _filter_report_flights(tables, city, months)
    legs = prefilter_legs(tables.ticket_flights, flights)
    return _with_revenue(flights, legs, tables).select("flight_id", *CLASS_COLUMNS)


def with_economics(
    flights: DataFrame,
    legs: DataFrame,
    tables: Tables,
    radius_km: float = FLIGHT_RADIUS_KM,
    fuel: FuelModel = DEFAULT_FUEL_MODEL,
) -> DataFrame:
    """Add the report's route, aircraft, cost and revenue columns to any set of flights.

    ``legs`` must include all legs of those flights. Legs and seats are aggregated before the join
    to avoid fan-out.
    """
    enriched = with_route_length(flights, tables.airports, radius_km)
    return _with_revenue(enriched, legs, tables).withColumn("fuel_r_plan", fuel.cost())


def _with_revenue(flights: DataFrame, legs: DataFrame, tables: Tables) -> DataFrame:
    return (
        with_aircraft(flights, tables.aircrafts, tables.seats)
        .join(aggregate_sales_by_class(legs), "flight_id")
        .withColumns(
            {f"plan_{tag}": full_load_revenue(tag) for tag in REPORTED_CLASSES}
        )
    )


def _filter_report_flights(
    tables: Tables, city: str, months: Collection[int]
) -> DataFrame:
    season_flights = filter_operated(tables.flights).filter(
        in_months("scheduled_departure", months)
    )
    return filter_by_departure_city(season_flights, tables.airports, city)
