"""Fleet capacity and utilization relative to routes and passenger demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.amounts import money_sum, ratio
from skytally.functions.times import HOUR, interval_to_units, in_months, month_of
from skytally.plans.fleet import (
    BUSINESS,
    can_carry,
    is_fare_class,
    count_seats_per_cabin,
    count_seats_per_type,
)
from skytally.plans.flights import (
    ROUTE_KEY,
    actual_duration,
    arrived,
    with_known_route_length,
    filter_operated,
)
from skytally.plans.fuel import DEFAULT_FUEL_MODEL, FuelModel
from skytally.plans.legs import aggregate_sales_per_cabin, with_sales
from skytally.sources.tables import Source, Tables


def cabin_load_factors(spark: SparkSession, source: Source) -> DataFrame:
    """Compute load factors by route, cabin and season (winter or non-winter).

    ``empty_seat_value`` values each flight's unsold seats at that flight's mean cabin fare, so a
    cabin with no sales contributes nothing. Overbooking can push ``load_factor`` above 1.
    """
    tables = Tables(spark, source)
    unsold_seats = F.greatest(F.col("seats") - F.col("sold"), F.lit(0))
    return (
        arrived(tables.flights)
        .join(count_seats_per_cabin(tables.seats), "aircraft_code")
        .join(
            aggregate_sales_per_cabin(tables.ticket_flights),
            ["flight_id", "fare_conditions"],
            "left",
        )
        .groupBy(
            *ROUTE_KEY,
            in_months("scheduled_departure").alias("winter"),
            "fare_conditions",
        )
        .agg(
            F.count("*").alias("flights"),
            F.sum("seats").alias("seats"),
            F.sum("sold").alias("sold"),
            ratio(F.sum("sold"), F.sum("seats")).alias("load_factor"),
            F.sum(unsold_seats * ratio("revenue", "sold")).alias("empty_seat_value"),
        )
        .fillna(0)
    )


def fleet_monthly_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly hours, seat-km, passenger-km, load factor and yield per aircraft type.

    Uses completed flights with a seat map and a known distance. Null or negative durations count
    as zero hours.
    """
    tables = Tables(spark, source)
    flights = with_known_route_length(arrived(tables.flights), tables.airports)
    hours = F.greatest(interval_to_units(HOUR, actual_duration()), F.lit(0.0))
    return (
        with_sales(flights, tables.ticket_flights)
        .join(count_seats_per_type(tables.seats), "aircraft_code")
        .groupBy("aircraft_code", month_of("scheduled_departure").alias("month"))
        .agg(
            F.count("*").alias("flights"),
            F.sum(hours).alias("hours"),
            F.sum(F.col("route_length") * F.col("seats")).alias("seat_km"),
            F.sum(F.col("route_length") * F.col("sold")).alias("passenger_km"),
            money_sum("revenue").alias("revenue"),
        )
        .withColumns(
            {
                "load_factor": ratio("passenger_km", "seat_km"),
                "revenue_per_km": ratio("revenue", "passenger_km"),
            }
        )
    )


def aircraft_swap_savings(
    spark: SparkSession,
    source: Source,
    *,
    flown: str = "733",
    instead: str = "SU9",
    fuel: FuelModel = DEFAULT_FUEL_MODEL,
) -> DataFrame:
    """Compute per-flight fuel cost savings from replacing aircraft type ``flown`` with ``instead``.

    A completed flight qualifies if its route is within the replacement's range, its Business legs
    fit the Business cabin, and all its other legs fit Economy.
    """
    if not {flown, instead} <= fuel.litres_per_km.keys():
        raise ValueError(f"fuel figures are needed for both {flown} and {instead}")
    tables = Tables(spark, source)
    replacement_aircraft = (
        tables.aircrafts.filter(F.col("aircraft_code") == instead)
        .join(count_seats_per_type(tables.seats), "aircraft_code", "left")
        .fillna(0, ["seats_economy", "seats_business"])
        .select(F.struct("range", "seats_economy", "seats_business"))
        .scalar()
    )
    passenger_counts = tables.ticket_flights.groupBy("flight_id").agg(
        F.count_if(is_fare_class(BUSINESS)).alias("cnt_business"),
        (F.count("*") - F.count_if(is_fare_class(BUSINESS))).alias("cnt_other"),
    )
    litres_saved_per_km = fuel.litres_per_km[flown] - fuel.litres_per_km[instead]
    saving = F.col("route_length") * litres_saved_per_km * fuel.roubles_per_litre
    return (
        with_known_route_length(
            arrived(tables.flights).filter(F.col("aircraft_code") == flown),
            tables.airports,
        )
        .join(passenger_counts, "flight_id")
        .filter(
            can_carry(replacement_aircraft, F.col("cnt_business"), F.col("cnt_other"))
        )
        .select(
            "flight_id",
            "cnt_business",
            "cnt_other",
            "route_length",
            saving.alias("saving"),
        )
    )


def range_and_tank_check(
    spark: SparkSession, source: Source, *, fuel: FuelModel = DEFAULT_FUEL_MODEL
) -> DataFrame:
    """Find routes that exceed the assigned aircraft type's range or fuel tank capacity.

    An unknown range or tank capacity is not flagged.
    """
    tables = Tables(spark, source)
    assignments = (
        filter_operated(tables.flights)
        .groupBy(*ROUTE_KEY, "aircraft_code")
        .agg(F.count("*").alias("flights"))
    )
    return (
        with_known_route_length(assignments, tables.airports)
        .join(tables.aircrafts, "aircraft_code")
        .select(
            *ROUTE_KEY,
            "aircraft_code",
            "flights",
            "route_length",
            fuel.litres().alias("fuel_l"),
            F.coalesce(F.col("route_length") > F.col("range"), F.lit(False)).alias(
                "over_range"
            ),
            ((fuel.tank() > 0) & (fuel.litres() > fuel.tank())).alias("over_tank"),
        )
        .filter(F.col("over_range") | F.col("over_tank"))
    )
