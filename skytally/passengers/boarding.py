"""Flight manifests, no-shows and seat occupancy. All jobs count duplicate records once."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.amounts import money_sum, ratio, wilson_lower_bound
from skytally.functions.times import month_of
from skytally.operators.ordered import OrderedGroups, RowNumber
from skytally.operators.partitions import small_partitions
from skytally.plans.fleet import count_seats_per_cabin
from skytally.plans.flights import ROUTE_KEY, arrived
from skytally.plans.legs import (
    LEG_KEY,
    deduplicate_legs_with_seats,
    with_boarded,
    deduplicate_legs,
)
from skytally.sources.scratch import resolve_output_folder
from skytally.sources.stored import StoredTable
from skytally.sources.tables import Source, Tables


def flight_manifests(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Publish each flight's manifest, numbered by ticket, with class, boarding status and seat.

    Overwrites the table ``manifests`` in ``target``, partitioned by month. Row numbers for a skewed
    flight are computed in slices.
    """
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, target, "flight_manifests")
    manifests = StoredTable(
        spark, f"{folder}/manifests", partition_by="month", sort_by=LEG_KEY
    )

    legs = tables.ticket_flights.select(*LEG_KEY, "fare_conditions")
    passenger_legs = deduplicate_legs_with_seats(legs, tables.boarding_passes).join(
        tables.tickets, "ticket_no", "left"
    )
    flight_months = tables.flights.select(
        "flight_id", month_of("scheduled_departure").alias("month")
    )
    with small_partitions(spark, legs, tables.boarding_passes):
        manifests.replace(
            OrderedGroups.of(deduplicate_legs(legs), ["flight_id"], ["ticket_no"])
            .scan(passenger_legs, line_no=RowNumber())
            .join(flight_months, "flight_id")
            .select(
                *LEG_KEY,
                "line_no",
                "month",
                "passenger_id",
                "fare_conditions",
                "boarded",
                "seat_no",
            )
        )
    return manifests.read()


def route_no_shows(spark: SparkSession, source: Source) -> DataFrame:
    """Return no-show counts, rates and fare totals per route and class for completed flights."""
    tables = Tables(spark, source)
    is_no_show = ~F.col("boarded")
    return (
        with_boarded(deduplicate_legs(tables.ticket_flights), tables.boarding_passes)
        .join(arrived(tables.flights), "flight_id")
        .groupBy(*ROUTE_KEY, "fare_conditions")
        .agg(
            F.count("*").alias("legs"),
            F.count_if(is_no_show).alias("no_shows"),
            ratio(F.count_if(is_no_show), F.count("*")).alias("no_show_rate"),
            money_sum(F.when(is_no_show, F.col("amount"))).alias("no_show_amount"),
        )
    )


def overbooking_allowance(
    spark: SparkSession, source: Source, *, risk: float = 0.05, min_legs: int = 30
) -> DataFrame:
    """Estimate how many seats can be overbooked per route and cabin, based on no-show rates.

    ``extra_seats`` is the maximum that keeps the probability of denied boarding below ``risk``, if
    passengers show up independently with probability ``p``. It uses the normal approximation: with
    ``n`` sold, ``n * p + z * sqrt(n * p * (1 - p))`` must not exceed the seat count.

    ``assured_rate`` is the conservative no-show rate used: the Wilson lower bound, at the same risk,
    of the observed rate for the route and class, or 0 if there are fewer than ``min_legs`` legs.
    """
    tables = Tables(spark, source)
    cabins = (
        arrived(tables.flights)
        .select(*ROUTE_KEY, "aircraft_code")
        .distinct()
        .join(count_seats_per_cabin(tables.seats), "aircraft_code")
    )
    z = NormalDist().inv_cdf(1 - risk)
    lower_bound = wilson_lower_bound("no_show_rate", "legs", z)
    assured_rate = F.when(F.col("legs") >= min_legs, lower_bound).otherwise(0.0)
    margin = z * F.sqrt(assured_rate) / 2
    expected_boardings = (F.sqrt(margin**2 + F.col("seats")) - margin) ** 2
    booking_limit = F.floor(ratio(expected_boardings, 1 - assured_rate))
    return cabins.join(
        route_no_shows(spark, tables), [*ROUTE_KEY, "fare_conditions"]
    ).select(
        *ROUTE_KEY,
        "aircraft_code",
        "fare_conditions",
        "seats",
        "legs",
        "no_show_rate",
        assured_rate.alias("assured_rate"),
        F.greatest(booking_limit - F.col("seats"), F.lit(0)).alias("extra_seats"),
    )


def seat_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Return each seat's occupancy rate across the completed flights of its aircraft type."""
    tables = Tables(spark, source)
    flights = arrived(tables.flights).select("flight_id", "aircraft_code")
    flight_counts = flights.groupBy("aircraft_code").agg(F.count("*").alias("flights"))
    occupied_counts = (
        tables.boarding_passes.select("flight_id", "seat_no")
        .distinct()
        .join(flights, "flight_id")
        .groupBy("aircraft_code", "seat_no")
        .agg(F.count("*").alias("occupied"))
    )
    return (
        tables.seats.join(flight_counts, "aircraft_code", "left")
        .join(occupied_counts, ["aircraft_code", "seat_no"], "left")
        .fillna(0)
        .withColumn("occupancy", ratio("occupied", "flights"))
    )
