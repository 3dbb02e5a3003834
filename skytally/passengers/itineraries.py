"""Ticket itineraries, origin-destination demand and connections. All jobs deduplicate legs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.amounts import fare_sum, to_money
from skytally.functions.text import route_label
from skytally.functions.times import month_of
from skytally.operators.ordered import NextValue, PreviousValue
from skytally.plans.flights import CANCELLED, ROUTE_KEY, TIMETABLE_ORDER
from skytally.plans.journeys import (
    is_connection,
    prepare_ordered_legs,
    build_leg_struct,
    with_journey_boundaries,
)
from skytally.sources.tables import Source, Tables


def ticket_itineraries(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per ticket with its legs in travel order, flagging round trips and gaps.

    ``breaks`` counts the legs that do not depart from the previous leg's arrival airport. Legs with
    an unknown flight or route are excluded.
    """
    tables = Tables(spark, source)
    legs, ticket_groups = prepare_ordered_legs(
        tables.ticket_flights, tables.flights.dropna(subset=ROUTE_KEY)
    )
    origins = F.col("trip.departure_airport")
    destinations = F.col("trip.arrival_airport")
    ends_at_origin = F.element_at(destinations, -1) == F.element_at(origins, 1)
    return (
        ticket_groups.scan(legs, landed_at=PreviousValue("arrival_airport"))
        .groupBy("ticket_no")
        .agg(
            F.sort_array(F.collect_list(F.struct(*TIMETABLE_ORDER, *ROUTE_KEY))).alias(
                "trip"
            ),
            to_money(fare_sum("amount")).alias("amount"),
            F.count_if(F.col("landed_at") != F.col("departure_airport")).alias(
                "breaks"
            ),
        )
        .select(
            "ticket_no",
            F.size("trip").alias("legs"),
            F.array_join(F.zip_with(origins, destinations, route_label), ", ").alias(
                "itinerary"
            ),
            F.element_at("trip", 1)["scheduled_departure"].alias("first_departure"),
            "amount",
            F.col("breaks").cast("int"),
            ((F.size("trip") > 1) & ends_at_origin).alias("round_trip"),
        )
    )


def origin_destination_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate journeys, legs and revenue by journey origin and final destination.

    Legs that connect within a day form one journey, unless the second returns to the first's origin.
    ``connecting`` counts the multi-leg journeys.
    """
    tables = Tables(spark, source)
    legs, ticket_groups = prepare_ordered_legs(
        tables.ticket_flights, tables.flights.dropna(subset=ROUTE_KEY)
    )
    origin = F.when(F.col("starts"), F.col("departure_airport"))
    destination = F.when(F.col("ends"), F.col("arrival_airport"))
    return (
        ticket_groups.scan(
            with_journey_boundaries(legs, ticket_groups),
            began=PreviousValue(origin),
            bound=NextValue(destination),
        )
        .withColumn("origin", F.coalesce(origin, "began"))
        .withColumn("destination", F.coalesce(destination, "bound"))
        .groupBy("origin", "destination")
        .agg(
            F.count_if("starts").alias("journeys"),
            F.count_if(F.col("starts") & ~F.col("ends")).alias("connecting"),
            F.count("*").alias("legs"),
            to_money(fare_sum("amount")).alias("revenue"),
        )
    )


def missed_connections(
    spark: SparkSession,
    source: Source,
    *,
    time_to_change: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Count booked, cancelled and missed connections per airport and month.

    A connection is ``cancelled`` if either flight was, and otherwise ``missed`` if the second
    actually departed less than ``time_to_change`` after the first arrived.
    """
    tables = Tables(spark, source)
    flights = tables.flights.withColumn(
        "cancelled", F.col("status").eqNullSafe(CANCELLED)
    )
    legs, ticket_groups = prepare_ordered_legs(tables.ticket_flights, flights)

    inbound = F.col("inbound")
    is_cancelled = F.col("cancelled") | inbound["cancelled"]
    layover_too_short = (
        F.col("actual_departure") < inbound["actual_arrival"] + time_to_change
    )
    return (
        ticket_groups.scan(
            legs, inbound=PreviousValue(build_leg_struct("actual_arrival", "cancelled"))
        )
        .filter(is_connection(inbound, build_leg_struct()))
        .groupBy(
            F.col("departure_airport").alias("airport"),
            month_of(inbound["scheduled_arrival"]).alias("month"),
        )
        .agg(
            F.count("*").alias("connections"),
            F.count_if(is_cancelled).alias("cancelled"),
            F.count_if(~is_cancelled & layover_too_short).alias("missed"),
        )
    )
