"""Assign scheduled flights to aircraft rotations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import MINUTE, elapsed, whole
from skytally.operators.chains import number_chains
from skytally.operators.ordered import PrecedingMax, OrderedGroups, RunningSum
from skytally.plans.flights import ROUTE_KEY, filter_operated
from skytally.sources.scratch import materialize
from skytally.sources.tables import Source, Tables

AIRCRAFT_AIRPORT_KEY = ("aircraft_code", "airport")


def plan_aircraft_rotations(
    spark: SparkSession,
    source: Source,
    *,
    turnaround: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Assign each flight to a rotation, minimizing the number of aircraft of each type.

    Aircraft are assigned FIFO per type and airport after at least ``turnaround`` on the ground; a
    new one is added if none is ready. Arrival and departure ties go to the lower ``flight_id``.
    ``rotation_id`` is the ID of the aircraft's first flight. Only operated flights with an aircraft
    type, both airports and a positive scheduled duration are included.
    """
    flights = (
        filter_operated(Tables(spark, source).flights)
        .dropna(subset=[*ROUTE_KEY, "aircraft_code"])
        .filter(F.col("scheduled_departure") < F.col("scheduled_arrival"))
    )
    movements = materialize(
        _with_queue_positions(_build_movement_events(flights, turnaround))
    )
    arrivals = movements.filter(~F.col("leaves")).select(
        *AIRCRAFT_AIRPORT_KEY,
        "turn",
        F.col("flight_id").alias("previous"),
        F.col("time").alias("landed"),
    )
    ground_minutes = whole(MINUTE, elapsed("landed", "time")).alias("ground_minutes")
    links = materialize(
        movements.filter("leaves")
        .join(arrivals, [*AIRCRAFT_AIRPORT_KEY, "turn"], "left")
        .select(
            F.col("flight_id").alias("node"),
            "previous",
            "aircraft_code",
            ground_minutes,
        )
    )
    return links.join(number_chains(links), "node").select(
        F.col("node").alias("flight_id"),
        "aircraft_code",
        F.col("head").alias("rotation_id"),
        "position",
        F.col("previous").alias("previous_flight_id"),
        "ground_minutes",
    )


def _build_movement_events(flights: DataFrame, turnaround: timedelta) -> DataFrame:
    """Explode each flight into a departure event and an arrival event due after ``turnaround``."""

    def build_movement(endpoint: str, offset: timedelta) -> Column:
        scheduled_time = F.col(f"scheduled_{endpoint}")
        return F.struct(
            F.col(f"{endpoint}_airport").alias("airport"),
            scheduled_time.alias("time"),
            (scheduled_time + offset).alias("due"),
            F.lit(endpoint == "departure").alias("leaves"),
        )

    events = F.array(
        build_movement("departure", timedelta(0)), build_movement("arrival", turnaround)
    )
    return flights.select("flight_id", "aircraft_code", F.inline(events))


def _with_queue_positions(movements: DataFrame) -> DataFrame:
    """Add ``turn``, the FIFO position that matches departures to arrivals per type and airport.

    Running totals avoid simulating the queue. The number of new aircraft is the running maximum of
    the deficit (departures minus ready arrivals); all other departures match arrivals in order. A
    departure that raises this maximum gets a unique negative ``turn``, which matches no arrival.
    """
    queues = OrderedGroups.of(
        movements, AIRCRAFT_AIRPORT_KEY, ["due", "leaves", "flight_id"]
    )
    is_departure = F.col("leaves")
    running_counts = queues.scan(
        movements,
        gone=RunningSum(is_departure.cast("int")),
        come=RunningSum((~is_departure).cast("int")),
    )
    deficit = F.col("gone") - F.col("come")
    prior_max_deficit = F.greatest("greatest_excess", F.lit(0))
    queue_position = (
        F.when(~is_departure, F.col("come"))
        .when(deficit > prior_max_deficit, -deficit)
        .otherwise(F.col("gone") - prior_max_deficit)
    )
    return queues.scan(running_counts, greatest_excess=PrecedingMax(deficit)).select(
        *AIRCRAFT_AIRPORT_KEY,
        "flight_id",
        "time",
        "leaves",
        queue_position.alias("turn"),
    )
