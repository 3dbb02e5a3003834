"""Rebooking of passengers from cancelled flights onto later ones.

Each route has one FIFO queue. In timetable order, a cancelled flight enqueues its passengers, and
any other flight dequeues as many as it has free seats.

The queue is computed from running totals instead of being simulated. With ``queued`` and
``offered`` as the running totals of stranded passengers and free seats, the number of seats left
unused because the queue was empty is the running maximum of the excess of ``offered`` over
``queued``. That gives ``total_rebooked`` after each flight, and a passenger is assigned to the
first flight whose total reaches their queue position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.concurrency import run_concurrently
from skytally.functions.amounts import zero_unless
from skytally.functions.times import MINUTE, elapsed, whole
from skytally.operators.asof import asof_join_forward
from skytally.operators.joins import prefilter
from skytally.operators.ordered import OrderedGroups, RowNumber, RunningMin, RunningSum
from skytally.plans.fleet import count_seats_per_type
from skytally.plans.flights import CANCELLED, ROUTE_KEY, TIMETABLE_ORDER, has_status
from skytally.plans.legs import LEG_KEY, count_passengers_per_flight, deduplicate_legs
from skytally.sources.scratch import materialize
from skytally.sources.tables import Source, Tables


def rebook_cancelled_passengers(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each leg of a cancelled flight a free seat on a later flight of the same route.

    First come, first served, and by ticket number within a flight. Fare classes are ignored.
    ``new_flight_id`` and ``wait_minutes`` are null if no later flight has a seat left.
    """
    tables = Tables(spark, source)
    flights = tables.flights.dropna(subset=["status", *ROUTE_KEY])
    legs = tables.ticket_flights.select(*LEG_KEY)
    queued_legs, available_flights = run_concurrently(
        spark,
        lambda: materialize(
            _build_rebooking_queues(flights.filter(has_status(CANCELLED)), legs)
        ),
        lambda: materialize(_get_flights_with_free_seats(flights, legs, tables.seats)),
    )
    rebooked_legs = asof_join_forward(
        queued_legs, available_flights, on=ROUTE_KEY, at="place", take="new"
    )
    wait_minutes = whole(
        MINUTE, elapsed("scheduled_departure", "new.scheduled_departure")
    )
    return rebooked_legs.select(
        *LEG_KEY,
        F.col("new.flight_id").alias("new_flight_id"),
        wait_minutes.alias("wait_minutes"),
    )


def _build_rebooking_queues(cancelled_flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Return the legs of cancelled flights, with their position in the route's queue as ``place``."""
    schedule = cancelled_flights.select(*ROUTE_KEY, *TIMETABLE_ORDER)
    cancelled_legs = deduplicate_legs(
        prefilter(legs, schedule.select("flight_id"))
    ).join(schedule, "flight_id")
    queues = OrderedGroups.of(
        cancelled_legs, ROUTE_KEY, [*TIMETABLE_ORDER, "ticket_no"], sample_by=LEG_KEY
    )
    return queues.scan(cancelled_legs, place=RowNumber()).select(
        *cancelled_legs.columns, "place"
    )


def _get_flights_with_free_seats(
    flights: DataFrame, legs: DataFrame, seats: DataFrame
) -> DataFrame:
    """Return the flights with free seats, each with the last queue ``place`` rebooked by departure."""
    free_seats = F.greatest(F.col("seats") - F.col("passengers"), F.lit(0))
    flight_loads = materialize(
        flights.join(count_passengers_per_flight(legs), "flight_id", "left")
        .join(count_seats_per_type(seats), "aircraft_code", "left")
        .fillna(0, ["passengers", "seats"])
        .select(
            *ROUTE_KEY,
            *TIMETABLE_ORDER,
            zero_unless(has_status(CANCELLED), "passengers").alias("stranded"),
            zero_unless(~has_status(CANCELLED), free_seats).alias("free"),
        )
    )
    route_groups = OrderedGroups.of(flight_loads, ROUTE_KEY, TIMETABLE_ORDER)
    running_totals = route_groups.scan(
        flight_loads, queued=RunningSum("stranded"), offered=RunningSum("free")
    )
    balance = F.least(F.col("queued") - F.col("offered"), F.lit(0))
    total_rebooked = F.col("offered") + F.col("lowest_balance")
    return (
        route_groups.scan(running_totals, lowest_balance=RunningMin(balance))
        .filter(F.col("free") > 0)
        .select(
            *ROUTE_KEY,
            total_rebooked.alias("place"),
            F.struct(*TIMETABLE_ORDER).alias("new"),
        )
    )
