"""Onward connections for arriving flights and alternatives for cancelled flights."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import MINUTE, day_of, elapsed, whole
from skytally.operators.asof import asof_join_forward
from skytally.operators.joins import prefilter
from skytally.operators.ordered import NextValue, OrderedGroups, RunningSum
from skytally.plans.flights import (
    CANCELLED,
    CITY_PAIR_KEY,
    MIN_CONNECTION_TIME,
    ROUTE_KEY,
    has_status,
    filter_operated,
    with_airports,
)
from skytally.plans.legs import with_sales, deduplicate_legs
from skytally.sources.scratch import materialize
from skytally.sources.tables import Source, Tables

# Airport event types, in tie-break order for events with the same timestamp.
_OPENS, _LANDING, _CLOSES = range(3)
_EVENT_ORDER = ("at", "kind")
_AIRPORT_DAY_KEY = ("day", "airport")
_EVENT_KEY = (*_AIRPORT_DAY_KEY, *_EVENT_ORDER, "far_end")


def onward_connections(
    spark: SparkSession,
    source: Source,
    *,
    shortest_wait: timedelta = MIN_CONNECTION_TIME,
    longest_wait: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Count the connecting flights and distinct destinations available after each flight arrives.

    A connection departs from the arrival airport within the given wait range (inclusive) and does
    not return to the flight's origin. ``next_flight_id`` is the earliest connection.

    Joining arrivals to departures would grow quadratically at hubs, so this uses a sweep line. Each
    departure has a connection window of eligible arrival times; running sums over the window start
    and end events give the number of windows open at each arrival. The sums are partitioned by
    airport and day.
    """
    if shortest_wait > longest_wait:
        raise ValueError("the shortest wait exceeds the longest")
    flights = filter_operated(Tables(spark, source).flights).dropna(subset=ROUTE_KEY)
    events = _build_airport_events(flights, shortest_wait, longest_wait)
    airport_days = OrderedGroups.of(
        events, _AIRPORT_DAY_KEY, [*_EVENT_ORDER, "first_id"], sample_by=_EVENT_KEY
    )
    events = _with_open_departures_per_route(events, airport_days.is_sliced)

    is_reachable = (F.col("open_to_far_end") > 0).cast("int")
    was_reachable = (F.col("open_to_far_end") > F.col("change")).cast("int")
    departure = F.when(F.col("kind") == _CLOSES, F.struct("far_end", "first_id"))
    events = airport_days.scan(
        events,
        open_flights=RunningSum("change"),
        open_destinations=RunningSum(is_reachable - was_reachable),
        next=NextValue(departure),
    )
    # If the next departure returns to the origin, use the first later one to another destination.
    destination_changes = (F.col("kind") == _CLOSES) & (
        F.col("next.far_end") != F.col("far_end")
    )
    events = airport_days.scan(
        events, next_elsewhere=NextValue(F.when(destination_changes, F.col("next")))
    )

    connection_count = F.col("open_flights") - F.col("open_to_far_end")
    returns_to_origin = F.col("next.far_end") == F.col("far_end")
    next_flight_id = F.when(returns_to_origin, F.col("next_elsewhere")).otherwise(
        F.col("next")
    )["first_id"]
    arrivals = events.filter(F.col("kind") == _LANDING).select(
        F.col("far_end").alias("departure_airport"),
        F.col("airport").alias("arrival_airport"),
        F.col("at").alias("scheduled_arrival"),
        connection_count.alias("connections"),
        (F.col("open_destinations") - is_reachable).alias("destinations"),
        F.when(connection_count > 0, next_flight_id).alias("next_flight_id"),
    )
    return flights.join(arrivals, [*ROUTE_KEY, "scheduled_arrival"]).select(
        "flight_id", "connections", "destinations", "next_flight_id"
    )


def _build_airport_events(
    flights: DataFrame, shortest_wait: timedelta, longest_wait: timedelta
) -> DataFrame:
    """Build arrival and connection window open/close events, aggregated by route and timestamp.

    A window that spans midnight emits both of its events for every day it overlaps.
    """

    def build_event(
        kind: int,
        route_cols: Sequence[str],
        event_time: Column,
        delta: int,
        days: Column,
    ) -> Column:
        return F.struct(
            F.col(route_cols[0]).alias("airport"),
            F.col(route_cols[1]).alias("far_end"),
            event_time.alias("at"),
            F.lit(kind).alias("kind"),
            F.lit(delta).alias("change"),
            days.alias("days"),
        )

    arrival_time = F.col("scheduled_arrival")
    departure_time = F.col("scheduled_departure")
    window_start = departure_time - longest_wait
    window_end = departure_time - shortest_wait
    window_days = F.sequence(
        F.unix_date(day_of(window_start)), F.unix_date(day_of(window_end))
    )
    events = F.array(
        build_event(_OPENS, ROUTE_KEY, window_start, 1, window_days),
        build_event(_CLOSES, ROUTE_KEY, window_end, -1, window_days),
        build_event(
            _LANDING,
            ROUTE_KEY[::-1],
            arrival_time,
            0,
            F.array(F.unix_date(day_of(arrival_time))),
        ),
    )
    return (
        flights.select("flight_id", F.inline(events))
        .withColumn("day", F.explode("days"))
        .groupBy(*_EVENT_KEY)
        .agg(F.sum("change").alias("change"), F.min("flight_id").alias("first_id"))
    )


def _with_open_departures_per_route(events: DataFrame, is_skewed: bool) -> DataFrame:
    """Add ``open_to_far_end``, the count of open connection windows to the event's ``far_end``."""
    route_day_key = [*_AIRPORT_DAY_KEY, "far_end"]
    aggregates = {"open_to_far_end": RunningSum("change")}
    if is_skewed:
        return materialize(
            OrderedGroups.of(events, route_day_key, _EVENT_ORDER).scan(
                events, **aggregates
            )
        )
    # Repartition by airport and day so that the downstream per-airport sums reuse this shuffle.
    return OrderedGroups(route_day_key, _EVENT_ORDER).scan(
        events.repartition(*_AIRPORT_DAY_KEY), **aggregates
    )


def cancelled_flight_alternatives(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cancelled flight's passengers, revenue and next flight on the same city pair.

    The next flight may use any airport in the two cities and departs at or after the cancelled
    flight's scheduled departure. It is null if either city is unknown. Duplicate legs count once.
    """
    tables = Tables(spark, source)
    flights = with_airports(tables.flights, tables.airports, "left")
    cancelled = flights.filter(has_status(CANCELLED))
    alternatives = asof_join_forward(
        cancelled.select("flight_id", *CITY_PAIR_KEY, "scheduled_departure"),
        filter_operated(flights).withColumn(
            "next", F.struct("flight_id", "scheduled_departure")
        ),
        on=CITY_PAIR_KEY,
        at="scheduled_departure",
        take="next",
        row_key=["flight_id"],
    )
    cancelled_ids = tables.flights.filter(has_status(CANCELLED)).select("flight_id")
    legs = deduplicate_legs(prefilter(tables.ticket_flights, cancelled_ids))
    wait_time = elapsed("scheduled_departure", "next.scheduled_departure")
    return with_sales(alternatives, legs).select(
        "flight_id",
        F.col("sold").alias("passengers"),
        "revenue",
        F.col("next.flight_id").alias("next_flight_id"),
        whole(MINUTE, wait_time).alias("wait_minutes"),
    )
