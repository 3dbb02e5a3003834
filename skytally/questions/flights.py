"""Questions about the status, delay and duration of flights.

Rankings sort null durations first to surface completed flights with a missing timestamp. Ties are
broken by ascending ``flight_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from skytally.functions.text import route_label
from skytally.functions.times import clock_minutes
from skytally.plans.flights import (
    CANCELLED,
    DEPARTED,
    ROUTE_KEY,
    actual_duration,
    arrival_delay,
    arrived,
    scheduled_duration,
)
from skytally.questions import figures
from skytally.questions.figures import PERIOD_END, PERIOD_START
from skytally.sources.tables import Source, Tables


def status_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct flight statuses, without normalizing their spelling."""
    return figures.count_distinct_statuses().of(Tables(spark, source).flights)


def airborne_flights(spark: SparkSession, source: Source) -> DataFrame:
    """Count the flights that were airborne at snapshot time."""
    return figures.count_with_status(DEPARTED).of(Tables(spark, source).flights)


def cancelled_flights(spark: SparkSession, source: Source) -> DataFrame:
    """Count cancelled flights."""
    return figures.count_with_status(CANCELLED).of(Tables(spark, source).flights)


def arrivals_in_period(
    spark: SparkSession,
    source: Source,
    *,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> DataFrame:
    """Count the flights completed between two day.month.year dates.

    The range runs from 00:00 on ``start`` to 00:00 on ``end``, with both bounds inclusive.
    """
    return figures.count_completed_between(start, end).of(Tables(spark, source).flights)


def most_delayed_flight(
    spark: SparkSession, source: Source, *, k: int = 1
) -> DataFrame:
    """Return the IDs of the top ``k`` completed flights by arrival delay."""
    completed = arrived(Tables(spark, source).flights)
    return (
        _order_by_duration_desc(completed, arrival_delay()).select("flight_id").limit(k)
    )


def first_departure_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest scheduled departure as day.month.year, or no row if there is none."""
    return figures.first_day().of(Tables(spark, source).flights)


def longest_flight_minutes(
    spark: SparkSession, source: Source, *, k: int = 1
) -> DataFrame:
    """Return the scheduled minutes of the top ``k`` completed flights by actual duration."""
    ranked = _order_by_duration_desc(
        arrived(Tables(spark, source).flights), actual_duration()
    )
    return ranked.select(
        clock_minutes(scheduled_duration()).alias("longest_flight")
    ).limit(k)


def longest_scheduled_route(
    spark: SparkSession, source: Source, *, k: int = 1
) -> DataFrame:
    """Return the routes of the top ``k`` flights by scheduled duration, regardless of status."""
    ranked = _order_by_duration_desc(
        Tables(spark, source).flights, scheduled_duration()
    )
    return ranked.select(route_label(*ROUTE_KEY).alias("route")).limit(k)


def mean_flight_minutes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean duration of completed flights, rounded down to whole minutes."""
    return figures.mean_minutes().of(Tables(spark, source).flights)


def _order_by_duration_desc(flights: DataFrame, duration: Column) -> DataFrame:
    return flights.orderBy(duration.desc_nulls_first(), "flight_id")
