"""Dates and durations for individual flights, tickets and bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.text import route_label
from skytally.functions.times import (
    HOUR,
    SECOND,
    clock_minutes,
    day_of,
    format_day,
    hour_part,
    in_months,
    minute_part,
    parse_day,
    week_of,
    whole,
)
from skytally.plans.flights import (
    ROUTE_KEY,
    actual_duration,
    arrival_delay,
    departure_delay,
    scheduled_duration,
)
from skytally.sources.tables import Source, Tables


def flight_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each flight's route, scheduled and actual duration, and arrival delay.

    The ``*_seconds`` columns are signed and include whole days. ``hour_part``, ``minute_part`` and
    ``flight_time`` describe the actual duration, excluding whole days.
    """
    return Tables(spark, source).flights.select(
        "flight_id",
        route_label(*ROUTE_KEY).alias("route"),
        whole(SECOND, scheduled_duration()).alias("scheduled_seconds"),
        whole(SECOND, actual_duration()).alias("actual_seconds"),
        whole(SECOND, arrival_delay()).alias("delay_seconds"),
        hour_part(actual_duration()).alias("hour_part"),
        minute_part(actual_duration()).alias("minute_part"),
        clock_minutes(actual_duration()).alias("flight_time"),
    )


def flight_minutes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each flight's scheduled and actual minutes, as calculated in the economics report."""
    return Tables(spark, source).flights.select(
        "flight_id",
        clock_minutes(scheduled_duration()).alias("scheduled_minutes"),
        clock_minutes(actual_duration()).alias("actual_minutes"),
    )


def printed_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Split each flight's scheduled duration into hours and minutes, as printed on a ticket."""
    return Tables(spark, source).flights.select(
        "flight_id",
        hour_part(scheduled_duration()).alias("hour_part"),
        minute_part(scheduled_duration()).alias("minute_part"),
    )


def departure_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Return each flight's departure delay in seconds; negative for early departures."""
    delay = whole(SECOND, departure_delay()).alias("delay_seconds")
    return Tables(spark, source).flights.select("flight_id", delay)


def full_hours_late(spark: SparkSession, source: Source) -> DataFrame:
    """Return each flight's arrival delay in whole hours, the unit used for compensation."""
    delay_hours = whole(HOUR, arrival_delay()).alias("full_hours")
    return Tables(spark, source).flights.select("flight_id", delay_hours)


def timetable_deviations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each flight's absolute deviation from its scheduled arrival, in seconds."""
    deviation = F.abs(whole(SECOND, arrival_delay())).alias("deviation_seconds")
    return Tables(spark, source).flights.select("flight_id", deviation)


def flight_years(spark: SparkSession, source: Source) -> DataFrame:
    """Return the calendar years of each flight's actual departure and arrival."""
    return Tables(spark, source).flights.select(
        "flight_id",
        F.year("actual_departure").alias("departure_year"),
        F.year("actual_arrival").alias("arrival_year"),
    )


def flight_seasons(spark: SparkSession, source: Source) -> DataFrame:
    """Return each flight's scheduled departure month (1-12) and a winter flag."""
    return Tables(spark, source).flights.select(
        "flight_id",
        F.month("scheduled_departure").alias("month"),
        in_months("scheduled_departure").alias("winter"),
    )


def advance_sale_deadlines(
    spark: SparkSession, source: Source, *, days: int = 14
) -> DataFrame:
    """Return each flight's advance sale deadline, ``days`` days before its scheduled departure."""
    deadline = F.date_sub(day_of("scheduled_departure"), days).alias("deadline")
    return Tables(spark, source).flights.select("flight_id", deadline)


def printed_booking_days(spark: SparkSession, source: Source) -> DataFrame:
    """Format each booking date as day.month.year, as printed on a receipt."""
    booked_on = format_day("book_date").alias("booked_on")
    return Tables(spark, source).bookings.select("book_ref", booked_on)


def typed_issue_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ticket's manually entered issue date and its parsed value (null if invalid)."""
    issue_date = parse_day("issued_on").alias("issue_date")
    return Tables(spark, source).tickets.select("ticket_no", "issued_on", issue_date)


def ticket_issue_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ticket's parsed issue date, normalized date string and sales week start (Monday).

    All three are null if the raw value is not a valid day.month.year date.
    """
    return typed_issue_dates(spark, source).select(
        "ticket_no",
        "issue_date",
        format_day("issue_date").alias("issue_text"),
        week_of("issue_date").alias("week_start"),
    )
