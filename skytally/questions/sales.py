"""Questions about bookings and passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.copies import repeat_rows
from skytally.operators.joins import broadcast_if_small
from skytally.operators.skew import get_slice_rows
from skytally.plans.legs import LEG_KEY
from skytally.sources.tables import Source, Tables


def cheapest_booking(spark: SparkSession, source: Source) -> DataFrame:
    """Return the minimum booking total."""
    return Tables(spark, source).bookings.agg(F.min("total_amount").alias("min_amount"))


def passenger_seats(
    spark: SparkSession, source: Source, *, passenger_id: str = "F000 000001"
) -> DataFrame:
    """Return a passenger's seat on each boarded leg. Duplicate legs or passes give duplicate rows.

    A real passenger has few tickets, so they are broadcast to avoid shuffling either large table.
    A placeholder ID can match a large share of all tickets and falls back to regular joins.
    Duplicates are pre-aggregated to counts for the join, and the product of the counts is expanded
    back into rows across many tasks.
    """
    tables = Tables(spark, source)
    tickets = tables.tickets.filter(F.col("passenger_id") == passenger_id).select(
        "ticket_no"
    )
    tickets = broadcast_if_small(tickets)
    legs = tables.ticket_flights.join(tickets, "ticket_no", "left_semi")
    passes = tables.boarding_passes.join(tickets, "ticket_no", "left_semi")
    seats = (
        legs.groupBy(*LEG_KEY)
        .agg(F.count("*").alias("legs"))
        .join(
            passes.groupBy(*LEG_KEY, "seat_no").agg(F.count("*").alias("passes")),
            list(LEG_KEY),
        )
        .select(*LEG_KEY, "seat_no", (F.col("legs") * F.col("passes")).alias("pairs"))
    )
    return repeat_rows(seats, "pairs", get_slice_rows(spark)).select("seat_no")
