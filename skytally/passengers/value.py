"""Passenger value ranking and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.amounts import fare_sum, to_money, money_sum, ratio
from skytally.functions.times import month_index, month_of
from skytally.operators.ordered import GroupSum, OrderedGroups, RunningSum
from skytally.operators.partitions import small_partitions
from skytally.plans.flights import arrived
from skytally.plans.legs import (
    filter_identified_tickets,
    deduplicate_legs_for_ticket_join,
    with_passenger,
)
from skytally.sources.scratch import materialize
from skytally.sources.tables import Source, Tables


def passenger_value_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank identified passengers by spend, with their completed legs and most frequent destination.

    Ties share a ``spend_rank``. ``cumulative_share`` is the fraction of total spend that comes from
    passengers who spent at least as much. Ranks are computed over the distinct spend values in
    slices, so no single task sorts all passengers.
    """
    tables = Tables(spark, source)
    with small_partitions(spark, tables.ticket_flights, scans=True):
        passengers = materialize(_profiles(tables))
    spend_histogram = (
        passengers.groupBy("spend")
        .agg(F.count("*").alias("people"), money_sum("spend").alias("takings"))
        .withColumn("largest_first", -F.col("spend"))
    )
    running_totals = OrderedGroups.of(spend_histogram, [], ["largest_first"]).scan(
        spend_histogram,
        people_so_far=RunningSum("people"),
        takings_so_far=RunningSum("takings"),
        all_takings=GroupSum("takings"),
    )
    ranks = running_totals.select(
        "spend",
        (F.col("people_so_far") - F.col("people") + 1).alias("spend_rank"),
        ratio("takings_so_far", "all_takings").alias("cumulative_share"),
    )
    return passengers.join(ranks, "spend").select(
        *passengers.columns, "spend_rank", "cumulative_share"
    )


def passenger_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Count the passengers who booked in each month, by the month of their first booking.

    ``retained`` is their fraction of that ``cohort``, so it is 1 where ``months_since`` is 0.
    """
    tables = Tables(spark, source)
    # Both windows stay small: a passenger or a cohort has at most one row per month.
    cohort_size = F.max("passengers").over(Window.partitionBy("cohort"))
    return (
        filter_identified_tickets(tables.tickets)
        .join(tables.bookings.dropna(subset="book_date"), "book_ref")
        .select("passenger_id", month_of("book_date").alias("month"))
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("passenger_id")))
        .groupBy(
            "cohort",
            (month_index("month") - month_index("cohort")).alias("months_since"),
        )
        .agg(F.count("*").alias("passengers"))
        .withColumn("retained", ratio("passengers", cohort_size))
    )


def _profiles(tables: Tables) -> DataFrame:
    """Aggregate completed legs into one profile per passenger.

    Tickets are joined last, so a ticket's legs share a partition and are partially aggregated
    before the next shuffle.
    """
    flights = arrived(tables.flights)
    completed_legs = deduplicate_legs_for_ticket_join(
        tables.ticket_flights, lambda legs: legs.join(flights, "flight_id")
    )
    legs = with_passenger(completed_legs, tables.tickets)
    return legs.groupBy("passenger_id").agg(
        F.count("*").alias("legs"),
        to_money(fare_sum("amount")).alias("spend"),
        F.max("scheduled_departure").alias("last_departure"),
        # Ignores nulls and breaks ties by the smallest value.
        F.mode("arrival_airport", deterministic=True).alias("top_destination"),
    )
