"""Revenue breakdowns and fare analysis."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.amounts import fare_mean, money_sum, ratio
from skytally.functions.text import world_part
from skytally.functions.times import in_months
from skytally.operators.joins import null_safe_join
from skytally.operators.quantiles import build_cumulative_histogram, quantile
from skytally.plans.flights import ROUTE_KEY, arrived, filter_operated, with_airport
from skytally.plans.legs import (
    get_booking_dates,
    lead_days,
    deduplicate_legs_for_ticket_join,
    aggregate_sales_per_cabin,
    deduplicate_legs,
)
from skytally.sources.scratch import materialize
from skytally.sources.tables import Source, Tables

ROLLUP_LEVELS = ("world_part", "city", "year", "fare_conditions")
FARE_GROUP_KEY = (*ROUTE_KEY, "fare_conditions")


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up sales of operated flights by world region, city, year and fare class.

    ``level`` is the number of dimensions a row is grouped by, so 0 is the grand total. It
    distinguishes subtotals from groups whose city or class is null in the data.
    """
    tables = Tables(spark, source)
    # Flag one class per flight so that subtotals can count distinct flights with a plain sum.
    flight_window = Window.partitionBy("flight_id").orderBy("fare_conditions")
    flights = filter_operated(tables.flights).withColumn(
        "year", F.year("scheduled_departure")
    )
    airport_sales = (
        aggregate_sales_per_cabin(tables.ticket_flights)
        .withColumn("is_first", F.row_number().over(flight_window) == 1)
        .join(flights, "flight_id")
        .groupBy("departure_airport", "year", "fare_conditions")
        .agg(
            F.sum("sold").alias("sold"),
            F.count("*").alias("cabins"),
            F.count_if("is_first").alias("flights"),
            F.sum("revenue").alias("revenue"),
        )
    )
    is_subtotal = F.grouping("fare_conditions") == 1
    return (
        with_airport(airport_sales, tables.airports, "departure")
        .withColumns(
            {"world_part": world_part("departure_timezone"), "city": "departure_city"}
        )
        .rollup(*ROLLUP_LEVELS)
        .agg(
            (len(ROLLUP_LEVELS) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("sold").alias("sold"),
            F.when(is_subtotal, F.sum("flights"))
            .otherwise(F.sum("cabins"))
            .alias("flights"),
            money_sum("revenue").alias("revenue"),
        )
        .filter(F.col("sold") > 0)
        .select("level", *ROLLUP_LEVELS, "sold", "flights", "revenue")
    )


def booking_lead_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute leg count and mean fare by booking lead time in days, per class and season.

    ``booked_share`` is the cumulative share of the class's legs sold at this lead time or earlier.
    Uses deduplicated legs of completed flights that have a booking date.
    """
    tables = Tables(spark, source)
    # Each curve has one row per day of lead time, so the date range bounds window partition size.
    curve_window = Window.partitionBy("winter", "fare_conditions")
    cumulative_legs = F.sum("legs").over(curve_window.orderBy(F.desc("lead_days")))
    return (
        deduplicate_legs_for_ticket_join(tables.ticket_flights)
        .join(get_booking_dates(tables.tickets, tables.bookings), "ticket_no")
        .join(arrived(tables.flights), "flight_id")
        .groupBy(
            in_months("scheduled_departure").alias("winter"),
            "fare_conditions",
            lead_days().alias("lead_days"),
        )
        .agg(F.count("*").alias("legs"), fare_mean("amount").alias("mean_fare"))
        .withColumn(
            "booked_share", ratio(cumulative_legs, F.sum("legs").over(curve_window))
        )
    )


def fare_outliers(
    spark: SparkSession, source: Source, *, factor: float = 3
) -> DataFrame:
    """Find paid legs with a fare above ``median * factor`` or below ``median / factor``.

    Uses the exact lower median over the ``group_legs`` paid legs of the same route and class.
    Duplicate legs are counted once.
    """
    tables = Tables(spark, source)
    paid_legs = deduplicate_legs(tables.ticket_flights.filter(F.col("amount") > 0))
    legs = materialize(
        paid_legs.join(tables.flights.select("flight_id", *ROUTE_KEY), "flight_id")
    )
    fare_counts = legs.groupBy(*FARE_GROUP_KEY, "amount").agg(
        F.count("*").alias("legs")
    )
    # Materialize the medians so the planner knows their size and can avoid shuffling the legs.
    medians = materialize(
        build_cumulative_histogram(fare_counts, FARE_GROUP_KEY, "amount", "legs")
        .groupBy(*FARE_GROUP_KEY)
        .agg(
            quantile("amount", Fraction(1, 2)).alias("median_fare"),
            F.sum("legs").alias("group_legs"),
        )
    )
    amount = F.col("amount")
    median = F.col("median_fare")
    return (
        null_safe_join(legs, medians, FARE_GROUP_KEY)
        .filter((amount > median * factor) | (amount * factor < median))
        .select("ticket_no", "flight_id", "amount", "median_fare", "group_legs")
    )
