"""On-time performance metrics for routes and airports."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.amounts import ratio, zero_unless
from skytally.functions.times import SECOND, month_of, whole
from skytally.operators.quantiles import build_cumulative_histogram, quantile
from skytally.operators.ranking import top_per_group
from skytally.plans.flights import (
    ARRIVED,
    CANCELLED,
    LATE_THRESHOLD,
    ROUTE_KEY,
    arrival_delay,
    arrived,
    has_status,
)
from skytally.sources.tables import Source, Tables


def route_punctuality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cancellations, late arrivals and exact arrival delay statistics per route.

    Delays are in whole seconds, negative when early, and cover only ``timed`` flights (completed
    with a recorded arrival). The median and 90th percentile are observed values, not interpolated.
    """
    delay = F.when(has_status(ARRIVED), whole(SECOND, arrival_delay()))
    histogram = (
        Tables(spark, source)
        .flights.withColumn("delay", delay)
        .groupBy(*ROUTE_KEY, "delay")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(has_status(CANCELLED)).alias("cancelled"),
            F.count("delay").alias("timed"),
        )
    )
    return (
        build_cumulative_histogram(histogram, ROUTE_KEY, "delay", "timed")
        .groupBy(*ROUTE_KEY)
        .agg(
            F.sum("flights").alias("flights"),
            F.sum("cancelled").alias("cancelled"),
            F.sum("timed").alias("timed"),
            F.sum(
                zero_unless(F.col("delay") > LATE_THRESHOLD // SECOND, "timed")
            ).alias("late"),
            ratio(F.sum(F.col("delay") * F.col("timed")), F.sum("timed")).alias(
                "mean_delay"
            ),
            quantile("delay", Fraction(1, 2)).alias("median_delay"),
            quantile("delay", Fraction(9, 10)).alias("p90_delay"),
        )
    )


def worst_delays_by_airport(
    spark: SparkSession, source: Source, *, k: int = 3
) -> DataFrame:
    """Return the ``k`` most delayed completed flights per arrival airport and scheduled month."""
    delayed_flights = (
        arrived(Tables(spark, source).flights)
        .filter("arrival_airport IS NOT NULL AND actual_arrival > scheduled_arrival")
        .withColumn("month", month_of("scheduled_arrival"))
        .withColumn("delay_seconds", whole(SECOND, arrival_delay()))
    )
    group_cols = ["arrival_airport", "month"]
    most_delayed = top_per_group(
        delayed_flights, group_cols, [F.desc("delay_seconds"), "flight_id"], k
    )
    return most_delayed.select(*group_cols, "position", "flight_id", "delay_seconds")
