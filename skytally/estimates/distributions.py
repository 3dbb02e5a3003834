"""Single-pass estimates of fare quantiles and unusually frequent passenger IDs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.copies import enrich_with_duplicate_skew
from skytally.plans.flights import ROUTE_KEY
from skytally.sources.tables import Source, Tables

FARE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Pre-aggregate per-task sketches into this many groups so that no single task merges them all.
MERGE_GROUPS = 256


def approx_fare_quantiles(
    spark: SparkSession, source: Source, *, rank_error: float = 0.002
) -> DataFrame:
    """Estimate p10, p50 and p90 fares per route and class over all legs with a non-null amount.

    Each estimate is an observed fare whose rank is within ``rank_error * n`` of the true quantile.
    """
    tables = Tables(spark, source)
    group_keys = [*ROUTE_KEY, "fare_conditions"]
    quantiles = F.percentile_approx(
        "amount", list(FARE_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    priced_legs = tables.ticket_flights.dropna(subset="amount").drop("ticket_no")
    return (
        enrich_with_duplicate_skew(
            priced_legs,
            priced_legs.columns,
            lambda legs: legs.join(tables.flights, "flight_id"),
        )
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n"), quantiles.alias("fares"))
        .select(
            *group_keys,
            "n",
            *(F.col("fares")[i].alias(p) for i, p in enumerate(FARE_QUANTILES)),
        )
    )


def approx_overused_passenger_ids(
    spark: SparkSession, source: Source, *, share: float = 0.001
) -> DataFrame:
    """Find passenger IDs that are too frequent to belong to one person, such as placeholders.

    Among tickets with a non-null ID, returns every ID with a relative frequency of at least
    ``share`` and none below ``share / 2``. The frequent-items sketch is sized to keep the frequency
    error under ``share / 4``, and the threshold is the midpoint of the two bounds.
    """
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(12 / share)
    top_ids = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        Tables(spark, source)
        .tickets.dropna(subset="passenger_id")
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.count("*").alias("tickets"),
            F.expr(f"approx_top_k_accumulate(passenger_id, {max_tracked})").alias(
                "sketch"
            ),
        )
        # Group by a constant to handle empty input: Spark cannot estimate from zero sketches.
        .groupBy(F.lit("all"))
        .agg(F.sum("tickets").alias("all_tickets"), top_ids.alias("common"))
        .select("all_tickets", F.inline("common").alias("passenger_id", "tickets"))
        .filter(F.col("tickets") >= 0.75 * share * F.col("all_tickets"))
        .drop("all_tickets")
    )
