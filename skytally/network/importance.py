"""Airport centrality in the passenger flow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.pagerank import pagerank
from skytally.plans.flights import ROUTE_KEY, arrived
from skytally.plans.legs import count_passengers_per_flight
from skytally.sources.tables import Source, Tables


def airport_pagerank(
    spark: SparkSession, source: Source, *, damping: float = 0.85
) -> DataFrame:
    """Compute each airport's PageRank from the passenger flow on completed flights.

    Each route is weighted by the number of distinct legs flown on it. The scores sum to 1.
    """
    tables = Tables(spark, source)
    edges = (
        arrived(tables.flights)
        .filter(F.col("departure_airport") != F.col("arrival_airport"))
        .join(count_passengers_per_flight(tables.ticket_flights), "flight_id")
        .groupBy(*ROUTE_KEY)
        .agg(F.sum("passengers"))
        .toDF("origin", "destination", "weight")
    )
    return pagerank(edges, damping).toDF("airport_code", "passengers_out", "score")
