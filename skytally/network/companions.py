"""Travel companion groups derived from shared bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.components import connected_components
from skytally.plans.legs import filter_identified_tickets
from skytally.sources.scratch import materialize
from skytally.sources.tables import Source, Tables

# Node ID prefixes that distinguish passengers from bookings in the bipartite graph.
_PASSENGER, _BOOKING = "p", "b"


def travel_companion_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group passengers connected by shared bookings, directly or transitively.

    A group's ID is its smallest ``passenger_id``. Edges connect passengers to bookings rather than
    to each other, so even a booking for thousands produces only one edge per ticket.
    """
    passenger_node = F.concat(F.lit(_PASSENGER), "passenger_id")
    booking_node = F.concat(F.lit(_BOOKING), "book_ref")
    edges = filter_identified_tickets(Tables(spark, source).tickets).select(
        passenger_node.alias("a"), F.coalesce(booking_node, passenger_node).alias("b")
    )
    members = (
        connected_components(edges)
        .filter(F.col("node").startswith(_PASSENGER))
        .select(
            F.substr("node", F.lit(len(_PASSENGER) + 1)).alias("passenger_id"),
            "component",
        )
    )
    # Materializing the groups gives a join plan in which Spark can split a skewed group.
    groups = materialize(
        members.groupBy("component").agg(
            F.min("passenger_id").alias("group_id"), F.count("*").alias("group_size")
        )
    )
    return members.join(groups, "component").drop("component")
