"""Ordering of each ticket's legs and grouping of those legs into journeys."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import elapsed
from skytally.operators.copies import deduplicate_sorted
from skytally.operators.ordered import NextValue, OrderedGroups, PreviousValue
from skytally.operators.skew import has_skewed_key
from skytally.plans.flights import ROUTE_KEY, TIMETABLE_ORDER
from skytally.plans.legs import LEG_KEY, deduplicate_legs
from skytally.sources.scratch import materialize

# A longer layover counts as a stopover instead of a connection.
MAX_CONNECTION_TIME = timedelta(hours=24)


def prepare_ordered_legs(
    legs: DataFrame, flights: DataFrame
) -> tuple[DataFrame, OrderedGroups]:
    """Return the deduplicated legs joined to their flights, and the per-ticket ordering for scans.

    Normally a single sort by ticket serves both ordering and deduplication. If a ticket is skewed,
    duplicates are dropped first in a separate shuffle and that ticket is scanned in slices. A
    sliced scan reads its input twice, so the join is materialized to avoid recomputing it.
    """
    ticket_key = ["ticket_no"]
    if has_skewed_key(legs, ticket_key):
        legs = materialize(deduplicate_legs(legs).join(flights, "flight_id"))
        return legs, OrderedGroups.of(
            legs, ticket_key, TIMETABLE_ORDER, sample_by=LEG_KEY
        )
    legs = deduplicate_sorted(
        legs.join(flights, "flight_id"), ticket_key, TIMETABLE_ORDER
    )
    return legs, OrderedGroups(ticket_key, TIMETABLE_ORDER)


def build_leg_struct(*extra_cols: str) -> Column:
    """Build a struct of the row's route, scheduled times and any ``extra_cols``."""
    return F.struct(*ROUTE_KEY, "scheduled_departure", "scheduled_arrival", *extra_cols)


def is_connection(inbound: Column, outbound: Column) -> Column:
    """Check whether ``outbound`` is scheduled to depart within a day from where ``inbound`` lands."""
    layover = elapsed(inbound["scheduled_arrival"], outbound["scheduled_departure"])
    same_airport = outbound["departure_airport"] == inbound["arrival_airport"]
    return same_airport & layover.between(timedelta(0), MAX_CONNECTION_TIME)


def with_journey_boundaries(legs: DataFrame, ticket_groups: OrderedGroups) -> DataFrame:
    """Add ``starts`` and ``ends`` flags marking the first and last leg of each journey.

    A leg continues a journey if it connects from the previous leg and does not return to that leg's
    origin.
    """

    def is_journey_boundary(inbound: Column, outbound: Column) -> Column:
        is_return_leg = outbound["arrival_airport"] == inbound["departure_airport"]
        return F.coalesce(
            ~is_connection(inbound, outbound) | is_return_leg, F.lit(True)
        )

    leg = build_leg_struct()
    return ticket_groups.scan(
        legs, previous=PreviousValue(leg), following=NextValue(leg)
    ).withColumns(
        {
            "starts": is_journey_boundary(F.col("previous"), leg),
            "ends": is_journey_boundary(leg, F.col("following")),
        }
    )
