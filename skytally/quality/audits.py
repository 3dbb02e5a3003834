"""Read-only audits of cross-table consistency."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.amounts import fare_sum, to_money
from skytally.functions.times import HOUR, SECOND, day_of, elapsed, whole
from skytally.operators.joins import union_all
from skytally.operators.ordered import PrecedingMax, NextValue, GroupSum, OrderedGroups
from skytally.plans.flights import TIMETABLE_ORDER, filter_operated
from skytally.plans.legs import (
    LEG_KEY,
    deduplicate_legs_for_ticket_join,
    with_passenger,
    deduplicate_legs,
)
from skytally.sources.scratch import materialize
from skytally.sources.tables import Source, Tables


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``columns`` in ``table`` to ``key`` in ``target``."""

    name: str
    table: str
    columns: tuple[str, ...]
    target: str
    key: tuple[str, ...]


def _link(table: str, column: str, target: str, key: str | None = None) -> ForeignKey:
    return ForeignKey(f"{table}.{column}", table, (column,), target, (key or column,))


FOREIGN_KEYS = (
    _link("flights", "departure_airport", "airports", "airport_code"),
    _link("flights", "arrival_airport", "airports", "airport_code"),
    _link("flights", "aircraft_code", "aircrafts"),
    _link("seats", "aircraft_code", "aircrafts"),
    _link("tickets", "book_ref", "bookings"),
    _link("ticket_flights", "ticket_no", "tickets"),
    _link("ticket_flights", "flight_id", "flights"),
    ForeignKey(
        "boarding_passes.leg", "boarding_passes", LEG_KEY, "ticket_flights", LEG_KEY
    ),
)


def integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count referential integrity violations for each foreign key.

    Inner joins silently drop these rows. ``n_nulls`` counts rows with a null key, ``n_orphans``
    rows whose key is missing from the target, and ``n_missing_keys`` the distinct missing keys.
    """
    tables = Tables(spark, source)
    return union_all(
        _audit_foreign_key(tables, foreign_key) for foreign_key in FOREIGN_KEYS
    )


def _audit_foreign_key(tables: Tables, foreign_key: ForeignKey) -> DataFrame:
    """Audit a foreign key with one aggregation over both tables, avoiding skew from hot keys."""
    child_keys = tables.read(foreign_key.table).select(
        *foreign_key.columns, F.lit(1), F.lit(False)
    )
    parent_keys = tables.read(foreign_key.target).select(
        *foreign_key.key, F.lit(0), F.lit(True)
    )
    is_null = reduce(or_, map(F.isnull, foreign_key.columns))
    is_orphan = ~is_null & ~F.col("found")
    return (
        child_keys.union(parent_keys)
        .toDF(*foreign_key.columns, "rows", "found")
        .groupBy(*foreign_key.columns)
        .agg(F.sum("rows").alias("rows"), F.bool_or("found").alias("found"))
        .agg(
            F.lit(foreign_key.name).alias("link"),
            F.sum("rows").alias("n_rows"),
            F.sum(F.when(is_null, F.col("rows"))).alias("n_nulls"),
            F.sum(F.when(is_orphan, F.col("rows"))).alias("n_orphans"),
            F.count_if(is_orphan).alias("n_missing_keys"),
        )
        .fillna(0)
    )


def booking_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find bookings whose stored total does not match the sum of their leg fares.

    ``finding`` is the first match among ``no_booking`` (legs belong to a missing booking),
    ``no_legs``, ``no_total`` and ``mismatch``. Duplicate legs are counted once.
    """
    tables = Tables(spark, source)
    ticket_bookings = tables.tickets.select("ticket_no", "book_ref").dropna()
    # Pre-aggregate so the join gets one row per ticket, regardless of how many legs it has.
    booking_sales = (
        deduplicate_legs_for_ticket_join(tables.ticket_flights)
        .groupBy("ticket_no")
        .agg(F.count("*").alias("legs"), fare_sum("amount").alias("amount"))
        .join(ticket_bookings, "ticket_no")
        .groupBy("book_ref")
        .agg(F.sum("legs").alias("legs"), F.sum("amount").alias("legs_amount"))
    )
    finding = (
        F.when(F.col("stored").isNull(), "no_booking")
        .when(F.col("legs").isNull(), "no_legs")
        .when(F.col("total_amount").isNull(), "no_total")
        .when(F.col("total_amount") != to_money("legs_amount"), "mismatch")
    )
    return (
        tables.bookings.withColumn("stored", F.lit(True))
        .join(booking_sales, "book_ref", "full")
        .select(
            "book_ref",
            "total_amount",
            F.coalesce("legs", F.lit(0)).alias("legs"),
            to_money("legs_amount").alias("legs_amount"),
            finding.alias("finding"),
        )
        .dropna(subset="finding")
    )


def seat_assignment_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find boarding passes with an invalid seat assignment on known flights.

    ``problem`` is the first match among ``no_seat``, ``not_on_aircraft``, ``shared`` (assigned to
    multiple tickets, all of which are listed), ``no_leg`` (no matching sold leg) and
    ``other_class`` (seat class differs from the paid class). Duplicate passes are counted once.
    """
    tables = Tables(spark, source)
    passes = deduplicate_legs(tables.boarding_passes)
    sold_legs = deduplicate_legs(
        tables.ticket_flights.select(
            *LEG_KEY, F.col("fare_conditions").alias("paid_class")
        )
    ).withColumn("sold", F.lit(True))
    seats = tables.seats.withColumnRenamed("fare_conditions", "seat_class")

    seat_groups = OrderedGroups.of(
        passes, ["flight_id", "seat_no"], ["ticket_no"], sample_by=LEG_KEY
    )
    problem = (
        F.when(F.col("seat_no").isNull(), "no_seat")
        .when(F.col("on_aircraft").isNull(), "not_on_aircraft")
        .when(F.col("holders") > 1, "shared")
        .when(F.col("sold").isNull(), "no_leg")
        .when(F.col("seat_class") != F.col("paid_class"), "other_class")
    )
    return (
        seat_groups.scan(
            passes.join(sold_legs, list(LEG_KEY), "left"), holders=GroupSum(F.lit(1))
        )
        .join(tables.flights.select("flight_id", "aircraft_code"), "flight_id")
        .join(
            seats.withColumn("on_aircraft", F.lit(True)),
            ["aircraft_code", "seat_no"],
            "left",
        )
        .withColumn("problem", problem)
        .select(
            "ticket_no", "flight_id", "seat_no", "seat_class", "paid_class", "problem"
        )
        .dropna(subset="problem")
    )


def double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Find legs whose passenger is booked on another flight with an overlapping schedule.

    An overlap implies a no-show or a document number that does not identify one person. Both legs
    are listed. ``other_flight_id`` is the overlapping earlier flight that arrives last, or else the
    next to depart. Two tickets on one flight do not overlap, nor does a departure exactly at the
    previous arrival. Flights that are cancelled or lack a positive scheduled duration are excluded.
    """
    tables = Tables(spark, source)
    departure = F.col("scheduled_departure")
    arrival = F.col("scheduled_arrival")
    legs = materialize(
        with_passenger(
            deduplicate_legs_for_ticket_join(tables.ticket_flights), tables.tickets
        )
        .join(filter_operated(tables.flights).filter(departure < arrival), "flight_id")
        .select("passenger_id", *LEG_KEY, departure, arrival)
    )
    passenger_flights = legs.drop("ticket_no").distinct()
    other_flight_id = F.when(
        F.col("earlier.scheduled_arrival") > departure, F.col("earlier.flight_id")
    ).when(F.col("next.scheduled_departure") < arrival, F.col("next.flight_id"))
    overlaps = materialize(
        OrderedGroups.of(passenger_flights, ["passenger_id"], TIMETABLE_ORDER)
        .scan(
            passenger_flights,
            earlier=PrecedingMax(F.struct(arrival, "flight_id")),
            next=NextValue(F.struct(departure, "flight_id")),
        )
        .select("passenger_id", "flight_id", other_flight_id.alias("other_flight_id"))
        .dropna()
    )
    return legs.select("passenger_id", *LEG_KEY).join(
        overlaps, ["passenger_id", "flight_id"]
    )


def update_feed_health(spark: SparkSession, source: Source) -> DataFrame:
    """Report the change feed's message count, duplicates and delivery lag per day received.

    ``stale`` counts messages received more than an hour after their event time.
    """
    lag = elapsed("updated_at", "received_at")
    return (
        Tables(spark, source)
        .flight_updates.groupBy("update_id", "updated_at", "received_at")
        .agg(F.count("*").alias("copies"))
        .groupBy(day_of("received_at").alias("day"))
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.col("copies") - 1).alias("repeats"),
            F.count_if(lag > HOUR).alias("stale"),
            F.max(whole(SECOND, lag)).alias("max_lag_seconds"),
        )
    )
