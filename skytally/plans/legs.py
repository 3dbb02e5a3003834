"""Transformations for sold legs, where a leg is one ticket on one flight.

Legs are the largest table and can be heavily skewed: the flight holding open-dated legs can have a
third of the rows. Jobs that need only totals aggregate legs per flight before joining ``flights``,
which reduces the hot key to one row per task. Jobs that need individual legs feed both sides of the
join from a plain shuffle, the plan shape that lets adaptive execution split a skewed partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.amounts import fare_mean, fare_sum, to_money, ratio, zero_unless
from skytally.functions.times import day_of
from skytally.operators.copies import deduplicate_sorted
from skytally.operators.joins import flag_matches, prefilter
from skytally.operators.skew import has_skewed_key
from skytally.plans.fleet import REPORTED_CLASSES, is_fare_class

# The numeric column comes first because it is the cheapest to sort and hash.
LEG_KEY = ("flight_id", "ticket_no")

# Entered when a passenger's document number is unknown.
PLACEHOLDER_PASSENGER_ID = "0000 000000"


def deduplicate_legs(df: DataFrame) -> DataFrame:
    """Deduplicate legs or boarding passes. Rows sharing a leg key are exact duplicates."""
    return df.dropDuplicates(list(LEG_KEY))


def deduplicate_legs_for_ticket_join(
    df: DataFrame, enrich: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Deduplicate like :func:`deduplicate_legs`, optimized for a subsequent join to tickets.

    Unless ``ticket_no`` is skewed, deduplication shares the join's shuffle and sort, which avoids
    shuffling the largest table twice. ``enrich`` is applied before that shuffle. It may filter the
    rows or join them to their flights, and must process each row independently.
    """
    if has_skewed_key(df, ["ticket_no"]):
        return enrich(deduplicate_legs(df))
    return deduplicate_sorted(enrich(df), ["ticket_no"], ["flight_id"])


def with_duplicate_counts(legs: DataFrame) -> DataFrame:
    """Return leg keys with a ``copies`` weight that sums to the input row count.

    Duplicates are aggregated only if ``ticket_no`` is skewed. They compress so well in a shuffle
    that adaptive execution, which measures partitions in bytes, would miss the row count skew.
    """
    if has_skewed_key(legs, ["ticket_no"]):
        return legs.groupBy(*LEG_KEY).agg(F.count("*").alias("copies"))
    return legs.select(*LEG_KEY, F.lit(1).alias("copies"))


def prefilter_legs(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Return a superset of these flights' legs, filtering at scan time for small flight sets."""
    return prefilter(legs, flights.select("flight_id"))


def count_passengers_per_flight(legs: DataFrame) -> DataFrame:
    """Count distinct legs as ``passengers`` for each flight that has legs."""
    distinct_legs = deduplicate_legs(legs.select(*LEG_KEY))
    return distinct_legs.groupBy("flight_id").agg(F.count("*").alias("passengers"))


def aggregate_sales_per_flight(legs: DataFrame) -> DataFrame:
    """Return the leg count (``sold``) and ``revenue`` for each flight that has legs."""
    return _aggregate_sales(legs, "flight_id")


def aggregate_sales_per_cabin(legs: DataFrame) -> DataFrame:
    """Return the leg count (``sold``) and ``revenue`` per flight and raw fare class."""
    return _aggregate_sales(legs, "flight_id", "fare_conditions")


def _aggregate_sales(legs: DataFrame, *keys: str) -> DataFrame:
    revenue = to_money(fare_sum("amount")).alias("revenue")
    return legs.groupBy(*keys).agg(F.count("*").alias("sold"), revenue)


def with_sales(flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Add ``sold`` and ``revenue`` to every flight, defaulting to 0 for flights without legs."""
    return flights.join(
        aggregate_sales_per_flight(legs), "flight_id", "left"
    ).withColumns(
        {"sold": F.coalesce("sold", F.lit(0)), "revenue": to_money("revenue")}
    )


def aggregate_sales_by_class(legs: DataFrame) -> DataFrame:
    """Aggregate legs per flight into ``cnt_``, ``avg_`` and ``pay_`` columns per reported class.

    Legs of other classes count as a fare of 0, so ``avg_`` is the class's revenue averaged over the
    whole flight's legs. ``pay_`` is null only if every leg is of that class and has a null amount.
    """
    agg_exprs = []
    for suffix, fare_class in REPORTED_CLASSES.items():
        fare = zero_unless(is_fare_class(fare_class), "amount")
        agg_exprs += [
            F.count_if(is_fare_class(fare_class)).alias(f"cnt_{suffix}"),
            fare_mean(fare).alias(f"avg_{suffix}"),
            fare_sum(fare).alias(f"pay_{suffix}"),
        ]
    return legs.groupBy("flight_id").agg(*agg_exprs)


def full_load_revenue(suffix: str) -> Column:
    """Return a class's revenue with every seat sold at its mean fare, or null without sales."""
    return ratio(f"pay_{suffix}", f"cnt_{suffix}") * F.col(f"seats_{suffix}")


def with_boarded(legs: DataFrame, boarding_passes: DataFrame) -> DataFrame:
    """Add a ``boarded`` flag indicating whether the leg has a boarding pass."""
    return flag_matches(legs, boarding_passes.select(*LEG_KEY).distinct(), "boarded")


def deduplicate_legs_with_seats(
    legs: DataFrame, boarding_passes: DataFrame
) -> DataFrame:
    """Deduplicate legs and add ``boarded`` and ``seat_no`` from their boarding passes.

    Unless ``ticket_no`` is skewed, a single sort by ticket is used to remove duplicates, place each
    boarding pass after its leg and prepare for a subsequent join to tickets.
    """
    passes = boarding_passes.select(*LEG_KEY, "seat_no", F.lit(True).alias("boarded"))
    legs_and_passes = legs.unionByName(passes, allowMissingColumns=True)
    if has_skewed_key(legs_and_passes, ["ticket_no"]):
        joined = deduplicate_legs(legs).join(
            deduplicate_legs(passes), list(LEG_KEY), "left"
        )
        return joined.fillna({"boarded": False})

    ticket_window = Window.partitionBy("ticket_no").orderBy("flight_id", "boarded")
    next_is_same_leg = (
        F.lead("flight_id").over(ticket_window).eqNullSafe(F.col("flight_id"))
    )
    boarded = next_is_same_leg & F.lead("boarded").over(ticket_window).isNotNull()
    return (
        legs_and_passes.withColumns(
            {
                "is_last_copy": F.isnull("boarded") & (boarded | ~next_is_same_leg),
                "seat_no": F.when(
                    next_is_same_leg, F.lead("seat_no").over(ticket_window)
                ),
                "boarded": boarded,
            }
        )
        .filter("is_last_copy")
        .drop("is_last_copy")
    )


def filter_identified_tickets(tickets: DataFrame, flag: str | None = None) -> DataFrame:
    """Return tickets whose ``passenger_id`` is neither null nor the placeholder.

    If ``flag`` is given, keep all tickets and mark identified ones in a boolean column of that name.
    """
    is_identified = F.col("passenger_id") != PLACEHOLDER_PASSENGER_ID
    if flag is None:
        return tickets.filter(is_identified)
    return tickets.withColumn(flag, F.coalesce(is_identified, F.lit(False)))


def with_passenger(df: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add ``passenger_id``, dropping rows with a missing ticket or an unidentified passenger."""
    return df.join(
        filter_identified_tickets(tickets).select("ticket_no", "passenger_id"),
        "ticket_no",
    )


def get_booking_dates(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return ``ticket_no`` and ``book_date`` for tickets whose booking exists and has a date."""
    dated_bookings = bookings.filter(F.col("book_date").isNotNull())
    return tickets.join(dated_bookings, "book_ref").select("ticket_no", "book_date")


def lead_days() -> Column:
    """Return the number of calendar days from ``book_date`` to the scheduled departure."""
    return F.datediff(day_of("scheduled_departure"), day_of("book_date"))
