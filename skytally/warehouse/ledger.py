"""Revenue ledger that tracks each fare as deferred revenue from sale to settlement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.concurrency import run_concurrently
from skytally.functions.amounts import fare_sum, to_money
from skytally.functions.times import month_of
from skytally.operators.joins import null_safe_join
from skytally.operators.partitions import small_partitions
from skytally.plans.flights import ARRIVED, CANCELLED, DEPARTED, has_status
from skytally.plans.legs import LEG_KEY, deduplicate_legs_with_seats
from skytally.sources.scratch import checkpoint, resolve_output_folder, staged
from skytally.sources.stored import StoredTable
from skytally.sources.tables import Source, Tables

SETTLEMENTS = ("flown", "forfeited", "refunded")
ENTRY_KINDS = ("sold", *SETTLEMENTS)


class UnbalancedLedgerError(RuntimeError):
    """Raised when an airport's closing balance differs from the total of its unsettled legs."""


def close_revenue_ledger(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Compute sales, settlements and deferred revenue balances per departure airport and month.

    A fare is ``sold`` in the month of its booking. It is settled in the month of its scheduled
    departure, or of the booking if that is later: ``refunded`` if the flight was cancelled, and
    after departure, ``flown`` with a boarding pass or ``forfeited`` without. Duplicate legs count
    once. Each airport has a row for every month from its first entry to its last.

    Writes the entries to the table ``revenue_journal`` in ``target``, partitioned by month, and
    rejected legs, with their ``reason``, to ``unposted_legs``; both overwrite any previous output.
    Balances are computed from the stored journal and reconciled against the legs.
    """
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, target, "close_revenue_ledger")
    journal = StoredTable(spark, f"{folder}/revenue_journal", partition_by="month")
    unposted = StoredTable(spark, f"{folder}/unposted_legs")
    with (
        small_partitions(
            spark, tables.ticket_flights, tables.boarding_passes, scans=True
        ),
        staged(spark, _classified_legs(tables)) as legs,
    ):
        posted = legs.filter(F.isnull("reason"))
        rejected = legs.dropna(subset="reason").select(
            *tables.ticket_flights.columns, "reason"
        )
        run_concurrently(
            spark,
            lambda: journal.replace(_entries(posted)),
            lambda: unposted.replace(rejected),
        )
        ledger = checkpoint(_compute_balances(journal.read()))
        _validate_closing_balances(
            ledger, unsettled=posted.filter(F.isnull("settlement"))
        )
    return ledger


def _classified_legs(tables: Tables) -> DataFrame:
    rejection_reason = (
        F.when(F.isnull("amount"), "no_amount")
        .when(F.isnull("scheduled_departure"), "no_flight")
        .when(F.isnull("has_booking"), "no_ticket")
        .when(~F.col("has_booking"), "no_booking")
        .when(F.isnull("sold_in"), "no_book_date")
    )
    settlement = F.when(has_status(CANCELLED), "refunded").when(
        F.col("status").isin(DEPARTED, ARRIVED),
        F.when(F.col("boarded"), "flown").otherwise("forfeited"),
    )
    return (
        deduplicate_legs_with_seats(tables.ticket_flights, tables.boarding_passes)
        .join(_get_ticket_booking_months(tables), "ticket_no", "left")
        .join(tables.flights, "flight_id", "left")
        .select(
            *tables.ticket_flights.columns,
            "departure_airport",
            rejection_reason.alias("reason"),
            settlement.alias("settlement"),
            "sold_in",
            F.greatest("sold_in", month_of("scheduled_departure")).alias("settled_in"),
        )
    )


def _get_ticket_booking_months(tables: Tables) -> DataFrame:
    """Return only the ticket columns needed to classify legs: booking flag and booking month."""
    bookings = tables.bookings.withColumn("has_booking", F.lit(True))
    return tables.tickets.join(bookings, "book_ref", "left").select(
        "ticket_no",
        F.isnotnull("has_booking").alias("has_booking"),
        month_of("book_date").alias("sold_in"),
    )


def _entries(posted: DataFrame) -> DataFrame:
    def build_entry(kind: Column, month_column: str) -> Column:
        return F.struct(kind.alias("kind"), F.col(month_column).alias("month"))

    entries = F.array(
        build_entry(F.lit("sold"), "sold_in"),
        build_entry(F.col("settlement"), "settled_in"),
    )
    return posted.select(
        *LEG_KEY, "departure_airport", "amount", F.inline(entries)
    ).dropna(subset="kind")


def _compute_balances(journal: DataFrame) -> DataFrame:
    """Compute monthly balances. With one row per airport and month, a plain window is safe."""
    totals = journal.groupBy("departure_airport", "month").agg(
        *(
            fare_sum(F.when(F.col("kind") == kind, F.col("amount"))).alias(kind)
            for kind in ENTRY_KINDS
        )
    )
    totals = checkpoint(totals)
    months = F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    calendar = totals.groupBy("departure_airport").agg(F.explode(months).alias("month"))
    net_change = F.col("sold") - sum(map(F.col, SETTLEMENTS))
    closing = F.sum(net_change).over(
        Window.partitionBy("departure_airport").orderBy("month")
    )
    return (
        null_safe_join(calendar, totals, calendar.columns, "left")
        .withColumns({kind: to_money(kind) for kind in ENTRY_KINDS})
        .select(
            *calendar.columns,
            to_money(closing - net_change).alias("opening"),
            *ENTRY_KINDS,
            to_money(closing).alias("closing"),
        )
    )


def _validate_closing_balances(ledger: DataFrame, unsettled: DataFrame) -> None:
    closing = ledger.groupBy("departure_airport").agg(
        F.max_by("closing", "month").alias("owed")
    )
    open_fares = unsettled.groupBy("departure_airport").agg(-fare_sum("amount"))
    diffs = (
        closing.union(open_fares)
        .groupBy("departure_airport")
        .agg(F.sum("owed").alias("gap"))
    )
    if mismatch := diffs.filter(F.col("gap") != 0).first():
        raise UnbalancedLedgerError(
            f"the books of {mismatch.departure_airport} are off by {mismatch.gap}"
        )
