"""Enforce the retention policy for passengers' personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import timestamp_literal
from skytally.operators.joins import null_safe_join
from skytally.plans.legs import filter_identified_tickets, with_duplicate_counts
from skytally.sources.scratch import resolve_output_folder, staged
from skytally.sources.stored import StoredTable
from skytally.sources.tables import Source, Tables

PSEUDONYM_PREFIX = "X-"
PERSON_KEY = ("passenger_id", "lone_ticket")


class RetainedPersonalDataError(RuntimeError):
    """Raised when the target already contains personal data that the run would have to redact."""


def expire_passenger_data(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    cut_off: str = "2017-07-01",
) -> DataFrame:
    """Write tickets with the document numbers and remarks of inactive passengers redacted.

    A person's ``last_activity`` is their latest booking or scheduled departure. If it is before
    ``cut_off``, all their tickets are ``expired``: remarks are set to null, and the document number
    becomes ``X-`` plus their smallest ticket number, which preserves distinct passenger counts. A
    ticket with a missing or placeholder document number counts as a separate person and keeps that
    value. People with no activity never expire.

    Writes the table ``retained_tickets`` in ``target``; staging files are deleted when the job
    ends. Stored tables keep their previous versions, so a run that would expire a ticket stored
    unredacted in the target raises :class:`RetainedPersonalDataError`. In that case, use a new
    target and delete the old one.
    """
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, target, "expire_passenger_data")
    retained = StoredTable(spark, f"{folder}/retained_tickets")
    # Staging makes this side of the join a plain shuffle, so a skewed passenger_id can be split.
    with staged(spark, _aggregate_by_person(_get_ticket_activity(tables))) as people:
        tickets = _with_person_key(tables.tickets.dropna(subset="ticket_no"))
        flagged_tickets = null_safe_join(tickets, people, PERSON_KEY).withColumn(
            "expired",
            F.coalesce(
                F.col("last_activity") < timestamp_literal(cut_off), F.lit(False)
            ),
        )
        if retained.exists():
            unredacted = retained.read().filter(~F.col("expired"))
            if not unredacted.join(
                flagged_tickets.filter("expired"), "ticket_no", "left_semi"
            ).isEmpty():
                raise RetainedPersonalDataError(
                    f"{folder} holds data that has expired since; use a new target"
                )
        retained.replace(_redact_personal_data(flagged_tickets))
    return retained.read()


def _get_ticket_activity(tables: Tables) -> DataFrame:
    departures = (
        with_duplicate_counts(tables.ticket_flights)
        .join(tables.flights, "flight_id")
        .groupBy("ticket_no")
        .agg(F.max("scheduled_departure").alias("departure"))
    )
    # Join bookings last so that no task has to aggregate both by ticket and by person.
    return (
        tables.tickets.join(departures, "ticket_no", "left")
        .join(tables.bookings, "book_ref", "left")
        .select(
            "ticket_no",
            "passenger_id",
            F.greatest("book_date", "departure").alias("activity"),
        )
    )


def _with_person_key(tickets: DataFrame) -> DataFrame:
    """Add ``lone_ticket``: the ticket number if the passenger is unidentified, otherwise null."""
    fallback_key = F.when(~F.col("is_named"), F.col("ticket_no"))
    flagged = filter_identified_tickets(tickets, flag="is_named")
    return flagged.withColumn("lone_ticket", fallback_key).drop("is_named")


def _aggregate_by_person(activity: DataFrame) -> DataFrame:
    """Aggregate activity per person. Only those with a real document number get a ``pseudonym``."""
    pseudonym = F.when(
        F.isnull("lone_ticket"), F.concat(F.lit(PSEUDONYM_PREFIX), F.min("ticket_no"))
    )
    return (
        _with_person_key(activity)
        .groupBy(*PERSON_KEY)
        .agg(F.max("activity").alias("last_activity"), pseudonym.alias("pseudonym"))
    )


def _redact_personal_data(flagged_tickets: DataFrame) -> DataFrame:
    is_expired = F.col("expired")
    redacted_columns = {
        "passenger_id": F.coalesce(
            F.when(is_expired, F.col("pseudonym")), "passenger_id"
        ),
        "remarks": F.when(~is_expired, F.col("remarks")),
    }
    return flagged_tickets.withColumns(redacted_columns).drop(
        "lone_ticket", "pseudonym"
    )
