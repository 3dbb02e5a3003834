"""Streaming passenger notices for flight changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.lookup import look_up
from skytally.plans.flights import CANCELLED, ROUTE_KEY, UPCOMING_STATUSES, has_status
from skytally.plans.legs import LEG_KEY, prefilter_legs, deduplicate_legs
from skytally.plans.updates import get_latest_per_flight
from skytally.sources.scratch import resolve_output_folder, staged
from skytally.sources.stored import StoredTable
from skytally.sources.tables import Source, Tables
from skytally.streaming.runner import DEFAULT_TRIGGER, TriggerConfig, run_streams
from skytally.streaming.sinks import UpsertTable

NOTICE_SCHEMA = (
    "flight_id bigint, ticket_no string, book_ref string, passenger_id string, reason string, "
    "update_id bigint, new_departure timestamp_ntz"
)


def stream_passenger_notices(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain a notice for each leg whose flight was withdrawn, cancelled, rerouted or retimed.

    Each upcoming flight in the snapshot is compared with its latest update, and ``reason`` is the
    first of those four that applies. A notice is deleted from the ``passenger_notices`` table when
    a later update reverts the change. Legs are deduplicated.

    The first run materializes those flights' ``ticket_holders``, sorted by flight, so that each
    micro-batch reads only the legs of the affected flights.
    """
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, target, "stream_passenger_notices")
    notices = UpsertTable(spark, f"{folder}/passenger_notices", LEG_KEY)
    ticket_holders = StoredTable(spark, f"{folder}/ticket_holders")
    upcoming_flights = tables.flights.filter(F.col("status").isin(*UPCOMING_STATUSES))
    if not ticket_holders.exists():
        ticket_holders.replace(_get_ticket_holders(upcoming_flights, tables))

    def upsert_notices(batch: DataFrame, _batch_id: int) -> None:
        with (
            staged(spark, batch) as latest_updates,
            staged(
                spark, _find_notice_changes(latest_updates, upcoming_flights, notices)
            ) as changes,
        ):
            legs = look_up(ticket_holders.read(), changes.select("flight_id"))
            notice_rows = legs.join(changes, "flight_id").sortWithinPartitions(
                "flight_id"
            )
            notices.upsert(notice_rows, remove=F.isnull("reason"))

    feed = tables.stream("flight_updates", pace.read_options())
    updates = feed.drop(
        "received_at", "aircraft_code", "actual_departure", "actual_arrival"
    )
    writer = (
        get_latest_per_flight(updates)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_notices)
    )
    run_streams(spark, folder, pace, {"passenger_notices": writer})
    return notices.read(NOTICE_SCHEMA)


def _get_ticket_holders(flights: DataFrame, tables: Tables) -> DataFrame:
    return (
        deduplicate_legs(
            prefilter_legs(tables.ticket_flights.select(*LEG_KEY), flights)
        )
        .join(flights, "flight_id", "left_semi")
        .join(tables.tickets, "ticket_no", "left")
        .select(*LEG_KEY, "book_ref", "passenger_id")
        .orderBy(*LEG_KEY)
    )


def _find_notice_changes(
    latest_updates: DataFrame, upcoming_flights: DataFrame, notices: UpsertTable
) -> DataFrame:
    """Return flights whose notices need an upsert, or a delete if ``reason`` is null."""

    def build_schedule_struct() -> Column:
        return F.struct("scheduled_departure", "scheduled_arrival")

    flight_ids = latest_updates.select("flight_id")
    planned = look_up(upcoming_flights, flight_ids).select(
        "flight_id",
        F.struct(*ROUTE_KEY).alias("route"),
        build_schedule_struct().alias("times"),
    )
    cancellation_reason = F.when(F.col("is_deleted"), "withdrawn").when(
        has_status(CANCELLED), "cancelled"
    )
    change_reason = F.when(F.struct(*ROUTE_KEY) != F.col("route"), "rerouted").when(
        build_schedule_struct() != F.col("times"), "retimed"
    )
    compared = latest_updates.join(planned, "flight_id").select(
        "flight_id",
        F.coalesce(cancellation_reason, change_reason).alias("reason"),
        "update_id",
        F.when(F.isnull(cancellation_reason), F.col("scheduled_departure")).alias(
            "new_departure"
        ),
    )
    changes = compared.dropna(subset="reason")
    if not notices.table.exists():
        return changes
    notified_ids = (
        look_up(notices.table.read(), flight_ids).select("flight_id").distinct()
    )
    reverted = compared.filter(F.isnull("reason")).join(
        notified_ids, "flight_id", "left_semi"
    )
    return changes.union(reverted)
