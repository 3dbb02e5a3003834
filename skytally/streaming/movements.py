"""Streaming operational metrics computed from the flight change feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import SECOND, elapsed, timestamp_literal, whole
from skytally.operators.asof import asof_join_forward
from skytally.operators.lookup import look_up
from skytally.plans.flights import (
    ARRIVED,
    DEPARTED,
    LATE_THRESHOLD,
    departure_delay,
    has_status,
)
from skytally.sources.scratch import resolve_output_folder, staged
from skytally.sources.stored import StoredTable
from skytally.sources.tables import Source, Tables
from skytally.streaming.board import StatusBoard
from skytally.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    deduplicate_stream,
    run_streams,
)
from skytally.streaming.sinks import AppendTable, UpsertTable

PAIRING_SCHEMA = "flight_id bigint, departed_at timestamp_ntz, arrived_at timestamp_ntz, state string"


def stream_status_board(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain the flight count and earliest scheduled departure per airport and status.

    The ``status_board`` table is initialized from the snapshot. Each micro-batch looks up only the
    affected flights and appends only their changes; see :class:`StatusBoard`.
    """
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, target, "stream_status_board")
    board = StatusBoard(spark, folder, tables.flights)
    feed = tables.stream("flight_updates", pace.read_options())
    writer = feed.writeStream.foreachBatch(
        lambda updates, _batch_id: board.take_in(updates)
    )
    run_streams(spark, folder, pace, {"status_board": writer})
    return board.table.read()


def stream_departure_delays(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    longest_lag: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Aggregate takeoff reports and delays per airport over three-hour sliding windows.

    A window starts every hour on the hour; results are stored in the ``departure_delays`` table.
    Reports received more than ``longest_lag`` after their event time go to ``late_reports``
    instead. Lateness is computed from the message's own timestamps, so replays are deterministic.
    """
    folder = resolve_output_folder(spark, target, "stream_departure_delays")
    table = UpsertTable(
        spark, f"{folder}/departure_delays", ["departure_airport", "period_start"]
    )
    reports = (
        Tables(spark, source)
        .stream("flight_updates", pace.read_options())
        .filter(has_status(DEPARTED) & ~F.col("is_deleted"))
        .dropna(subset=["departure_airport", "actual_departure"])
    )
    exceeds_max_lag = elapsed("updated_at", "received_at") > longest_lag
    delay = whole(SECOND, departure_delay()).alias("delay")
    timely_reports = reports.filter(~exceeds_max_lag).select(
        "update_id", "departure_airport", "updated_at", delay
    )
    windowed_delays = (
        deduplicate_stream(timely_reports, ["update_id"])
        .groupBy("departure_airport", F.window("updated_at", "3 hours", "1 hour"))
        .agg(
            F.col("window.start").alias("period_start"),
            F.count("*").alias("reports"),
            F.count_if(F.col("delay") > LATE_THRESHOLD // SECOND).alias("delayed"),
            F.max("delay").alias("max_delay"),
        )
        .drop("window")
    )
    late_reports = deduplicate_stream(reports.filter(exceeds_max_lag), ["update_id"])
    writers = {
        "departure_delays": table.writer(windowed_delays),
        "late_reports": AppendTable(spark, f"{folder}/late_reports").writer(
            late_reports
        ),
    }
    run_streams(spark, folder, pace, writers)
    return table.read(windowed_delays.schema)


def stream_completed_flights(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    longest_flight: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Pair each flight's first takeoff report with its landing and flag overdue flights.

    In the ``completed_flights`` table, a flight is ``completed`` if a landing was reported within
    ``longest_flight``, ``overdue`` once the feed's maximum event time passes that limit without
    one, and ``airborne`` until then.

    A late takeoff report can match any previously received landing, so all reports are logged in
    ``movement_reports``, sorted by flight. Each micro-batch looks up and rematches only the
    affected flights, and checks the small ``airborne_flights`` table for newly overdue ones.
    """
    folder = resolve_output_folder(spark, target, "stream_completed_flights")
    report_log = StoredTable(spark, f"{folder}/movement_reports")
    airborne = StoredTable(spark, f"{folder}/airborne_flights")
    pairings = UpsertTable(spark, f"{folder}/completed_flights", ["flight_id"])

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with staged(spark, batch.distinct()) as updates:
            max_event_time = _get_max_event_time(
                updates, report_log.current.notes.get("clock")
            )
            if max_event_time is None:
                return
            reports = updates.filter(F.col("status").isin(DEPARTED, ARRIVED))
            report_log.append(
                _sort_by_flight(reports),
                lambda df: _sort_by_flight(df.distinct()),
                clock=max_event_time,
            )

            affected_ids = reports.select("flight_id").distinct()
            paired = _pair_takeoffs_and_landings(
                look_up(report_log.read(), affected_ids), longest_flight
            )
            paired = paired.withColumn("is_mentioned", F.lit(True))
            if airborne.exists():
                pending_flights = airborne.read().join(
                    affected_ids, "flight_id", "left_anti"
                )
                paired = paired.unionByName(pending_flights, allowMissingColumns=True)
            is_overdue = (
                elapsed("departed_at", timestamp_literal(max_event_time))
                > longest_flight
            )
            write_flight_states(paired.withColumn("state", _flight_state(is_overdue)))

    def write_flight_states(paired: DataFrame) -> None:
        is_airborne = F.col("state") == "airborne"
        with staged(spark, paired) as flights:
            pairings.upsert(
                flights.filter(F.col("is_mentioned") | ~is_airborne).drop(
                    "is_mentioned"
                )
            )
            airborne.replace(
                flights.filter(is_airborne).select("flight_id", "departed_at")
            )

    feed = Tables(spark, source).stream("flight_updates", pace.read_options())
    feed = feed.filter(~F.col("is_deleted")).select("flight_id", "status", "updated_at")
    run_streams(
        spark,
        folder,
        pace,
        {"completed_flights": feed.writeStream.foreachBatch(process_batch)},
    )
    return pairings.read(PAIRING_SCHEMA)


def _get_max_event_time(updates: DataFrame, previous_max: str | None) -> str | None:
    """Return the maximum event time seen so far, as a string."""
    latest = F.greatest(F.max("updated_at"), F.lit(previous_max).cast("timestamp_ntz"))
    return updates.agg(latest.cast("string")).first()[0]


def _sort_by_flight(reports: DataFrame) -> DataFrame:
    return reports.sortWithinPartitions("flight_id")


def _pair_takeoffs_and_landings(
    reports: DataFrame, longest_flight: timedelta
) -> DataFrame:
    """Return each departed flight's first takeoff and next landing within ``longest_flight``."""
    takeoffs = (
        reports.filter(has_status(DEPARTED))
        .groupBy("flight_id")
        .agg(F.min("updated_at").alias("updated_at"))
    )
    landings = reports.filter(has_status(ARRIVED)).withColumn(
        "landed_at", F.col("updated_at")
    )
    within_max_duration = elapsed("updated_at", "landed_at") <= longest_flight
    paired = asof_join_forward(
        takeoffs, landings, on=["flight_id"], at="updated_at", take="landed_at"
    )
    return paired.select(
        "flight_id",
        F.col("updated_at").alias("departed_at"),
        F.when(within_max_duration, F.col("landed_at")).alias("arrived_at"),
    )


def _flight_state(is_overdue: Column) -> Column:
    has_landed = F.col("arrived_at").isNotNull()
    return (
        F.when(has_landed, "completed")
        .when(is_overdue, "overdue")
        .otherwise("airborne")
    )
