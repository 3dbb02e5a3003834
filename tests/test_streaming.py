"""Test that streaming output is independent of micro-batch boundaries, failures and restarts."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skytally.sources.tables import Tables
from skytally.statements import get_job_sql
from skytally.streaming import movements, notices, runner, sales
from skytally.streaming.board import StatusBoard
from skytally.streaming.runner import ROCKSDB_STATE_SETTINGS, TriggerConfig
from skytally.streaming.sinks import UpsertTable
from tests.airlines import (
    at,
    boarding_pass,
    booking,
    append_table_file,
    flight,
    leg,
    messy_airline,
    update,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_dataframe,
    collect_rows,
    run_duckdb_query,
    crash_before_commit,
    stored,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

# Each entry is (job, streaming source table, last table written in each micro-batch).
UPSERTING_JOBS = [
    (sales.stream_daily_bookings, "bookings", "daily_bookings"),
    (sales.stream_flight_sales, "ticket_flights", "flight_sales"),
    (sales.stream_oversold_cabins, "ticket_flights", "oversold_cabins"),
    (movements.stream_status_board, "flight_updates", "status_board"),
    (movements.stream_departure_delays, "flight_updates", "departure_delays"),
    (movements.stream_completed_flights, "flight_updates", "completed_flights"),
    (notices.stream_passenger_notices, "flight_updates", "passenger_notices"),
]


def uncommit_last_batch(checkpoint_folder) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the sink write."""
    last_commit = max(
        checkpoint_folder.glob("commits/[0-9]*"), key=lambda path: int(path.name)
    )
    for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize(("job", "streamed", "output"), UPSERTING_JOBS)
def test_stream_recovers_from_crashes_before_and_after_write(
    spark, export, tmp_path, job, streamed, output
):
    tables = messy_airline(seed=2)
    batches = [tables[streamed][start::3] for start in range(3)]
    source = export(**tables | {streamed: batches[0]})
    job(spark, source, target=tmp_path)
    uncommit_last_batch(tmp_path / "progress" / output)

    for batch in batches[1:]:
        append_table_file(source, streamed, batch)
    with crash_before_commit(output), pytest.raises(StreamingQueryException):
        job(spark, source, target=tmp_path, pace=ONE_FILE_PER_BATCH)

    result_df = job(spark, source, target=tmp_path, pace=ONE_FILE_PER_BATCH)
    assert_matches_sql(result_df, get_job_sql(job), source)


def test_earned_legs_are_appended_once_regardless_of_arrival_order(
    spark, export, tmp_path
):
    tables, source = messy_airline(seed=2), export()
    for batch_index in range(2):
        for name in ("ticket_flights", "boarding_passes"):
            append_table_file(source, name, tables[name][batch_index::2])
        result_df = sales.stream_boarded_revenue(spark, source, target=tmp_path)
        assert_matches_sql(result_df, get_job_sql(sales.stream_boarded_revenue), source)
        uncommit_last_batch(tmp_path / "progress" / "earned_legs")

    earned_legs_sql = """
        SELECT DISTINCT flight_id, ticket_no, amount
        FROM ticket_flights SEMI JOIN boarding_passes USING (flight_id, ticket_no)
    """
    assert_rows(
        stored(spark, tmp_path / "earned_legs"),
        run_duckdb_query(earned_legs_sql, source),
    )


def test_keeps_one_state_row_per_leg_and_ignores_duplicates(spark, export, tmp_path):
    source = export(
        ticket_flights=[leg("T1", 1)] * 3, boarding_passes=[boarding_pass("T2", 1)]
    )
    for _ in range(2):
        append_table_file(
            source, "ticket_flights", [leg("T2", 1, amount=None), leg("T3", 1)]
        )
        append_table_file(source, "boarding_passes", [boarding_pass("T1", 1)])
    sales.stream_boarded_revenue(
        spark, source, target=tmp_path, pace=ONE_FILE_PER_BATCH
    )
    assert_rows(
        stored(spark, tmp_path / "earned_legs"), [(1, "T1", 100), (1, "T2", None)]
    )
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "progress" / "earned_legs")
    )
    assert state_df.count() == 3


def test_leg_and_boarding_pass_in_same_batch_need_no_state(spark, export, tmp_path):
    legs = [leg(f"T{i}", i % 3) for i in range(40)]
    passes = [boarding_pass(f"T{i}", i % 3) for i in range(1, 41)]
    source = export(ticket_flights=legs * 2, boarding_passes=passes)
    append_table_file(source, "boarding_passes", passes)
    result_df = sales.stream_boarded_revenue(spark, source, target=tmp_path)
    assert_rows(result_df, [(flight_id, 13, 1300) for flight_id in range(3)])
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "progress" / "earned_legs")
    )
    assert_rows(state_df.select("key.ticket_no"), [("T0",), ("T40",)])
    offsets = (tmp_path / "progress" / "earned_legs" / "offsets" / "0").read_text()
    assert offsets.count("logOffset") == 2


def test_earned_legs_are_deduplicated_regardless_of_batch_boundaries(
    spark, export, tmp_path
):
    # Each ticket number encodes its input per batch: nothing (-), leg (L), pass (P) or both (B).
    tickets = ["".join(pattern) for pattern in product("-LPB", repeat=3)]
    source = export()
    for batch_index in range(3):
        legs = [leg(ticket, 1) for ticket in tickets if ticket[batch_index] in "LB"]
        passes = [
            boarding_pass(ticket, 1)
            for ticket in tickets
            if ticket[batch_index] in "PB"
        ]
        append_table_file(source, "ticket_flights", [*legs, leg(None, None)])
        append_table_file(
            source, "boarding_passes", [*passes, boarding_pass(None, None)]
        )
        sales.stream_boarded_revenue(spark, source, target=tmp_path)
    expected = [
        (1, ticket, 100)
        for ticket in tickets
        if "B" in ticket or {"L", "P"} <= set(ticket)
    ]
    assert_rows(stored(spark, tmp_path / "earned_legs"), [*expected, (None, None, 100)])


def test_aggregate_max_per_batch_merges_rows_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(runner, "_ROWS_PACKED_AT_ONCE", 1)
    df = spark.range(0, 30_000, numPartitions=1).select(
        "id", (F.col("id") % 50).alias("key")
    )
    expected = [(29_950 + key, key) for key in range(50)]
    assert_rows(runner.aggregate_max_per_batch(df, ["key"]), expected)


def test_status_board_tracks_earliest_departure_and_appends_only_changes(
    spark, export, tmp_path
):
    departures = {flight_id: f"2018-02-0{flight_id}" for flight_id in (1, 2, 3)}
    flights = [
        flight(flight_id, leaves=day, status="Scheduled")
        for flight_id, day in departures.items()
    ]
    board = StatusBoard(
        spark, str(tmp_path), Tables(spark, export(flights=flights)).flights
    )

    def apply_updates(*updates):
        board.take_in(
            Tables(spark, export(flight_updates=list(updates))).flight_updates
        )
        return stored(spark, tmp_path / "status_board").drop("departure_airport")

    null_status_update = update(2, flights[0] | {"status": None}, "2018-01-12")
    assert_rows(
        apply_updates(null_status_update),
        [("Scheduled", 2, at(departures[2])), (None, 1, at(departures[1]))],
    )
    stale_update = update(1, flights[0], "2018-01-11")
    tombstone = update(3, flights[1], "2018-01-12", is_deleted=True)
    assert_rows(
        apply_updates(stale_update, tombstone),
        [("Scheduled", 1, at(departures[3])), (None, 1, at(departures[1]))],
    )
    assert stored(spark, tmp_path / "board_ledger").count() == 3 + 2 + 2


def test_notice_is_updated_then_deleted_when_change_is_reverted(
    spark, export, tmp_path
):
    original_flight = flight(1, ("AAA", None), "2018-02-01 10:00", status="On Time")
    retimed_flight = flight(1, ("AAA", None), "2018-02-01 12:00", status="On Time")
    source = export(flights=[original_flight], ticket_flights=[leg("T1", 1)] * 2)

    def apply_updates(*updates):
        append_table_file(source, "flight_updates", list(updates))
        return collect_rows(
            notices.stream_passenger_notices(spark, source, target=tmp_path)
        )

    ticket_holder = (1, "T1", None, None)
    assert apply_updates(update(1, retimed_flight, "2018-01-11")) == [
        (*ticket_holder, "retimed", 1, at("2018-02-01 12:00"))
    ]
    assert apply_updates(update(3, retimed_flight, "2018-01-13", is_deleted=True)) == [
        (*ticket_holder, "withdrawn", 3, None)
    ]
    assert (
        apply_updates(
            update(4, original_flight, "2018-01-14"),
            update(2, retimed_flight, "2018-01-12"),
        )
        == []
    )


def test_updates_over_one_day_late_are_quarantined_once(spark, export, tmp_path):
    departed_flight = flight(1, status="Departed", actual_departure="2017-01-10 10:20")
    on_time_update = update(1, departed_flight, "2018-01-11 11:00", "2018-01-12 11:00")
    late_update = update(2, departed_flight, "2018-01-11 11:00", "2018-01-12 11:00:01")
    source = export(flight_updates=[on_time_update, late_update])
    append_table_file(source, "flight_updates", [on_time_update, late_update])

    delays_df = movements.stream_departure_delays(
        spark, source, target=tmp_path, pace=ONE_FILE_PER_BATCH
    )
    window_starts = [at(f"2018-01-11 {hour:02}:00") for hour in (9, 10, 11)]
    assert_rows(delays_df, [("AAA", start, 1, 1, 1200) for start in window_starts])
    assert collect_rows(
        stored(spark, tmp_path / "late_reports").select("update_id")
    ) == [(2,)]


def test_late_updates_correct_departure_and_arrival_matching(spark, export, tmp_path):
    source = export()

    def get_state_after_update(update_id, flight_id, status, event_time):
        flight_update = update(update_id, flight(flight_id, status=status), event_time)
        append_table_file(source, "flight_updates", [flight_update])
        return (
            movements.stream_completed_flights(spark, source, target=tmp_path)
            .first()
            .state
        )

    assert get_state_after_update(1, 1, "Departed", "2018-01-11 10:00") == "airborne"
    assert get_state_after_update(2, 2, "Delayed", "2018-01-12 10:00:01") == "overdue"
    assert get_state_after_update(3, 1, "Arrived", "2018-01-12 10:00") == "completed"
    assert get_state_after_update(4, 1, "Departed", "2018-01-11 09:59") == "overdue"


def test_running_stream_processes_new_files_until_stopped(spark, export, tmp_path):
    source = export(bookings=[booking("01", "2017-05-01 10:00", 100)])

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (
            tmp_path / "progress" / "daily_bookings" / "commits" / str(batch_id)
        ).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        options = {"target": tmp_path, "pace": TriggerConfig(every="1 second")}
        future = pool.submit(sales.stream_daily_bookings, spark, source, **options)
        try:
            wait_for_batch(0)
            append_table_file(
                source, "bookings", [booking("02", "2017-05-01 09:00", 50)]
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_rows(future.result()) == [(date(2017, 5, 1), 2, 150, 50, 100)]


def test_upserts_keep_one_row_per_key_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("skytally.sources.stored.APPENDS_PER_MERGE", 2)
    table = UpsertTable(spark, tmp_path, ["key"])
    for batch in ([("a", 1), (None, 1)], [("b", 2), (None, 2)], [("a", 3)]):
        table.upsert(create_dataframe(spark, batch, "key string, value int"))
    assert_rows(table.read(), [("a", 3), ("b", 2), (None, 2)])
    assert table.table.read().count() == 4
    table.upsert(
        create_dataframe(spark, [("a", 0), ("b", 4)], "key string, value int"),
        F.col("value") == 0,
    )
    assert_rows(table.read(), [("b", 4), (None, 2)])


def test_empty_source_folder_returns_empty_table(spark, tmp_path):
    (tmp_path / "bookings.parquet").mkdir()
    assert sales.stream_daily_bookings(spark, tmp_path).columns[0] == "day"
    assert not any(spark.conf.get(key, None) for key in ROCKSDB_STATE_SETTINGS)
