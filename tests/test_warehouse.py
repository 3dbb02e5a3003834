"""Test warehouse tables across reruns, incremental loads and failure recovery."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skytally.quality.cleaning import clean_ticket_flights, validate_flights
from skytally.sources.schemas import SCHEMAS, SNAPSHOT_TABLES, SchemaError
from skytally.sources.stored import StoredTable
from skytally.sources.tables import Tables
from skytally.statements import get_job_sql
from skytally.warehouse.current_flights import merge_flight_updates
from skytally.warehouse.history import flight_status_history
from skytally.warehouse.publishing import publish_network_economics
from skytally.warehouse.route_sales import refresh_route_sales
from skytally.warehouse.snapshot import load_snapshot, working_copy
from tests.airlines import (
    aircraft,
    at,
    append_table_file,
    flight,
    leg,
    messy_airline,
    small_airline,
    update,
)
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    collect_rows,
    run_duckdb_query,
    crash_before_commit,
    stored,
)


def get_partition_folders_by_month(spark, path) -> dict[str, str]:
    return {folder[-10:]: folder for folder in StoredTable(spark, path).current.folders}


def test_load_snapshot_copies_and_profiles_source_tables(spark, messy, tmp_path):
    expected = []
    for table, rows in messy_airline(seed=1).items():
        for column in SCHEMAS[table].names if table in SNAPSHOT_TABLES else ():
            values = [row[column] for row in rows]
            max_length = max(
                (len(value) for value in values if isinstance(value, str)), default=None
            )
            expected.append(
                (table, column, len(values), values.count(None), max_length)
            )

    assert_rows(load_snapshot(spark, messy, target=tmp_path, by_flight=True), expected)
    for table, rows in working_copy(spark, tmp_path).items():
        assert_rows(rows, run_duckdb_query(f"FROM {table}", messy))


def test_resumed_load_copies_only_missing_or_changed_tables(spark, export, tmp_path):
    source = export(**small_airline())
    with crash_before_commit("flights"), pytest.raises(SimulatedCrash):
        load_snapshot(spark, source, target=tmp_path)
    append_table_file(source, "ticket_flights", [leg("T9", 1)])

    profile_df = load_snapshot(spark, source, target=tmp_path)
    row_counts = dict(collect_rows(profile_df.select("table_name", "n_rows")))
    assert (
        row_counts["flights"],
        row_counts["ticket_flights"],
        row_counts["bookings"],
    ) == (6, 9, 0)
    versions = {
        path.name: StoredTable(spark, path).current.version
        for path in tmp_path.iterdir()
    }
    assert versions == dict.fromkeys(SNAPSHOT_TABLES, 1) | {"ticket_flights": 2}


def test_load_snapshot_rejects_invalid_schema_before_writing(spark, export, tmp_path):
    source = export()
    invalid_table = pa.table({"aircraft_code": ["733"], "range": ["far"]})
    pq.write_table(invalid_table, next(Path(source).glob("aircrafts.parquet/*")))
    with pytest.raises(
        SchemaError, match="aircrafts.model is missing; aircrafts.range is string"
    ):
        load_snapshot(spark, source, target=tmp_path)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("amount", "complaint"),
    [({}, "amount is missing"), ({"amount": [1.5]}, "amount is double")],
)
def test_load_snapshot_rejects_schema_mismatch_in_one_file(
    spark, export, tmp_path, amount, complaint
):
    source = export(**small_airline())
    invalid_table = pa.table(
        {"ticket_no": ["T9"], "flight_id": [1], "fare_conditions": ["Economy"]} | amount
    )
    pq.write_table(
        invalid_table,
        Path(source, "ticket_flights.parquet", "part-0001 (100%).parquet"),
    )
    append_table_file(source, "ticket_flights", [leg("T10", 1)])
    with pytest.raises(SchemaError, match=f"ticket_flights.{complaint}"):
        load_snapshot(spark, source, target=tmp_path)
    assert not list(tmp_path.iterdir())


def test_load_snapshot_reloads_overwritten_file_of_same_size(spark, export, tmp_path):
    source = export(aircrafts=[aircraft("733", None, 3000)])
    load_snapshot(spark, source, target=tmp_path)
    old_file, new_file = (
        next(Path(folder).glob("aircrafts.parquet/*"))
        for folder in (source, export(aircrafts=[aircraft("733", None, 4000)]))
    )
    assert old_file.stat().st_size == new_file.stat().st_size
    old_file.write_bytes(new_file.read_bytes())
    load_snapshot(spark, source, target=tmp_path)
    assert collect_rows(working_copy(spark, tmp_path)["aircrafts"]) == [
        ("733", None, 4000)
    ]


@pytest.mark.parametrize(
    ("job", "table", "outputs", "reason"),
    [
        (
            validate_flights,
            "flights",
            ("sound_flights", "quarantined_flights"),
            "faults",
        ),
        (
            clean_ticket_flights,
            "ticket_flights",
            ("clean_legs", "quarantined_legs"),
            "outcome",
        ),
    ],
)
def test_union_of_valid_and_quarantined_rows_equals_latest_input(
    spark, small, messy, tmp_path, job, table, outputs, reason
):
    job(spark, small, target=tmp_path)
    job(spark, messy, target=tmp_path)
    valid_df, quarantined_df = (stored(spark, tmp_path / name) for name in outputs)
    assert not valid_df.isEmpty()
    assert_rows(
        valid_df.unionByName(quarantined_df.drop(reason)),
        Tables(spark, messy).read(table),
    )


def test_republishing_overwrites_only_requested_month_partitions(
    spark, export, small, tmp_path
):
    publish_network_economics(spark, small, target=tmp_path)
    before = get_partition_folders_by_month(spark, tmp_path / "network_economics")
    updated_source = export(
        **small_airline() | {"ticket_flights": [leg("T1", 5), leg("T2", 3, amount=7)]}
    )
    months = ["2016-12", "2017-01"]

    with crash_before_commit("network_economics"), pytest.raises(SimulatedCrash):
        publish_network_economics(spark, updated_source, target=tmp_path, months=months)
    assert (
        get_partition_folders_by_month(spark, tmp_path / "network_economics") == before
    )

    published_df = publish_network_economics(
        spark, updated_source, target=tmp_path, months=months
    )
    assert_rows(
        published_df.select("flight_id", "pay_economy"), [(3, 80), (5, 100), (6, 50)]
    )
    after = get_partition_folders_by_month(spark, tmp_path / "network_economics")
    assert {month for month in before if after.get(month) == before[month]} == {
        "2017-02-01",
        "2017-08-01",
    }


def test_batched_merge_is_order_independent_and_idempotent(
    spark, export, messy, tmp_path
):
    tables = messy_airline(seed=1)
    updates = random.Random(2).sample(
        tables["flight_updates"], len(tables["flight_updates"])
    )
    for batch_index in range(3):
        source = export(
            flights=tables["flights"], flight_updates=updates[batch_index::3]
        )
        merged_df = merge_flight_updates(spark, source, target=tmp_path)
    assert_matches_sql(merged_df, get_job_sql(merge_flight_updates), messy)

    before = StoredTable(spark, tmp_path / "current_flights").current
    merge_flight_updates(spark, messy, target=tmp_path)
    assert StoredTable(spark, tmp_path / "current_flights").current == before


def test_rescheduled_flight_rewrites_only_old_and_new_partitions(
    spark, export, tmp_path
):
    source = export(**small_airline())
    initial_rows = collect_rows(merge_flight_updates(spark, source, target=tmp_path))
    before = get_partition_folders_by_month(spark, tmp_path / "current_flights")
    append_table_file(
        source,
        "flight_updates",
        [update(1, flight(2, leaves="2017-02-05"), "2018-01-11")],
    )

    with crash_before_commit("current_flights"), pytest.raises(SimulatedCrash):
        merge_flight_updates(spark, source, target=tmp_path)
    assert get_partition_folders_by_month(spark, tmp_path / "current_flights") == before

    assert merge_flight_updates(spark, source, target=tmp_path).count() == len(
        initial_rows
    )
    after = get_partition_folders_by_month(spark, tmp_path / "current_flights")
    assert "2016-12-01" not in after
    assert [month for month in after if after[month] != before[month]] == ["2017-02-01"]


def test_route_sales_refreshes_only_affected_month_partitions(spark, export, tmp_path):
    source = export(**small_airline())
    summary_path = tmp_path / "route_sales"
    assert refresh_route_sales(spark, source, target=tmp_path).isEmpty()
    before = get_partition_folders_by_month(spark, summary_path)

    updates = [
        update(1, flight(1, status="Cancelled"), "2018-01-11"),
        update(2, flight(2), "2018-01-11", is_deleted=True),
        update(3, flight(9, (None, "BBB"), "2018-03-01"), "2018-01-11"),
    ]
    append_table_file(source, "flight_updates", updates)
    with crash_before_commit("route_sales"), pytest.raises(SimulatedCrash):
        refresh_route_sales(spark, source, target=tmp_path)
    diff_rows = collect_rows(refresh_route_sales(spark, source, target=tmp_path))
    assert_rows(
        stored(spark, summary_path),
        [
            ("AAA", "BBB", date(2017, 1, 1), 1, 0),
            ("AAA", "DDD", date(2017, 2, 1), 1, 80),
            ("AAA", "BBB", date(2017, 8, 1), 1, 50),
            (None, "BBB", date(2018, 3, 1), 1, 0),
        ],
    )
    after = get_partition_folders_by_month(spark, summary_path)
    assert {m for m in before if after.get(m) == before[m]} == {
        "2017-02-01",
        "2017-08-01",
    }

    assert_rows(refresh_route_sales(spark, source, target=tmp_path), diff_rows)
    assert get_partition_folders_by_month(spark, summary_path) == after


def test_route_sales_retains_updates_from_previous_batches(spark, messy, tmp_path):
    tables = Tables(spark, messy)
    snapshot = {"flights": tables.flights, "ticket_flights": tables.ticket_flights}
    for batch_filter in ("received_at >= '2018-03-12'", "received_at < '2018-03-12'"):
        source = snapshot | {
            "flight_updates": tables.flight_updates.filter(batch_filter)
        }
        diff_df = refresh_route_sales(spark, source, target=tmp_path)
    assert_matches_sql(diff_df, get_job_sql(refresh_route_sales), messy)


def test_updates_persist_when_snapshot_path_changes_and_reset_on_new_export(
    spark, export, messy, tmp_path
):
    tables = messy_airline(seed=1)
    for batch_index in range(2):
        source = export(
            **tables | {"flight_updates": tables["flight_updates"][batch_index::2]}
        )
        diff_df = refresh_route_sales(spark, source, target=tmp_path)
    assert_matches_sql(diff_df, get_job_sql(refresh_route_sales), messy)

    new_source = export(**tables | {"flight_updates": []})
    assert refresh_route_sales(
        spark, new_source, target=tmp_path, new_export=True
    ).isEmpty()


def test_status_history_matches_expected_periods_after_rerun(spark, export, tmp_path):
    def make_status_update(update_id, status, hour, **options):
        return update(
            update_id, flight(1, status=status), f"2018-01-11 {hour}:00", **options
        )

    updates = [
        make_status_update(6, "Delayed", 14, is_deleted=True),
        make_status_update(1, "Delayed", 10),
        make_status_update(1, "Delayed", 10),
        make_status_update(2, "Delayed", 11),
        make_status_update(4, None, 12),
        make_status_update(3, "Departed", 12),
        make_status_update(5, None, 13),
    ]
    source = export(flight_updates=updates)
    flight_status_history(spark, source, target=tmp_path)
    ten_am, noon, two_pm = (at(f"2018-01-11 {hour}:00") for hour in (10, 12, 14))
    assert_rows(
        flight_status_history(spark, source, target=tmp_path),
        [
            (1, 1, "Delayed", ten_am, noon, 2),
            (1, 2, "Departed", noon, noon, 1),
            (1, 3, None, noon, two_pm, 2),
            (1, 4, "Deleted", two_pm, None, 1),
        ],
    )
