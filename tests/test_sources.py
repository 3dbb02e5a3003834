"""Test reading source tables and persisting results to shared storage."""

from __future__ import annotations

from datetime import date, datetime, timezone
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from skytally.report.economics import flight_economics
from skytally.sources.conform import conform_to_schema
from skytally.sources.schemas import SNAPSHOT_TABLES, SchemaError
from skytally.sources.scratch import get_checkpoint_folder, materialize, staged
from skytally.sources.stored import StoredTable
from skytally.sources.tables import Catalog, Folder, Tables
from tests.support import assert_rows, create_dataframe, collect_rows

JANUARY, FEBRUARY, MARCH = (date(2017, month, 1) for month in (1, 2, 3))


@pytest.fixture
def monthly(spark):
    return lambda *rows: create_dataframe(spark, list(rows), "month date, value int")


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_report_is_identical_across_file_formats(spark, small, tmp_path, file_format):
    for name in ("airports", "aircrafts", "seats", "flights", "ticket_flights"):
        writer = (
            Tables(spark, small)
            .read(name)
            .write.format(file_format)
            .option("header", True)
        )
        writer.save(str(tmp_path / f"{name}.{file_format}"))
    folder = Folder(str(tmp_path), file_format)
    Tables(spark, folder).check("flights")
    assert_rows(
        flight_economics(spark, folder), flight_economics(spark, small), ordered=True
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_detects_file_with_missing_column_of_any_type(
    spark, messy, tmp_path, file_format
):
    for name, column in [
        ("flights", "actual_arrival"),
        ("airports", "latitude"),
        ("seats", "seat_no"),
    ]:
        df = Tables(spark, messy).read(name)
        path = tmp_path / f"{name}.{file_format}"
        for part_df in (df, df.drop(column)):
            part_df.write.mode("append").format(file_format).save(str(path))
        with pytest.raises(SchemaError, match=f"{name}.{column} is missing"):
            Tables(spark, Folder(str(tmp_path), file_format)).check(name)


def test_reads_database_csv_dump(spark, tmp_path):
    lines = [
        "book_ref,book_date,total_amount",
        '"0""1",2017-07-05 03:12:00.5,265.70',
        "02,,",
    ]
    (tmp_path / "bookings.csv").write_text("\n".join(lines))
    bookings_df = Tables(spark, Folder(str(tmp_path), "csv")).bookings
    strings_df = bookings_df.select(
        *(F.col(name).cast("string") for name in bookings_df.columns)
    )
    assert collect_rows(strings_df) == [
        ('0"1', "2017-07-05 03:12:00.5", "265.70"),
        ("02", None, None),
    ]


def test_malformed_csv_record_fails_job(spark, tmp_path):
    (tmp_path / "aircrafts.csv").write_text("aircraft_code,model,range\n733,Boeing,far")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        Tables(spark, Folder(str(tmp_path), "csv")).aircrafts.collect()


def test_reads_tables_from_catalog_database(spark, small):
    for name in SNAPSHOT_TABLES:
        extra_column_df = (
            Tables(spark, Path(small)).read(name).withColumn("extra", F.lit(1))
        )
        extra_column_df.createOrReplaceGlobalTempView(name)
    assert_rows(
        flight_economics(spark, Catalog("global_temp")), flight_economics(spark, small)
    )


def test_rejects_dataframe_with_schema_mismatch(spark):
    aircrafts_df = create_dataframe(spark, [], "aircraft_code int, range int")
    message = "aircrafts.aircraft_code is int, not string; aircrafts.model is missing"
    with pytest.raises(SchemaError, match=message):
        Tables(spark, {"aircrafts": aircrafts_df}).read("aircrafts")


def test_conforms_external_data_to_declared_schema(spark):
    new_years_eve_utc = datetime(2016, 12, 31, 22, tzinfo=timezone.utc)
    schema = "book_date timestamp, book_ref string, agent int"
    raw_df = create_dataframe(spark, [(new_years_eve_utc, "01", 5)], schema)
    bookings_df = conform_to_schema(
        "bookings", raw_df, zone="Europe/Moscow", absent=["total_amount"]
    )
    assert collect_rows(Tables(spark, {"bookings": bookings_df}).bookings) == [
        ("01", datetime(2017, 1, 1, 1), None)
    ]
    with pytest.raises(SchemaError, match="total_amount"):
        conform_to_schema("bookings", raw_df)


def test_numeric_downcast_fails_only_on_overflow(spark):
    def conform_range(km: int) -> list[tuple]:
        raw_df = create_dataframe(
            spark, [("733", km)], "aircraft_code string, range bigint"
        )
        return collect_rows(
            conform_to_schema("aircrafts", raw_df, absent=["model"]).select("range")
        )

    assert conform_range(4200) == [(4200,)]
    with pytest.raises(Exception, match="OVERFLOW"):
        conform_range(2**40)


def test_replace_partitions_leaves_other_partitions_unchanged(spark, monthly, tmp_path):
    table = StoredTable(spark, tmp_path, partition_by="month")
    table.replace(monthly((JANUARY, 1), (FEBRUARY, 2), (MARCH, 3)))
    january_files = table.read(["2017-01-01"]).inputFiles()

    table.replace_partitions(monthly((FEBRUARY, 20)), {"2017-02-01", "2017-03-01"})
    reopened = StoredTable(spark, tmp_path)
    assert_rows(reopened.read(), [(JANUARY, 1), (FEBRUARY, 20)])
    assert reopened.read(["2017-01-01"]).inputFiles() == january_files


def test_failed_write_leaves_table_unchanged(spark, monthly, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(monthly((JANUARY, 1)), note="first")
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().filter(F.raise_error("disk full").isNull()), note="second"
        )

    reopened = StoredTable(spark, tmp_path)
    assert collect_rows(reopened.read()) == [(JANUARY, 1)]
    assert reopened.current.notes == {"note": "first"}


def test_appends_are_compacted_into_fewer_folders(
    spark, monthly, tmp_path, monkeypatch
):
    monkeypatch.setattr("skytally.sources.stored.APPENDS_PER_MERGE", 2)
    table = StoredTable(spark, tmp_path)
    folder_counts = []
    for value in range(5):
        table.append(monthly((JANUARY, value)))
        folder_counts.append(len(table.current.folders))
    assert folder_counts == [1, 1, 2, 1, 2]
    assert_rows(table.read(), [(JANUARY, value) for value in range(5)])
    assert len(table.superseded_folders()) == 6


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, monthly, tmp_path):
    first_writer = StoredTable(spark, tmp_path)
    stale_writer = StoredTable(spark, tmp_path)
    first_writer.replace(monthly((JANUARY, 1)))
    with pytest.raises(FileExistsError):
        stale_writer.replace(monthly((JANUARY, 2)))
    assert collect_rows(StoredTable(spark, tmp_path).read()) == [(JANUARY, 1)]


def test_intermediate_tables_are_written_to_checkpoint_folder(spark):
    checkpoint_folder = Path(urlparse(get_checkpoint_folder(spark)).path)
    materialized_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
    with staged(spark, spark.range(3)) as staged_df:
        staged_file = Path(urlparse(staged_df.inputFiles()[0]).path)
    assert (
        materialized_file.is_relative_to(checkpoint_folder)
        and materialized_file.exists()
    )
    assert staged_file.is_relative_to(checkpoint_folder) and not staged_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
