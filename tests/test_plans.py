"""Test that physical plans scale to large, skewed tables."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from skytally.estimates.distributions import approx_fare_quantiles
from skytally.operators.joins import BROADCAST_ROWS_SETTING
from skytally.operators.lookup import look_up
from skytally.operators.skew import SLICE_ROWS_SETTING
from skytally.passengers.boarding import flight_manifests, route_no_shows
from skytally.passengers.itineraries import origin_destination_demand
from skytally.profitability.margins import least_profitable_flights
from skytally.quality.audits import booking_reconciliation
from skytally.questions.flights import arrivals_in_period, most_delayed_flight
from skytally.questions.network import city_arrivals_in_year
from skytally.questions.sales import passenger_seats
from skytally.questions.sheet import answer_sheet
from skytally.report.economics import (
    flight_economics,
    full_load_potential,
    ticket_sales,
)
from skytally.sources.scratch import materialize
from skytally.sources.stored import StoredTable
from skytally.sources.tables import Tables
from skytally.statements import get_job_sql
from skytally.views.joined import leg_details
from skytally.warehouse.publishing import publish_network_economics
from tests.airlines import boarding_pass, leg, small_airline, ticket
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_dataframe,
    get_physical_plan,
    collect_rows,
    session_settings,
)

# Matches a partial aggregate of legs directly above the semi join that filters them by flight.
SEMI_JOIN_BEFORE_AGGREGATE_PATTERN = (
    r"Aggregate.*flight_id.*partial_.*\n(.*Project.*\n)?.*Join \[flight_id.*LeftSemi"
)


@pytest.fixture
def large_facts(spark):
    """Limit auto-broadcast to the large sample's airport, aircraft and seat dimension tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        yield


def get_scanned_columns(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", columns)
        for columns in re.findall(r"parquet \[(.*?)\]", plan)
    ]


def get_shuffle_keys(plan: str) -> list[list[str]]:
    exchanges = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    return sorted(re.findall(r"(\w+)#", keys) for keys in exchanges)


def capture_write_plan(job, *args, **kwargs) -> str:
    with (
        mock.patch.object(StoredTable, "_commit") as mock_commit,
        mock.patch.object(StoredTable, "read"),
    ):
        job(*args, **kwargs)
    return get_physical_plan(mock_commit.call_args.args[0])


def test_report_scans_legs_once_and_partially_aggregates_before_shuffle(
    spark, large_sample, large_facts
):
    plan = get_physical_plan(flight_economics(spark, large_sample))
    flight_id_scans = [
        columns for columns in get_scanned_columns(plan) if "flight_id" in columns
    ]
    assert sum("amount" in columns for columns in flight_id_scans) == 1
    assert ["flight_id", "fare_conditions", "amount"] in flight_id_scans
    assert get_shuffle_keys(plan) == [["aircraft_code"], ["flight_id"], ["flight_id"]]
    assert re.search(
        r"hashpartitioning\(flight_id.*\n.*HashAggregate.*partial_count", plan
    )


@pytest.mark.parametrize("job", [flight_economics, ticket_sales, full_load_potential])
def test_legs_are_prefiltered_before_aggregation_without_changing_results(
    spark, sample, job
):
    prefiltered_df = job(spark, sample)
    assert re.search(
        SEMI_JOIN_BEFORE_AGGREGATE_PATTERN, get_physical_plan(prefiltered_df)
    )
    with session_settings(spark, {BROADCAST_ROWS_SETTING: "0"}):
        assert_rows(job(spark, sample), prefiltered_df)


def test_publishing_a_month_aggregates_only_its_legs(spark, sample):
    plan = capture_write_plan(
        publish_network_economics, spark, sample, months=["2017-01"]
    )
    assert re.search(SEMI_JOIN_BEFORE_AGGREGATE_PATTERN, plan)


def test_manifests_shuffle_legs_once_to_join_passes_and_tickets(
    spark, large_sample, large_facts
):
    plan = capture_write_plan(flight_manifests, spark, large_sample)
    assert get_shuffle_keys(plan) == [["flight_id"]] * 2 + [["ticket_no"]] * 2


def test_answer_sheet_aggregates_share_one_flights_scan(spark, sample):
    flight_columns = {"status", "departure_airport", "scheduled_departure"}
    scans = get_scanned_columns(get_physical_plan(answer_sheet(spark, sample)))
    assert sum(bool(flight_columns.intersection(columns)) for columns in scans) == 5


def test_heavily_duplicated_leg_is_spread_across_partitions(spark, export):
    legs = [leg("HOT", 1, amount=7)] * 1000 + [
        leg(f"T{n}", 1, amount=n) for n in range(2000)
    ]
    tickets = [ticket("HOT", "F000 000001"), *(ticket(f"T{n}") for n in range(2000))]
    skewed_tables = {
        "ticket_flights": legs,
        "tickets": tickets,
        "boarding_passes": [boarding_pass("HOT", 1)] * 3,
    }
    source = export(**small_airline() | skewed_tables)
    cluster_settings = {
        SLICE_ROWS_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, cluster_settings):
        for job in (leg_details, passenger_seats):
            result_df = job(spark, source)
            assert_matches_sql(result_df, get_job_sql(job), source)
            partition_sizes = collect_rows(
                result_df.groupBy(F.spark_partition_id()).count()
            )
            assert max(size for _, size in partition_sizes) < 3000 / 6
        quantiles_df = approx_fare_quantiles(spark, source)
        assert "Generate" in get_physical_plan(quantiles_df)
        ((*_, n, p10, p50, p90),) = collect_rows(quantiles_df)
    assert (n, p10) == (3000, 7) and abs(p50 - 499) <= 30 and abs(p90 - 1699) <= 30


def test_lookup_pushes_down_key_ranges_unless_key_limit_is_exceeded(
    spark, sample, monkeypatch
):
    monkeypatch.setattr("skytally.operators.lookup.MAX_RANGES", 2)
    flights_df = Tables(spark, sample).flights.select("flight_id")
    key_rows = [(3,), (5,), (900,), (904,)]
    keys_df = create_dataframe(spark, key_rows, "flight_id bigint")
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(look_up(flights_df, keys_df))
    assert re.findall(r"ThanOrEqual\(flight_id,(\d+)", plan) == ["3", "5", "900", "904"]
    assert_rows(look_up(flights_df, keys_df), key_rows)
    assert look_up(flights_df, keys_df.limit(0)).isEmpty()
    monkeypatch.setattr("skytally.operators.lookup.MAX_KEYS", 3)
    assert_rows(look_up(flights_df, keys_df), key_rows)


@pytest.mark.parametrize("question", [arrivals_in_period, city_arrivals_in_year])
def test_time_range_filters_are_pushed_down(spark, sample, question):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(question(spark, sample))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(actual_arrival", plan)


def test_rankings_keep_only_top_k_rows_per_partition(spark, sample):
    assert "TakeOrderedAndProject" in get_physical_plan(
        most_delayed_flight(spark, sample)
    )
    per_city_plan = get_physical_plan(least_profitable_flights(spark, sample))
    assert re.search(r"WindowGroupLimit.*Partial", per_city_plan)


def test_passenger_lookup_filters_both_fact_tables_with_broadcast_semi_joins(
    spark, large_sample, large_facts
):
    plan = get_physical_plan(passenger_seats(spark, large_sample))
    assert len(re.findall(r"BroadcastHashJoin \[ticket_no.*LeftSemi", plan)) == 2


def test_deduplication_reuses_shuffle_by_ticket(spark, large_sample, large_facts):
    reconciliation_plan = get_physical_plan(booking_reconciliation(spark, large_sample))
    assert (
        get_shuffle_keys(reconciliation_plan)
        == [["book_ref"]] * 2 + [["ticket_no"]] * 2
    )
    demand_plan = get_physical_plan(origin_destination_demand(spark, large_sample))
    assert get_shuffle_keys(demand_plan) == [["flight_id"]] * 2 + [
        ["origin", "destination"],
        ["ticket_no"],
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_skewed_ticket_does_not_recompute_legs_to_flights_join(spark, export):
    tables = small_airline()
    tables["ticket_flights"] = [*tables["ticket_flights"], *[leg("HOT", 1)] * 50]
    source = export(**tables)
    demand_df = origin_destination_demand(spark, source)
    assert not re.search(r"Join \[flight_id", get_physical_plan(demand_df))
    assert_matches_sql(demand_df, get_job_sql(origin_destination_demand), source)


@pytest.mark.parametrize("job", [route_no_shows, origin_destination_demand])
def test_skewed_flight_triggers_adaptive_skew_join(spark, sample, job):
    tables = Tables(spark, sample)
    legs_df = tables.ticket_flights.filter("flight_id != 1")
    hot_key_df = legs_df.dropDuplicates(["ticket_no"]).withColumn(
        "flight_id", F.lit(1).cast("bigint")
    )
    source = {
        "flights": tables.flights,
        "boarding_passes": tables.boarding_passes,
        "ticket_flights": materialize(legs_df.unionByName(hot_key_df).repartition(6)),
    }
    cluster_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with session_settings(spark, cluster_settings):
        result_df = job(spark, source)
        result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)
