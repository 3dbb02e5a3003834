"""Test the economics report against hand-computed results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from skytally.plans.fuel import FuelModel
from skytally.report import economics
from skytally.sources.schemas import SCHEMAS
from skytally.sources.tables import Tables
from tests.airlines import aircraft, airport, flight, leg, small_airline
from tests.support import assert_rows, collect_rows

ONE_DEGREE_KM = 6382.795 * math.pi / 180


@pytest.fixture(scope="module")
def awkward_report(spark, export) -> dict:
    tables = small_airline()
    tables["airports"] += [
        airport("TWN", "Twin", 0, 0),
        airport("NAN", "Nowhere", math.nan, 0),
    ]
    tables["aircrafts"] += [aircraft("FRT", "Freighter")]
    tables["flights"] += [
        flight(10, ("AAA", "ZZZ")),
        flight(11, aircraft_code="FRT"),
        flight(12, status=None),
        flight(13, status="cancelled"),
        flight(14, ("AAA", "TWN")),
        flight(15, ("AAA", "NAN")),
        flight(16),
        flight(17),
    ]
    tables["ticket_flights"] += [
        leg("X", flight_id) for flight_id in (10, 11, 12, 13, 13, 14, 15)
    ]
    tables["ticket_flights"] += [leg("X", 16, "Comfort"), leg("X", 17, "Economy", None)]
    report_df = economics.flight_economics(spark, export(**tables))
    return {row.flight_id: row for row in report_df.collect()}


def test_report_metrics_and_row_order(spark, small):
    report_df = economics.flight_economics(spark, small).select(
        "flight_id",
        "flight_time",
        "route_length",
        "fuel_r_plan",
        "plan_economy",
        "plan_business",
    )
    expected = [
        (2, 125, 111.4008, 9757.0984, 450, None),
        (1, 100, 111.4008, 11198.0569, 600, 1200),
        (3, None, 222.8016, 0, 160, None),
    ]
    assert_rows(report_df, expected, ordered=True, tolerance=1e-6)


def test_fare_class_means_divide_by_total_leg_count(spark, small):
    sales_df = economics.ticket_sales(spark, small).filter("flight_id = 1")
    assert collect_rows(sales_df) == [(1, 2, 75, 300, 1, 150, 600)]


def test_drops_flights_with_unknown_destination_seat_map_or_status(awkward_report):
    assert awkward_report.keys() == {1, 2, 3, 13, 14, 15, 16, 17}


def test_duplicate_legs_are_all_counted(awkward_report):
    assert (awkward_report[13].cnt_economy, awkward_report[13].pay_economy) == (2, 200)


def test_distance_is_zero_for_identical_coordinates_and_null_for_nan(awkward_report):
    assert (awkward_report[14].route_length, awkward_report[14].fuel_r_plan) == (0, 0)
    assert (awkward_report[15].route_length, awkward_report[15].fuel_r_plan) == (
        None,
        None,
    )


def test_comfort_only_flight_is_included_with_zero_revenue(awkward_report):
    row = awkward_report[16]
    assert (row.cnt_economy, row.pay_economy, row.plan_economy) == (0, 0, None)


def test_revenue_is_null_when_no_leg_has_an_amount(awkward_report):
    row = awkward_report[17]
    assert (row.cnt_economy, row.pay_economy, row.pay_business) == (1, None, 0)


def test_season_radius_and_fuel_model_are_configurable(spark, small):
    fuel_model = FuelModel(
        roubles_per_kg=50, litres_per_km={"733": 2}, tank_litres={"733": 900}
    )
    report_df = economics.flight_economics(
        spark, small, months=[8], radius_km=180 / math.pi, fuel=fuel_model
    )
    metrics_df = report_df.select(
        "flight_id", "route_length", "fuel_tank_l", "fuel_r_plan"
    )
    assert_rows(metrics_df, [(6, 1, 900, 80)])


def test_report_is_empty_for_city_without_departures(spark, small):
    assert economics.flight_economics(spark, small, city="Omsk").isEmpty()


def test_route_length_is_great_circle_distance_at_flight_altitude(spark, small):
    routes_df = economics.route_lengths(spark, small).select(
        "arrival_airport", "route_length"
    )
    expected = [
        ("BBB", ONE_DEGREE_KM),
        ("CCC", ONE_DEGREE_KM),
        ("DDD", 2 * ONE_DEGREE_KM),
    ]
    assert_rows(routes_df, expected)


def test_report_is_independent_of_input_partitioning(spark, sample):
    tables = Tables(spark, sample)
    repartitioned_tables = {
        name: tables.read(name).repartition(5, F.rand(1)) for name in SCHEMAS
    }
    assert_rows(
        economics.flight_economics(spark, repartitioned_tables),
        economics.flight_economics(spark, sample),
        ordered=True,
    )
