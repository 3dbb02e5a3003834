"""Test winter schedule recommendations."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from skytally.plans.fuel import FuelModel
from skytally.profitability.schedule import Assumptions, winter_schedule_cuts
from tests.airlines import aircraft, airport, cabin_seats, flight, leg
from tests.support import collect_rows, run_duckdb_query

# On the 100 km test routes, fuel costs 2,000 roubles for type BIG and 1,000 for type WEE.
FUEL_MODEL = FuelModel(
    roubles_per_kg=1, litres_per_kg=1, litres_per_km={"BIG": 20, "WEE": 10}
)
LONGITUDE_100_KM_EAST = math.degrees(100 / 6382.795)


@pytest.fixture(scope="module")
def advice(spark, export) -> dict:
    flights = [flight(99, ("BBB", "CCC"), "2017-01-20 14:00")]
    legs = [leg("5-0", 99, amount=5000)]
    for flight_id, departure, code, passengers, fare in [
        (1, "2017-01-10 08:00", "BIG", 3, 100),
        (2, "2017-01-10 09:00", "BIG", 4, 100),
        (3, "2017-01-10 12:00", "BIG", 2, 9000),
        (4, "2017-01-15 08:00", "BIG", 2, 9000),
        (5, "2017-01-20 08:00", "WEE", 1, 100),
        (6, "2017-01-25 08:00", "WEE", 1, 100),
        (7, "2017-01-30 08:00", "OLD", 0, 0),
        (8, "2017-07-01 08:00", "BIG", 0, 0),
        (9, "2017-01-10 10:00", "BIG", 5, 100),
    ]:
        flights.append(flight(flight_id, leaves=departure, aircraft_code=code))
        legs += [
            leg(f"{flight_id}-{seat}", flight_id, amount=fare)
            for seat in range(passengers)
        ]
    source = export(
        airports=[
            airport("AAA", "Anapa"),
            airport("BBB", "Moscow", 0, LONGITUDE_100_KM_EAST),
        ],
        aircrafts=[aircraft(code, code) for code in ("BIG", "WEE", "OLD")],
        seats=[*cabin_seats("BIG", "Economy", 6), *cabin_seats("WEE", "Economy", 2)],
        flights=flights,
        ticket_flights=legs + legs[:3],
    )
    result_df = winter_schedule_cuts(
        spark, source, fuel=FUEL_MODEL, assume=Assumptions(willing_share=0.5)
    )
    return {row.flight_id: row for row in result_df.collect()}


def test_unprofitable_flights_are_dropped_and_share_free_seats_on_next_flight(advice):
    assert [
        (advice[n].action, advice[n].moved, advice[n].moved_to) for n in (1, 2, 9)
    ] == [
        ("drop", 1, 3),
        ("drop", 2, 3),
        ("drop", 1, 3),
    ]
    assert advice[1].gain == pytest.approx(2000 - 2 * 100)


def test_flight_receiving_rebooked_passengers_keeps_larger_aircraft(advice):
    assert (advice[3].action, advice[3].received) == ("keep", 4)
    assert (advice[4].action, advice[4].swap_to) == ("swap", "WEE")
    assert advice[4].gain == pytest.approx(1000)


def test_connecting_revenue_prevents_dropping_flight(advice):
    assert (advice[5].action, advice[5].connecting_revenue) == ("keep", 5000)
    assert (advice[6].action, advice[6].moved, advice[6].gain) == (
        "drop",
        0,
        pytest.approx(900),
    )


def test_keeps_flights_without_fuel_cost_and_excludes_summer_flights(advice):
    assert (advice[7].action, advice[7].fuel_cost) == ("keep", None)
    assert 8 not in advice


@pytest.fixture(scope="module")
def outlook(spark, export) -> dict:
    flights, legs = [], []
    for flight_id, destination, status, cabins, fare in [
        (1, "BBB", "Arrived", ["Economy"] * 4, 900),
        (2, "BBB", "Scheduled", ["Economy"] * 2, 450),
        (3, "CCC", "Arrived", ["Economy"] * 3, 100),
        (4, "CCC", "Scheduled", [], 0),
        (5, "DDD", "Scheduled", [], 0),
        (6, "EEE", "Arrived", ["Economy"] * 3, 9000),
        (7, "EEE", "Arrived", ["Economy", "Economy", "Business"], 9000),
    ]:
        departure = f"2018-01-{3 * flight_id:02}"
        flights.append(
            flight(flight_id, ("AAA", destination), departure, 60, status, "BIG")
        )
        legs += [
            leg(f"{flight_id}-{seat}", flight_id, cabin, fare)
            for seat, cabin in enumerate(cabins)
        ]
    source = export(
        airports=[airport("AAA", "Anapa")]
        + [airport(letter * 3, letter, 0, LONGITUDE_100_KM_EAST) for letter in "BCDE"],
        aircrafts=[aircraft(code, code) for code in ("BIG", "WEE")],
        seats=cabin_seats("BIG", "Economy", 6)
        + cabin_seats("WEE", "Economy", 2)
        + cabin_seats("WEE", "Business", 2, "B"),
        flights=flights,
        ticket_flights=legs,
    )
    return {
        row.flight_id: row
        for row in winter_schedule_cuts(spark, source, fuel=FUEL_MODEL).collect()
    }


def test_scheduled_flight_is_evaluated_using_historical_route_load(outlook):
    assert (outlook[2].action, outlook[2].expected_passengers) == ("keep", 4)
    assert (outlook[4].action, outlook[4].gain) == (
        "drop",
        pytest.approx(2000 - 3 * 100),
    )
    assert outlook[5].action == "wait"


def test_aircraft_swap_requires_capacity_in_each_cabin(outlook):
    assert (outlook[6].action, outlook[7].action) == ("keep", "swap")


def test_recommendations_are_consistent_on_messy_data(spark, messy, tiny_slices):
    in_scope_sql = """
        SELECT flight_id, (SELECT count(*) FROM seats WHERE seats.aircraft_code = f.aircraft_code)
        FROM flights f
        JOIN airports a ON a.airport_code = departure_airport AND a.city = 'Anapa'
        JOIN airports b ON b.airport_code = arrival_airport AND isfinite(b.latitude + b.longitude)
        WHERE status <> 'Cancelled' AND month(scheduled_departure) IN (12, 1, 2)
    """
    seats = dict(collect_rows(run_duckdb_query(in_scope_sql, messy)))
    rows = winter_schedule_cuts(spark, messy).collect()
    assert sorted(row.flight_id for row in rows) == sorted(seats)

    received_by_flight = Counter()
    for row in rows:
        received_by_flight[row.moved_to] += row.moved
    for row in rows:
        assert (row.gain > 0) == (row.action != "keep")
        assert row.received == received_by_flight[row.flight_id]
        if row.received:
            assert (
                row.action != "drop"
                and row.passengers + row.received <= seats[row.flight_id]
            )
