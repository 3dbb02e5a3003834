"""Test aircraft rotations against hand-computed cases and a flight-by-flight simulation."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

from skytally.traffic.rotations import plan_aircraft_rotations
from tests.airlines import flight, messy_airline
from tests.support import assert_rows, run_duckdb_query

MINUTE = timedelta(minutes=1)


def simulate_rotations(flights: list[dict]) -> list[tuple]:
    ground_queues, assignments = defaultdict(list), []
    for row in sorted(
        flights, key=lambda row: (row["scheduled_departure"], row["flight_id"])
    ):
        flight_id = row["flight_id"]
        code = row["aircraft_code"]
        origin = row["departure_airport"]
        destination = row["arrival_airport"]
        departure = row["scheduled_departure"]
        arrival = row["scheduled_arrival"]
        if (
            row["status"] in (None, "Cancelled")
            or None in (code, origin, destination)
            or arrival <= departure
        ):
            continue
        rotation_id = flight_id
        position = 0
        previous_id = None
        turnaround_minutes = None
        queue_head = min(ground_queues[code, origin], default=None)
        if queue_head and departure - queue_head[0] >= 30 * MINUTE:
            ground_queues[code, origin].remove(queue_head)
            previous_arrival, previous_id, rotation_id, position = queue_head
            turnaround_minutes = (departure - previous_arrival) // MINUTE
        assignments.append(
            (
                flight_id,
                code,
                rotation_id,
                position + 1,
                previous_id,
                turnaround_minutes,
            )
        )
        ground_queues[code, destination].append(
            (arrival, flight_id, rotation_id, position + 1)
        )
    return assignments


def test_aircraft_are_assigned_fifo_after_minimum_turnaround(spark, export):
    return_route = ("BBB", "AAA")
    flights = [
        flight(2, leaves="2017-01-10 08:00", minutes=120),
        flight(1, leaves="2017-01-10 09:00", minutes=60),
        flight(3, return_route, "2017-01-10 10:29:59"),
        flight(4, return_route, "2017-01-10 10:30"),
        flight(5, return_route, "2017-01-10 11:00", aircraft_code="SU9"),
        flight(6, return_route, "2017-01-10 11:00", status="Cancelled"),
        flight(7, return_route, "2017-01-11 10:00:59"),
    ]
    assert_rows(
        plan_aircraft_rotations(spark, export(flights=flights)),
        [
            (1, "733", 1, 1, None, None),
            (2, "733", 2, 1, None, None),
            (3, "733", 3, 1, None, None),
            (4, "733", 1, 2, 1, 30),
            (5, "SU9", 5, 1, None, None),
            (7, "733", 2, 2, 2, 1440),
        ],
    )


def test_rotations_match_simulation_on_sample_data(spark, sample):
    flights = run_duckdb_query("FROM flights", sample).to_pylist()
    assert_rows(plan_aircraft_rotations(spark, sample), simulate_rotations(flights))


def test_rotations_match_simulation_when_large_groups_are_split(
    spark, messy, empty, tiny_slices
):
    assert_rows(
        plan_aircraft_rotations(spark, messy),
        simulate_rotations(messy_airline(seed=1)["flights"]),
    )
    assert plan_aircraft_rotations(spark, empty).isEmpty()
