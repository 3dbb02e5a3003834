"""Test timetable-based jobs against hand-computed cases."""

from __future__ import annotations

from datetime import date, timedelta

from skytally.network.routing import earliest_arrivals
from skytally.passengers.itineraries import (
    origin_destination_demand,
    ticket_itineraries,
)
from skytally.passengers.rebooking import rebook_cancelled_passengers
from skytally.traffic.connections import onward_connections
from skytally.traffic.volumes import daily_peak_airborne
from tests.airlines import airport, at, cabin_seats, flight, leg
from tests.support import assert_rows, collect_rows


def make_flight_leg(
    flight_id: int, route: str, departure_time: str, minutes: int = 60, **kwargs
) -> dict:
    return flight(
        flight_id, tuple(route), f"2017-01-10 {departure_time}", minutes, **kwargs
    )


def test_onward_connections_respect_layover_bounds_and_exclude_return_flights(
    spark, export
):
    source = export(
        flights=[
            make_flight_leg(1, "AB", "07:00"),
            make_flight_leg(2, "BC", "08:44:59"),
            make_flight_leg(3, "BA", "08:45"),
            make_flight_leg(4, "BA", "08:45"),
            make_flight_leg(6, "BC", "08:45"),
            make_flight_leg(5, "BD", "08:45", status="Cancelled"),
            make_flight_leg(7, "BC", "12:00"),
            make_flight_leg(8, "BD", "14:00"),
            make_flight_leg(9, "BE", "14:00:01"),
        ]
    )
    assert collect_rows(onward_connections(spark, source).filter("flight_id = 1")) == [
        (1, 3, 2, 6)
    ]
    short_layover_df = onward_connections(
        spark, source, shortest_wait=timedelta(minutes=30)
    )
    assert collect_rows(short_layover_df.filter("flight_id = 1")) == [(1, 4, 2, 2)]


def test_airborne_interval_spans_days_and_excludes_arrival_time(spark, export):
    flights = [
        make_flight_leg(1, "AB", "22:00", 50 * 60),
        make_flight_leg(2, "AB", "21:00"),
        make_flight_leg(3, "AB", "23:00"),
    ]
    assert_rows(
        daily_peak_airborne(spark, export(flights=flights)),
        [
            (date(2017, 1, 10), 2, at("2017-01-10 23:00")),
            (date(2017, 1, 11), 1, at("2017-01-11")),
            (date(2017, 1, 12), 1, at("2017-01-12")),
        ],
    )


def test_round_trip_with_connections_counts_as_two_journeys(spark, export):
    flights = [make_flight_leg(4, "AB", "06:00"), make_flight_leg(3, "BC", "07:00")]
    flights += [make_flight_leg(2, "CB", "12:00"), make_flight_leg(1, "BA", "15:00")]
    source = export(
        flights=flights, ticket_flights=[leg("T", n) for n in (1, 2, 3, 3, 4)]
    )
    assert_rows(
        origin_destination_demand(spark, source),
        [("A", "C", 1, 1, 2, 200), ("C", "A", 1, 1, 2, 200)],
    )
    assert collect_rows(ticket_itineraries(spark, source)) == [
        ("T", 4, "A - B, B - C, C - B, B - A", at("2017-01-10 06:00"), 400, 0, True)
    ]


def test_rebooking_ignores_free_seats_on_earlier_flights(spark, export):
    source = export(
        seats=cabin_seats("733", "Economy", 2),
        flights=[
            make_flight_leg(1, "AB", "06:00"),
            make_flight_leg(2, "AB", "07:00", status="Cancelled"),
            make_flight_leg(3, "AB", "08:00"),
            make_flight_leg(4, "AB", "09:00", status="Cancelled"),
            make_flight_leg(5, "BA", "09:30"),
            make_flight_leg(6, "AB", "10:00"),
        ],
        ticket_flights=[leg(*leg_key) for leg_key in zip("cbbxad", (2, 2, 2, 3, 4, 4))],
    )
    assert_rows(
        rebook_cancelled_passengers(spark, source),
        [(2, "b", 3, 60), (2, "c", 6, 180), (4, "a", 6, 60), (4, "d", None, None)],
    )


def test_earliest_arrivals_prefers_faster_connection_over_direct_flight(spark, export):
    source = export(
        airports=[airport("A", "Anapa")],
        flights=[
            make_flight_leg(1, "AC", "06:00", 600),
            make_flight_leg(2, "AB", "06:00"),
            make_flight_leg(3, "BC", "07:44"),
            make_flight_leg(4, "BC", "07:45"),
            make_flight_leg(5, "CD", "10:00"),
            make_flight_leg(6, "DA", "12:00"),
        ],
    )
    assert_rows(
        earliest_arrivals(spark, source).drop("earliest_arrival"),
        [("B", 2), ("C", 4), ("D", 5)],
    )
    assert earliest_arrivals(spark, source, start="2017-01-10 06:01").isEmpty()
