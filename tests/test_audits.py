"""Tests for the data quality audits against hand-computed expected rows."""

from __future__ import annotations

from datetime import date

import pytest

from skytally.quality import audits
from tests.airlines import (
    aircraft,
    airport,
    boarding_pass,
    booking,
    cabin_seats,
    flight,
    leg,
    roubles,
    ticket,
    update,
)
from tests.support import SMALL_PARTITION_SETTINGS, assert_rows, session_settings


def test_integrity_audit_counts_nulls_orphans_and_missing_keys_separately(
    spark, export
):
    source = export(
        airports=[airport("AAA", "Anapa")],
        aircrafts=[aircraft("733", "Boeing")],
        seats=[*cabin_seats("733", "Economy", 1), *cabin_seats("OLD", "Economy", 2)],
        flights=[
            flight(1, ("AAA", "aaa")),
            flight(2, (None, "AAA "), aircraft_code=None),
        ],
        tickets=[ticket("T1", book_ref="B1"), ticket("T2")],
        ticket_flights=[
            leg("T1", 1),
            leg("T1", 1),
            leg("T9", 2),
            leg("T9", 2),
            leg("T2", 9),
        ],
        boarding_passes=[
            boarding_pass("T1", 1),
            boarding_pass("T1", 2),
            boarding_pass("T1", 2),
        ],
    )
    assert_rows(
        audits.integrity_audit(spark, source),
        [
            ("flights.departure_airport", 2, 1, 0, 0),
            ("flights.arrival_airport", 2, 0, 2, 2),
            ("flights.aircraft_code", 2, 1, 0, 0),
            ("seats.aircraft_code", 3, 0, 2, 1),
            ("tickets.book_ref", 2, 1, 1, 1),
            ("ticket_flights.ticket_no", 5, 0, 2, 1),
            ("ticket_flights.flight_id", 5, 0, 1, 1),
            ("boarding_passes.leg", 3, 0, 2, 1),
        ],
    )


def test_booking_reconciliation_reports_first_applicable_finding(spark, export):
    totals = {"agrees": 300, "kopeck": 100.01, "bare": None, "blank": None, "free": 0}
    source = export(
        bookings=[booking(name, None, total) for name, total in totals.items()],
        tickets=[
            *(ticket(name, book_ref=name) for name in [*totals, "lost"]),
            ticket("loose"),
        ],
        ticket_flights=[
            *[leg("agrees", 1)] * 2,
            leg("agrees", 2, amount=200),
            leg("free", 1, amount=None),
            leg("lost", 2, amount=None),
            *(leg(name, 1) for name in ("kopeck", "blank", "lost", "loose", "unknown")),
        ],
    )
    assert_rows(
        audits.booking_reconciliation(spark, source),
        [
            ("kopeck", roubles(100.01), 1, 100, "mismatch"),
            ("bare", None, 0, 0, "no_legs"),
            ("blank", None, 1, 100, "no_total"),
            ("lost", None, 2, 100, "no_booking"),
        ],
    )


def test_seat_assignment_audit_reports_first_applicable_problem(spark, export):
    seat_by_ticket = {
        "fine": "1A",
        "none": None,
        "case": "1a",
        "one": "2A",
        "two": "2A",
        "unsold": "3A",
    }
    seat_by_ticket |= {"up": "1B", "classless": "2B"}
    source = export(
        flights=[flight(1, status=None)],
        seats=[
            *cabin_seats("733", "Economy", 3),
            *cabin_seats("733", "Business", 2, "B"),
        ],
        ticket_flights=[
            *(
                leg(ticket_no, 1)
                for ticket_no in ("fine", "none", "case", "one", "up", "up")
            ),
            leg("classless", 1, None),
        ],
        boarding_passes=[
            *(
                boarding_pass(ticket_no, 1, seat)
                for ticket_no, seat in seat_by_ticket.items()
            ),
            boarding_pass("fine", 1, "1A"),
            boarding_pass("fine", 9, None),
        ],
    )
    assert_rows(
        audits.seat_assignment_audit(spark, source),
        [
            ("none", 1, None, None, "Economy", "no_seat"),
            ("case", 1, "1a", None, "Economy", "not_on_aircraft"),
            ("one", 1, "2A", "Economy", "Economy", "shared"),
            ("two", 1, "2A", "Economy", None, "shared"),
            ("unsold", 1, "3A", "Economy", None, "no_leg"),
            ("up", 1, "1B", "Business", "Economy", "other_class"),
        ],
    )


@pytest.mark.parametrize(
    "settings", [{}, SMALL_PARTITION_SETTINGS], ids=["whole", "sliced"]
)
def test_double_bookings_reports_both_overlapping_legs_only(spark, export, settings):
    flights = [
        flight(1, leaves="2017-01-10 08:00", minutes=600),
        flight(2, leaves="2017-01-10 09:00", minutes=60),
        flight(3, leaves="2017-01-10 10:00", minutes=60),
        flight(4, leaves="2017-01-10 09:30", status="Cancelled"),
        flight(5, leaves="2017-01-10 09:30", minutes=0),
        *(flight(day, leaves=f"2017-02-{day} 10:00") for day in range(10, 25)),
    ]
    flights_by_ticket = {
        "spans": [1, 2, 3, *range(10, 25)],
        "tight": [2, 3, 4, 5],
        "a": [2, 2],
        "b": [2],
    }
    flights_by_ticket |= {"nobody": [1, 2]}
    passenger_by_ticket = {
        "spans": "P1",
        "tight": "P2",
        "a": "P3",
        "b": "P3",
        "nobody": "0000 000000",
    }
    source = export(
        flights=flights,
        tickets=[ticket(*item) for item in passenger_by_ticket.items()],
        ticket_flights=[
            leg(ticket_no, flight_id)
            for ticket_no, flight_ids in flights_by_ticket.items()
            for flight_id in flight_ids
        ],
    )
    with session_settings(spark, settings):
        assert_rows(
            audits.double_bookings(spark, source),
            [("P1", 1, "spans", 2), ("P1", 2, "spans", 1), ("P1", 3, "spans", 1)],
        )


def test_feed_health_groups_by_received_date_and_marks_lag_over_one_hour_stale(
    spark, export
):
    at_threshold = update(1, flight(1), "2018-01-11 10:00", "2018-01-11 11:00")
    stale_overnight = update(2, flight(1), "2018-01-11 23:00", "2018-01-12 00:00:01")
    assert_rows(
        audits.update_feed_health(
            spark, export(flight_updates=[at_threshold, *[stale_overnight] * 3])
        ),
        [(date(2018, 1, 11), 1, 0, 0, 3600), (date(2018, 1, 12), 1, 2, 1, 3601)],
    )
