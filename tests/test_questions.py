"""Test the predefined analytical queries against hand-computed results."""

from __future__ import annotations

import pytest

from skytally.questions import fleet, flights, network, sales
from skytally.questions.sheet import answer_sheet, compute_answers
from skytally.views.rankings import longest_flights
from tests.airlines import (
    aircraft,
    airport,
    boarding_pass,
    flight,
    leg,
    small_airline,
    ticket,
)
from tests.support import assert_rows, collect_rows

EXPECTED_RESULTS = [
    (network.multi_airport_cities, {}, [("Moscow", 2)]),
    (network.airports_by_world_part, {}, [("Europe", 3), ("Asia", 1)]),
    (network.city_arrivals_in_year, {}, [(0,)]),
    (network.city_arrivals_in_year, {"city": "Moscow", "year": 2016}, [(1,)]),
    (network.city_season_departures, {}, [(2,)]),
    (network.city_season_departures, {"months": [8]}, [(1,)]),
    (network.city_cancellations, {}, [(1,)]),
    (network.departures_not_to_city, {}, [(1,)]),
    (flights.status_count, {}, [(3,)]),
    (flights.arrivals_in_period, {}, [(1,)]),
    (flights.arrivals_in_period, {"start": "6.12.2016", "end": "11.1.2017"}, [(2,)]),
    (flights.most_delayed_flight, {"k": 2}, [(2,), (1,)]),
    (flights.first_departure_date, {}, [("05.12.2016",)]),
    (flights.longest_flight_minutes, {}, [(60,)]),
    (flights.longest_scheduled_route, {}, [("AAA - DDD",)]),
    (flights.mean_flight_minutes, {}, [(101,)]),
    (fleet.model_seat_count, {"model": "Boeing 737-300"}, [(6,)]),
    (fleet.largest_cabin, {}, [("Economy", 3)]),
    (fleet.largest_model_from_city, {}, [("Boeing 737-300",)]),
]


@pytest.fixture
def small_with(export):
    def build_source(**extra_rows):
        tables = small_airline()
        return export(
            **tables
            | {name: tables.get(name, []) + rows for name, rows in extra_rows.items()}
        )

    return build_source


@pytest.mark.parametrize(("question", "parameters", "expected"), EXPECTED_RESULTS)
def test_questions_return_expected_results(
    spark, small, question, parameters, expected
):
    assert collect_rows(question(spark, small, **parameters)) == expected


def test_period_excludes_arrivals_after_start_of_end_date(spark, small_with):
    source = small_with(
        flights=[flight(7, actual_arrival="2017-09-01 00:00:00.000001")]
    )
    assert collect_rows(flights.arrivals_in_period(spark, source)) == [(1,)]


def test_null_delay_ranks_first(spark, small_with):
    source = small_with(flights=[flight(7, actual_arrival=None)])
    assert collect_rows(flights.most_delayed_flight(spark, source)) == [(7,)]


def test_delay_ties_are_broken_by_lowest_flight_id(spark, small_with):
    source = small_with(flights=[small_airline()["flights"][1] | {"flight_id": 0}])
    assert collect_rows(flights.most_delayed_flight(spark, source)) == [(0,)]


def test_negative_mean_is_rounded_down(spark, export):
    source = export(flights=[flight(1, minutes=-1565), flight(2, minutes=0)])
    assert collect_rows(flights.mean_flight_minutes(spark, source)) == [(-63,)]


def test_null_destination_is_counted_only_if_no_airport_is_excluded(spark, small_with):
    source = small_with(flights=[flight(7, ("AAA", None)), flight(8, ("AAA", "ZZZ"))])
    assert collect_rows(network.departures_not_to_city(spark, source)) == [(2,)]
    assert collect_rows(
        network.departures_not_to_city(spark, source, excluded="Atlantis")
    ) == [(8,)]


def test_null_code_among_excluded_airports_excludes_all_departures(spark, small_with):
    source = small_with(airports=[airport(None, "Moscow")])
    assert collect_rows(network.departures_not_to_city(spark, source)) == [(0,)]


def test_aircraft_family_uses_last_case_sensitive_match(spark, small_with):
    source = small_with(
        aircrafts=[aircraft("A", "Boeing\nAirbus X"), aircraft("B", "boeing 1")]
    )
    expected = [("Airbus", 2), ("Boeing", 1), ("Sukhoi Superjet", 1)]
    assert_rows(fleet.models_by_family(spark, source), expected)


def test_duplicate_legs_and_passes_fan_out_passenger_seats(spark, export):
    source = export(
        tickets=[ticket("T1", "me"), ticket("T2", "ME")],
        ticket_flights=[leg("T1", 1), leg("T1", 1), leg("T1", 2), leg("T2", 1)],
        boarding_passes=[
            *[boarding_pass("T1", 1, "4C")] * 2,
            boarding_pass("T1", 3, "5C"),
            boarding_pass("T2", 1, "6C"),
        ],
    )
    assert (
        collect_rows(sales.passenger_seats(spark, source, passenger_id="me"))
        == [("4C",)] * 4
    )


def test_questions_can_be_selected_by_id(spark, small):
    assert collect_rows(answer_sheet(spark, small, only="q14")) == [
        ("q14", "Economy|3")
    ]
    answers = compute_answers(spark, small, only=["q01", "q15"])
    assert [df.columns for df in answers.values()] == [["city", "cnt"], ["min_amount"]]
    with pytest.raises(ValueError, match="q99"):
        compute_answers(spark, small, only="q99")


def test_null_duration_ranks_first(spark, export):
    flights = [
        flight(1, minutes=60),
        flight(2, minutes=90),
        flight(3, status="Scheduled"),
    ]
    ranked_df = longest_flights(
        spark, export(flights=[*flights, flight(4, minutes=90)]), k=3
    )
    assert collect_rows(ranked_df.select("flight_id", "actual_seconds")) == [
        (3, None),
        (2, 5400),
        (4, 5400),
    ]
