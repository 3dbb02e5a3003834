"""Test the passenger jobs against hand-computed results. Document numbers are synthetic."""

from __future__ import annotations

from datetime import date
from unittest import mock

import pytest

from skytally.operators import partitions
from skytally.passengers import value
from skytally.passengers.boarding import flight_manifests, overbooking_allowance
from skytally.passengers.itineraries import missed_connections
from skytally.passengers.value import passenger_retention, passenger_value_ranking
from skytally.sources.stored import StoredTable
from skytally.sources.tables import Tables
from skytally.warehouse import retention
from skytally.warehouse.retention import (
    RetainedPersonalDataError,
    expire_passenger_data,
)
from tests.airlines import at, boarding_pass, booking, cabin_seats, flight, leg, ticket
from tests.support import (
    INITIAL_PARTITIONS_SETTING,
    NO_BROADCAST_SETTINGS,
    SMALL_PARTITION_SETTINGS,
    assert_rows,
    get_physical_plan,
    session_settings,
    get_shuffled_columns,
)

JANUARY = date(2017, 1, 1)
FEBRUARY = date(2017, 2, 1)
UNKNOWN_PASSENGER_ID = "0000 000000"


def test_manifests_are_numbered_in_code_point_order_partitioned_by_month_and_overwritten(
    spark, export, small, tmp_path
):
    source = export(
        flights=[
            flight(1, leaves="2017-01-31 23:59"),
            flight(2, leaves="2017-02-01", status=None),
        ],
        tickets=[ticket("a", "P1"), ticket("B", None)],
        ticket_flights=[
            leg("a", 1),
            leg("a", 1),
            leg("B", 1, None),
            leg("9", 1),
            leg("a", 2),
        ]
        + [leg("a", 3)],
        boarding_passes=[
            *[boarding_pass("a", 2, "7C")] * 2,
            boarding_pass("B", 1, None),
        ]
        + [boarding_pass("B", 2)],
    )
    flight_manifests(spark, small, target=tmp_path)
    assert_rows(
        flight_manifests(spark, source, target=tmp_path),
        [
            (1, "9", 1, JANUARY, None, "Economy", False, None),
            (1, "B", 2, JANUARY, None, None, True, None),
            (1, "a", 3, JANUARY, "P1", "Economy", False, None),
            (2, "a", 1, FEBRUARY, "P1", "Economy", True, "7C"),
        ],
    )
    partition_dirs = StoredTable(spark, tmp_path / "manifests").current.folders
    assert [path.split("/")[1] for path in partition_dirs] == [
        "month=2017-01-01",
        "month=2017-02-01",
    ]


def test_overbooking_uses_lower_confidence_bound_of_no_show_rate(spark, export):
    # 20 no-shows in 100 give a lower confidence bound of 14.2%. Selling 109 tickets then fits
    # 100 seats: 109 * 0.858 + 1.645 * sqrt(109 * 0.142 * 0.858) = 99.5.
    source = export(
        flights=[flight(1), flight(2, ("AAA", "CCC"))],
        seats=cabin_seats("733", "Economy", 100),
        ticket_flights=[
            *(leg(f"T{n}", 1) for n in range(100)),
            leg("T1", 2),
            leg("T2", 2),
        ],
        boarding_passes=[boarding_pass(f"T{n}", 1) for n in range(80)],
    )
    assert_rows(
        overbooking_allowance(spark, source),
        [
            ("AAA", "BBB", "733", "Economy", 100, 100, 0.2, 0.1425, 9),
            ("AAA", "CCC", "733", "Economy", 100, 2, 1.0, 0.0, 0),
        ],
        tolerance=1e-6,
    )


def test_missed_connections_at_layover_boundaries(spark, export):
    def make_connection(flight_id, departure, **overrides):
        return flight(flight_id, ("BBB", "CCC"), departure, **overrides)

    flights = [
        flight(1, leaves="2017-01-31 22:00", minutes=60),
        make_connection(2, "2017-01-31 23:00"),
        make_connection(3, "2017-01-31 23:30"),
        make_connection(
            4,
            "2017-02-01 23:00",
            status="Cancelled",
            actual_departure="2017-01-31 23:10",
        ),
        make_connection(5, "2017-01-31 23:10", status=None),
        make_connection(6, "2017-02-01 23:00:01"),
        make_connection(7, "2017-01-31 22:59:59"),
        flight(8, ("bbb", "CCC"), "2017-01-31 23:10"),
    ]
    legs = [
        leg(f"T{onward_id}", flight_id)
        for onward_id in range(2, 9)
        for flight_id in (1, onward_id, onward_id)
    ]
    source = export(flights=flights, ticket_flights=legs)
    assert_rows(missed_connections(spark, source), [("BBB", JANUARY, 4, 1, 1)])


def test_passengers_with_equal_spend_have_same_rank_and_cumulative_share(spark, export):
    passenger_by_ticket = {
        "a1": "A",
        "a2": "A",
        "b": "B",
        "c": "C",
        "d": "D",
        "x": UNKNOWN_PASSENGER_ID,
        "y": None,
    }
    source = export(
        flights=[
            flight(1, ("AAA", "bbb")),
            flight(2, ("AAA", "CCC"), "2017-03-01 10:00"),
            flight(3, ("AAA", None)),
            flight(4, status="Departed"),
        ],
        tickets=[ticket(*item) for item in passenger_by_ticket.items()],
        ticket_flights=[
            *(
                leg(ticket_no, 1, amount=200)
                for ticket_no in ("a1", "a1", "c", "x", "y")
            ),
            leg("a2", 2, amount=200),
            leg("b", 1, amount=400),
            leg("c", 4, amount=9000),
            leg("d", 3, amount=None),
        ],
    )
    default_departure = at("2017-01-10 10:00")
    assert_rows(
        passenger_value_ranking(spark, source),
        [
            ("A", 2, 400, at("2017-03-01 10:00"), "CCC", 1, 0.8),
            ("B", 1, 400, default_departure, "bbb", 1, 0.8),
            ("C", 1, 200, default_departure, "bbb", 3, 1.0),
            ("D", 1, 0, default_departure, None, 4, 1.0),
        ],
    )


def test_profiles_shuffle_legs_by_passenger_once(spark, small):
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        shuffles = get_shuffled_columns(value._profiles(Tables(spark, small)))
    leg_shuffles = [
        columns for columns in shuffles if columns != {"ticket_no", "passenger_id"}
    ]
    assert len(shuffles) == 5
    assert sum("passenger_id" in columns for columns in leg_shuffles) == 1


def test_profile_partition_count_scales_with_leg_count(spark, export, monkeypatch):
    source = export(ticket_flights=[leg("T", flight_id) for flight_id in range(10)])
    original_profiles = value._profiles
    partition_counts = []

    def spy_on_profiles(tables):
        partition_counts.append(spark.conf.get(INITIAL_PARTITIONS_SETTING, None))
        return original_profiles(tables)

    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 2)
    monkeypatch.setattr(value, "_profiles", spy_on_profiles)
    assert passenger_value_ranking(spark, source).isEmpty()
    assert (partition_counts, spark.conf.get(INITIAL_PARTITIONS_SETTING, None)) == (
        ["5"],
        None,
    )


@pytest.mark.parametrize(
    "settings", [{}, SMALL_PARTITION_SETTINGS], ids=["even", "oversized"]
)
def test_top_destination_ignores_nulls_and_duplicates_and_breaks_ties(
    spark, export, settings
):
    destinations = {
        1: None,
        2: None,
        3: "b",
        4: "b",
        5: "a",
        6: "\U0001f600",
        7: "\uff5e",
        8: "",
    }
    trips = {
        "often": [1, 2, 3, 4, *[5] * 20],
        "tied": [6, 7],
        "blank": [1, 2, 8],
        "": [1, 9, None],
    }
    source = export(
        flights=[
            flight(flight_id, ("AAA", code)) for flight_id, code in destinations.items()
        ],
        tickets=[
            *(ticket(f"T{passenger}", passenger) for passenger in trips),
            ticket(None, "often"),
        ],
        ticket_flights=[
            *(
                leg(f"T{passenger}", flight_id)
                for passenger, flight_ids in trips.items()
                for flight_id in flight_ids
            ),
            leg(None, 3),
        ],
    )
    with session_settings(spark, settings):
        ranking_df = passenger_value_ranking(spark, source)
        assert_rows(
            ranking_df.select(
                "passenger_id", "legs", "spend", "top_destination", "spend_rank"
            ),
            [
                ("often", 5, 500, "b", 1),
                ("blank", 3, 300, "", 2),
                ("tied", 2, 200, "\uff5e", 3),
                ("", 1, 100, None, 4),
            ],
        )


def test_cohort_counts_each_passenger_once_per_month(spark, export):
    book_dates = {
        "dec": "2016-12-31 23:59",
        "jan": "2017-01-01",
        "feb": "2017-02-28",
        "undated": None,
    }
    purchases = [
        ("A", "dec"),
        ("A", "feb"),
        ("A", "feb"),
        ("B", "dec"),
        ("B", "undated"),
    ]
    purchases += [("C", "jan"), (UNKNOWN_PASSENGER_ID, "jan"), (None, "jan")]
    source = export(
        bookings=[booking(*item) for item in book_dates.items()],
        tickets=[ticket(f"T{i}", *purchase) for i, purchase in enumerate(purchases)],
    )
    december = date(2016, 12, 1)
    assert_rows(
        passenger_retention(spark, source),
        [(december, 0, 2, 1.0), (december, 2, 1, 0.5), (JANUARY, 0, 1, 1.0)],
    )


def test_expiry_applies_per_passenger_and_raises_if_personal_data_is_retained(
    spark, export, tmp_path
):
    old = at("2017-06-30 23:59:59")
    new = at("2017-07-01")
    source = export(
        bookings=[booking("old", old)],
        flights=[flight(1, leaves=new, status="Cancelled")],
        tickets=[
            ticket("1", "GONE", None, remarks="note"),
            ticket("2", "GONE", "old", "1.1.2017", "note"),
            ticket("3", "BACK", "old", remarks="note"),
            ticket("4", "BACK"),
            ticket("5", UNKNOWN_PASSENGER_ID, "old", remarks="note"),
            ticket("6", UNKNOWN_PASSENGER_ID),
            ticket("7", "IDLE", "unknown", remarks="note"),
        ],
        ticket_flights=[leg("4", 1), leg("4", 1), leg("6", 1), leg("7", 9)],
    )
    expected = [
        ("1", None, "X-1", None, None, old, True),
        ("2", "old", "X-1", "1.1.2017", None, old, True),
        ("3", "old", "BACK", None, "note", new, False),
        ("4", None, "BACK", None, None, new, False),
        ("5", "old", UNKNOWN_PASSENGER_ID, None, None, old, True),
        ("6", None, UNKNOWN_PASSENGER_ID, None, None, new, False),
        ("7", "unknown", "IDLE", None, "note", None, False),
    ]
    for _ in range(2):
        assert_rows(expire_passenger_data(spark, source, target=tmp_path), expected)
    with pytest.raises(RetainedPersonalDataError):
        expire_passenger_data(spark, source, target=tmp_path, cut_off="2018-01-01")


def test_expiry_stages_only_passengers_and_joins_them_directly_to_tickets(
    spark, small, tmp_path
):
    with (
        session_settings(spark, NO_BROADCAST_SETTINGS),
        mock.patch.object(retention, "staged", wraps=retention.staged) as mock_staged,
        mock.patch.object(
            StoredTable, "replace", autospec=True, side_effect=StoredTable.replace
        ) as mock_replace,
    ):
        expire_passenger_data(spark, small, target=tmp_path)
        plan = get_physical_plan(mock_replace.call_args.args[1])
    assert mock_staged.call_count == 1
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 2)


def test_tickets_without_passenger_id_expire_independently(spark, export):
    old, new = at("2017-01-01"), at("2017-08-01")
    source = export(
        bookings=[booking("old", old), booking("new", new), booking("undated", None)],
        tickets=[
            ticket("1", None, "old", remarks="note"),
            ticket("2", None, "new", remarks="note"),
            ticket("3", None, "undated", remarks="note"),
            ticket("", None, "new"),
            ticket("4", "", "old"),
            ticket("5", "", None),
            ticket("6", "2", "old"),
            ticket("7", "KEPT", "old"),
            ticket(None, "KEPT", "new"),
            ticket(None, UNKNOWN_PASSENGER_ID, "new"),
            ticket("8", UNKNOWN_PASSENGER_ID, "old"),
        ],
        flights=[flight(1, leaves=new)],
        ticket_flights=[*[leg("2", 1)] * 2, leg(None, 1), leg("1", None)],
    )
    assert_rows(
        expire_passenger_data(spark, source),
        [
            ("1", "old", None, None, None, old, True),
            ("2", "new", None, None, "note", new, False),
            ("3", "undated", None, None, "note", None, False),
            ("", "new", None, None, None, new, False),
            ("4", "old", "X-4", None, None, old, True),
            ("5", None, "X-4", None, None, old, True),
            ("6", "old", "X-6", None, None, old, True),
            ("7", "old", "KEPT", None, None, new, False),
            ("8", "old", UNKNOWN_PASSENGER_ID, None, None, old, True),
        ],
    )
