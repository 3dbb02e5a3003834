"""Test revenue totals, break-even load factors and the ledger against hand-computed values."""

from __future__ import annotations

import math
from datetime import date
from unittest import mock

import pytest

from skytally.operators import partitions
from skytally.plans.fuel import FuelModel
from skytally.profitability.fares import revenue_rollup
from skytally.profitability.margins import break_even_loads
from skytally.report.economics import aircraft_profile
from skytally.sources.tables import Tables
from skytally.warehouse import ledger
from tests.airlines import (
    aircraft,
    airport,
    boarding_pass,
    booking,
    cabin_seats,
    flight,
    leg,
    ticket,
)
from tests.support import (
    INITIAL_PARTITIONS_SETTING,
    NO_BROADCAST_SETTINGS,
    assert_rows,
    session_settings,
    get_shuffled_columns,
    stored,
)


def test_rollup_level_distinguishes_null_keys_from_subtotals(spark, export):
    source = export(
        airports=[
            airport("AAA", "Anapa", timezone="/Europe/Moscow"),
            airport("BBB", None, 0, 0, "/"),
        ],
        flights=[
            flight(1),
            flight(2, ("BBB", "AAA"), status="Scheduled"),
            flight(3, status="Cancelled"),
            flight(4, status=None),
            flight(5, ("ZZZ", "AAA")),
        ],
        ticket_flights=[
            *(leg("T1", flight_id) for flight_id in (1, 1, 3, 4, 5)),
            leg("T2", 1, None, 50),
            leg("T3", 2, amount=None),
        ],
    )
    assert_rows(
        revenue_rollup(spark, source),
        [
            (4, "Europe", "Anapa", 2017, "Economy", 2, 1, 200),
            (4, "Europe", "Anapa", 2017, None, 1, 1, 50),
            (3, "Europe", "Anapa", 2017, None, 3, 1, 250),
            (2, "Europe", "Anapa", None, None, 3, 1, 250),
            (1, "Europe", None, None, None, 3, 1, 250),
            (4, None, None, 2017, "Economy", 1, 1, 0),
            (3, None, None, 2017, None, 1, 1, 0),
            (2, None, None, None, None, 1, 1, 0),
            (1, None, None, None, None, 1, 1, 0),
            (0, None, None, None, None, 4, 2, 250),
        ],
    )


def test_aircraft_profile_has_one_row_per_known_type_with_seats(spark, export):
    codes = ["733", "733", "SU9", "319", "BARE", "ZZZ", None]
    source = export(
        airports=[airport("AAA", "Anapa")],
        aircrafts=[
            aircraft("733", "B"),
            aircraft("SU9", None, None),
            aircraft("319", "A"),
        ]
        + [aircraft("BARE", "no seats"), aircraft("773", "summer")],
        seats=[
            *cabin_seats("733", "Economy", 4),
            *cabin_seats("733", "Business", 2, "B"),
            *cabin_seats("SU9", "economy", 3),
            *(
                seat
                for code in ("319", "773", "ZZZ")
                for seat in cabin_seats(code, "Economy", 1)
            ),
        ],
        flights=[
            *(
                flight(flight_id, ("AAA", None), aircraft_code=code)
                for flight_id, code in enumerate(codes)
            ),
            flight(10, leaves="2017-03-01", aircraft_code="773"),
            flight(11, status=None, aircraft_code="773"),
        ],
    )
    assert_rows(
        aircraft_profile(spark, source),
        [
            ("733", "B", 3000, 31.2, 2600 / 807, 20102, 4, 2),
            ("SU9", None, None, 31.2, 1864 / 830 * 1.25, 15805, 0, 0),
            ("319", "A", 3000, 31.2, 0.0, 0, 1, 0),
        ],
    )


def test_break_even_load_divides_fuel_cost_by_mean_fare_and_seats(spark, export):
    # Fuel costs 1,000 roubles per 100 km flight, so two of the four seats must sell at 500 each.
    fuel_model = FuelModel(roubles_per_kg=1, litres_per_kg=1, litres_per_km={"733": 10})
    source = export(
        airports=[
            airport("AAA", "A"),
            airport("BBB", "B", 0, math.degrees(100 / 6382.795)),
        ],
        seats=cabin_seats("733", "Economy", 4),
        flights=[flight(1), flight(2), flight(3, leaves="2017-07-01")],
        ticket_flights=[leg("T1", 1, amount=500)],
    )
    assert_rows(
        break_even_loads(spark, source, fuel=fuel_model),
        [
            ("AAA", "BBB", "733", True, 2, 0.125, 0.5),
            ("AAA", "BBB", "733", False, 1, 0.0, None),
        ],
    )


@pytest.fixture(scope="module")
def books(export) -> str:
    book_dates = {"jan": "2017-01-31 23:59", "apr": "2017-04-01", "undated": None}
    statuses = {1: "Departed", 2: "Cancelled", 3: None}
    return export(
        bookings=[booking(*ref_and_date) for ref_and_date in book_dates.items()],
        tickets=[ticket(ref, book_ref=ref) for ref in [*book_dates, "unbooked"]],
        flights=[
            flight(n, (None, "B"), "2017-03-05", status=status)
            for n, status in statuses.items()
        ],
        ticket_flights=[
            *[leg("jan", 1, amount=100)] * 2,
            leg("jan", 2, amount=20),
            leg("jan", 3, amount=3),
            leg("apr", 1, amount=-7),
            leg("apr", 2, amount=None),
            leg("apr", 9),
            *(leg(ticket_no, 1) for ticket_no in ("undated", "unbooked", "unknown")),
        ],
        boarding_passes=[boarding_pass("jan", 1, None)] * 2,
    )


def test_ledger_carries_balances_through_inactive_months_and_is_idempotent(
    spark, books, tmp_path
):
    ledger.close_revenue_ledger(spark, books, target=tmp_path)
    assert_rows(
        ledger.close_revenue_ledger(spark, books, target=tmp_path),
        [
            (None, date(2017, 1, 1), 0, 123, 0, 0, 0, 123),
            (None, date(2017, 2, 1), 123, 0, 0, 0, 0, 123),
            (None, date(2017, 3, 1), 123, 0, 100, 0, 20, 3),
            (None, date(2017, 4, 1), 3, -7, 0, -7, 0, 3),
        ],
    )
    assert stored(spark, tmp_path / "revenue_journal").count() == 4 + 3
    assert_rows(
        stored(spark, tmp_path / "unposted_legs").select("ticket_no", "reason"),
        [
            ("apr", "no_amount"),
            ("apr", "no_flight"),
            ("unknown", "no_ticket"),
            ("unbooked", "no_booking"),
            ("undated", "no_book_date"),
        ],
    )


@pytest.mark.parametrize(("own", "used"), [("1g", str(16 << 20)), ("64KB", "64KB")])
def test_ledger_sizes_shuffle_partitions_by_row_count_and_restores_config(
    spark, books, monkeypatch, own, used
):
    size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    original_entries = ledger._entries
    captured = []

    def get_settings():
        return spark.conf.get(INITIAL_PARTITIONS_SETTING, None), spark.conf.get(
            size_key
        )

    def entries_spy(legs_df):
        captured.append(get_settings())
        return original_entries(legs_df)

    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 2)
    monkeypatch.setattr(ledger, "_entries", entries_spy)
    with session_settings(spark, {size_key: own}):
        assert ledger.close_revenue_ledger(spark, books).count() == 4
        assert get_settings() == (None, own)
    assert captured == [("6", used)]


@pytest.mark.parametrize(("own", "used"), [("128m", str(8 << 20)), ("1m", "1m")])
def test_ledger_caps_input_split_size_and_restores_config(
    spark, books, monkeypatch, own, used
):
    size_key = "spark.sql.files.maxPartitionBytes"
    captured = []

    def make_spy(func):
        def spy(data):
            captured.append(spark.conf.get(size_key))
            return func(data)

        return spy

    monkeypatch.setattr(ledger, "_classified_legs", make_spy(ledger._classified_legs))
    monkeypatch.setattr(ledger, "_entries", make_spy(ledger._entries))
    with session_settings(spark, {size_key: own}):
        assert ledger.close_revenue_ledger(spark, books).count() == 4
        assert spark.conf.get(size_key) == own
    assert captured == [used, used]


def test_leg_shuffle_adds_only_booking_month_and_flag(spark, books):
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        shuffles = get_shuffled_columns(ledger._classified_legs(Tables(spark, books)))
    leg_columns = {"ticket_no", "flight_id", "fare_conditions", "amount", "boarded"}
    extra_columns = [
        columns - leg_columns for columns in shuffles if columns > leg_columns
    ]
    assert extra_columns == [{"has_booking", "sold_in"}]


def test_unposted_leg_reports_first_failed_check(spark, export, tmp_path):
    source = export(
        bookings=[booking("undated", None)],
        tickets=[ticket("loose", book_ref=None), ticket("undated", book_ref="undated")],
        flights=[flight(1)],
        ticket_flights=[
            *[leg("loose", 1)] * 2,
            leg("loose", 9),
            leg("undated", 1),
            leg("unknown", 9, amount=None),
        ],
    )
    assert ledger.close_revenue_ledger(spark, source, target=tmp_path).isEmpty()
    assert_rows(
        stored(spark, tmp_path / "unposted_legs").select("ticket_no", "reason"),
        [
            ("loose", "no_booking"),
            ("loose", "no_flight"),
            ("undated", "no_book_date"),
            ("unknown", "no_amount"),
        ],
    )


def test_missing_journal_entries_raise_unbalanced_ledger_error(spark, books):
    original_entries = ledger._entries
    drop_flown_patch = mock.patch.object(
        ledger,
        "_entries",
        lambda legs_df: original_entries(legs_df).filter("kind != 'flown'"),
    )
    with drop_flown_patch, pytest.raises(
        ledger.UnbalancedLedgerError, match="off by 100"
    ):
        ledger.close_revenue_ledger(spark, books)
