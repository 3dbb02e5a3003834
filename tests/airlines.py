"""Small airline test datasets. All data, including passenger document numbers, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skytally.sources.schemas import SCHEMAS


def at(value: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def roubles(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def airport(code, city, latitude=0.0, longitude=0.0, timezone="Europe/Moscow") -> dict:
    return dict(
        airport_code=code,
        city=city,
        latitude=latitude,
        longitude=longitude,
        timezone=timezone,
    )


def aircraft(code, model, range_km=3000) -> dict:
    return dict(aircraft_code=code, model=model, range=range_km)


def cabin_seats(code, fare_class, seat_count, letter="A") -> list[dict]:
    return [
        dict(aircraft_code=code, seat_no=f"{row}{letter}", fare_conditions=fare_class)
        for row in range(1, seat_count + 1)
    ]


def flight(
    flight_id,
    route=("AAA", "BBB"),
    leaves="2017-01-10 10:00",
    minutes=90,
    status="Arrived",
    aircraft_code="733",
    **actual_times,
) -> dict:
    """Build a flight row. Arrived flights are on schedule unless overridden by ``actual_times``."""
    departure = at(leaves)
    arrival = departure + timedelta(minutes=minutes)
    has_arrived = status == "Arrived"
    return dict(
        flight_id=flight_id,
        departure_airport=route[0],
        arrival_airport=route[1],
        aircraft_code=aircraft_code,
        status=status,
        scheduled_departure=departure,
        scheduled_arrival=arrival,
        actual_departure=departure if has_arrived else None,
        actual_arrival=arrival if has_arrived else None,
    ) | {name: at(time) for name, time in actual_times.items()}


def update(
    update_id, changed_flight, updated_at, received_at=None, is_deleted=False
) -> dict:
    return changed_flight | dict(
        update_id=update_id,
        updated_at=at(updated_at),
        received_at=at(received_at or updated_at),
        is_deleted=is_deleted,
    )


def booking(book_ref, book_date, total=None) -> dict:
    return dict(book_ref=book_ref, book_date=at(book_date), total_amount=roubles(total))


def ticket(
    ticket_no, passenger_id=None, book_ref=None, issued_on=None, remarks=None
) -> dict:
    return dict(
        ticket_no=ticket_no,
        book_ref=book_ref,
        passenger_id=passenger_id,
        issued_on=issued_on,
        remarks=remarks,
    )


def leg(ticket_no, flight_id, fare_class="Economy", amount=100) -> dict:
    return dict(
        ticket_no=ticket_no,
        flight_id=flight_id,
        fare_conditions=fare_class,
        amount=roubles(amount),
    )


def boarding_pass(ticket_no, flight_id, seat_no="1A") -> dict:
    return dict(ticket_no=ticket_no, flight_id=flight_id, seat_no=seat_no)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as a folder with one file. Use :func:`append_table_file` to add more."""
    for table in SCHEMAS:
        append_table_file(folder, table, tables.get(table, []))
    return str(folder)


def append_table_file(folder: str | Path, table: str, rows: list[dict]) -> None:
    """Atomically append a Parquet file to an export table by renaming a temporary file."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    temp_path = table_dir / "_incoming"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), temp_path
    )
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet")


def small_airline() -> dict[str, list[dict]]:
    """Build a dataset of six flights from Anapa, small enough to verify every metric by hand."""
    return dict(
        airports=[
            airport("AAA", "Anapa", 0, 0),
            airport("BBB", "Moscow", 0, 1),
            airport("CCC", "Moscow", 1, 0),
            airport("DDD", "Omsk", 0, 2, "Asia/Omsk"),
        ],
        aircrafts=[
            aircraft("733", "Boeing 737-300", 3000),
            aircraft("SU9", "Sukhoi Superjet-100", 3500),
            aircraft("319", "Airbus A319-100", 4000),
        ],
        seats=[
            *cabin_seats("733", "Economy", 4),
            *cabin_seats("733", "Business", 2, "B"),
            *cabin_seats("SU9", "Economy", 3),
            *cabin_seats("SU9", "Business", 1, "B"),
            *cabin_seats("319", "Economy", 2),
        ],
        flights=[
            flight(
                1,
                actual_departure="2017-01-10 10:05",
                actual_arrival="2017-01-10 11:45:30",
            ),
            flight(
                2,
                ("AAA", "CCC"),
                "2016-12-05 08:00",
                60,
                aircraft_code="SU9",
                actual_arrival="2016-12-06 10:05",
            ),
            flight(3, ("AAA", "DDD"), "2017-02-01 09:00", 120, "Scheduled", "319"),
            flight(4, leaves="2017-01-11 10:00", status="Cancelled"),
            flight(5, leaves="2017-01-12 10:00"),
            flight(6, leaves="2017-08-31 22:30"),
        ],
        ticket_flights=[
            leg("T1", 1, "Economy", 100),
            leg("T2", 1, "Economy", 200),
            leg("T3", 1, "Business", 600),
            leg("T4", 1, "Comfort", 300),
            leg("T5", 2, "Economy", 150),
            leg("T6", 3, "Economy", 80),
            leg("T7", 4, "Economy", 50),
            leg("T8", 6, "Economy", 50),
        ],
    )


# Synthetic test data with deliberately malformed values.
MESSY_AIRPORTS = [
    airport("AAA", "Anapa", 45.0, 37.3),
    airport("AAB", "Anapa", 45.0, 37.3, "/Europe/Anapa"),
    airport("MOA", "Moscow", 55.9, 37.4),
    airport("MOB", "Moscow", 55.4, 37.9, "UTC"),
    airport("OMS", "Omsk", 54.9, 73.3, "Asia/Omsk"),
    airport("FAR", "Дальний", -45.0, -142.7, "Pacific/Far/Away"),
    airport("LOW", "anapa", 44.0, 179.9, "///"),
    airport("NOC", None, 50.0, 40.0, ""),
    airport("NAN", None, math.nan, 10.0, None),
    airport("INF", "", 10.0, math.inf, "asia/x"),
    airport("NUL", "Omsk ", None, None, "Asia/"),
]
MESSY_AIRCRAFTS = [
    aircraft("733", "Boeing 737-300", 1200),
    aircraft("SU9", "Sukhoi Superjet-100", 2500),
    aircraft("773", "Boeing 777-300", 11000),
    aircraft("77X", "Boeing 777-300", None),
    aircraft("MIX", "Boeing cabin\nAirbus wing\n", 100),
    aircraft("NON", None, 500),
    aircraft("FRT", "boeing freighter", 5000),
]
MESSY_SEATS = [
    *cabin_seats("733", "Economy", 6),
    *cabin_seats("733", "Business", 2, "B"),
    *cabin_seats("SU9", "Economy", 4),
    *cabin_seats("SU9", "Business", 1, "B"),
    *cabin_seats("SU9", None, 4, "C"),
    *cabin_seats("773", "Comfort", 3, "C"),
    *cabin_seats("773", "Economy", 7),
    *cabin_seats("77X", "economy", 2),
    *cabin_seats("NON", "Economy", 10),
    *cabin_seats("MIX", "Business", 3, "B"),
    *cabin_seats("GON", "Economy", 3),
]
MESSY_DAYS = [
    *("5.6.2017", " 05.06.2017 ", "29.02.2016", "01.01.1900", "31.12.9999", "1.1.2018"),
    *(
        "29.02.2017",
        "31.04.2017",
        "0.1.2017",
        "1.13.2017",
        "31.12.1899",
        "05.06.17",
        "2017-06-05",
    ),
    *(
        "05.06.2017\n",
        "\t05.06.2017",
        "05.06.2017 г.",
        "٠٥.٠٦.٢٠١٧",
        "005.06.2017",
        "",
        None,
    ),
]
# Dates around year boundaries, a daylight saving transition and the end of a reporting period.
MESSY_PERIODS = [at("2016-12-30"), at("2017-03-11"), at("2017-08-31"), at("2017-12-31")]


def messy_airline(seed: int, flight_count: int = 300) -> dict[str, list[dict]]:
    """Generate a small, dense dataset with nulls, duplicates, ties, orphaned keys and skew."""
    rng = random.Random(seed)
    flights = [_messy_flight(rng, number) for number in range(2, flight_count + 1)]
    flights.append(flight(1, ("AAA", "MOA"), "2017-12-31 12:00", status="Scheduled"))
    book_refs = [f"B{number:03d}" for number in range(flight_count)]
    passenger_ids = [f"P{number:03d}" for number in range(flight_count)]
    passenger_ids += ["F000 000001", "f000 000001", "0000 000000", "Я001", "", None] * 6
    tickets = [
        ticket(
            f"{number:013d}",
            rng.choice(passenger_ids),
            rng.choice([*book_refs, None, None, "GONE"]),
            rng.choice(MESSY_DAYS),
            rng.choice([None, None, "aisle", "MEAL", "x" * 5000 + "\npet", "médical"]),
        )
        for number in range(2 * flight_count)
    ]
    legs = _messy_legs(
        rng, [row["ticket_no"] for row in tickets] + ["GONE", "Я"], flights
    )
    seat_numbers = [
        "1A",
        "2A",
        "3A",
        "4A",
        "5A",
        "6A",
        "1B",
        "2B",
        "1C",
        "2C",
        "1a",
        "99Z",
        None,
    ]
    passes = [
        boarding_pass(row["ticket_no"], row["flight_id"], rng.choice(seat_numbers))
        for row in legs
        if rng.random() < 0.7
    ] + [boarding_pass("NOLEG", number, "3A") for number in (*range(2, 30), 9999)]
    ticket_amounts = {row["ticket_no"]: row["amount"] for row in legs}
    booking_amounts = {
        row["book_ref"]: ticket_amounts.get(row["ticket_no"]) for row in tickets
    }
    return dict(
        airports=MESSY_AIRPORTS,
        aircrafts=MESSY_AIRCRAFTS,
        seats=MESSY_SEATS,
        flights=flights,
        flight_updates=_with_duplicates(rng, _messy_updates(rng, flight_count)),
        bookings=[
            booking(
                ref,
                _randomly_null(rng, _messy_time(rng) - timedelta(days=14)),
                booking_amounts.get(ref),
            )
            for ref in book_refs
        ],
        tickets=tickets,
        ticket_flights=_with_duplicates(rng, legs),
        boarding_passes=_with_duplicates(rng, passes),
    )


def _randomly_null(rng: random.Random, value):
    return None if rng.random() < 0.06 else value


def _messy_time(rng: random.Random) -> datetime:
    return rng.choice(MESSY_PERIODS) + timedelta(minutes=15 * rng.randrange(4 * 60))


def _messy_flight(rng: random.Random, flight_id: int) -> dict:
    airport_codes = (
        [row["airport_code"] for row in MESSY_AIRPORTS]
        + ["AAA", "MOA"] * 8
        + ["XXX", None]
    )
    aircraft_codes = (
        [row["aircraft_code"] for row in MESSY_AIRCRAFTS]
        + ["733", "SU9"] * 5
        + ["GON", None]
    )
    statuses = (
        ["Arrived"] * 9
        + ["Cancelled", "Departed"] * 3
        + ["Scheduled", "cancelled", None]
    )
    delay_seconds = [
        0,
        0,
        -0.5,
        0.5,
        -301.7,
        900,
        900.5,
        901,
        1800,
        5400,
        -9000,
        94000,
        260000,
    ]
    row = flight(
        flight_id,
        (rng.choice(airport_codes), rng.choice(airport_codes)),
        _messy_time(rng),
        rng.choice([45, 60, 60, 120, 120, 180, 0, -75, 1565]),
        rng.choice(statuses),
        rng.choice(aircraft_codes),
    )
    for event in ("departure", "arrival"):
        actual_time = row[f"scheduled_{event}"] + timedelta(
            seconds=rng.choice(delay_seconds)
        )
        row[f"actual_{event}"] = _randomly_null(rng, actual_time)
    return row


def _messy_legs(
    rng: random.Random, ticket_numbers: list[str], flights: list[dict]
) -> list[dict]:
    fare_classes = ["Economy"] * 6 + [
        "Business",
        "Business",
        "Comfort",
        "economy",
        None,
    ]
    amounts = [1000, 1000, 3000, 3000.01, 9000, 45000.5, 999.99, 0, -1000, 900000, None]
    legs = []
    for ticket_no in ticket_numbers:
        itinerary = [rng.choice(flights)]
        for _ in range(rng.randrange(4)):
            connections = [
                row
                for row in flights
                if row["departure_airport"] == itinerary[-1]["arrival_airport"]
                and abs(
                    row["scheduled_departure"] - itinerary[-1]["scheduled_arrival"]
                ).days
                < 2
            ]
            itinerary.append(rng.choice(connections or flights))
        flight_ids = {row["flight_id"] for row in itinerary} | {
            rng.choice([1, 1, 1, 9999])
        }
        legs += [
            leg(ticket_no, flight_id, rng.choice(fare_classes), rng.choice(amounts))
            for flight_id in sorted(flight_ids)
            if rng.random() < 0.8
        ]
    return legs + [leg("EVERYWHERE", row["flight_id"]) for row in flights[::2]]


def _messy_updates(rng: random.Random, flight_count: int) -> list[dict]:
    flight_ids = [1] * 40 + rng.sample(range(2, flight_count + 30), flight_count // 3)
    updates = []
    for update_id in rng.sample(range(10 * flight_count), 2 * flight_count):
        updated_at = at("2018-03-10") + timedelta(minutes=30 * rng.randrange(150))
        lag = timedelta(seconds=rng.choice([0, 5, 60, 86400, 86400.5, 400000]))
        row = _messy_flight(rng, rng.choice(flight_ids))
        updates.append(
            update(update_id, row, updated_at, updated_at + lag, rng.random() < 0.1)
        )
    return updates


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 25
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates
