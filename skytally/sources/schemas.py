"""Declared schemas of the airline's tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()
ROUBLES = DecimalType(10, 2)


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


FLIGHT_DETAILS = {
    "departure_airport": TEXT,
    "arrival_airport": TEXT,
    "aircraft_code": TEXT,
    "status": TEXT,
    "scheduled_departure": TIME,
    "scheduled_arrival": TIME,
    "actual_departure": TIME,
    "actual_arrival": TIME,
}

SCHEMAS = {
    "airports": _build_schema(
        airport_code=TEXT,
        city=TEXT,
        latitude=DoubleType(),
        longitude=DoubleType(),
        timezone=TEXT,
    ),
    "aircrafts": _build_schema(aircraft_code=TEXT, model=TEXT, range=IntegerType()),
    "seats": _build_schema(aircraft_code=TEXT, seat_no=TEXT, fare_conditions=TEXT),
    "flights": _build_schema(flight_id=LongType(), **FLIGHT_DETAILS),
    "bookings": _build_schema(book_ref=TEXT, book_date=TIME, total_amount=ROUBLES),
    "tickets": _build_schema(
        ticket_no=TEXT, book_ref=TEXT, passenger_id=TEXT, issued_on=TEXT, remarks=TEXT
    ),
    "ticket_flights": _build_schema(
        ticket_no=TEXT, flight_id=LongType(), fare_conditions=TEXT, amount=ROUBLES
    ),
    "boarding_passes": _build_schema(
        ticket_no=TEXT, flight_id=LongType(), seat_no=TEXT
    ),
    "flight_updates": _build_schema(
        update_id=LongType(),
        flight_id=LongType(),
        updated_at=TIME,
        received_at=TIME,
        is_deleted=BooleanType(),
        **FLIGHT_DETAILS,
    ),
}

# Tables in a database snapshot; ``flight_updates`` is the CDC feed of later changes.
SNAPSHOT_TABLES = tuple(name for name in SCHEMAS if name != "flight_updates")


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise :class:`SchemaError` listing all missing or mistyped columns. Ignore extra columns."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"{table}.{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"{table}.{field.name} is {actual_types[field.name].simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
