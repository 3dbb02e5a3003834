"""Seat capacity by aircraft type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ECONOMY = "Economy"
COMFORT = "Comfort"
BUSINESS = "Business"
FARE_CLASSES = (ECONOMY, COMFORT, BUSINESS)

# Fare classes that have their own report columns, keyed by column suffix.
REPORTED_CLASSES = {"economy": ECONOMY, "business": BUSINESS}

FAMILIES = ("Boeing", "Sukhoi Superjet", "Airbus")


def is_fare_class(fare_class: str) -> Column:
    return F.col("fare_conditions") == fare_class


def count_seats_per_type(seats: DataFrame) -> DataFrame:
    """Count ``seats``, ``seats_economy`` and ``seats_business`` for each type with a seat map."""
    class_counts = [
        F.count_if(is_fare_class(name)).alias(f"seats_{suffix}")
        for suffix, name in REPORTED_CLASSES.items()
    ]
    return seats.groupBy("aircraft_code").agg(
        F.count("*").alias("seats"), *class_counts
    )


def count_seats_per_cabin(seats: DataFrame) -> DataFrame:
    """Count ``seats`` per aircraft type and fare class, ignoring unknown classes."""
    cabins = seats.filter(F.col("fare_conditions").isin(*FARE_CLASSES))
    return cabins.groupBy("aircraft_code", "fare_conditions").agg(
        F.count("*").alias("seats")
    )


def can_carry(
    aircraft: Column, business_passengers: Column, other_passengers: Column
) -> Column:
    """Check whether a type has the range for ``route_length`` and enough seats in each cabin.

    ``aircraft`` is a struct with ``range``, ``seats_business`` and ``seats_economy``. All
    ``other_passengers`` are seated in Economy.
    """
    return (
        (F.col("route_length") <= aircraft["range"])
        & (business_passengers <= aircraft["seats_business"])
        & (other_passengers <= aircraft["seats_economy"])
    )


def with_aircraft(df: DataFrame, aircrafts: DataFrame, seats: DataFrame) -> DataFrame:
    """Add model, range and seat counts, dropping rows whose type is unknown or has no seats."""
    return df.join(aircrafts, "aircraft_code").join(
        count_seats_per_type(seats), "aircraft_code"
    )
