"""Questions about aircraft types and their seats."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.text import last_keyword
from skytally.operators.ranking import value_counts
from skytally.plans.fleet import FAMILIES, with_aircraft
from skytally.plans.flights import HOME_CITY, filter_by_departure_city
from skytally.sources.tables import Source, Tables


def model_seat_count(
    spark: SparkSession, source: Source, *, model: str = "Boeing 777-300"
) -> DataFrame:
    """Count the seats across all aircraft types with the given model name."""
    tables = Tables(spark, source)
    aircraft = tables.aircrafts.filter(F.col("model") == model)
    return tables.seats.join(aircraft, "aircraft_code", "left_semi").agg(
        F.count("*").alias("cnt")
    )


def models_by_family(
    spark: SparkSession, source: Source, *, families: Collection[str] = FAMILIES
) -> DataFrame:
    """Count aircraft types per family, using the last match if a model name has several."""
    family = last_keyword("model", families).alias("aircraft_model")
    matched_models = Tables(spark, source).aircrafts.select(family).dropna()
    return matched_models.groupBy("aircraft_model").agg(F.count("*").alias("cnt"))


def largest_cabin(
    spark: SparkSession, source: Source, *, aircraft_code: str = "SU9", k: int = 1
) -> DataFrame:
    """Return the top ``k`` fare classes by seat count for an aircraft type."""
    seats = Tables(spark, source).seats.filter(F.col("aircraft_code") == aircraft_code)
    return value_counts(seats, "fare_conditions", "cnt").limit(k)


def largest_model_from_city(
    spark: SparkSession, source: Source, *, city: str = HOME_CITY
) -> DataFrame:
    """Return the model with the most seats among the city's departures, even cancelled ones."""
    tables = Tables(spark, source)
    fleet = (
        filter_by_departure_city(tables.flights, tables.airports, city)
        .select("aircraft_code")
        .distinct()
    )
    return (
        with_aircraft(fleet, tables.aircrafts, tables.seats)
        .orderBy(F.desc("seats"), F.asc_nulls_last("model"))
        .select("model")
        .limit(1)
    )
