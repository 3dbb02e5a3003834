"""Questions about airports and about one city's traffic."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.text import world_part
from skytally.functions.times import WINTER_MONTHS
from skytally.operators.ranking import value_counts
from skytally.plans.flights import HOME_CITY, HUB_CITY
from skytally.questions import figures
from skytally.sources.tables import Source, Tables


def multi_airport_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cities with more than one airport. Airports with a null city form one group."""
    airport_counts = (
        Tables(spark, source).airports.groupBy("city").agg(F.count("*").alias("cnt"))
    )
    return airport_counts.filter(F.col("cnt") > 1)


def airports_by_world_part(spark: SparkSession, source: Source) -> DataFrame:
    """Count airports per time zone region, ordered by descending count."""
    regions = Tables(spark, source).airports.select(
        world_part("timezone").alias("w_part")
    )
    return value_counts(regions.dropna(), "w_part", "cnt")


def city_arrivals_in_year(
    spark: SparkSession,
    source: Source,
    *,
    city: str = HOME_CITY,
    year: int = figures.YEAR,
) -> DataFrame:
    """Count actual arrivals in the city during the year, regardless of flight status."""
    tables = Tables(spark, source)
    return figures.count_arrivals_in_year(tables.airports, city, year).of(
        tables.flights
    )


def city_season_departures(
    spark: SparkSession,
    source: Source,
    *,
    city: str = HOME_CITY,
    year: int = figures.YEAR,
    months: Collection[int] = WINTER_MONTHS,
) -> DataFrame:
    """Count actual departures from the city in the given months of one calendar year.

    Winter therefore includes December of the same year, not of the previous one.
    """
    tables = Tables(spark, source)
    return figures.count_departures_in_season(tables.airports, city, year, months).of(
        tables.flights
    )


def city_cancellations(
    spark: SparkSession, source: Source, *, city: str = HOME_CITY
) -> DataFrame:
    """Count cancelled departures from the city."""
    tables = Tables(spark, source)
    return figures.count_cancelled_departures(tables.airports, city).of(tables.flights)


def departures_not_to_city(
    spark: SparkSession,
    source: Source,
    *,
    city: str = HOME_CITY,
    excluded: str = HUB_CITY,
) -> DataFrame:
    """Count departures from the city to destinations outside the ``excluded`` city.

    A null destination could be in that city, so it is counted only if that city has no airport.
    """
    tables = Tables(spark, source)
    return figures.count_departures_excluding_destination(
        tables.airports, city, excluded
    ).of(tables.flights)
