"""Aircraft, fuel and fare metrics for individual flights and legs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.amounts import ratio
from skytally.functions.text import last_keyword
from skytally.plans.fleet import FAMILIES
from skytally.plans.flights import with_known_route_length
from skytally.plans.fuel import DEFAULT_FUEL_MODEL, FuelModel
from skytally.sources.tables import Source, Tables


def flight_families(
    spark: SparkSession, source: Source, *, families: Collection[str] = FAMILIES
) -> DataFrame:
    """Return each flight's aircraft family, falling back to the model name if no family matches."""
    tables = Tables(spark, source)
    family = F.coalesce(last_keyword("model", families), "model").alias("family")
    aircraft_types = tables.aircrafts.select("aircraft_code", family)
    return tables.flights.join(aircraft_types, "aircraft_code").select(
        "flight_id", "family"
    )


def flight_fuel_prices(
    spark: SparkSession, source: Source, *, fuel: FuelModel = DEFAULT_FUEL_MODEL
) -> DataFrame:
    """Return each flight's planned fuel price per litre, for reconciliation with fuel invoices."""
    return Tables(spark, source).flights.select(
        "flight_id",
        "departure_airport",
        F.lit(fuel.roubles_per_litre).alias("cost_r_l"),
    )


def flight_fuel_figures(
    spark: SparkSession, source: Source, *, fuel: FuelModel = DEFAULT_FUEL_MODEL
) -> DataFrame:
    """Return each flight's fuel burn (litres/km) and tank capacity, or 0 for types without data."""
    return Tables(spark, source).flights.select(
        "flight_id",
        "aircraft_code",
        fuel.burn().alias("fuel_l_km"),
        fuel.tank().alias("fuel_tank_l"),
    )


def flight_fuel_loads(
    spark: SparkSession,
    source: Source,
    *,
    reserve_km: float = 400,
    fuel: FuelModel = DEFAULT_FUEL_MODEL,
) -> DataFrame:
    """Compute each flight's required litres, including a diversion reserve, and its tank usage.

    ``tank_share`` is null for aircraft types without fuel data.
    """
    tables = Tables(spark, source)
    required_litres = (F.col("route_length") + reserve_km) * fuel.burn()
    return with_known_route_length(tables.flights, tables.airports).select(
        "flight_id",
        required_litres.alias("needed_l"),
        (fuel.tank() - required_litres).alias("spare_l"),
        ratio(required_litres, fuel.tank()).alias("tank_share"),
    )


def fare_bands(spark: SparkSession, source: Source, *, width: int = 1000) -> DataFrame:
    """Count legs per fare band of ``width`` roubles, keyed by lower bound; refunds are negative."""
    fares = Tables(spark, source).ticket_flights.dropna(subset="amount")
    band = (F.floor(F.col("amount") / width) * width).cast("bigint").alias("band")
    return fares.groupBy(band).agg(F.count("*").alias("legs"))
