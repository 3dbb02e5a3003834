"""Margins of revenue over planned fuel cost.

These jobs use completed flights whose fuel cost can be computed: the aircraft type is in the fuel
model and both airports have coordinates. Revenue includes every stored leg of every class.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.amounts import money_sum, ratio
from skytally.functions.times import WINTER_MONTHS, in_months, month_index, month_of
from skytally.operators.ranking import top_per_group
from skytally.plans.fleet import count_seats_per_type
from skytally.plans.flights import ROUTE_KEY, arrived, with_known_route_length
from skytally.plans.fuel import DEFAULT_FUEL_MODEL, FuelModel
from skytally.plans.legs import with_sales
from skytally.sources.tables import Source, Tables


def route_monthly_margin(
    spark: SparkSession, source: Source, *, fuel: FuelModel = DEFAULT_FUEL_MODEL
) -> DataFrame:
    """Compute revenue, fuel cost, margin and prior-year margin per route and month.

    ``loss_flights`` counts the flights whose revenue did not cover their fuel cost.
    """
    # Each route has one row per month, so the date range bounds window partition size.
    prior_year_window = (
        Window.partitionBy(*ROUTE_KEY)
        .orderBy(month_index("month"))
        .rangeBetween(-12, -12)
    )
    return (
        _get_flights_with_cost_and_sales(Tables(spark, source), fuel)
        .groupBy(*ROUTE_KEY, month_of("scheduled_departure").alias("month"))
        .agg(
            F.count("*").alias("flights"),
            F.count_if(F.col("revenue") < F.col("fuel_cost")).alias("loss_flights"),
            money_sum("revenue").alias("revenue"),
            F.sum("fuel_cost").alias("fuel_cost"),
        )
        .withColumn("margin", F.col("revenue") - F.col("fuel_cost"))
        .withColumn("margin_year_before", F.first("margin").over(prior_year_window))
    )


def least_profitable_flights(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 10,
    months: Collection[int] = WINTER_MONTHS,
    fuel: FuelModel = DEFAULT_FUEL_MODEL,
) -> DataFrame:
    """Return the ``k`` lowest-margin winter flights with sales for each departure city."""
    flights = (
        _get_flights_with_cost_and_sales(Tables(spark, source), fuel)
        .filter(in_months("scheduled_departure", months))
        .filter(F.col("departure_city").isNotNull() & (F.col("sold") > 0))
        .withColumn("margin", F.col("revenue") - F.col("fuel_cost"))
    )
    return top_per_group(
        flights, ["departure_city"], ["margin", "flight_id"], k
    ).select(
        "departure_city", "position", "flight_id", "revenue", "fuel_cost", "margin"
    )


def fuel_price_scenarios(
    spark: SparkSession,
    source: Source,
    *,
    prices: Collection[int] = (30, 39, 48, 60),
    fuel: FuelModel = DEFAULT_FUEL_MODEL,
) -> DataFrame:
    """Compute each route's margin and loss-making flight count per fuel price (roubles per kg).

    ``break_even_price`` is the price at which the route's revenue equals its fuel cost. All prices
    are evaluated in a single aggregation, without expanding flights to one row per price.
    """
    prices = sorted(set(prices))
    fuel_kg = fuel.litres() / fuel.litres_per_kg
    scenario_exprs = [
        F.struct(
            F.lit(price).alias("price"),
            F.count_if(F.col("revenue") < fuel_kg * price).alias("loss_flights"),
        )
        for price in prices
    ]
    return (
        _get_flights_with_cost_and_sales(Tables(spark, source), fuel)
        .groupBy(*ROUTE_KEY)
        .agg(
            F.count("*").alias("flights"),
            F.sum("revenue").alias("revenue"),
            F.sum(fuel_kg).alias("kg"),
            F.array(*scenario_exprs).alias("scenarios"),
        )
        .select("*", F.inline("scenarios"))
        .select(
            *ROUTE_KEY,
            "price",
            "flights",
            "loss_flights",
            (F.col("revenue") - F.col("kg") * F.col("price")).alias("margin"),
            ratio("revenue", "kg").alias("break_even_price"),
        )
    )


def break_even_loads(
    spark: SparkSession, source: Source, *, fuel: FuelModel = DEFAULT_FUEL_MODEL
) -> DataFrame:
    """Compute the load factor needed to cover fuel cost per route, aircraft type and season.

    ``break_even_load`` assumes the actual mean fare and is null without positive revenue. If it
    exceeds ``load_factor`` the route loses money; above 1, it would do so even at full capacity.
    """
    tables = Tables(spark, source)
    load_factor = ratio(F.sum("sold"), F.sum("seats"))
    revenue = F.sum("revenue")
    break_even = F.when(revenue > 0, load_factor * ratio(F.sum("fuel_cost"), revenue))
    return (
        _get_flights_with_cost_and_sales(tables, fuel)
        .join(count_seats_per_type(tables.seats), "aircraft_code")
        .groupBy(
            *ROUTE_KEY,
            "aircraft_code",
            in_months("scheduled_departure").alias("winter"),
        )
        .agg(
            F.count("*").alias("flights"),
            load_factor.alias("load_factor"),
            break_even.alias("break_even_load"),
        )
    )


def _get_flights_with_cost_and_sales(tables: Tables, fuel: FuelModel) -> DataFrame:
    flights = with_known_route_length(
        arrived(tables.flights).filter(fuel.is_known()), tables.airports
    )
    return with_sales(
        flights.withColumn("fuel_cost", fuel.cost()), tables.ticket_flights
    )
