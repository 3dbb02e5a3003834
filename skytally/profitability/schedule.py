"""Cancellation and aircraft swap recommendations for low-season flights."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.amounts import to_money, ratio
from skytally.functions.times import WINTER_MONTHS, elapsed, in_months
from skytally.operators.asof import asof_join_forward
from skytally.operators.joins import broadcast_if_small, null_safe_join
from skytally.operators.ordered import (
    NextValue,
    OrderedGroups,
    PreviousValue,
    RunningSum,
)
from skytally.plans.fleet import (
    BUSINESS,
    can_carry,
    is_fare_class,
    count_seats_per_type,
)
from skytally.plans.flights import (
    CITY_PAIR_KEY,
    HOME_CITY,
    ROUTE_KEY,
    SCHEDULED,
    TIMETABLE_ORDER,
    arrived,
    has_status,
    filter_by_departure_city,
    with_known_route_length,
    filter_operated,
)
from skytally.plans.fuel import DEFAULT_FUEL_MODEL, FuelModel
from skytally.plans.journeys import prepare_ordered_legs, with_journey_boundaries
from skytally.plans.legs import deduplicate_legs
from skytally.sources.scratch import materialize
from skytally.sources.tables import Source, Tables


@dataclass(frozen=True)
class Assumptions:
    """Cancellation model parameters that cannot be derived from the source tables.

    ``fuel_share`` is fuel's share of the costs a cancellation avoids; 1 counts only fuel.
    ``willing_share`` is the fraction of a cancelled flight's passengers who accept rebooking onto
    a flight between the same cities that departs within ``longest_wait``.
    """

    fuel_share: float = 1.0
    willing_share: float = 0.7
    longest_wait: timedelta = timedelta(hours=24)


DEFAULT_ASSUMPTIONS = Assumptions()


def winter_schedule_cuts(
    spark: SparkSession,
    source: Source,
    *,
    city: str = HOME_CITY,
    months: Collection[int] = WINTER_MONTHS,
    fuel: FuelModel = DEFAULT_FUEL_MODEL,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Recommend whether to ``keep``, ``swap`` or ``drop`` each winter flight from a city.

    Cancelling a flight saves its cost but loses the fares of passengers who are not rebooked
    (``moved``) onto a later flight, including their connecting legs in the same journey. Passengers
    are rebooked only onto flights certain to be retained, and each free seat is allocated at most
    once. Swapping saves fuel if a more efficient aircraft type has enough range and seats, including
    for rebooked passengers. ``action`` is the option with the larger ``gain`` in roubles.

    Covers operated flights with a known distance. Flights whose type is not in the fuel model cannot
    be costed and are kept. Flights still on sale are evaluated using ``expected_passengers``, a
    forecast based on the mean load and revenue of the season's completed flights for the city pair,
    capped by free seats. Without such flights, ``wait`` replaces a swap or drop recommendation.
    """
    tables = Tables(spark, source)
    season_flights = filter_operated(tables.flights).filter(
        in_months("scheduled_departure", months)
    )
    actuals = materialize(
        _with_cost_and_revenue(
            filter_by_departure_city(season_flights, tables.airports, city),
            tables,
            fuel,
        )
    )
    flights = materialize(_with_sales_forecast(actuals))

    # Always retain a flight if cancelling gains nothing even with all willing passengers rebooked.
    best_case_gain = _cancellation_gain(
        F.col("expected_passengers") * assume.willing_share, assume
    )
    is_drop_candidate = F.coalesce(best_case_gain > 0, F.lit(False))
    rebookings = _with_rebooking_options(
        flights.filter(is_drop_candidate), flights.filter(~is_drop_candidate), assume
    )
    candidate_actions = materialize(
        _with_aircraft_swap(
            rebookings.withColumn("received", F.lit(0).cast("bigint")), tables, fuel
        )
        .withColumn("drop_gain", _cancellation_gain(F.col("moved"), assume))
        .transform(_recommend_actions)
    )

    rebooked_counts = candidate_actions.groupBy(
        F.col("moved_to").alias("flight_id")
    ).agg(F.sum("moved").alias("received"))
    retained_actions = (
        flights.filter(~is_drop_candidate)
        .join(rebooked_counts, "flight_id", "left")
        .fillna({"received": 0})
        .transform(_with_aircraft_swap, tables, fuel)
        .withColumns({name: F.lit(None) for name in ("drop_gain", "moved", "moved_to")})
        .transform(_recommend_actions)
    )
    return candidate_actions.unionByName(retained_actions)


def _with_cost_and_revenue(
    flights: DataFrame, tables: Tables, fuel: FuelModel
) -> DataFrame:
    """Compute each flight's fuel cost, passenger counts, revenue and connecting-leg revenue."""
    flight_ids = broadcast_if_small(flights.select("flight_id"))
    flight_legs = materialize(
        tables.ticket_flights.join(flight_ids, "flight_id", "left_semi")
    )
    flight_sales = (
        deduplicate_legs(flight_legs)
        .groupBy("flight_id")
        .agg(
            F.count("*").alias("passengers"),
            F.count_if(is_fare_class(BUSINESS)).alias("in_business"),
            F.sum("amount").alias("revenue"),
        )
    )
    return (
        with_known_route_length(flights, tables.airports)
        .join(flight_sales, "flight_id", "left")
        .join(_aggregate_journey_revenue(flight_legs, tables), "flight_id", "left")
        .join(count_seats_per_type(tables.seats), "aircraft_code", "left")
        .fillna(0, ["passengers", "in_business", "seats"])
        .select(
            *TIMETABLE_ORDER,
            *CITY_PAIR_KEY,
            "status",
            "aircraft_code",
            "route_length",
            "passengers",
            "in_business",
            F.greatest(F.col("seats") - F.col("passengers"), F.lit(0)).alias("free"),
            to_money("revenue").alias("revenue"),
            to_money(to_money("journey_revenue") - to_money("revenue")).alias(
                "connecting_revenue"
            ),
            F.when(fuel.is_known(), fuel.cost()).alias("fuel_cost"),
        )
    )


def _with_sales_forecast(flights: DataFrame) -> DataFrame:
    """Forecast ``expected_passengers`` and revenue at risk (``at_stake``) at the close of sales."""
    total_revenue = (F.col("revenue") + F.col("connecting_revenue")).cast("double")
    city_pair_averages = (
        arrived(flights)
        .groupBy(*CITY_PAIR_KEY)
        .agg(
            F.round(F.avg("passengers")).cast("bigint").alias("usual_passengers"),
            F.coalesce(
                ratio(F.sum(total_revenue), F.sum("passengers")), F.lit(0)
            ).alias("usual_takings"),
        )
    )
    is_on_sale = has_status(SCHEDULED)
    remaining_demand = F.greatest(
        F.col("usual_passengers") - F.col("passengers"), F.lit(0)
    )
    additional_passengers = F.when(
        is_on_sale, F.least(remaining_demand, "free")
    ).otherwise(0)
    return null_safe_join(
        flights, city_pair_averages, CITY_PAIR_KEY, "left"
    ).withColumns(
        {
            "expected_passengers": F.col("passengers") + additional_passengers,
            "at_stake": total_revenue
            + F.coalesce(additional_passengers * F.col("usual_takings"), F.lit(0)),
            "free": F.col("free") - additional_passengers,
            "too_early": is_on_sale & F.isnull("usual_passengers"),
        }
    )


def _aggregate_journey_revenue(flight_legs: DataFrame, tables: Tables) -> DataFrame:
    """Sum, for each flight, the full fares of the passenger journeys that include it."""
    tickets = materialize(flight_legs.select("ticket_no").distinct())
    ticket_legs = materialize(
        tables.ticket_flights.join(tickets, "ticket_no", "left_semi")
    )
    legs, ticket_groups = prepare_ordered_legs(
        ticket_legs, tables.flights.dropna(subset=ROUTE_KEY)
    )
    legs = ticket_groups.scan(
        with_journey_boundaries(legs, ticket_groups),
        paid=RunningSum(to_money("amount")),
    )

    # A journey's fare is the ticket's running total at the journey's end minus that at its start.
    start_total = F.when(F.col("starts"), F.col("paid") - to_money("amount"))
    end_total = F.when(F.col("ends"), F.col("paid"))
    journey_fare = F.coalesce(end_total, "at_next_end") - F.coalesce(
        start_total, "at_last_start"
    )
    return (
        ticket_groups.scan(
            legs,
            at_last_start=PreviousValue(start_total),
            at_next_end=NextValue(end_total),
        )
        .groupBy("flight_id")
        .agg(F.sum(journey_fare).alias("journey_revenue"))
    )


def _cancellation_gain(rebooked_passengers: Column, assume: Assumptions) -> Column:
    lost_share = F.coalesce(
        1 - ratio(rebooked_passengers, "expected_passengers"), F.lit(0)
    )
    revenue_at_risk = F.greatest("at_stake", F.lit(0))
    return F.col("fuel_cost") / assume.fuel_share - revenue_at_risk * lost_share


def _with_rebooking_options(
    drop_candidates: DataFrame, retained_flights: DataFrame, assume: Assumptions
) -> DataFrame:
    """Add the number of passengers who can be rebooked (``moved``) and their target flight.

    The target is the next retained flight with free seats. When several candidates share a target,
    its seats are allocated in timetable order.
    """
    available_flights = retained_flights.filter(F.col("free") > 0).withColumn(
        "next", F.struct(*TIMETABLE_ORDER, "free")
    )
    within_max_wait = (
        elapsed("scheduled_departure", "next.scheduled_departure")
        <= assume.longest_wait
    )
    rebooking_demand = F.floor(F.col("expected_passengers") * assume.willing_share)
    with_targets = asof_join_forward(
        drop_candidates,
        available_flights,
        on=CITY_PAIR_KEY,
        at="scheduled_departure",
        take="next",
        row_key=["flight_id"],
    )
    with_targets = materialize(
        with_targets.withColumns(
            {
                "moved_to": "next.flight_id",
                "willing": F.when(within_max_wait, rebooking_demand).otherwise(0),
            }
        )
    )
    remaining_seats = F.col("next.free") - (F.col("asked") - F.col("willing"))
    return (
        OrderedGroups.of(with_targets, ["moved_to"], TIMETABLE_ORDER)
        .scan(with_targets, asked=RunningSum("willing"))
        .withColumn("moved", F.least("willing", F.greatest(remaining_seats, F.lit(0))))
    )


def _with_aircraft_swap(
    flights: DataFrame, tables: Tables, fuel: FuelModel
) -> DataFrame:
    """Add the most fuel-efficient suitable type (``swap_to``) and its saving (``swap_gain``)."""
    # One entry per aircraft type in the fuel model, sorted by ascending fuel burn.
    aircraft_spec = F.struct(
        fuel.burn().alias("burn"),
        "aircraft_code",
        "range",
        "seats_economy",
        "seats_business",
    )
    aircraft_types = (
        tables.aircrafts.filter(fuel.is_known())
        .join(count_seats_per_type(tables.seats), "aircraft_code")
        .agg(F.sort_array(F.collect_list(aircraft_spec)))
    )

    economy_demand = (
        F.col("expected_passengers") + F.col("received") - F.col("in_business")
    )
    best_type = F.get(
        F.filter(
            "types", lambda spec: can_carry(spec, F.col("in_business"), economy_demand)
        ),
        0,
    )
    swap_fuel_cost = F.col("route_length") * best_type["burn"] * fuel.roubles_per_litre
    return flights.withColumn("types", aircraft_types.scalar()).withColumns(
        {
            "swap_to": best_type["aircraft_code"],
            "swap_gain": F.col("fuel_cost") - swap_fuel_cost,
        }
    )


def _recommend_actions(flights: DataFrame) -> DataFrame:
    gain = F.greatest("drop_gain", "swap_gain", F.lit(0.0))
    action = (
        F.when(gain == 0, "keep")
        .when(F.col("too_early"), "wait")
        .when(gain == F.col("swap_gain"), "swap")
        .otherwise("drop")
    )
    has_rebookings = (action == "drop") & (F.col("moved") > 0)
    return flights.select(
        "flight_id",
        "scheduled_departure",
        "arrival_city",
        "status",
        "aircraft_code",
        "passengers",
        "expected_passengers",
        "revenue",
        "connecting_revenue",
        "fuel_cost",
        action.alias("action"),
        gain.alias("gain"),
        F.when(action == "swap", F.col("swap_to")).alias("swap_to"),
        F.when(has_rebookings, F.col("moved"))
        .otherwise(0)
        .cast("bigint")
        .alias("moved"),
        F.when(has_rebookings, F.col("moved_to")).cast("bigint").alias("moved_to"),
        "received",
    )
