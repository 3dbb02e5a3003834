"""Metrics for the questions answered by a single aggregation over flights.

Each metric is defined once and can be computed alone or with the others in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import (
    WINTER_MONTHS,
    between_midnights,
    clock_minutes,
    format_day,
    in_months,
    in_year,
)
from skytally.plans.flights import (
    ARRIVED,
    CANCELLED,
    HOME_CITY,
    HUB_CITY,
    actual_duration,
    has_status,
)

YEAR = 2017
PERIOD_START = "01.04.2017"
PERIOD_END = "01.09.2017"


@dataclass(frozen=True)
class Metric:
    """An ``aggregate`` of ``value`` over the flights that match ``condition``.

    If ``may_be_null`` is false, a null result produces no row.
    """

    condition: Column
    value: Column | int = 1
    aggregate: Callable[[Column], Column] = F.count
    name: str = "cnt"
    may_be_null: bool = True

    def of(self, flights: DataFrame) -> DataFrame:
        """Compute this metric alone, filtering first to allow predicate pushdown."""
        df = flights.filter(self.condition).agg(
            self.aggregate(F.lit(self.value)).alias(self.name)
        )
        return df if self.may_be_null else df.dropna()

    def over_all_flights(self) -> Column:
        return self.aggregate(F.when(self.condition, self.value))


def count_distinct_statuses() -> Metric:
    return Metric(F.lit(True), F.col("status"), F.count_distinct)


def count_with_status(status: str) -> Metric:
    return Metric(has_status(status))


def count_completed_between(start: str = PERIOD_START, end: str = PERIOD_END) -> Metric:
    return Metric(has_status(ARRIVED) & between_midnights("actual_arrival", start, end))


def first_day() -> Metric:
    return Metric(
        F.lit(True),
        F.col("scheduled_departure"),
        lambda col: format_day(F.min(col)),
        "min_shed_dep",
        may_be_null=False,
    )


def mean_minutes() -> Metric:
    minutes = clock_minutes(actual_duration())
    return Metric(
        has_status(ARRIVED), minutes, lambda col: F.floor(F.avg(col)), "avg_flight"
    )


def count_arrivals_in_year(
    airports: DataFrame, city: str = HOME_CITY, year: int = YEAR
) -> Metric:
    return Metric(
        in_year("actual_arrival", year)
        & _is_city_airport(airports, city, "arrival_airport")
    )


def count_departures_in_season(
    airports: DataFrame,
    city: str = HOME_CITY,
    year: int = YEAR,
    months: Collection[int] = WINTER_MONTHS,
) -> Metric:
    in_season = in_year("actual_departure", year) & in_months(
        "actual_departure", months
    )
    return Metric(in_season & _is_city_airport(airports, city, "departure_airport"))


def count_cancelled_departures(airports: DataFrame, city: str = HOME_CITY) -> Metric:
    return Metric(
        has_status(CANCELLED) & _is_city_airport(airports, city, "departure_airport")
    )


def count_departures_excluding_destination(
    airports: DataFrame, city: str = HOME_CITY, excluded: str = HUB_CITY
) -> Metric:
    has_no_airport = F.size(_collect_airport_codes(airports, excluded)) == 0
    is_other_destination = has_no_airport | ~_is_city_airport(
        airports, excluded, "arrival_airport"
    )
    return Metric(
        _is_city_airport(airports, city, "departure_airport") & is_other_destination
    )


def _is_city_airport(airports: DataFrame, city: str, airport_col: str) -> Column:
    return F.array_contains(_collect_airport_codes(airports, city), F.col(airport_col))


def _collect_airport_codes(airports: DataFrame, city: str) -> Column:
    """Collect a city's airport codes, including nulls, in a scalar subquery.

    The table is small, so it is coalesced to one partition to avoid a shuffle.
    """
    city_airports = F.collect_list(
        F.when(F.col("city") == city, F.struct("airport_code"))
    )
    return airports.coalesce(1).agg(city_airports["airport_code"]).scalar()
