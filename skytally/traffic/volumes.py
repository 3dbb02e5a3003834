"""Traffic volumes by city, airport and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.amounts import ratio, zero_unless
from skytally.functions.times import day_of, in_months
from skytally.operators.ordered import OrderedGroups, RunningSum
from skytally.operators.ranking import top_per_group
from skytally.plans.fleet import with_aircraft
from skytally.plans.flights import CANCELLED, has_status, with_airport
from skytally.sources.tables import Source, Tables


def city_year_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count arrivals, departures, winter departures and cancellations per city and year.

    Arrivals and departures use actual times, regardless of status. Cancellations use the
    scheduled departure time.
    """
    tables = Tables(spark, source)

    def build_event(kind: str, airport_col: str, event_time: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(airport_col).alias("airport_code"),
            F.year(event_time).alias("year"),
            in_months(event_time).alias("winter"),
        )

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(zero_unless(condition, "count"))

    cancelled_departure = F.when(has_status(CANCELLED), F.col("scheduled_departure"))
    events = F.array(
        build_event("arrival", "arrival_airport", F.col("actual_arrival")),
        build_event("departure", "departure_airport", F.col("actual_departure")),
        build_event("cancellation", "departure_airport", cancelled_departure),
    )
    kind = F.col("kind")
    return (
        tables.flights.select(F.inline(events))
        .groupBy("kind", "airport_code", "year", "winter")
        .count()
        .join(tables.airports, "airport_code")
        .dropna(subset=["city", "year"])
        .groupBy("city", "year")
        .agg(
            sum_counts_if(kind == "arrival").alias("arrivals"),
            sum_counts_if(kind == "departure").alias("departures"),
            sum_counts_if((kind == "departure") & F.col("winter")).alias(
                "winter_departures"
            ),
            sum_counts_if(kind == "cancellation").alias("cancellations"),
        )
    )


def largest_model_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return the aircraft type with the most seats per departure city, with its flight count."""
    tables = Tables(spark, source)
    departures = (
        with_airport(tables.flights, tables.airports.dropna(subset="city"), "departure")
        .groupBy(F.col("departure_city").alias("city"), "aircraft_code")
        .agg(F.count("*").alias("flights"))
    )
    sort_order = [F.desc("seats"), F.asc_nulls_last("model"), "aircraft_code"]
    aircraft_types = with_aircraft(departures, tables.aircrafts, tables.seats)
    return top_per_group(aircraft_types, ["city"], sort_order, 1).select(
        "city", "aircraft_code", "model", "seats", "flights"
    )


def airport_rolling_week(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily and rolling 7-day counts of scheduled departures and cancellations per airport.

    Missing days between an airport's first and last day are filled with zero counts.
    """
    # There is one row per airport and day here, so the date range bounds the window partition size.
    airport_window = Window.partitionBy("departure_airport").orderBy("day")
    rolling_window = airport_window.rowsBetween(-6, Window.currentRow)
    fill_end_date = F.coalesce(F.date_sub(F.lead("day").over(airport_window), 1), "day")
    count_cols = ("flights", "cancelled")
    return (
        Tables(spark, source)
        .flights.dropna(subset="departure_airport")
        .groupBy("departure_airport", day_of("scheduled_departure").alias("day"))
        .agg(
            F.count("*").alias("flights"),
            F.count_if(has_status(CANCELLED)).alias("cancelled"),
        )
        .withColumn("days", F.sequence("day", fill_end_date))
        .select(
            "departure_airport",
            F.posexplode("days").alias("offset", "day"),
            *count_cols,
        )
        .withColumns(
            {name: zero_unless(F.col("offset") == 0, name) for name in count_cols}
        )
        .withColumns(
            {f"{name}_7d": F.sum(name).over(rolling_window) for name in count_cols}
        )
        .withColumn("cancel_rate_7d", ratio("cancelled_7d", "flights_7d"))
        .drop("offset")
    )


def daily_peak_airborne(spark: SparkSession, source: Source) -> DataFrame:
    """Return each day's peak number of concurrently airborne aircraft and when it is first reached.

    A landing and a take-off at the same timestamp do not overlap. Flights from earlier days are
    carried over as midnight events, so each day can be computed independently.
    """
    flights = Tables(spark, source).flights.filter("actual_arrival > actual_departure")
    movements = flights.select(
        F.stack(F.lit(2), "actual_departure", F.lit(1), "actual_arrival", F.lit(-1))
    ).toDF("at", "change")
    carryover_days = F.sequence(F.date_add("first_day", 1), "last_day")
    carryover_events = (
        flights.groupBy(
            day_of("actual_departure").alias("first_day"),
            day_of("actual_arrival").alias("last_day"),
        )
        .agg(F.count("*").alias("change"))
        .filter("last_day > first_day")
        .select(F.explode(carryover_days).alias("at"), "change")
        .withColumn("at", F.col("at").cast("timestamp_ntz"))
    )
    net_changes = (
        movements.unionByName(carryover_events)
        .groupBy("at")
        .agg(F.sum("change").alias("change"))
        .withColumn("day", day_of("at"))
    )
    earliest_peak = F.min(F.struct((-F.col("airborne")).alias("rank"), "at"))
    return (
        OrderedGroups.of(net_changes, ["day"], ["at"])
        .scan(net_changes, airborne=RunningSum("change"))
        .filter(F.col("airborne") > 0)
        .groupBy("day")
        .agg(F.max("airborne").alias("peak"), earliest_peak["at"].alias("peak_at"))
    )
