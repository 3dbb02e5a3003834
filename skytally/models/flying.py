"""Flight duration and on-time performance models."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import DAY, MINUTE, interval_to_units, in_months
from skytally.models.backtest import (
    DEFAULT_CUTOFF,
    chance_quality,
    save_predictions_and_metrics,
    split_at_cutoff,
)
from skytally.models.features import piecewise_linear_features
from skytally.models.regression import Features, Model, fit_logistic_regression
from skytally.plans.flights import (
    CITY_PAIR_KEY,
    LATE_THRESHOLD,
    ROUTE_KEY,
    UPCOMING_STATUSES,
    actual_duration,
    arrival_delay,
    arrived,
    with_known_route_length,
    with_airports,
)
from skytally.sources.scratch import resolve_output_folder
from skytally.sources.tables import Source, Tables


def flight_time_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least-squares regression of duration (minutes) on distance (km) per aircraft type.

    ``speed_kmh`` is the implied cruising speed, for validating the speeds used in fuel estimates.
    Excludes implausible durations, and aircraft types with fewer than three flights or almost no
    variation in distance.
    """
    tables = Tables(spark, source)
    valid_flights = arrived(tables.flights).filter(
        F.col("aircraft_code").isNotNull()
        & (F.col("departure_airport") != F.col("arrival_airport"))
        & (actual_duration() > timedelta(0))
        & (actual_duration() < DAY)
    )
    minutes = interval_to_units(MINUTE, actual_duration())
    slope = F.col("minutes_per_km")
    return (
        with_known_route_length(valid_flights, tables.airports)
        .groupBy("aircraft_code")
        .agg(
            F.count("*").alias("flights"),
            F.regr_intercept(minutes, "route_length").alias("base_minutes"),
            F.regr_slope(minutes, "route_length").alias("minutes_per_km"),
            (F.max("route_length") - F.min("route_length")).alias("spread_km"),
        )
        .filter((F.col("flights") >= 3) & (F.col("spread_km") > 1))
        .withColumn("speed_kmh", F.when(slope > 0.001, 60 / slope))
        .drop("spread_km")
    )


def predict_late_arrival(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the predicted probability of arriving over 15 minutes late and the actual outcome."""
    train_df, test_df = split_at_cutoff(_timed_flights(Tables(spark, source)), cutoff)
    predictions = train_late_arrival_model(train_df).predict(test_df, "probability")
    return save_predictions_and_metrics(
        predictions.select("flight_id", "late", "probability"),
        resolve_output_folder(spark, target, "predict_late_arrival"),
        partial(chance_quality, outcome="late"),
    )


def upcoming_late_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Predict late-arrival probability for upcoming flights, training on all completed flights."""
    tables = Tables(spark, source)
    upcoming = tables.flights.filter(F.col("status").isin(*UPCOMING_STATUSES))
    return (
        train_late_arrival_model(_timed_flights(tables))
        .predict(with_airports(upcoming, tables.airports, "left"), "probability")
        .select("flight_id", *ROUTE_KEY, "scheduled_departure", "probability")
    )


def train_late_arrival_model(flights: DataFrame) -> Model:
    """Train a classifier for ``late`` on airports, cities, aircraft type, season and hour."""
    features = Features(
        categories={
            name: name for name in (*ROUTE_KEY, *CITY_PAIR_KEY, "aircraft_code")
        },
        numbers={
            "winter": in_months("scheduled_departure"),
            **piecewise_linear_features(
                "hour", F.hour("scheduled_departure"), (0, 12, 23)
            ),
        },
    )
    return fit_logistic_regression(flights, features, F.col("late"), ridge=30)


def _timed_flights(tables: Tables) -> DataFrame:
    completed_flights = arrived(tables.flights).dropna(subset="actual_arrival")
    return with_airports(completed_flights, tables.airports, "left").withColumn(
        "late", arrival_delay() > LATE_THRESHOLD
    )
