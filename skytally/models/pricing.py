"""Regression model for the typical fare of a leg."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.models.backtest import (
    DEFAULT_CUTOFF,
    save_predictions_and_metrics,
    split_at_cutoff,
)
from skytally.models.features import piecewise_linear_features, seasonal_features
from skytally.models.regression import Features, Model, fit_linear_regression
from skytally.plans.fleet import BUSINESS, COMFORT, is_fare_class
from skytally.plans.flights import arrived, with_route_length
from skytally.plans.legs import (
    get_booking_dates,
    lead_days,
    deduplicate_legs_for_ticket_join,
)
from skytally.sources.scratch import resolve_output_folder, staged
from skytally.sources.tables import Source, Tables

DISTANCE_KNOTS_KM = (0, 150, 500, 1500, 4000, 20000)
LEAD_KNOTS_DAYS = (0, 7, 21, 45, 90)


def predict_fare(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the predicted fare and the recorded amount for each completed leg in the test set."""
    tables = Tables(spark, source)
    flights = with_route_length(arrived(tables.flights), tables.airports, how="left")
    legs = (
        deduplicate_legs_for_ticket_join(tables.ticket_flights)
        .join(get_booking_dates(tables.tickets, tables.bookings), "ticket_no", "left")
        .join(flights, "flight_id")
        .withColumn("lead_days", lead_days())
        .select(
            *tables.ticket_flights.columns,
            "scheduled_departure",
            "route_length",
            "lead_days",
        )
    )
    with staged(spark, legs) as staged_legs:
        train_df, test_df = split_at_cutoff(staged_legs, cutoff)
        predictions = train_log_fare_model(train_df).predict(test_df, "log_fare")
        fare = F.exp("log_fare").alias("predicted")
        return save_predictions_and_metrics(
            predictions.select("ticket_no", "flight_id", "amount", fare),
            resolve_output_folder(spark, target, "predict_fare"),
            _evaluate_predictions,
        )


def train_log_fare_model(legs: DataFrame) -> Model:
    """Regress the log of paid fares on fare class, distance, season and booking lead time.

    The log scale makes the effects multiplicative and limits the influence of outliers, such as a
    fare entered 100 times too high.
    """
    distance_knots = [math.log1p(km) for km in DISTANCE_KNOTS_KM]
    features = Features(
        numbers={
            "comfort": is_fare_class(COMFORT),
            "business": is_fare_class(BUSINESS),
            **piecewise_linear_features(
                "distance", F.log1p("route_length"), distance_knots
            ),
            **piecewise_linear_features("lead", F.col("lead_days"), LEAD_KNOTS_DAYS),
            **seasonal_features(),
        },
    )
    return fit_linear_regression(
        legs.filter(F.col("amount") > 0), features, F.log("amount"), ridge=0.1
    )


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    relative_error = F.abs(F.col("predicted") / F.col("amount") - 1)
    return predictions.filter(F.col("amount") > 0).agg(
        F.count("*").alias("rows"),
        F.percentile_approx(relative_error, 0.5).alias("median_relative_error"),
    )
