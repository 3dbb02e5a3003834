"""Demand models for flight sales and passenger no-shows."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.models.backtest import (
    DEFAULT_CUTOFF,
    chance_quality,
    save_predictions_and_metrics,
    split_at_cutoff,
)
from skytally.models.features import piecewise_linear_features, seasonal_features
from skytally.models.regression import (
    Features,
    Model,
    fit_logistic_regression,
    fit_linear_regression,
)
from skytally.plans.fleet import count_seats_per_type
from skytally.plans.flights import arrived
from skytally.plans.journeys import prepare_ordered_legs
from skytally.plans.legs import (
    LEG_KEY,
    get_booking_dates,
    lead_days,
    with_boarded,
    deduplicate_legs,
)
from skytally.sources.scratch import materialize, resolve_output_folder, staged
from skytally.sources.tables import Source, Tables

# Count features are divided by this to scale them to roughly 1, like the other features.
TYPICAL_LOAD = 50


def predict_no_show(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict each ticketed leg's no-show probability and return it with the actual outcome."""
    tables = Tables(spark, source)
    with staged(spark, _flown_legs(tables)) as legs:
        train_df, test_df = split_at_cutoff(legs, cutoff)
        predictions = train_no_show_model(train_df).predict(test_df, "probability")
        return save_predictions_and_metrics(
            predictions.select("ticket_no", "flight_id", "no_show", "probability"),
            resolve_output_folder(spark, target, "predict_no_show"),
            partial(chance_quality, outcome="no_show"),
        )


def _flown_legs(tables: Tables) -> DataFrame:
    """Return deduplicated legs of completed flights with features and the ``no_show`` label."""
    party_sizes = tables.tickets.groupBy("book_ref").agg(F.count("*").alias("party"))
    # Materialize so that the join plan lets Spark split a partition skewed by a very large booking.
    bookings = materialize(
        party_sizes.join(
            tables.bookings.select("book_ref", "book_date"), "book_ref", "left"
        )
    )
    return (
        with_boarded(deduplicate_legs(tables.ticket_flights), tables.boarding_passes)
        .join(arrived(tables.flights), "flight_id")
        .join(tables.tickets.join(bookings, "book_ref"), "ticket_no", "left")
        .select(
            *LEG_KEY,
            "scheduled_departure",
            "fare_conditions",
            "party",
            lead_days().alias("lead_days"),
            (~F.col("boarded")).alias("no_show"),
        )
    )


def train_no_show_model(legs: DataFrame) -> Model:
    """Train a ``no_show`` classifier on fare class, departure hour, party size and lead time."""
    features = Features(
        categories={
            "class": "fare_conditions",
            "hour": F.hour("scheduled_departure"),
            "party": F.ceil(F.log2("party")),
        },
        numbers=piecewise_linear_features(
            "lead", F.col("lead_days"), (0, 30, 60, 120, 240)
        ),
    )
    return fit_logistic_regression(legs, features, F.col("no_show"), ridge=30)


def forecast_flight_sales(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    notice: timedelta = timedelta(days=14),
) -> DataFrame:
    """Forecast each completed flight's final sales from its sales as of ``notice`` before departure.

    The quality table compares the forecast's mean absolute error with that of a baseline that adds
    the same mean number of late sales to every flight.
    """
    with staged(spark, _sales_progress(Tables(spark, source), notice)) as flights:
        train_df, test_df = split_at_cutoff(flights, cutoff)
        forecast = F.col("sold_early") + F.greatest("still_to_come", F.lit(0.0))
        predictions = train_late_sales_model(train_df).predict(test_df, "still_to_come")
        return save_predictions_and_metrics(
            predictions.select(
                "flight_id", "sold_early", "sold", forecast.alias("forecast")
            ),
            resolve_output_folder(spark, target, "forecast_flight_sales"),
            partial(_evaluate_forecast, training=train_df),
        )


def train_late_sales_model(flights: DataFrame) -> Model:
    """Fit a linear regression of remaining sales on early sales, seat capacity and seasonality."""
    scaled_seats = F.col("seats") / TYPICAL_LOAD
    features = Features(
        numbers={
            "early": F.col("sold_early") / TYPICAL_LOAD,
            "none_early": F.col("sold_early") == 0,
            "seats": scaled_seats,
            "seats_missing": scaled_seats.isNull(),
            **{name: term * scaled_seats for name, term in seasonal_features().items()},
        },
    )
    return fit_linear_regression(
        flights, features, F.col("sold") - F.col("sold_early"), ridge=1
    )


def _sales_progress(tables: Tables, notice: timedelta) -> DataFrame:
    flights = arrived(tables.flights).select(
        "flight_id", "aircraft_code", "scheduled_departure"
    )
    is_early = F.col("book_date") <= F.col("scheduled_departure") - notice
    legs, _ = prepare_ordered_legs(tables.ticket_flights, flights)
    sales = (
        legs.join(
            get_booking_dates(tables.tickets, tables.bookings), "ticket_no", "left"
        )
        .groupBy("flight_id")
        .agg(F.count("*").alias("sold"), F.count_if(is_early).alias("sold_early"))
    )
    return (
        flights.join(sales, "flight_id", "left")
        .fillna(0, ["sold", "sold_early"])
        .join(count_seats_per_type(tables.seats), "aircraft_code", "left")
    )


def _evaluate_forecast(predictions: DataFrame, training: DataFrame) -> DataFrame:
    late_sales = F.col("sold") - F.col("sold_early")
    mean_late_sales = training.agg(F.avg(late_sales)).scalar()
    return predictions.withColumn("usual", mean_late_sales).agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(F.col("forecast") - F.col("sold"))).alias("forecast_error"),
        F.avg(F.abs(F.col("usual") - late_sales)).alias("baseline_error"),
    )
