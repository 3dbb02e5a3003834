"""A single job that answers all the recurring business questions."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.concurrency import run_concurrently
from skytally.operators.joins import union_all
from skytally.plans.flights import CANCELLED, DEPARTED
from skytally.questions import figures, fleet, flights, network, sales
from skytally.sources.tables import Source, Tables

# Query functions keyed by their answer sheet label.
QUESTIONS = {
    "q01": network.multi_airport_cities,
    "q02": flights.status_count,
    "q03": flights.airborne_flights,
    "q04": fleet.model_seat_count,
    "q05": flights.arrivals_in_period,
    "q06": flights.cancelled_flights,
    "q07": fleet.models_by_family,
    "q08": network.airports_by_world_part,
    "q09": flights.most_delayed_flight,
    "q10": flights.first_departure_date,
    "q11": flights.longest_flight_minutes,
    "q12": flights.longest_scheduled_route,
    "q13": flights.mean_flight_minutes,
    "q14": fleet.largest_cabin,
    "q15": sales.cheapest_booking,
    "q16": sales.passenger_seats,
    "q17": network.city_arrivals_in_year,
    "q18": network.city_season_departures,
    "q19": network.city_cancellations,
    "q20": network.departures_not_to_city,
    "q21": fleet.largest_model_from_city,
}


def compute_answers(
    spark: SparkSession, source: Source, *, only: str | Collection[str] | None = None
) -> dict[str, DataFrame]:
    """Return result DataFrames keyed by label, for all questions or those in ``only``."""
    labels = _resolve_labels(only)
    tables = Tables(spark, source)
    query_builders = (partial(QUESTIONS[label], spark, tables) for label in labels)
    return dict(zip(labels, run_concurrently(spark, *query_builders)))


def answer_sheet(
    spark: SparkSession, source: Source, *, only: str | Collection[str] | None = None
) -> DataFrame:
    """Return the answers to all questions, or those in ``only``, as rows of text.

    Each result row becomes one ``answer``: its values joined by ``|``, with ``NULL`` for null.
    """
    labels = _resolve_labels(only)
    tables = Tables(spark, source)
    metrics = {
        label: metric
        for label, metric in _build_metrics(tables).items()
        if label in labels
    }
    other_labels = [label for label in labels if label not in metrics]
    results = compute_answers(spark, tables, only=other_labels) if other_labels else {}
    answer_dfs = [
        _format_answer_rows(label, result) for label, result in results.items()
    ]
    if metrics:
        answer_dfs.append(_aggregate_metrics(metrics, tables.flights))
    return union_all(answer_dfs)


def _resolve_labels(only: str | Collection[str] | None) -> list[str]:
    labels = [only] if isinstance(only, str) else list(only or QUESTIONS)
    unknown = [label for label in labels if label not in QUESTIONS]
    if unknown:
        raise ValueError(f"no such question: {', '.join(unknown)}")
    return labels


def _build_metrics(tables: Tables) -> dict[str, figures.Metric]:
    return {
        "q02": figures.count_distinct_statuses(),
        "q03": figures.count_with_status(DEPARTED),
        "q05": figures.count_completed_between(),
        "q06": figures.count_with_status(CANCELLED),
        "q10": figures.first_day(),
        "q13": figures.mean_minutes(),
        "q17": figures.count_arrivals_in_year(tables.airports),
        "q18": figures.count_departures_in_season(tables.airports),
        "q19": figures.count_cancelled_departures(tables.airports),
        "q20": figures.count_departures_excluding_destination(tables.airports),
    }


def _aggregate_metrics(
    metrics: dict[str, figures.Metric], all_flights: DataFrame
) -> DataFrame:
    structs = []
    for label, metric in metrics.items():
        answer = metric.over_all_flights().cast("string")
        answer = F.coalesce(answer, F.lit("NULL")) if metric.may_be_null else answer
        structs.append(F.struct(F.lit(label).alias("question"), answer.alias("answer")))
    return (
        all_flights.agg(F.array(*structs).alias("lines"))
        .select(F.inline("lines"))
        .dropna()
    )


def _format_answer_rows(label: str, result: DataFrame) -> DataFrame:
    values = F.array(*(F.col(name).cast("string") for name in result.columns))
    return result.select(
        F.lit(label).alias("question"),
        F.array_join(values, "|", "NULL").alias("answer"),
    )
