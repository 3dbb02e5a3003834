"""Publish the network-wide economics report as a stored table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import in_period, month_of
from skytally.plans.flights import filter_operated
from skytally.plans.fuel import DEFAULT_FUEL_MODEL, FuelModel
from skytally.plans.legs import prefilter_legs
from skytally.report.economics import CLASS_COLUMNS, with_economics
from skytally.sources.scratch import resolve_output_folder
from skytally.sources.stored import StoredTable
from skytally.sources.tables import Source, Tables


def publish_network_economics(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    months: Collection[str] | None = None,
    fuel: FuelModel = DEFAULT_FUEL_MODEL,
) -> DataFrame:
    """Publish the report's cost and revenue metrics for every city, partitioned by month.

    Writes ``network_economics`` in ``target`` and returns the full table. Pass ``months``, such as
    ``["2017-01"]``, to overwrite only those partitions. They are committed atomically, so an
    interrupted job leaves the table unchanged and is safe to rerun.
    """
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, target, "publish_network_economics")
    report_table = StoredTable(
        spark, f"{folder}/network_economics", partition_by="month"
    )

    flights = filter_operated(tables.flights).withColumn(
        "month", month_of("scheduled_departure")
    )
    if months is None:
        report_table.replace(
            _compute_report_metrics(flights, tables.ticket_flights, tables, fuel)
        )
    elif months:
        selected_months = sorted(
            datetime.strptime(month, "%Y-%m").date() for month in months
        )
        flights = _filter_by_scheduled_month(flights, selected_months)
        metrics = _compute_report_metrics(
            flights, prefilter_legs(tables.ticket_flights, flights), tables, fuel
        )
        report_table.replace_partitions(
            metrics, {str(month) for month in selected_months}
        )
    return report_table.read()


def _filter_by_scheduled_month(flights: DataFrame, months: list[date]) -> DataFrame:
    """Filter flights to ``months``. The redundant range filter enables predicate pushdown."""
    in_range = in_period(
        "scheduled_departure", months[0], months[-1] + timedelta(days=31)
    )
    return flights.filter(in_range & F.col("month").isin(months))


def _compute_report_metrics(
    flights: DataFrame, legs: DataFrame, tables: Tables, fuel: FuelModel
) -> DataFrame:
    return with_economics(flights, legs, tables, fuel=fuel).select(
        "flight_id",
        "month",
        "departure_city",
        "arrival_city",
        "route_length",
        "fuel_r_plan",
        *(name for name in CLASS_COLUMNS if not name.startswith("seats_")),
    )
