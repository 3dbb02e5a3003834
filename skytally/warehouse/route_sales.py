"""A summary of flights and revenue per route and month, refreshed from the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.concurrency import run_concurrently
from skytally.functions.amounts import to_money, money_sum
from skytally.functions.times import month_of
from skytally.operators.joins import prefilter
from skytally.plans.flights import ROUTE_KEY, filter_operated
from skytally.plans.legs import aggregate_sales_per_flight
from skytally.plans.updates import get_latest_per_flight
from skytally.sources.scratch import checkpoint, resolve_output_folder
from skytally.sources.stored import StoredTable
from skytally.sources.tables import Source, Tables

SUMMARY_KEY = (*ROUTE_KEY, "month")


def refresh_route_sales(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    new_export: bool = False,
) -> DataFrame:
    """Incrementally refresh the route summary and return the groups changed by the feed.

    The table ``route_sales`` in ``target`` holds operated flight counts and revenue per route and
    month. Only flights in the feed are processed: their snapshot rows are subtracted from the
    snapshot summary and their latest rows are added. Only changed month partitions are rewritten.

    Two state tables are stored alongside it. ``route_sales_snapshot`` is fully rebuilt once per
    export, or on every run if the source is not a folder. ``route_sales_updates`` accumulates
    updates across runs, so the feed can be delivered in full, replayed or split into batches. It is
    reset only by ``new_export``, which indicates that the snapshot already includes those updates.
    """
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, target, "refresh_route_sales")
    updates_table = StoredTable(spark, f"{folder}/route_sales_updates")
    baseline, latest = run_concurrently(
        spark,
        lambda: _load_snapshot_summary(
            StoredTable(spark, f"{folder}/route_sales_snapshot"), tables
        ),
        lambda: _load_latest_updates(
            updates_table, tables.flight_updates, forget=new_export
        ),
    )
    summary = StoredTable(spark, f"{folder}/route_sales", partition_by="month")
    if not summary.exists():
        summary.replace(baseline)

    refreshed = checkpoint(
        _sum_contributions(baseline.unionByName(_compute_summary_delta(latest, tables)))
    )
    months = summary.partitions_of(_diff_summaries(summary.read(), refreshed))
    if months:
        changed = refreshed.filter(F.col("month").cast("string").isin(months))
        summary.replace_partitions(changed, months)
    return _diff_summaries(baseline, summary.read())


def _load_snapshot_summary(stored: StoredTable, tables: Tables) -> DataFrame:
    fingerprint = tables.fingerprint("flights", "ticket_flights")
    if fingerprint is None or stored.current.notes.get("export") != fingerprint:
        contributions = _compute_contributions(
            tables.flights, aggregate_sales_per_flight(tables.ticket_flights), F.lit(1)
        )
        stored.replace(_sum_contributions(contributions), export=fingerprint)
    return stored.read()


def _load_latest_updates(
    stored: StoredTable, updates: DataFrame, forget: bool
) -> DataFrame:
    if stored.exists() and not forget:
        updates = updates.unionByName(stored.read())
    stored.replace(get_latest_per_flight(updates))
    return stored.read()


def _compute_summary_delta(latest: DataFrame, tables: Tables) -> DataFrame:
    """Return updated flights' contributions: positive for latest rows, negative for the snapshot."""
    updated_ids = latest.select("flight_id")
    old = tables.flights.join(updated_ids, "flight_id", "left_semi").withColumn(
        "sign", F.lit(-1)
    )
    new = (
        latest.filter(~F.col("is_deleted"))
        .withColumn("sign", F.lit(1))
        .select(old.columns)
    )
    sales = aggregate_sales_per_flight(prefilter(tables.ticket_flights, updated_ids))
    return _compute_contributions(old.unionByName(new), sales, F.col("sign"))


def _compute_contributions(
    flights: DataFrame, sales: DataFrame, sign: Column
) -> DataFrame:
    return (
        filter_operated(flights)
        .join(sales, "flight_id", "left")
        .select(
            *ROUTE_KEY,
            month_of("scheduled_departure").alias("month"),
            sign.alias("flights"),
            to_money(F.col("revenue") * sign).alias("revenue"),
        )
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    totals = contributions.groupBy(*SUMMARY_KEY).agg(
        F.sum("flights").alias("flights"), money_sum("revenue").alias("revenue")
    )
    return totals.filter(F.col("flights") > 0)


def _diff_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the groups that differ between two summaries, treating missing groups as zero."""
    sides = [
        summary.withColumnsRenamed(
            {"flights": f"flights_{side}", "revenue": f"revenue_{side}"}
        )
        for side, summary in {"before": before, "after": after}.items()
    ]
    return (
        sides[0]
        .unionByName(sides[1], allowMissingColumns=True)
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.coalesce(F.sum("flights_before"), F.lit(0)).alias("flights_before"),
            F.coalesce(F.sum("flights_after"), F.lit(0)).alias("flights_after"),
            money_sum("revenue_before").alias("revenue_before"),
            money_sum("revenue_after").alias("revenue_after"),
        )
        .filter("flights_before != flights_after OR revenue_before != revenue_after")
    )
