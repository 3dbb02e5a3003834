"""Flight status history as a type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.ordered import (
    NextValue,
    OrderedGroups,
    PreviousValue,
    RunningSum,
)
from skytally.plans.updates import UPDATE_ORDER
from skytally.sources.scratch import resolve_output_folder
from skytally.sources.stored import StoredTable
from skytally.sources.tables import Source, Tables

DELETED = "Deleted"


def flight_status_history(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Build validity periods from the change feed for point-in-time lookups of flight status.

    Writes the table ``status_history`` in ``target``, overwriting any previous output.
    """
    folder = resolve_output_folder(spark, target, "flight_status_history")
    history = StoredTable(spark, f"{folder}/status_history")
    history.replace(build_status_periods(Tables(spark, source).flight_updates))
    return history.read()


def build_status_periods(updates: DataFrame) -> DataFrame:
    """Collapse a flight's consecutive same-state updates into periods numbered by ``version``.

    A period lasts from ``valid_from`` until the next one starts; the last has a null ``valid_to``.
    Deleted flights have the state ``Deleted``, and a null status is treated as a distinct state.
    """
    state = (
        F.when(F.col("is_deleted"), DELETED).otherwise(F.col("status")).alias("state")
    )
    states = updates.select("flight_id", *UPDATE_ORDER, state).distinct()
    timelines = OrderedGroups.of(states, ["flight_id"], UPDATE_ORDER)

    update = F.struct("state", "updated_at")
    with_lag_lead = timelines.scan(
        states, earlier=PreviousValue(update), later=NextValue(update)
    )
    is_period_start = F.col("earlier").isNull() | ~F.col("state").eqNullSafe(
        F.col("earlier.state")
    )
    period_end = F.when(
        ~F.col("state").eqNullSafe(F.col("later.state")), F.col("later.updated_at")
    )
    return (
        timelines.scan(with_lag_lead, version=RunningSum(is_period_start.cast("int")))
        .groupBy("flight_id", F.col("version").cast("int").alias("version"), "state")
        .agg(
            F.min("updated_at").alias("valid_from"),
            F.max(period_end).alias("valid_to"),
            F.count("*").alias("n_updates"),
        )
    )
