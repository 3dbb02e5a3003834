"""Incrementally maintain the flights table from its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import month_of
from skytally.operators.joins import flag_matches
from skytally.plans.updates import UPDATE_ORDER, get_latest_per_flight
from skytally.sources.schemas import FLIGHT_DETAILS
from skytally.sources.scratch import resolve_output_folder, staged
from skytally.sources.stored import StoredTable
from skytally.sources.tables import Source, Tables


def merge_flight_updates(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Apply the change feed's inserts, updates and deletes to a stored copy of flights.

    The first run initializes the table ``current_flights`` in ``target`` from the snapshot; later
    runs accept any part of the feed, in any order. In the result, ``change`` indicates whether a
    flight was ``kept``, ``updated`` or ``inserted`` since the snapshot.
    """
    tables = Tables(spark, source)
    flights = CurrentFlights(
        spark, resolve_output_folder(spark, target, "merge_flight_updates")
    )
    flights.merge(tables.flight_updates, tables.flights)
    return flights.read().drop("month")


class CurrentFlights:
    """A stored table with the latest record for each flight, partitioned by departure month.

    Each row records the update it came from, and deleted flights are kept as tombstones, so stale
    updates can be detected and ignored however late they arrive.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.table = StoredTable(
            spark, f"{folder}/current_flights", partition_by="month"
        )

    def merge(self, updates: DataFrame, snapshot: DataFrame) -> None:
        """Merge updates into the table. ``snapshot`` is read only for the initial load."""
        # Staging gives a small batch a known size, so it is broadcast and flights are not shuffled.
        with staged(
            self._spark, get_latest_per_flight(_select_stored_columns(updates))
        ) as latest:
            if self.table.exists():
                self._rewrite_changed_months(latest)
            else:
                matched_ids = snapshot.join(latest, "flight_id", "left_semi").select(
                    "flight_id"
                )
                unchanged = _build_snapshot_rows(snapshot).join(
                    latest, "flight_id", "left_anti"
                )
                changed = flag_matches(latest, matched_ids, "in_snapshot")
                self.table.replace(unchanged.unionByName(changed))

    def read(self) -> DataFrame:
        """Return non-deleted flights with their ``month`` and ``change`` since the snapshot."""
        change_type = (
            F.when(F.col("update_id").isNull(), "kept")
            .when(F.col("in_snapshot"), "updated")
            .otherwise("inserted")
        )
        active = self.table.read().filter(~F.col("is_deleted"))
        return active.select(
            "flight_id", *FLIGHT_DETAILS, change_type.alias("change"), "month"
        )

    def _rewrite_changed_months(self, latest: DataFrame) -> None:
        """Overwrite only the old and new month partitions of the changed flights."""
        with staged(
            self._spark, _filter_newer_updates(latest, self.table.read())
        ) as changes:
            affected_month = F.explode(
                F.array_compact(F.array("month", "month_before"))
            )
            months = self.table.partitions_of(
                changes.select(affected_month.alias("month"))
            )
            if months:
                unchanged = self.table.read(months).join(
                    changes, "flight_id", "left_anti"
                )
                merged = unchanged.unionByName(changes.drop("month_before"))
                self.table.replace_partitions(merged, months)


def _select_stored_columns(df: DataFrame) -> DataFrame:
    month = month_of("scheduled_departure").alias("month")
    return df.select("flight_id", *FLIGHT_DETAILS, *UPDATE_ORDER, "is_deleted", month)


def _build_snapshot_rows(snapshot: DataFrame) -> DataFrame:
    cdc_defaults = {
        "updated_at": F.lit(None).cast("timestamp_ntz"),
        "update_id": F.lit(None).cast("bigint"),
        "is_deleted": F.lit(False),
    }
    return _select_stored_columns(snapshot.withColumns(cdc_defaults)).withColumn(
        "in_snapshot", F.lit(True)
    )


def _filter_newer_updates(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Return updates newer than the stored row, if any, with its month as ``month_before``."""
    stored_versions = stored.join(latest, "flight_id", "left_semi").select(
        "flight_id",
        "in_snapshot",
        F.col("month").alias("month_before"),
        F.struct(*UPDATE_ORDER).alias("version_before"),
    )
    is_newer = F.isnull("version_before") | (
        F.struct(*UPDATE_ORDER) > F.col("version_before")
    )
    return (
        latest.join(stored_versions, "flight_id", "left")
        .filter(is_newer)
        .fillna({"in_snapshot": False})
        .drop("version_before")
    )
