"""Incremental status board updates whose cost scales with the changes, not the timetable size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.joins import null_safe_join
from skytally.operators.lookup import look_up
from skytally.plans.updates import UPDATE_ORDER, get_latest_per_flight
from skytally.sources.scratch import staged
from skytally.sources.stored import StoredTable

BOARD_KEY = ("departure_airport", "status")

_LEDGER_ENTRY_COLUMNS = ("flight_id", *BOARD_KEY, "scheduled_departure", *UPDATE_ORDER)
_FILE_SORT_COLUMNS = ("status", "flight_id")
_MAX_NAMED_STATUSES = 100


class StatusBoard:
    """Maintains the ``status_board`` table as an aggregate of the ``board_ledger`` changelog.

    The ledger is initialized with each snapshot flight at a ``weight`` of 1. A change appends a
    retraction of the flight's old row (weight -1) and its new row (weight 1, or 0 for a delete)
    under a new ``posting`` sequence number. Files are sorted by status and flight to enable data
    skipping on either. The board records the last posting it applied, so a failure between the
    two writes loses no data.
    """

    def __init__(self, spark: SparkSession, folder: str, snapshot: DataFrame):
        self._spark = spark
        self._ledger = StoredTable(spark, f"{folder}/board_ledger")
        self.table = StoredTable(spark, f"{folder}/status_board")
        if not self._ledger.exists():
            self._ledger.replace(_build_opening_entries(snapshot), posting=0)
        if not self.table.exists():
            self.table.replace(
                _aggregate_board_rows(self._ledger.read()),
                posting=_get_last_posting(self._ledger),
            )

    def take_in(self, updates: DataFrame) -> None:
        """Apply a micro-batch of updates, ignoring any older than the flight's current row."""
        posting = _get_last_posting(self._ledger) + 1
        weight = F.when(F.col("is_deleted"), 0).otherwise(1).alias("weight")
        with staged(
            self._spark,
            get_latest_per_flight(updates.select(*_LEDGER_ENTRY_COLUMNS, weight)),
        ) as latest_updates:
            entries = self._entries_for(latest_updates).withColumn(
                "posting", F.lit(posting)
            )
            self._ledger.append(
                _in_file_order(entries), condense=_in_file_order, posting=posting
            )
        self._show_new_postings()

    def _entries_for(self, latest_updates: DataFrame) -> DataFrame:
        history = look_up(self._ledger.read(), latest_updates.select("flight_id"))
        current = get_latest_per_flight(history.filter(F.col("weight") >= 0))
        retraction = F.struct(
            *_LEDGER_ENTRY_COLUMNS, (-F.col("weight")).alias("weight")
        )
        previous_versions = current.select(
            "flight_id",
            F.struct(*UPDATE_ORDER).alias("version"),
            retraction.alias("out"),
        )
        return (
            latest_updates.join(previous_versions, "flight_id", "left")
            .filter(F.isnull("version") | (F.struct(*UPDATE_ORDER) > F.col("version")))
            .select(
                F.inline(
                    F.array_compact(
                        F.array("out", F.struct(*_LEDGER_ENTRY_COLUMNS, "weight"))
                    )
                )
            )
        )

    def _show_new_postings(self) -> None:
        """Merge new ledger entries into the board.

        Only groups whose earliest departure may have been retracted are recomputed.
        """
        entries = self._ledger.read().filter(
            F.col("posting") > _get_last_posting(self.table)
        )
        current_board = self.table.read().toDF(
            *BOARD_KEY, "weight", "scheduled_departure"
        )
        departure = F.col("scheduled_departure")
        weight = F.col("weight")
        aggregated = (
            current_board.unionByName(entries.select(current_board.columns))
            .groupBy(*BOARD_KEY)
            .agg(
                F.sum(weight).alias("flights"),
                F.min(F.when(weight > 0, departure)).alias("first_departure"),
                F.min(F.when(weight < 0, departure)).alias("first_withdrawn"),
            )
            .filter(F.col("flights") > 0)
        )
        needs_recompute = F.col("first_withdrawn").eqNullSafe(F.col("first_departure"))
        with staged(self._spark, aggregated) as board_rows:
            valid_rows = board_rows.filter(~needs_recompute).drop("first_withdrawn")
            board = valid_rows.unionByName(
                self._recounted(board_rows.filter(needs_recompute).select(*BOARD_KEY))
            )
            self.table.replace(board, posting=_get_last_posting(self._ledger))

    def _recounted(self, board_keys: DataFrame) -> DataFrame:
        entries = self._ledger.read()
        statuses = [
            row.status
            for row in board_keys.select("status").distinct().take(_MAX_NAMED_STATUSES)
        ]
        if len(statuses) < _MAX_NAMED_STATUSES:
            status_filter = F.col("status").isin(
                [status for status in statuses if status is not None]
            )
            entries = entries.filter(status_filter | F.isnull("status"))
        return _aggregate_board_rows(
            null_safe_join(entries, board_keys, BOARD_KEY, "left_semi")
        )


def _get_last_posting(table: StoredTable) -> int:
    return table.current.notes["posting"]


def _build_opening_entries(snapshot: DataFrame) -> DataFrame:
    initial_values = {
        "updated_at": F.lit(None).cast("timestamp_ntz"),
        "update_id": F.lit(None).cast("bigint"),
        "weight": F.lit(1),
        "posting": F.lit(0),
    }
    entries = snapshot.withColumns(initial_values).select(
        *_LEDGER_ENTRY_COLUMNS, "weight", "posting"
    )
    return entries.orderBy(*_FILE_SORT_COLUMNS)


def _in_file_order(entries: DataFrame) -> DataFrame:
    return entries.sortWithinPartitions(*_FILE_SORT_COLUMNS)


def _aggregate_board_rows(entries: DataFrame) -> DataFrame:
    departures = entries.groupBy(*BOARD_KEY, "scheduled_departure").agg(
        F.sum("weight").alias("flights")
    )
    return (
        departures.filter(F.col("flights") > 0)
        .groupBy(*BOARD_KEY)
        .agg(
            F.sum("flights").alias("flights"),
            F.min("scheduled_departure").alias("first_departure"),
        )
    )
