"""Jobs that split a table into valid and quarantined rows without dropping any."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.concurrency import run_concurrently
from skytally.functions.amounts import money_sum
from skytally.operators.copies import repeat_rows
from skytally.operators.joins import flag_matches
from skytally.plans.fleet import FARE_CLASSES
from skytally.plans.flights import ARRIVED, DEPARTED, ROUTE_KEY, STATUSES, has_status
from skytally.sources.scratch import materialize, resolve_output_folder
from skytally.sources.stored import StoredTable
from skytally.sources.tables import Source, Tables

KEPT = "kept"
DUPLICATE_OUTCOME = "repeat"


def validate_flights(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Split flights into valid and quarantined tables, and return the failed checks per flight.

    Writes the tables ``sound_flights`` and ``quarantined_flights`` to ``target``, overwriting any
    previous output. See :func:`with_faults` for the checks.
    """
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, target, "validate_flights")
    valid_table = StoredTable(spark, f"{folder}/sound_flights")
    quarantine_table = StoredTable(spark, f"{folder}/quarantined_flights")

    flights = with_faults(tables.flights, tables.airports, tables.aircrafts)
    is_valid = F.col("faults") == ""
    run_concurrently(
        spark,
        lambda: valid_table.replace(flights.filter(is_valid).drop("faults")),
        lambda: quarantine_table.replace(flights.filter(~is_valid)),
    )
    return quarantine_table.read().select("flight_id", "faults")


def with_faults(
    flights: DataFrame, airports: DataFrame, aircrafts: DataFrame
) -> DataFrame:
    """Add ``faults``: the comma-separated names of failed checks, empty for a valid flight.

    * ``status``: the status is null or unknown;
    * ``airport``: either airport is null or unknown, or both are the same;
    * ``aircraft``: the aircraft type is null or unknown;
    * ``schedule``, ``actual``: the scheduled or actual arrival is not after its departure;
    * ``missing_time``: an actual timestamp required by the status is null.
    """
    flagged = flag_matches(
        flights, aircrafts.select("aircraft_code"), "aircraft_listed"
    )
    for key in ROUTE_KEY:
        flagged = flag_matches(
            flagged, airports.select("airport_code").toDF(key), f"{key}_listed"
        )

    no_departure = F.isnull("actual_departure")
    no_arrival = F.isnull("actual_arrival")
    checks = {
        "status": F.isnull("status") | ~F.col("status").isin(*STATUSES),
        "airport": ~F.col("departure_airport_listed")
        | ~F.col("arrival_airport_listed")
        | (F.col("departure_airport") == F.col("arrival_airport")),
        "aircraft": ~F.col("aircraft_listed"),
        "schedule": F.col("scheduled_arrival") <= F.col("scheduled_departure"),
        "actual": F.col("actual_arrival") <= F.col("actual_departure"),
        "missing_time": (has_status(DEPARTED) & no_departure)
        | (has_status(ARRIVED) & (no_departure | no_arrival)),
    }
    failed_checks = F.concat_ws(
        ",", *(F.when(failed, name) for name, failed in checks.items())
    )
    return flagged.select(*flights.columns, failed_checks.alias("faults"))


def clean_ticket_flights(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Deduplicate and validate sold legs, and return row counts and total amounts by outcome.

    Writes the tables ``clean_legs`` and ``quarantined_legs`` to ``target``, overwriting any
    previous output. Every input row ends up in one of them. Duplicates beyond the first get the
    outcome ``repeat``; see :func:`validate_legs` for the other outcomes.
    """
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, target, "clean_ticket_flights")
    clean_table = StoredTable(spark, f"{folder}/clean_legs")
    quarantine_table = StoredTable(spark, f"{folder}/quarantined_legs")

    legs = materialize(
        validate_legs(tables.ticket_flights, tables.tickets, tables.flights)
    )
    is_valid = F.col("outcome") == KEPT
    duplicates = legs.withColumns(
        {"copies": F.col("copies") - 1, "outcome": F.lit(DUPLICATE_OUTCOME)}
    )
    rejected = (
        legs.filter(~is_valid)
        .drop("copies")
        .unionByName(repeat_rows(duplicates, "copies"))
    )
    run_concurrently(
        spark,
        lambda: clean_table.replace(legs.filter(is_valid).drop("copies", "outcome")),
        lambda: quarantine_table.replace(rejected),
    )
    return (
        clean_table.read()
        .withColumn("outcome", F.lit(KEPT))
        .unionByName(quarantine_table.read())
        .groupBy("outcome")
        .agg(F.count("*").alias("n_rows"), money_sum("amount").alias("amount"))
    )


def validate_legs(legs: DataFrame, tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Return each distinct leg with its row count (``copies``) and validation ``outcome``.

    The outcome is the first match among ``unknown_ticket``, ``unknown_flight``, ``bad_class``,
    ``bad_amount`` (null or negative) and ``kept``.
    """
    leg_counts = legs.groupBy(*legs.columns).agg(F.count("*").alias("copies"))
    flagged = flag_matches(leg_counts, flights.select("flight_id"), "flight_known")
    flagged = flag_matches(flagged, tickets.select("ticket_no"), "ticket_known")
    fare_class = F.col("fare_conditions")
    amount = F.col("amount")
    outcome = (
        F.when(~F.col("ticket_known"), "unknown_ticket")
        .when(~F.col("flight_known"), "unknown_flight")
        .when(fare_class.isNull() | ~fare_class.isin(*FARE_CLASSES), "bad_class")
        .when(amount.isNull() | (amount < 0), "bad_amount")
        .otherwise(KEPT)
    )
    return flagged.select(*legs.columns, "copies", outcome.alias("outcome"))
