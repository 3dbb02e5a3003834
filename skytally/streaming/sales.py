"""Streaming sales metrics computed from bookings, sold legs and boarding passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.amounts import money_sum, zero_unless
from skytally.functions.times import day_of
from skytally.plans.fleet import (
    FARE_CLASSES,
    REPORTED_CLASSES,
    is_fare_class,
    count_seats_per_cabin,
)
from skytally.plans.flights import filter_operated
from skytally.plans.legs import LEG_KEY, aggregate_sales_per_flight
from skytally.sources.scratch import resolve_output_folder, staged
from skytally.sources.tables import Source, Tables
from skytally.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    deduplicate_stream,
    aggregate_max_per_batch,
    run_streams,
)
from skytally.streaming.sinks import KeyedAppendTable, UpsertTable

CABIN_KEY = ("flight_id", "fare_conditions")
ALERT_SCHEMA = (
    "flight_id bigint, fare_conditions string, sold bigint, seats bigint, excess bigint"
)

# Both union branches must see the same micro-batch. A CTE shares one set of sources, whereas a
# DataFrame referenced twice gets two, each with its own offsets.
# In a stream, current_timestamp() is the batch timestamp, even on replay. One state row per pending
# leg therefore distinguishes the batch that completes the match from later ones with duplicates.
_BATCH_REVENUE_SQL = """
    WITH arrived AS (SELECT * FROM {arrived}),
    waiting AS (
        SELECT flight_id, ticket_no, max(amount) AS amount,
            min(CASE WHEN sold THEN batch END) AS sold_in,
            min(CASE WHEN boarded THEN batch END) AS boarded_in,
            max(batch) AS last_seen_in
        FROM (SELECT *, current_timestamp() AS batch FROM arrived)
        WHERE sold IS NULL OR boarded IS NULL
        GROUP BY flight_id, ticket_no
    )
    SELECT flight_id, ticket_no, amount FROM waiting
    WHERE sold_in IS NOT NULL AND boarded_in IS NOT NULL
        AND greatest(sold_in, boarded_in) = last_seen_in
    UNION ALL
    SELECT flight_id, ticket_no, amount FROM arrived WHERE sold AND boarded
"""


def stream_daily_bookings(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain the booking count and the total, minimum and maximum booking amount per day.

    A late-arriving booking updates its booking date's row in the ``daily_bookings`` table. Bookings
    without a date are grouped under a null day.
    """
    folder = resolve_output_folder(spark, target, "stream_daily_bookings")
    table = UpsertTable(spark, f"{folder}/daily_bookings", ["day"])
    daily_totals = (
        Tables(spark, source)
        .stream("bookings", pace.read_options())
        .groupBy(day_of("book_date").alias("day"))
        .agg(
            F.count("*").alias("bookings"),
            money_sum("total_amount").alias("amount"),
            F.min("total_amount").alias("min_amount"),
            F.max("total_amount").alias("max_amount"),
        )
    )
    run_streams(spark, folder, pace, {"daily_bookings": table.writer(daily_totals)})
    return table.read(daily_totals.schema)


def stream_flight_sales(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain each flight's total leg count, plus its leg count and revenue by fare class.

    Totals are stored in the ``flight_sales`` table. Legs are deduplicated.
    """
    folder = resolve_output_folder(spark, target, "stream_flight_sales")
    table = UpsertTable(spark, f"{folder}/flight_sales", ["flight_id"])
    legs = deduplicate_stream(
        Tables(spark, source).stream("ticket_flights", pace.read_options()), LEG_KEY
    )
    agg_exprs = [F.count("*").alias("legs")]
    for suffix, fare_class in REPORTED_CLASSES.items():
        agg_exprs += [
            F.count_if(is_fare_class(fare_class)).alias(f"cnt_{suffix}"),
            money_sum(zero_unless(is_fare_class(fare_class), "amount")).alias(
                f"pay_{suffix}"
            ),
        ]
    totals = legs.groupBy("flight_id").agg(*agg_exprs)
    run_streams(spark, folder, pace, {"flight_sales": table.writer(totals)})
    return table.read(totals.schema)


def stream_oversold_cabins(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Emit an alert in the micro-batch where a cabin becomes oversold, and keep it updated.

    Alerts are stored in the ``oversold_cabins`` table. They cover operated flights whose aircraft
    type has a seat map; a fare class missing from the map has zero seats. Legs are deduplicated.
    """
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, target, "stream_oversold_cabins")
    table = UpsertTable(spark, f"{folder}/oversold_cabins", CABIN_KEY)

    def upsert_alerts(batch: DataFrame, _batch_id: int) -> None:
        with staged(spark, batch) as cabins:
            table.upsert(_find_oversold_cabins(cabins, tables.flights, tables.seats))

    legs = tables.stream("ticket_flights", pace.read_options()).drop("amount")
    legs = deduplicate_stream(
        legs.filter(F.col("fare_conditions").isin(*FARE_CLASSES)), LEG_KEY
    )
    cabin_sales = legs.groupBy(*CABIN_KEY).agg(F.count("*").alias("sold"))
    writer = cabin_sales.writeStream.outputMode("update").foreachBatch(upsert_alerts)
    run_streams(spark, folder, pace, {"oversold_cabins": writer})
    return table.read(ALERT_SCHEMA)


def _find_oversold_cabins(
    cabins: DataFrame, flights: DataFrame, seats: DataFrame
) -> DataFrame:
    return (
        cabins.join(filter_operated(flights), "flight_id")
        .join(seats.select("aircraft_code"), "aircraft_code", "left_semi")
        .join(
            count_seats_per_cabin(seats), ["aircraft_code", "fare_conditions"], "left"
        )
        .fillna({"seats": 0})
        .select(
            *CABIN_KEY,
            "sold",
            "seats",
            (F.col("sold") - F.col("seats")).alias("excess"),
        )
        .filter(F.col("excess") > 0)
    )


def stream_boarded_revenue(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Recognize a fare as revenue once both its sold leg and its boarding pass have arrived.

    Each earned leg is appended exactly once to the ``earned_legs`` table, regardless of arrival
    order. The result is aggregated per flight. Only legs and passes unmatched within their own
    micro-batch are kept in streaming state, so processing a backlog needs little state.
    """
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, target, "stream_boarded_revenue")
    table = KeyedAppendTable(spark, f"{folder}/earned_legs", LEG_KEY)
    legs = tables.stream("ticket_flights", pace.read_options())
    passes = tables.stream("boarding_passes", pace.read_options())
    leg_events = legs.select(*LEG_KEY, "amount", F.lit(True).alias("sold")).unionByName(
        passes.select(*LEG_KEY, F.lit(True).alias("boarded")), allowMissingColumns=True
    )
    earned_legs = spark.sql(
        _BATCH_REVENUE_SQL, arrived=aggregate_max_per_batch(leg_events, LEG_KEY)
    )
    run_streams(spark, folder, pace, {"earned_legs": table.writer(earned_legs)})
    return aggregate_sales_per_flight(table.read(earned_legs.schema)).withColumnRenamed(
        "sold", "boarded"
    )
