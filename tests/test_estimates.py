"""Tests comparing approximate aggregations with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from skytally.estimates import audiences, distributions
from tests.support import collect_rows, run_duckdb_query

BOARDINGS_SQL = """
    SELECT DISTINCT ticket_no, flight_id, passenger_id, actual_departure::DATE AS day
    FROM boarding_passes JOIN tickets USING (ticket_no) JOIN flights USING (flight_id)
    WHERE passenger_id <> '0000 000000' AND day IS NOT NULL
"""


@pytest.fixture(params=["large_sample", "messy", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def collect_rows_by_key(result, n_key_columns: int) -> dict:
    return {row[:n_key_columns]: row[n_key_columns:] for row in collect_rows(result)}


def test_route_passenger_estimates_are_within_five_percent(spark, source):
    query = """
        SELECT departure_airport, arrival_airport, year(scheduled_departure), count(*),
               count(DISTINCT passenger_id)
        FROM ticket_flights JOIN tickets USING (ticket_no) JOIN flights USING (flight_id)
        WHERE passenger_id <> '0000 000000' AND status <> 'Cancelled'
        GROUP BY ALL
    """
    exact = collect_rows_by_key(run_duckdb_query(query, source), 3)
    estimated = collect_rows_by_key(audiences.approx_route_passengers(spark, source), 3)
    assert estimated == {
        key: (n_legs, pytest.approx(n_passengers, rel=0.05))
        for key, (n_legs, n_passengers) in exact.items()
    }


def test_rolling_and_date_range_passenger_estimates_are_within_five_percent(
    spark, source, tmp_path
):
    query = f"""
        WITH boardings AS ({BOARDINGS_SQL})
        SELECT d.day, d.size, count(DISTINCT passenger_id)
        FROM (SELECT day, count(*) AS size FROM boardings GROUP BY ALL) d
        JOIN boardings b ON b.day BETWEEN d.day - 29 AND d.day
        GROUP BY ALL
    """
    exact = collect_rows_by_key(run_duckdb_query(query, source), 1)
    estimated = collect_rows_by_key(
        audiences.approx_rolling_passengers(spark, source, target=tmp_path), 1
    )
    assert estimated == {
        day: (n_boardings, pytest.approx(n_passengers, rel=0.05))
        for day, (n_boardings, n_passengers) in exact.items()
    }

    annual_query = f"""
        SELECT count(*), count(DISTINCT passenger_id) FROM ({BOARDINGS_SQL}) WHERE year(day) = 2017
    """
    [(n_boardings, n_passengers)] = collect_rows(run_duckdb_query(annual_query, source))
    annual_df = audiences.estimate_passengers_between(
        spark, tmp_path, date(2017, 1, 1), date(2017, 12, 31)
    )
    assert collect_rows(annual_df) == [
        (n_boardings, pytest.approx(n_passengers, rel=0.05))
    ]


def test_fare_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, source
):
    query = """
        SELECT departure_airport, arrival_airport, fare_conditions, list(amount ORDER BY amount)
        FROM ticket_flights JOIN flights USING (flight_id)
        WHERE amount IS NOT NULL
        GROUP BY ALL
    """
    exact = collect_rows_by_key(run_duckdb_query(query, source), 3)
    estimated = collect_rows_by_key(
        distributions.approx_fare_quantiles(spark, source), 3
    )
    assert estimated.keys() == exact.keys()
    for key, (n, *estimates) in estimated.items():
        (fares,) = exact[key]
        assert n == len(fares) and estimates == sorted(estimates)
        for quantile, fare in zip((0.1, 0.5, 0.9), estimates):
            min_rank = bisect_left(fares, fare) + 1
            max_rank = bisect_right(fares, fare)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.01 * n + 1) <= quantile * n <= max_rank + (0.01 * n + 1)
            )


def assert_finds_heavy_hitters(
    estimates, exact_counts: dict[str, int], total: int
) -> None:
    estimates = dict(collect_rows(estimates))
    assert estimates.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.001 * total
    }
    assert estimates.keys() <= {
        key for key, count in exact_counts.items() if count >= 0.0005 * total
    }
    assert all(
        abs(estimates[key] - exact_counts[key]) <= 0.0005 * total for key in estimates
    )


def test_detects_overused_passenger_ids(spark, source):
    query = "SELECT passenger_id, count(*) FROM tickets WHERE passenger_id NOTNULL GROUP BY ALL"
    exact_counts = dict(collect_rows(run_duckdb_query(query, source)))
    heavy_hitters_df = distributions.approx_overused_passenger_ids(spark, source)
    assert_finds_heavy_hitters(
        heavy_hitters_df, exact_counts, sum(exact_counts.values())
    )


def test_heavy_hitter_thresholds_hold_at_high_cardinality(spark):
    # Synthetic passenger IDs for 400,000 tickets: two are frequent and the rest are unique.
    frequent_id = F.when(F.col("id") < 400, "in").when(F.col("id") < 599, "out")
    tickets_df = (
        spark.range(400_000)
        .repartition(7)
        .select(
            F.col("id").cast("string").alias("ticket_no"),
            frequent_id.otherwise(F.hex("id")).alias("passenger_id"),
            *(F.lit("").alias(name) for name in ("book_ref", "issued_on", "remarks")),
        )
    )
    heavy_hitters_df = distributions.approx_overused_passenger_ids(
        spark, {"tickets": tickets_df}
    )
    assert_finds_heavy_hitters(heavy_hitters_df, {"in": 400, "out": 199}, 400_000)
