"""Test model accuracy on holdout flights and robustness to messy input."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest

from skytally.concurrency import run_concurrently
from skytally.models.demand import forecast_flight_sales, predict_no_show
from skytally.models.flying import predict_late_arrival, upcoming_late_risk
from skytally.models.pricing import predict_fare
from skytally.models.segments import FEATURE_COLUMNS, route_segments
from tests.airlines import at, flight, leg, messy_airline
from tests.support import assert_rows, collect_rows, run_duckdb_query, stored

HOLDOUT_FLIGHTS_SQL = (
    "(FROM flights WHERE status = 'Arrived' AND scheduled_departure >= '2017-09-01')"
)

# Maps each job to reference SQL for its non-prediction columns and a valid-range predicate.
PREDICTORS = {
    predict_late_arrival: (
        f"""SELECT flight_id, actual_arrival > scheduled_arrival + INTERVAL 15 MINUTE
            FROM {HOLDOUT_FLIGHTS_SQL} WHERE actual_arrival IS NOT NULL""",
        "probability BETWEEN 0 AND 1",
    ),
    predict_fare: (
        f"""SELECT DISTINCT ticket_no, flight_id, amount
            FROM ticket_flights JOIN {HOLDOUT_FLIGHTS_SQL} USING (flight_id)""",
        "predicted > 0 AND predicted < 1e12",
    ),
    predict_no_show: (
        f"""SELECT DISTINCT ticket_no, flight_id, boarding_passes.ticket_no IS NULL
            FROM ticket_flights JOIN {HOLDOUT_FLIGHTS_SQL} USING (flight_id)
            LEFT JOIN boarding_passes USING (ticket_no, flight_id)""",
        "probability BETWEEN 0 AND 1",
    ),
    forecast_flight_sales: (
        f"""SELECT flight_id,
                   count(DISTINCT ticket_no)
                       FILTER (book_date <= scheduled_departure - INTERVAL 336 HOUR),
                   count(DISTINCT ticket_no)
            FROM {HOLDOUT_FLIGHTS_SQL} LEFT JOIN ticket_flights USING (flight_id)
            LEFT JOIN tickets USING (ticket_no) LEFT JOIN bookings USING (book_ref)
            GROUP BY ALL""",
        "forecast >= sold_early AND forecast < 1e12",
    ),
}


def area_under_roc(outcome, probability) -> float:
    n_pos, n_neg = outcome.sum(), (~outcome).sum()
    return (probability.rank()[outcome].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.mark.parametrize(
    ("job", "tables", "outcome", "least_area", "most_bias"),
    [
        (predict_late_arrival, "large_sample", "late", 0.70, 0.05),
        (predict_no_show, "sample", "no_show", 0.65, 0.02),
    ],
)
def test_classifiers_meet_auc_and_bias_thresholds_on_holdout(
    spark, request, tmp_path, job, tables, outcome, least_area, most_bias
):
    pdf = (
        job(spark, request.getfixturevalue(tables), target=tmp_path)
        .toArrow()
        .to_pandas()
    )
    auc = area_under_roc(pdf[outcome], pdf.probability)
    assert auc >= least_area
    assert abs(pdf.probability.mean() - pdf[outcome].mean()) <= most_bias
    assert stored(spark, tmp_path / "quality").first().auc == pytest.approx(
        auc, abs=1e-3
    )


def test_fare_median_relative_error_is_at_most_25_percent(spark, sample, tmp_path):
    rows = collect_rows(
        predict_fare(spark, sample, target=tmp_path).where("amount > 0")
    )
    error = np.median(
        [abs(predicted / float(amount) - 1) for _, _, amount, predicted in rows]
    )
    assert error <= 0.25
    metrics = stored(spark, tmp_path / "quality").first()
    assert metrics.median_relative_error == pytest.approx(error, abs=1e-3)


def test_sales_forecast_mae_is_at_least_20_percent_below_baseline(
    spark, sample, tmp_path
):
    pdf = forecast_flight_sales(spark, sample, target=tmp_path).toArrow().to_pandas()
    train_sql = PREDICTORS[forecast_flight_sales][0].replace(">= '2017", "< '2017")
    mean_late_sales = np.mean(
        [
            sold - early
            for _, early, sold in collect_rows(run_duckdb_query(train_sql, sample))
        ]
    )
    mae = (pdf.forecast - pdf.sold).abs().mean()
    baseline_mae = (pdf.sold_early + mean_late_sales - pdf.sold).abs().mean()
    assert mae <= 0.8 * baseline_mae
    assert_rows(stored(spark, tmp_path / "quality"), [(len(pdf), mae, baseline_mae)])


@pytest.fixture(scope="module")
def no_past(export) -> str:
    holdout_flight = flight(1, (None, None), "2018-01-01")
    return export(flights=[holdout_flight], ticket_flights=[leg("T", 1, None)])


@pytest.mark.parametrize("job", PREDICTORS)
def test_every_holdout_row_gets_a_prediction_in_range(spark, messy, no_past, job):
    expected_sql, in_range = PREDICTORS[job]
    results = run_concurrently(
        spark, lambda: job(spark, messy), lambda: job(spark, no_past)
    )
    for df, source in zip(results, (messy, no_past)):
        assert_rows(
            df.where(in_range).drop(df.columns[-1]),
            run_duckdb_query(expected_sql, source),
        )


@pytest.mark.parametrize("job", [predict_late_arrival, predict_fare, predict_no_show])
def test_holdout_labels_do_not_leak_into_predictions(spark, export, messy, job):
    tables = messy_airline(seed=1)
    holdout = [
        row
        for row in tables["flights"]
        if row["scheduled_departure"] >= at("2017-09-01")
    ]
    holdout_ids = {row["flight_id"] for row in holdout}
    for row in holdout:
        row["actual_arrival"] = row["actual_arrival"] and row[
            "actual_arrival"
        ] + timedelta(hours=1)
    for row in tables["ticket_flights"]:
        row["amount"] = None if row["flight_id"] in holdout_ids else row["amount"]
    passes = [
        row for row in tables["boarding_passes"] if row["flight_id"] not in holdout_ids
    ]
    altered_source = export(**tables | {"boarding_passes": passes})

    results = run_concurrently(
        spark, lambda: job(spark, messy), lambda: job(spark, altered_source)
    )
    assert_rows(
        *(df.drop("late", "amount", "no_show") for df in results), tolerance=1e-6
    )


def test_upcoming_late_risk_reflects_departure_airport_history(spark, export):
    late_arrival = {"actual_arrival": "2017-01-10 13:00"}
    history = [
        flight(flight_id, ("FOG", "BBB"), **late_arrival) for flight_id in range(40)
    ]
    history += [flight(flight_id, ("SUN", "BBB")) for flight_id in range(40, 80)]
    scheduled = [
        flight(100 + i, (code, "BBB"), status="Scheduled")
        for i, code in enumerate(["FOG", "NEW", "SUN"])
    ]
    risk_df = upcoming_late_risk(spark, export(flights=history + scheduled))
    risk_by_airport = dict(
        collect_rows(risk_df.select("departure_airport", "probability"))
    )
    assert risk_by_airport["FOG"] > 0.7 and risk_by_airport["SUN"] < 0.3
    assert risk_by_airport["NEW"] == pytest.approx(0.5, abs=0.05)


def test_route_segments_have_low_within_cluster_variance(spark, sample):
    pdf = route_segments(spark, sample).toArrow().to_pandas()
    features = (
        pdf[list(FEATURE_COLUMNS)] / pdf[list(FEATURE_COLUMNS)].std()
    ).to_numpy()
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    total_sum_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert (
        squared_distances[np.arange(len(features)), pdf.segment].sum()
        <= 0.55 * total_sum_squares
    )


@pytest.mark.parametrize("tables", ["messy", "small", "empty"])
def test_every_eligible_route_gets_features_and_a_segment(spark, request, tables):
    expected_sql = """
        WITH located AS (SELECT airport_code FROM airports WHERE isfinite(latitude + longitude))
        SELECT departure_airport, arrival_airport, coalesce(sum(sold), 0) / sum(size),
               avg((month(scheduled_departure) IN (12, 1, 2))::INT)
        FROM flights
        JOIN (SELECT aircraft_code, count(*) AS size FROM seats GROUP BY ALL) USING (aircraft_code)
        LEFT JOIN (SELECT flight_id, count(*) AS sold FROM ticket_flights GROUP BY ALL)
            USING (flight_id)
        WHERE status = 'Arrived'
          AND departure_airport IN (FROM located)
          AND arrival_airport IN (FROM located)
        GROUP BY ALL
    """
    source = request.getfixturevalue(tables)
    routes_df = route_segments(spark, source).where("segment BETWEEN 0 AND 4")
    assert_rows(
        routes_df.drop("route_length", "segment"),
        run_duckdb_query(expected_sql, source),
    )
