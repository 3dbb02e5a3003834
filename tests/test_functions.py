"""Tests for column expression helpers."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from skytally.functions import amounts, geo, text, times
from tests.support import assert_rows, create_dataframe, collect_rows, session_settings


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = create_dataframe(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(function(F.col("value"))))]


def test_great_circle_matches_known_distances(spark):
    cases = [
        (0.0, 0.0, 90.0, 0.0, math.pi / 2),
        (45.0, 37.3, -45.0, -142.7, math.pi),
        (0.0, 179.5, 0.0, -179.5, math.pi / 180),
        (0.0, 0.0, 0.0, 1e-4, math.pi / 1.8e6),
        (None, 0.0, 0.0, 0.0, None),
    ]
    points_df = create_dataframe(
        spark, cases, "a double, b double, c double, d double, angle double"
    )
    distances_df = points_df.select(geo.great_circle_km(*"abcd", radius_km=1e6) / 1e6)
    assert_rows(
        distances_df, [case[-1:] for case in cases], ordered=True, tolerance=1e-12
    )


def test_distance_is_symmetric_and_zero_for_identical_points(spark):
    coordinates = {name: (F.rand(seed) - 0.5) * 180 for seed, name in enumerate("abcd")}
    forward_km = geo.great_circle_km(*"abcd")
    reverse_km = geo.great_circle_km(*"cdab")
    is_invalid = (
        (forward_km != reverse_km)
        | F.isnan(forward_km)
        | (geo.great_circle_km(*"abab") != 0)
    )
    assert spark.range(10_000).withColumns(coordinates).filter(is_invalid).isEmpty()


def test_non_finite_coordinates_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert apply_column_function(spark, geo.coordinate, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_durations_preserve_sign_and_truncate_toward_zero(spark):
    duration = timedelta(hours=26, minutes=5, seconds=40.9)
    intervals_df = create_dataframe(
        spark, [(duration,), (-duration,), (None,)], "span interval day to second"
    )
    interval = F.col("span")
    parts_df = intervals_df.select(
        times.clock_minutes(interval),
        times.hour_part(interval),
        times.minute_part(interval),
        times.whole(times.SECOND, interval),
        times.interval_to_units(times.SECOND, interval),
    )
    assert_rows(
        parts_df,
        [(125, 2, 5, 93940, 93940.9), (-125, -2, -5, -93940, -93940.9), (None,) * 5],
    )


def test_elapsed_ignores_dst_gap_in_session_time_zone(spark):
    def minutes_since_midnight(timestamp):
        return times.whole(
            times.MINUTE,
            times.elapsed(times.timestamp_literal(date(2017, 3, 12)), timestamp),
        )

    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        timestamps = [datetime(2017, 3, 12, 2, 30), datetime(2017, 3, 12, 4)]
        assert apply_column_function(
            spark, minutes_since_midnight, timestamps, "timestamp_ntz"
        ) == [150, 240]


def test_parse_day_accepts_only_valid_day_month_year_dates(spark):
    valid = {"5.6.2020": date(2020, 6, 5), "  29.02.2016 ": date(2016, 2, 29)}
    invalid = ["31.04.2017", "1.1.1899", "05.06.17", "2017-06-05"]
    invalid += ["5.6.2020\n", "5,6,2020", "", None]
    assert apply_column_function(spark, times.parse_day, valid) == list(valid.values())
    assert apply_column_function(spark, times.parse_day, invalid) == [None] * len(
        invalid
    )


def test_format_day_uses_calendar_year(spark):
    days = [date(2015, 3, 5), date(2018, 12, 31)]
    assert apply_column_function(spark, times.format_day, days, "date") == [
        "05.03.2015",
        "31.12.2018",
    ]


def test_world_part_skips_leading_slashes(spark):
    zones = ["Asia/Omsk", "/Asia/X", "UTC", "///", "", None]
    assert apply_column_function(spark, text.world_part, zones) == [
        "Asia",
        "Asia",
        "UTC",
        None,
        None,
        None,
    ]


def test_keywords_are_matched_literally(spark):
    keywords = ["A.", "A.B", "C++ (é)"]
    values = ["A.B", "AxB", "A.\nC++ (é)\n", None]
    matches = apply_column_function(
        spark, lambda value: text.last_keyword(value, keywords), values
    )
    assert matches == ["A.B", None, "C++ (é)", None]
    assert apply_column_function(
        spark, lambda value: text.contains_any(value, []), ["x"]
    ) == [False]


def test_fare_sum_is_exact_to_two_decimal_places(spark):
    rng = random.Random(3)
    fares = [Decimal(rng.randrange(-(10**10) + 1, 10**10)) / 100 for _ in range(5000)]
    fares += [Decimal("99999999.99"), Decimal("0.29"), Decimal("-1.15")]
    fares_df = create_dataframe(
        spark, [(fare,) for fare in [*fares, None]], "fare decimal(10,2)"
    )
    assert collect_rows(fares_df.agg(amounts.fare_sum("fare"))) == [(sum(fares),)]
    sum_by_fare_df = fares_df.groupBy("fare").agg(amounts.fare_sum("fare").alias("sum"))
    assert sum_by_fare_df.filter("fare != sum").isEmpty()
