"""Boundary tests for the shared column functions."""

import math
import struct
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hazeline.functions import air, geometry, sphere, text, times, values
from hazeline.plans import smoke


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input in a dict to its expected value."""

    def assert_cases(column_fn, data_type, cases):
        df = spark.createDataFrame([(value,) for value in cases], f"given {data_type}")
        assert (
            dict(
                zip(
                    cases,
                    [row[0] for row in df.select(column_fn(F.col("given"))).collect()],
                )
            )
            == cases
        )

    return assert_cases


def test_aqi_at_breakpoints(check):
    breakpoints = {
        9.0: 50,
        9.1: 51,
        35.4: 100,
        35.5: 101,
        55.4: 150,
        55.5: 151,
        125.4: 200,
        225.4: 300,
        325.4: 500,
    }
    check(air.aqi, "double", {None: None, -3.0: 0, 0.0: 0, **breakpoints})


def test_aqi_rounds_half_to_even_without_truncating_or_capping(check):
    check(air.aqi, "double", {9.05: 51, 500.0: 848, 0.45: 2, 4.05: 22, 1.35: 8})


def test_aqi_category(check):
    check(
        air.aqi_category,
        "int",
        {
            None: None,
            50: "good",
            51: "moderate",
            300: "very_unhealthy",
            848: "hazardous",
        },
    )


def test_latency_status(check):
    check(
        air.latency_status, "int", {None: None, -5: 0, 160: 0, 161: 1, 250: 1, 251: 2}
    )


def test_minutes_between_truncates_toward_zero(check):
    noon = times.timestamp_literal(datetime(2025, 11, 2, 12))
    cases = {
        datetime(2025, 11, 2, 12, 1, 59, 999_999): 1,
        datetime(2025, 11, 2, 11, 58, 0, 1): -1,
    }
    check(lambda end_ts: times.minutes_between(noon, end_ts), "timestamp_ntz", cases)


def test_timestamp_parsing(check):
    valid = [
        f"2025-03-09{suffix}"
        for suffix in (" 02:30:00", "T02:30:00Z", " 08:15:00+05:45", "T02:00:00-00:30")
    ]
    invalid = [
        None,
        "2025-02-29 00:00:00",
        "2025-03-09 02:30:60",
        "2025-03-09 02:30",
        "2025-03-09 02:30:00+24:00",
    ]
    check(
        times.parse_time,
        "string",
        dict.fromkeys(valid, datetime(2025, 3, 9, 2, 30)) | dict.fromkeys(invalid),
    )


def test_detection_times_roll_over(check):
    cases = {
        ("2026193", "1200"): datetime(2026, 7, 12, 12),
        ("2026193", "1230.0"): datetime(2026, 7, 12, 12, 30),
        ("2026193", "1275"): datetime(2026, 7, 12, 13, 15),
        ("2023366", "2400"): datetime(2024, 1, 2),
        **dict.fromkeys(
            [("2023367", "0"), ("2023000", "0"), ("2026193.0", "0"), ("2026193", "0.5")]
        ),
    }
    check(
        lambda v: times.parse_detection_time(v.day, values.number(v.time)),
        "struct<day:string, time:string>",
        cases,
    )


def test_plume_time_parses_first_two_digits_as_hours(check):
    cases = {
        "2026193 0930": datetime(2026, 7, 12, 9, 30),
        "2026193 930": datetime(2026, 7, 15, 21),
        "2026193 09": None,
    }
    check(times.parse_plume_time, "string", cases)


def test_compact_date_parsing(check):
    check(
        times.parse_compact_date,
        "string",
        {"20240229": date(2024, 2, 29), "20250229": None, "2025-11-03": None},
    )


def test_archive_keys(check):
    key = "hms/archive/2026/08/19/smoke_20260819_213000Z.geojson"
    cases = {datetime(2026, 8, 19, 21, 30, 0, 999): key}
    check(
        lambda ts: times.dated_key(ts, "hms/archive", "smoke", "geojson"),
        "timestamp_ntz",
        cases,
    )
    assert times.parse_key_date(key) == date(2026, 8, 19)


@pytest.mark.parametrize(
    ("start", "end", "inside"), [(2, 16, {2, 8, 15}), (18, 2, {18, 23, 1})]
)
def test_quiet_period_can_wrap_past_midnight(check, start, end, inside):
    cases = {
        datetime(2026, 8, 10, hour): hour in inside
        for hour in (1, 2, 8, 15, 16, 18, 23)
    }
    check(lambda ts: smoke.in_lull(ts, start, end), "timestamp_ntz", cases)


def test_numeric_string_parsing(check):
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            ".",
            "-",
            "e5",
            "NA",
            "NaN",
            "Infinity",
            "1d",
            "0x1p3",
            " 1",
            "1e999",
        ]
    )
    check(
        values.number,
        "string",
        {"1.50": 1.5, "-2": -2.0, "1E3": 1000.0, "0930": 930.0, **invalid_cases},
    )


def test_non_finite_values_become_null_and_negative_zero_is_normalized(spark):
    df = spark.createDataFrame(
        [(v,) for v in (math.nan, math.inf, -math.inf, -1e308, -0.0)], "v double"
    )
    *others, zero = [row[0] for row in df.select(values.finite("v")).collect()]
    assert others == [None, None, None, -1e308]
    assert struct.pack("d", zero) == bytes(8)


def test_title_case_matches_python(check):
    names = [
        "O'NEIL 2nd smith-jones",
        "",
        "  two  spaces\n",
        "ÉLAN_vital",
        "山火abc",
        "ǆungla",
        "ßtraße",
        "ΟΔΟΣ",
        "ﬁre",
    ]
    check(
        text.title_case,
        "string",
        {None: None, **{name: name.title() for name in names}},
    )


def test_geojson_polygon_validation(check):
    valid = ["[[[0,0],[1,0],[0,1],[0,0]]]", '[[["0","0"],[1,0,250],[0,1.0],[0,0]]]']
    invalid = [
        None,
        "[]",
        "[[]]",
        "[[[0,0],[1,0],[0,0]]]",
        "[[[0,0],[1,0],[0,1],[1,1]]]",
        "[[[0,0],[1],[0,1],[0,0]]]",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(
        lambda rings: geometry.is_usable(
            geometry.from_geojson(F.lit("Polygon"), rings)
        ),
        "string",
        cases,
    )


def test_distances_across_antimeridian_and_between_antipodes(spark):
    df = spark.createDataFrame(
        [(0.0, 179.5, 0.0, -179.5), (12.0, 30.0, -12.0, -150.0)], list("abcd")
    )
    distances = [row[0] for row in df.select(sphere.distance_km(*"abcd")).collect()]
    assert distances == pytest.approx([6371 * math.pi / 180, 6371 * math.pi])
