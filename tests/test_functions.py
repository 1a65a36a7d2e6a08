import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tsrisk.functions import numbers, times
from tsrisk.functions.json_objects import with_json_object
from tsrisk.functions.messages import has_text, reads_as_alert
from tsrisk.functions.risk import break_points, risk_level, risk_score

# This local time does not exist in the session time zone because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 1, 250_000)


@pytest.fixture
def check(spark):
    def check_cases(column_fn, data_type, cases):
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        results = [
            result for (result,) in df.select(column_fn(F.col("value"))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return check_cases


def test_rounds_half_away_from_zero(check):
    cases = {
        2.675: 2.68,
        1.005: 1.01,
        -1.005: -1.01,
        2.674999: 2.67,
        1e300: 1e300,
        None: None,
    }
    check(lambda value: numbers.round_half_away(value, 2), "double", cases)


def test_round_half_away_matches_spark_round(spark):
    df = spark.range(-200_000, 200_000).selectExpr("id / 2000 AS value")
    assert df.where(
        numbers.round_half_away("value", 2) != F.round("value", 2)
    ).isEmpty()


def test_formats_numbers_as_strings(check):
    one_decimal_cases = {97.25: "97.3", -0.04: "0.0", -0.25: "-0.3", 1e4: "10000.0"}
    check(lambda value: numbers.format_decimal(value, 1), "double", one_decimal_cases)
    check(
        lambda value: numbers.format_decimal(value, 2),
        "double",
        {0.045: "0.05", 1e20: f"{10**20}.00", None: None},
    )
    check(
        numbers.thousands_text,
        "double",
        {18204.5: "18,205", -0.4: "0", -1234567.0: "-1,234,567", 999.5: "1,000"},
    )


def test_parses_only_decimal_numbers(check):
    cases = {
        "15388": 15388.0,
        " -1.5e3 ": -1500.0,
        ".5": 0.5,
        "1d": None,
        "0x1p3": None,
        "n/a": None,
        "": None,
    }
    check(numbers.parse_number, "string", cases)


def test_parses_iso_timestamps_to_utc(check):
    cases = {
        "2025-03-09T02:30": datetime(2025, 3, 9, 2, 30),
        "2025-08-11T00:00:07Z": datetime(2025, 8, 11, 0, 0, 7),
        "2025-08-11T00:00-05:00": datetime(2025, 8, 11, 5),
        "2025-08-11T00:00:00+05:30": datetime(2025, 8, 10, 18, 30),
    }
    invalid = [
        "2025-02-30T00:00",
        "2025-08-11T24:00",
        "2025-08-11T00:00:60",
        "2025-08-11 00:00",
        "2025-08-11T00:00\n",
    ]
    check(times.parse_iso_time, "string", cases | dict.fromkeys(invalid))


def test_time_functions_ignore_session_time_zone(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    floor_cases = {
        DST_GAP_TIMESTAMP: datetime(2025, 3, 9, 2),
        before_epoch: datetime(1969, 12, 31, 23),
    }
    check(times.floor_hour, "timestamp_ntz", floor_cases)
    check(times.minute_text, "timestamp_ntz", {DST_GAP_TIMESTAMP: "2025-03-09 02:30"})
    check(
        times.epoch_micros,
        "timestamp_ntz",
        {DST_GAP_TIMESTAMP: 1_741_487_401_250_000, before_epoch: -500_000},
    )
    check(times.from_epoch_micros, "bigint", {1_741_487_401_250_000: DST_GAP_TIMESTAMP})


def test_local_to_utc_handles_dst_transitions(check):
    cases = {
        DST_GAP_TIMESTAMP: None,
        datetime(2024, 11, 3, 1): datetime(2024, 11, 3, 6),
    }
    check(
        lambda value: times.local_to_utc(value, "America/Chicago"),
        "timestamp_ntz",
        cases,
    )


def test_calendar_uses_iso_weeks(check):
    cases = {
        datetime(2024, 12, 30, 5): (5, 0, 12, False, 1, 365, 0),
        DST_GAP_TIMESTAMP: (2, 6, 3, True, 10, 68, 1),
    }
    check(
        lambda value: F.struct(*times.calendar(value).values()), "timestamp_ntz", cases
    )


def test_classifies_log_lines(check):
    check(has_text, "string", {"": False, " \t 　": False, " x": True})
    check(
        reads_as_alert,
        "string",
        {"[warn] ALERT": True, "[note] hook ALERT": False, "alert": False},
    )


def test_parses_only_well_formed_json_objects(spark):
    # Synthetic payloads, deliberately corrupted for this test.
    valid = ["{}", ' {"n": 1} ', '{"n": "not a number"}', '{"n": 1, "n": 2}']
    invalid = [
        None,
        "",
        "null",
        "5",
        '[{"n": 1}]',
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1},{}',
        "{'n': 1}",
        '{"n": NaN}',
    ]
    invalid += ['{"n": 1},{"_end":true}] junk', '{"n": 1},{"_end":""}] junk']
    raw_df = spark.createDataFrame([(text,) for text in valid + invalid], "text string")
    parsed_df = with_json_object(raw_df, "parsed", "text", "n: int")
    assert [
        row.text for row in parsed_df.where("parsed IS NOT NULL").collect()
    ] == valid


@pytest.mark.parametrize(
    ("percentiles", "scores"),
    [
        (
            (10e3, 12e3, 14e3, 15e3),
            {-1: 0, 5000: 15, 10000: 30, 13000: 70, 15000: 90, 16500: 95, 99999: 100},
        ),
        ((None, None, None, None), {100: 0.3, 12000: 42}),
        ((0.0, 0.0, 0.0, 0.0), {100: 0.3, 12000: 42}),
        ((500.0, 500.0, 500.0, 500.0), {250: 15, 500: 90}),
        ((-10.0, 10.0, 20.0, 30.0), {-20: 0, 0: 45}),
    ],
)
def test_risk_curve(spark, percentiles, scores):
    cases = [(float(demand), *percentiles) for demand in scores]
    df = spark.createDataFrame(
        cases, "demand double, p50 double, p75 double, p90 double, p95 double"
    )
    results = df.withColumns(break_points()).select(risk_score("demand")).collect()
    assert [score for (score,) in results] == pytest.approx(list(scores.values()))


def test_risk_levels(check):
    cases = {
        49.99: "normal",
        50.0: "elevated",
        69.99: "elevated",
        70.0: "high",
        85.0: "critical",
        None: "unknown",
    }
    check(risk_level, "double", cases)
