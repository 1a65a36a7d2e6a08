"""Whole jobs on a few made-up rows, against results worked out by hand. Hour 0 is Monday, 2025-08-11 00:00."""

import json
import math
from datetime import date

import pytest

from tests.cases import (
    demand,
    history,
    log,
    model,
    make_alert_requests,
    site,
    temperature,
)
from tests.helpers import at, collect_sorted_tuples, write_tables
from tsrisk.cli import find_jobs

JOBS = find_jobs()
DAY = date(2025, 8, 11)
NOW = "2025-08-11 12:30:00"


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, options=None, **tables):
        return collect_sorted_tuples(
            JOBS[job](spark, write_tables(tmp_path, **tables), **(options or {}))
        )

    return run_job


def about(*rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def decision_line(time, flag="ALERT", level="high"):
    return (
        f"[{time}] {flag} | temp=20.0°F | demand≈20,000MW | risk=80.0 | level={level}"
    )


def expected_alert_line(time):
    return f"[{time} UTC] [ALERT] | a / GRID r | Temp=20.0°F | Demand=20,000 MW | Risk=80.0/100 (threshold=70.0) | Act"


class TestFeeds:
    def test_cleaning_audit(self, run):
        temperatures = [
            temperature(1, None, 70.0),
            temperature(2, 0, math.nan),
            temperature(3, 0, 71.0),
        ]
        temperatures += [temperature(4, 1, -5.0)] * 2
        demands = [
            demand(1, 0, 0.0),
            demand(2, 0, 5.0),
            demand(3, 1, -1.0),
            demand(4, 2, None),
            demand(5, 3, 9.0),
        ]
        assert run(
            "cleaning_audit", temp_readings=temperatures, demand_readings=demands
        ) == [
            ("demand", "r", 5, 0, 1, 1, 2, 1, 1),
            ("temperature", "a", 5, 1, 2, 1, 0, 1, 1),
        ]

    def test_hourly_demand(self, run):
        readings = [
            demand(1, 0, 10.0),
            demand(2, 0.5, 30.0, label="AGENCY"),
            demand(3, 0.25, 20.0, label="r"),
        ]
        readings += [
            demand(4, 0, 99.0, label="repeat"),
            demand(5, 1, 0.0),
            demand(6, 1, 7.0),
            demand(7, 3, 5.0),
        ]
        assert run(
            "hourly_demand",
            demand_readings=[*readings, demand(8, 4, 6.0, label="AGENCY")],
        ) == [
            ("r", at(0), 3, 20.0, "r"),
            ("r", at(3), 1, 5.0, "r"),
            ("r", at(4), 1, 6.0, "AGENCY"),
        ]

    def test_preserves_high_cardinality_sources(self, run):
        readings = [
            temperature(hour, hour, 70.0, source=f"sensor {hour}")
            for hour in range(100)
        ]
        assert [
            row[-1] for row in run("hourly_temperature", temp_readings=readings)
        ] == [r["source"] for r in readings]

    def test_source_mismatch_flags(self, run):
        temperatures = [
            temperature(1, 5, 70.0),
            temperature(2, None, None, source="SIMULATE"),
            temperature(3, 0, 1.0, "b"),
        ]
        sites = [site(), site("b"), site("c", "unknown")]
        demands = [demand(1, 0, 1.0, source="simulated")]
        a, b, c = run(
            "source_mismatch_flags",
            sites=sites,
            temp_readings=temperatures,
            demand_readings=demands,
        )
        assert a[:4] == ("a", "SIMULATE", "simulated", True)
        assert a[4].startswith(
            "DATA SOURCE MISMATCH: temperature is SYNTHETIC (SIMULATE) but demand is REAL (simulated)."
        )
        assert [b, c] == [
            ("b", "archive", "simulated", False, ""),
            ("c", None, None, False, ""),
        ]

    def test_reading_rolling_features(self, run):
        readings = [temperature(n, n * n, float(n)) for n in range(1, 26)] + [
            temperature(99, 1, 50.0)
        ]
        rows = [
            row[2:] for row in run("reading_rolling_features", temp_readings=readings)
        ]
        assert [rows[n - 1] for n in (1, 2, 5, 6, 7, 25)] == [
            (1, 1.0, 1.0, None, None, None),
            (2, 2.0, 1.5, None, None, None),
            (5, 5.0, 4.0, None, None, None),
            (6, 6.0, 5.0, 3.5, None, None),
            (7, 7.0, 6.0, 4.0, 6.0, None),
            (25, 25.0, 24.0, 13.5, 6.0, 24.0),
        ]

    def test_provider_agreement(self, run):
        values = [{"r": 100}, {"r": 100}, {"TOTAL": 900}, {"r": 7}]
        grid = [
            {"OprDt": "2025-08-11", "HourEnding": f"{hour}:00", **value}
            for hour, value in enumerate(values, 1)
        ]
        agency = [
            {"period": f"2025-08-11T0{hour}", "value": value}
            for hour, value in enumerate([110, 70, 5])
        ]
        body = json.dumps({"response": {"data": agency}})
        pages = [
            {"page_id": i, "region": region, "body": body}
            for i, region in enumerate("rs")
        ]
        responses = [
            {"response_id": 1, "region": "r", "body": json.dumps({"data": grid})}
        ]
        assert run(
            "provider_agreement", grid_responses=responses, agency_pages=pages
        ) == [
            ("r", 3, 3, 2, -10.0, 20.0, 30.0),
            ("s", 0, 3, 0, None, None, None),
        ]


class TestHistory:
    def test_run_summary(self, run):
        rows = history(
            (0, None, 0.0),
            (1, 70.0, 9.0),
            (1, 80.0, math.nan),
            (5, math.inf, None, "b"),
        )
        assert run("history_run_summary", site_hours=rows) == [
            ("all", "", 4, 3, at(0), at(5), 70.0, 80.0, 0.0, 9.0),
            ("site", "a", 3, 2, at(0), at(1), 70.0, 80.0, 0.0, 9.0),
            ("site", "b", 1, 1, at(5), at(5), None, None, None, None),
        ]

    def test_gaps(self, run):
        rows = history(
            (0, 1.0),
            (1, 1.0),
            (1, 1.0),
            (2, None),
            (3.5, 1.0),
            (7, 1.0),
            (5, 1.0, 1.0, "b"),
        )
        assert run("history_gaps", site_hours=rows) == [
            ("a", at(2), at(2), 1),
            ("a", at(4), at(6), 3),
        ]

    def test_preflight_readiness(self, run):
        rows = history(
            *((hour, 1.0) for hour in range(124)),
            *((hour, 1.0 if hour else None, 1.0, "b") for hour in range(24)),
        )
        tables = {
            "temp_readings": [temperature(1, None, None)],
            "demand_readings": [demand(1, 0, 1.0)],
            "site_hours": rows,
        }
        sites = [site(), site("b", risk_threshold=101.0), site("c", "s")]
        required_inputs = [
            "temperature readings",
            "demand readings",
            "combined dataset",
            "model artifact",
        ]
        assert run(
            "preflight_readiness",
            sites=sites,
            site_models=[model(), model("b")],
            **tables,
        ) == [
            ("a", [], 124, 100, True, True, True),
            ("b", required_inputs[:1], 23, 0, False, False, False),
            ("c", required_inputs, 0, 0, False, False, False),
        ]

    def test_chronological_split(self, run):
        rows = history(
            *((hour, 1.0) for hour in range(27)),
            *((hour, 1.0, 1.0, "b") for hour in range(27)),
        )
        assert [
            (row[0], *row[3:]) for row in run("chronological_split", site_hours=rows)
        ] == [
            (24, 0, "train"),
            (25, 2, "train"),
            (26, 4, "test"),
            (51, 1, "train"),
            (52, 3, "train"),
            (53, 5, "test"),
        ]

    def test_warm_up_rows_can_be_kept_or_dropped(self, run):
        lines = [
            "hour,timestamp,temp_f,demand_mw",
            *(f"19,{at(n)},{n},5" for n in reversed(range(25))),
        ]
        uploads = [
            {"file_id": n, "location": "a", "content": "\n".join(lines[:size])}
            for n, size in enumerate([26, 2])
        ]
        rows = run("upload_feature_table", csv_uploads=uploads)
        assert rows[0] == (
            0,
            2,
            "a",
            at(24),
            19,
            1,
            8,
            0,
            24.0,
            23.0,
            12.5,
            6.0,
            24.0,
            2,
            5.0,
            False,
        )
        assert rows[-1] == (
            1,
            2,
            "a",
            at(24),
            19,
            1,
            8,
            0,
            24.0,
            24.0,
            None,
            None,
            None,
            2,
            5.0,
            True,
        )
        assert run("upload_feature_table", {"keep_warm_up": False}) == rows[:1]
        features = run(
            "feature_table",
            {"keep_warm_up": True},
            site_hours=history(*((n, float(n)) for n in range(25))),
        )
        assert [row[-1] for row in features] == [True] * 24 + [False]


class TestRisk:
    def test_alert_backtest(self, run):
        rows = [
            (0, 17.5, 17500.0),
            (1, 17.499, 17499.0),
            (2, 20.0, 1.0),
            (3, 10.0, 30000.0),
            (4, 10.0),
            (5, 20.0, None),
        ]
        site_hours = history(*rows, (0, 1.0, 1.0, "b"))
        assert run(
            "alert_backtest", site_hours=site_hours, site_models=[model(), model("b")]
        ) == [
            ("a", 1, 2, 1, 1, 1 / 3, 0.5),
            ("b", 0, 0, 0, 1, None, None),
        ]

    def test_daily_risk_summary(self, run):
        rows = history(
            (0, 10.0),
            (1, 17.499),
            (2, 20.0),
            (4, 25.0),
            (3, 25.0, 1.0, "b"),
            (24, 15.0),
            (0, 99.0, 1.0, "c"),
        )
        assert run(
            "daily_risk_summary", site_hours=rows, site_models=[model(), model("b")]
        ) == [
            ("r", DAY, 2, 1, 1, 1, 2, 4, 90.0, "b", at(3)),
            ("r", date(2025, 8, 12), 1, 0, 1, 0, 0, 0, 60.0, "a", at(24)),
        ]

    def test_risk_episodes(self, run):
        rows = history(
            (0, 20.0),
            (1, 25.0),
            (1, 10.0),
            (2, 25.0),
            (2, 20.0),
            (3, 10.0),
            (4, 20.0),
            (6, 40.0),
        )
        assert run("risk_episodes", site_hours=rows, site_models=[model()]) == [
            ("a", at(0), at(2), 3, 90.0, at(1), 25000.0),
            ("a", at(4), at(4), 1, 80.0, at(4), 20000.0),
            ("a", at(6), at(6), 1, 100.0, at(6), 40000.0),
        ]

    def test_risk_scores_with_history(self, run):
        rows = history((0, 10.0), (1, None), (2, 20.0), (3, 30.0))
        rolling_model = model(w_temp_f=0.0, w_temp_rolling_3h=1e3)
        assert run(
            "risk_scores_with_history", site_hours=rows, site_models=[rolling_model]
        ) == [
            (0, "a", 10000.0, 30.0, "normal", 30.0, False),
            (2, "a", 15000.0, 60.0, "elevated", 80.0, True),
            (3, "a", 20000.0, 80.0, "high", 100.0, False),
        ]

    def test_scores_cases_with_and_without_history(self, run, tmp_path):
        (tmp_path / "cases.csv").write_text(
            "temp_f,hour,day_of_week,month,temp_delta_6h\n10,5,5,7,\n10,5,1,9,3\n,5,1,9,"
        )
        site_model = model(
            w_is_weekend=2000.0,
            w_season=500.0,
            w_temp_delta_6h=1000.0,
            w_temp_rolling_24h=100.0,
        )
        rows = run(
            "score_cases",
            {"cases_path": f"{tmp_path}/cases.csv"},
            site_models=[site_model, model("b")],
        )
        assert [(row[0], *row[-3:]) for row in rows] == [
            ("a", 15500.0, 62.0, "elevated"),
            ("a", 14000.0, 54.0, "elevated"),
            *[("b", 10000.0, 30.0, "normal")] * 2,
        ]


class TestCooldown:
    def test_blocked_requests(self, run):
        assert [
            (row[0], *row[3:])
            for row in run(
                "alert_cooldown", alert_requests=make_alert_requests(60, 0, 0, 59.5, 70)
            )
        ] == [
            (1, True, None, None),
            (2, True, None, None),
            (3, False, 2, 3600.0),
            (4, False, 2, 30.0),
            (5, False, 1, 3000.0),
        ]

    def test_resume(self, run):
        requests = (
            make_alert_requests(0, 30, 45, 60)
            + make_alert_requests(10, location="b", first_id=5)
            + make_alert_requests(40, location="c", first_id=6)
        )
        assert run(
            "alert_cooldown_resume",
            {"restart_at": "2025-08-11 00:30:00"},
            alert_requests=requests,
        ) == [
            ("a", 1, 1, 2, at(0), at(1)),
            ("b", 1, 0, 0, at(minutes=10), at(minutes=10)),
            ("c", 0, 1, 0, None, at(minutes=40)),
        ]


class TestLogs:
    def test_parse_decision_log(self, run):
        valid_line = decision_line("2025-08-11 01:00")
        lines = [
            valid_line,
            f" {valid_line}",
            decision_line("2025-02-30 01:00"),
            decision_line("2025-08-11 02:00", "ok", "HIGH"),
            valid_line,
        ]
        expected = [(n, "a", at(1), True, 20.0, 20000.0, 80.0, "high") for n in (1, 5)]
        assert (
            run(
                "parse_decision_log",
                log_lines=log("decisions", *lines)
                + log("alerts", valid_line, first_id=6),
            )
            == expected
        )

    def test_distinct_lines(self, run):
        lines = log("decisions", "b", "\t ", "a", "b", "b ", "") + log(
            "alerts", "b", first_id=7
        )
        assert [row[1:] for row in run("log_distinct_lines", log_lines=lines)] == [
            ("alerts", 1, "b", 7, 1),
            ("decisions", 1, "b", 1, 2),
            ("decisions", 2, "a", 3, 1),
            ("decisions", 3, "b ", 5, 1),
        ]

    def test_reconciliation(self, run):
        times = [f"2025-08-11 0{hour}:00" for hour in range(5)]
        decisions = [
            *map(decision_line, times[:3]),
            decision_line(times[0]),
            decision_line(times[3], "ok"),
        ]
        alerts = [
            expected_alert_line(times[0]),
            expected_alert_line(times[3]),
            expected_alert_line(times[4])[:40],
        ]
        lines = log("decisions", *decisions) + log("alerts", *alerts, first_id=6)
        assert run("log_alert_reconciliation", log_lines=lines) == [("a", DAY, 1, 2, 1)]


class TestStreams:
    def test_alert_cooldown(self, run):
        sent_alerts = run(
            "stream_alert_cooldown",
            alert_requests=make_alert_requests(100, 0, 159, 160, 161),
        )
        assert sent_alerts == [
            (1, "a", at(minutes=100), 80.0, 0),
            (4, "a", at(minutes=160), 80.0, 2),
        ]

    def test_clean_readings(self, run):
        readings = [
            temperature(1, 0, 60.0, delay=2.1),
            temperature(2, 0, 61.0, delay=2),
            temperature(3, 1, None),
        ]
        readings += [
            temperature(4, 1, 62.0),
            temperature(5, None, 63.0),
            *[temperature(6, 2, 64.0, delay=-1)] * 2,
        ]
        assert run("stream_clean_readings", temp_readings=readings) == [
            ("a", at(0), 2, 61.0),
            ("a", at(2), 6, 64.0),
        ]

    def test_hourly_alignment(self, run):
        temperatures = [
            temperature(1, 0, 60.0),
            temperature(2, 0.5, 70.0),
            temperature(3, 0.75, 99.0, delay=3),
        ]
        demands = [demand(1, 0, 100.0), demand(2, 0, 900.0), demand(3, 1, 0.0)]
        tables = {
            "temp_readings": [*temperatures, temperature(4, 1, 70.0)],
            "demand_readings": demands,
        }
        assert run("stream_hourly_alignment", sites=[site()], **tables) == [
            ("a", at(0), "r", 65.0, 2, 100.0, 1)
        ]

    def test_ingest_weather(self, run):
        def make_body(*hours):
            return json.dumps(
                {
                    "hourly": {
                        "time": [f"2025-08-11T0{h}:00" for h in hours],
                        "temperature_2m": [70] * len(hours),
                    }
                }
            )

        bodies = [make_body(0, 0, 1), make_body(1, 2), make_body(), make_body(3)[:-1]]
        responses = [
            {"response_id": i, "location": "a", "body": body}
            for i, body in enumerate(bodies)
        ]
        ingest_log = [
            row[2:] for row in run("stream_ingest_weather", weather_responses=responses)
        ]
        assert ingest_log == [
            ("ok", 3, 2),
            ("ok", 2, 1),
            ("empty", 0, 0),
            ("quarantined", 0, 0),
        ]

    def test_latest_conditions(self, run):
        readings = [
            temperature(3, 2, 25.0),
            temperature(2, 2, 20.0),
            temperature(4, 1, 9.0),
            temperature(5, 3, None),
        ]
        readings.append(temperature(6, 0, 5.0, "b"))
        assert run(
            "stream_latest_conditions", temp_readings=readings, site_models=[model()]
        ) == [
            ("a", 2, at(2), 20.0, 20000.0, 80.0, "high"),
            ("b", 6, at(0), 5.0, None, None, "unknown"),
        ]

    def test_log_append(self, run):
        lines = (
            log("decisions", "x")
            + log("decisions", "y", location="b", first_id=2)
            + log("alerts", "z", first_id=3)
        )
        written = run(
            "stream_log_append",
            log_lines=lines + log("decisions", "x", "", "x", first_id=4),
        )
        assert written == [
            (1, "a", 1, "x"),
            (2, "b", 1, "y"),
            (5, "a", 2, ""),
            (6, "a", 3, "x"),
        ]

    def test_replay_alerts(self, run):
        rows = history((0, 10.0), (1, 15.0), (2, 25.0), (3, 25.0))
        site_config = site(risk_threshold=60.0, cooldown_minutes=120)
        assert run(
            "stream_replay_alerts",
            site_hours=rows,
            sites=[site_config],
            site_models=[model()],
        ) == [
            ("a", 1, 1, at(1), 15000.0, 60.0, 60.0, "ELEVATED"),
            ("a", 2, 3, at(3), 25000.0, 90.0, 60.0, "CRITICAL"),
        ]

    def test_rolling_features(self, run):
        readings = [
            temperature(n, hour, float(hour))
            for n, hour in enumerate([1, 2, 2, 0, 3, 4, 5, 6, 7])
        ]
        rows = [
            row[2:] for row in run("stream_rolling_features", temp_readings=readings)
        ]
        assert rows[1] == (2.0, 1.5, 2.0, 0.0, 0.0)
        assert rows[5:] == [(6.0, 5.0, 3.5, 0.0, 0.0), (7.0, 6.0, 4.0, 6.0, 0.0)]

    def test_running_correlation(self, run):
        rows = history(
            *((n, float(n), 1115.0 - 10 * n) for n in range(24)),
            (0, 1.0, 2.0, "b"),
            (1, 2.0, 4.0, "b"),
        )
        assert run("stream_running_correlation", site_hours=rows) == about(
            ("a", 24, at(23), 1000.0, -1.0, -10.0, True),
            ("b", 2, at(1), 3.0, None, None, False),
        )
