"""Tests for the alerting jobs. All alert requests are synthetic."""

import json
import math

import pytest

from tests.helpers import (
    at,
    documents,
    expected,
    read_text_lines,
    collect_sorted_tuples,
    write_tables,
)
from tsrisk.operators.features import FEATURES
from tsrisk.plans import alerting

# This model gives a risk score of 80 at a temperature of 20, and 30 at a temperature of 10.
MODEL = {
    "location": "a",
    "intercept": 0.0,
    **{f"w_{name}": 0.0 for name in FEATURES},
    "w_temp_f": 1000.0,
}


def make_alert_request(request_id, minutes, location="a", **overrides):
    defaults = {
        "temp_f": 97.25,
        "demand_mw": 18204.5,
        "risk_score": 84.5,
        "threshold": 70.0,
    }
    return {
        "request_id": request_id,
        "location": location,
        "ts": at(minutes=minutes),
        **defaults,
        **overrides,
    }


def hours(*temperatures, start_hour=0):
    return [
        {
            "row_id": hour,
            "location": "a",
            "region": "r",
            "ts": at(hour),
            "temp_f": temperature,
            "demand_mw": 0.0,
        }
        for hour, temperature in enumerate(temperatures, start_hour)
    ]


class TestDispatch:
    SITES = [
        {
            "location": "a",
            "region": "r",
            "cooldown_minutes": 10,
            "alert_backends": "webhook, log,pager",
        }
    ]

    def test_delivers_to_available_backends_and_persists_cooldown_across_runs(
        self, spark, tmp_path
    ):
        requests = [
            make_alert_request(1, 0, webhook_up=False),
            make_alert_request(2, 5),
            make_alert_request(3, 15),
        ]
        data_dir = write_tables(tmp_path, sites=self.SITES, alert_requests=requests)
        assert collect_sorted_tuples(
            alerting.alert_dispatch(spark, data_dir, data_dir),
            "request_id",
            "outcome",
            "accepted",
            "refused",
        ) == [
            (1, "sent", ["log"], ["pager", "webhook"]),
            (2, "suppressed", [], []),
            (3, "sent", ["log", "webhook"], ["pager"]),
        ]
        assert documents(tmp_path / "warnings") == [
            {"location": "a", "backends": ["pager"]}
        ]

        write_tables(
            tmp_path,
            alert_requests=[make_alert_request(4, 20), make_alert_request(5, 25)],
        )
        second_run_df = alerting.alert_dispatch(spark, data_dir, data_dir)
        assert collect_sorted_tuples(second_run_df, "request_id", "outcome") == [
            (4, "suppressed"),
            (5, "sent"),
        ]
        assert len(read_text_lines(tmp_path / "logs" / "alerts")) == 3
        assert collect_sorted_tuples(
            spark.read.parquet(f"{data_dir}/outbox"), "request_id"
        ) == [(3,), (5,)]

    def test_cooldown_depends_on_webhook_delivery_when_log_backend_fails(
        self, spark, tmp_path
    ):
        data_dir = write_tables(
            tmp_path,
            sites=self.SITES,
            alert_requests=[
                make_alert_request(1, 0, webhook_up=False),
                make_alert_request(2, 5),
            ],
        )
        (tmp_path / "logs").write_text("a file where the folder should be")
        assert collect_sorted_tuples(
            alerting.alert_dispatch(spark, data_dir, data_dir),
            "request_id",
            "outcome",
            "accepted",
        ) == [
            (1, "failed", []),
            (2, "sent", ["webhook"]),
        ]
        assert collect_sorted_tuples(
            spark.read.parquet(f"{data_dir}/outbox"), "request_id"
        ) == [(2,)]


def test_webhook_bodies_preserve_alert_text(spark, awkward_data, tmp_path):
    expected_alerts = {
        row["request_id"]: row
        for row in expected("alert_texts", awkward_data).to_pylist()
    }
    messages = alerting.alert_webhook_bodies(
        spark, awkward_data, str(tmp_path)
    ).collect()
    assert (
        len(messages)
        == len(expected_alerts)
        == spark.read.parquet(f"{tmp_path}/outbox").count()
    )
    for message in messages:
        alert, body = expected_alerts[message.request_id], json.loads(message.body)
        header, fields, action, divider = body["blocks"]
        assert (
            message.marker
            == {"CRITICAL": "🔴", "HIGH": "🟠", "ELEVATED": "🟡"}[alert["severity"]]
        )
        assert all(
            part in body["text"]
            for part in (message.marker, alert["location"], alert["region"])
        )
        assert (
            header["text"]["text"]
            == message.header
            == f"{message.marker} RISK ALERT — {alert['location']}"
        )
        assert (
            action["text"]["text"] == message.action == f"*Action:* {alert['message']}"
        )
        assert divider == {"type": "divider"}
        assert [field["text"] for field in fields["fields"]] == message.fields
        assert message.fields == [
            f"*Time (UTC):*\n{alert['alerted_at']}",
            f"*Region:*\nGRID {alert['region']}",
            f"*Temperature:*\n{alert['temp_text']}°F",
            f"*Demand:*\n{alert['demand_text']} MW",
            f"*Risk Score:*\n{alert['risk_text']} / 100",
            f"*Threshold:*\n{alert['threshold_text']}",
        ]


def test_policy_sweep_lists_every_policy_when_no_alerts_trigger(spark, tmp_path):
    data_dir = write_tables(tmp_path, site_models=[MODEL], site_hours=hours(1.0))
    assert (
        collect_sorted_tuples(
            alerting.alert_policy_sweep(spark, data_dir),
            "triggered",
            "sent",
            "locations",
        )
        == [(0, 0, 0)] * 12
    )
