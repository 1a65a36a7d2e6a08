"""Live monitor tests covering restarts, late-arriving data and corrupt files. All readings are synthetic."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.cases import model, site, temperature
from tests.helpers import (
    make_arrow_table,
    at,
    documents,
    read_text_lines,
    collect_sorted_tuples,
    write_tables,
)
from tsrisk.streaming.batches import TriggerConfig
from tsrisk.streaming.deliveries import build_daily_summary
from tsrisk.streaming.monitoring import agent_live_stream


class MonitorHarness:
    """Test harness where site `a` polls every 30 minutes with no cooldown and `unlisted` has a model but no config."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.out = base_dir / "out"
        self.feed = base_dir / "temp_readings.parquet"
        sites = [site(poll_seconds=1800, cooldown_minutes=0)]
        self.data = write_tables(
            base_dir, sites=sites, site_models=[model(), model("unlisted")]
        )
        self.feed.mkdir()

    def land(self, name, *readings, damage=None):
        path = self.feed / f"{name}.parquet"
        pq.write_table(make_arrow_table("temp_readings", readings), path)
        if damage:
            path.write_bytes(damage(path.read_bytes()))
        os.utime(path, (0, 1e9 + len(list(self.feed.iterdir()))))

    def run(self, **options):
        return agent_live_stream(
            self.spark,
            self.data,
            str(self.out),
            pace=TriggerConfig(files_per_batch=1),
            **options,
        )

    def log(self, name):
        return sorted(read_text_lines(self.out / "logs" / name))


@pytest.fixture
def monitor(spark, tmp_path):
    return MonitorHarness(spark, tmp_path)


def test_logs_only_finalized_polls_and_closed_feed_stays_closed(monitor, caplog):
    monitor.land("hot", temperature(1, 0, 20.0), temperature(2, 0.25, 20.0))
    assert collect_sorted_tuples(monitor.run(), "polled_at", "alert_sent") == [
        (at(0), True),
        (at(0.5), True),
        (at(1), True),
    ]
    (first_alert,) = monitor.log("alerts")

    monitor.land("cool", temperature(3, 0.4, 10.0))
    finalized_polls = [(at(0), True), (at(0.5), False), (at(1), False)]
    assert (
        collect_sorted_tuples(monitor.run(close_feed=True), "polled_at", "alert_sent")
        == finalized_polls
    )
    decisions = monitor.log("decisions")
    assert monitor.log("alerts") == [first_alert] and len(decisions) == 3

    monitor.land("after the end", temperature(4, 0.9, 25.0))
    assert (
        collect_sorted_tuples(monitor.run(), "polled_at", "alert_sent")
        == finalized_polls
    )
    assert monitor.log("decisions") == decisions and "after the end" in caplog.text


def test_late_data_backfills_polls_without_changing_finalized_polls(monitor):
    monitor.land("first and last", temperature(1, 0, 10.0), temperature(4, 5, 13.0))
    monitor.run()
    initial_decisions = monitor.log("decisions")
    monitor.land("middle", temperature(2, 1, 11.0), temperature(3, 2.25, 12.0))
    expected_temps = {
        0: 10.0,
        0.5: 10.0,
        1: 10.0,
        1.5: 11.0,
        2: 11.0,
        2.5: 12.0,
        3: 12.0,
        5: 13.0,
        5.5: 13.0,
        6: 13.0,
    }
    assert collect_sorted_tuples(monitor.run(), "polled_at", "temp_f") == [
        (at(hour), value) for hour, value in expected_temps.items()
    ]
    assert (
        monitor.log("decisions")[:3] == initial_decisions
        and len(monitor.log("decisions")) == 7
    )
    assert documents(monitor.out / "warnings") == [
        {"location": "a", "reading_ts": "2025-08-11T01:00:00.000000", "polls": 1}
    ]


def test_reports_and_skips_corrupt_files_and_uses_defaults_for_unconfigured_site(
    monitor,
):
    # The last three files are deliberately corrupted for this test.
    monitor.land("2025-08-11 [a+b]", temperature(1, 23.5, 20.0, "unlisted"))
    monitor.land("2025-08-13")
    monitor.land(
        "2025-08-14", temperature(2, 72, 20.0), damage=lambda content: content[:100]
    )
    monitor.land("2025-08-15", temperature(3, 96, 20.0), damage=lambda content: b"")
    monitor.land(
        "2025-08-16",
        temperature(4, 120, 20.0),
        damage=lambda content: content[:4] + bytes(40) + content[44:],
    )
    assert collect_sorted_tuples(
        build_daily_summary(monitor.run(), str(monitor.out))
    ) == [
        (date(2025, 8, 11), "ok", 1, 6, 6, 1),
        (date(2025, 8, 12), "none", 0, 7, 7, 1),
        (date(2025, 8, 13), "ok", 0, 0, 0, 0),
        *((date(2025, 8, day), "unreadable", 0, 0, 0, 0) for day in (14, 15, 16)),
    ]
    reported_files = sorted(
        os.path.basename(row["file"]) for row in documents(monitor.out / "warnings")
    )
    assert reported_files == [f"2025-08-{day}.parquet" for day in (14, 15, 16)]
