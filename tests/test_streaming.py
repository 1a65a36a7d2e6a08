"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import importlib
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    assert_rows_equal,
    documents,
    expected,
    run_sql,
    read_text_lines,
    collect_sorted_tuples,
)
from tsrisk.cli import find_jobs
from tsrisk.streaming.batches import TriggerConfig, run_batches

# Source tables for each streaming job, with the sort columns that determine row arrival order.
STREAMS = {
    "agent_live_stream": {"temp_readings": ["received_at"]},
    "stream_alert_cooldown": {"alert_requests": ["request_id"]},
    "stream_clean_readings": {"temp_readings": ["reading_id"]},
    "stream_hourly_alignment": {
        "temp_readings": ["reading_id"],
        "demand_readings": ["reading_id"],
    },
    "stream_ingest_weather": {"weather_responses": ["response_id"]},
    "stream_latest_conditions": {"temp_readings": ["temp_c"]},
    "stream_log_append": {"log_lines": ["line_id"]},
    "stream_replay_alerts": {"site_hours": ["ts", "row_id"]},
    "stream_rolling_features": {"temp_readings": ["reading_id"]},
    "stream_running_correlation": {"site_hours": ["row_id"]},
}
NUM_FILES = 3
FINAL_RUN_OPTIONS = {"agent_live_stream": {"close_feed": True}}


class LandingZone:
    """Input directory that simulates a streaming source by receiving each table one file at a time."""

    def __init__(self, source: str, base_dir: Path, job_name: str):
        self.folder = base_dir / "data"
        self.out = base_dir / "out"
        self.landed = 0
        self.job = find_jobs()[job_name]
        self.tables = {
            name: pq.read_table(f"{source}/{name}.parquet").sort_by(
                [(column, "ascending") for column in sort_columns]
            )
            for name, sort_columns in STREAMS[job_name].items()
        }
        for name in self.tables:
            (self.folder / f"{name}.parquet").mkdir(parents=True)
        for name in ("sites", "site_models"):
            pq.write_table(
                pq.read_table(f"{source}/{name}.parquet"),
                self.folder / f"{name}.parquet",
            )

    def land(self, file_count: int) -> None:
        for index in range(self.landed, self.landed + file_count):
            for name, table in self.tables.items():
                path = self.folder / f"{name}.parquet" / f"{index}.parquet"
                pq.write_table(
                    table[
                        len(table)
                        * index
                        // NUM_FILES : len(table)
                        * (index + 1)
                        // NUM_FILES
                    ],
                    path,
                )
                os.utime(path, (1e9 + index, 1e9 + index))
        self.landed += file_count

    def run(self, spark, **options):
        return self.job(
            spark,
            str(self.folder),
            str(self.out),
            pace=TriggerConfig(files_per_batch=1),
            **options,
        )


def crash_before_the_commit(stream, process, *arguments, **options):
    def process_then_crash(batch_df, batch):
        process(batch_df, batch)
        raise RuntimeError("stopped on purpose")

    run_batches(stream, process_then_crash, *arguments, **options)


@pytest.mark.parametrize("job", STREAMS)
def test_result_is_unaffected_by_batching_restarts_and_batch_replay(
    spark, awkward_data, tmp_path, monkeypatch, job
):
    landing_zone = LandingZone(awkward_data, tmp_path, job)
    landing_zone.land(1)
    landing_zone.run(spark)
    landing_zone.land(NUM_FILES - 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(
            importlib.import_module(landing_zone.job.__module__),
            "run_batches",
            crash_before_the_commit,
        )
        landing_zone.run(spark)
    result = landing_zone.run(spark, **FINAL_RUN_OPTIONS.get(job, {}))
    assert_rows_equal(result, expected(job, awkward_data))
    if job in SIDE_OUTPUT_CHECKS:
        SIDE_OUTPUT_CHECKS[job](spark, awkward_data, landing_zone.out, result)


def check_monitor_logs(spark, data, out, result):
    assert len(read_text_lines(out / "logs" / "decisions")) == result.count()
    assert (
        len(read_text_lines(out / "logs" / "alerts"))
        == result.where("alert_sent").count()
        > 0
    )


def check_temperature_table(spark, data, out, result):
    temperature_df = spark.read.parquet(f"{out}/temperature").select(
        "location", "ts", "temp_f", "temp_c"
    )
    assert_rows_equal(temperature_df, expected("ingest_weather_responses", data))
    assert (
        len(documents(out / "quarantine"))
        == result.where("status = 'quarantined'").count()
    )


def check_late_readings(spark, data, out, result):
    expected_readings = run_sql(
        "FROM temp_readings WHERE ts IS NULL OR received_at > ts + INTERVAL 2 HOUR",
        data,
    )
    assert_rows_equal(
        spark.read.parquet(f"{out}/late_readings").drop("batch"), expected_readings
    )


def check_late_counts(spark, data, out, result):
    expected_counts = [
        (
            feed,
            run_sql(
                f"FROM {table} WHERE received_at > ts + INTERVAL 2 HOUR", data
            ).num_rows,
        )
        for feed, table in (
            ("demand", "demand_readings"),
            ("temperature", "temp_readings"),
        )
    ]
    assert (
        collect_sorted_tuples(
            spark.read.parquet(f"{out}/ignored_readings").groupBy("feed").sum("late")
        )
        == expected_counts
    )


SIDE_OUTPUT_CHECKS = {
    "agent_live_stream": check_monitor_logs,
    "stream_ingest_weather": check_temperature_table,
    "stream_clean_readings": check_late_readings,
    "stream_hourly_alignment": check_late_counts,
}


def test_stream_without_input_files_returns_empty_result(spark, small_data, tmp_path):
    assert LandingZone(small_data, tmp_path, "stream_log_append").run(spark).isEmpty()


def test_live_monitor_handles_out_of_order_backlog(spark, small_data, tmp_path):
    landing_zone = LandingZone(small_data, tmp_path, "agent_live_stream")
    landing_zone.land(NUM_FILES)
    os.utime(
        landing_zone.folder / "temp_readings.parquet" / "1.parquet", (1.1e9, 1.1e9)
    )
    assert_rows_equal(
        landing_zone.run(spark), expected("agent_live_stream", small_data)
    )


def test_live_monitor_enforces_step_limit_per_site(spark, small_data, tmp_path):
    landing_zone = LandingZone(small_data, tmp_path, "agent_live_stream")
    landing_zone.land(NUM_FILES)
    polls = expected("agent_live_stream", small_data)
    step_numbers = polls.to_pandas().groupby("location")["polled_at"].rank()
    assert_rows_equal(
        landing_zone.run(spark, steps=300),
        polls.filter((step_numbers <= 300).to_numpy()),
    )
