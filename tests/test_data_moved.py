"""Tests for shuffle counts and caching in job query plans. All input rows are synthetic."""

import contextlib
import io
import json
import re
import threading

import pytest
from pyspark.sql import DataFrameWriter

from tests.cases import demand, history, model, site, temperature
from tests.helpers import (
    make_dataframe,
    at,
    documents,
    read_text_lines,
    collect_sorted_tuples,
    write_tables,
)
from tsrisk.cli import find_jobs
from tsrisk.operators.polls import estimate_max_polls, compute_poll_results
from tsrisk.operators.skew import BLOCK_ROWS_SETTING


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffles(column, *plans):
    return len(
        re.findall(
            rf"^\(\d+\) Exchange\nInput .*\b{column}#", "\n".join(plans), re.MULTILINE
        )
    )


@pytest.fixture
def run(spark, monkeypatch):
    """Provide a job runner that returns the result and the query plans of its Parquet writes, checkpoints and result."""
    plans = []
    dataframe_cls = type(spark.range(0))
    lock = threading.Lock()

    def capture_plans(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            with lock:
                plans.append(get_query_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    def run_job(job_name, *args, **kwargs):
        plans.clear()
        result_df = find_jobs()[job_name](spark, *args, **kwargs)
        return result_df, [*plans, get_query_plan(result_df)]

    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    capture_plans(dataframe_cls, "checkpoint", lambda df: df)
    return run_job


def test_live_monitor_shuffles_once_per_batch(run, tmp_path):
    readings = [temperature(hour, hour, 20.0) for hour in range(4)]
    data_dir = write_tables(
        tmp_path,
        temp_readings=readings,
        sites=[site(poll_seconds=3600)],
        site_models=[model()],
    )
    decisions_df, plans = run("agent_live_stream", data_dir)
    assert collect_sorted_tuples(decisions_df, "polled_at") == [
        (at(hour),) for hour in range(5)
    ]
    assert [count_shuffles("ts", plan) for plan in plans if "first_poll" in plan] == [
        1,
        1,
    ]


def test_pruning_skewed_site_readings_preserves_poll_results(spark, configure):
    # Each timestamp has three readings. Lower IDs arrive later and may have a null value.
    rows = [
        temperature(
            n, n // 3 / 4, None if n % 7 == 0 else float(n), delay=(2 - n % 3) / 5
        )
        for n in range(90)
    ]
    readings_df = make_dataframe(
        spark, "temp_readings", [*rows, temperature(100, 1, 5.0, "quiet")]
    )
    sites_df = make_dataframe(spark, "sites", [site()])
    baseline = collect_sorted_tuples(compute_poll_results(readings_df, sites_df))
    configure(BLOCK_ROWS_SETTING, 10)
    assert (
        collect_sorted_tuples(compute_poll_results(readings_df, sites_df)) == baseline
    )
    for location, max_polls in estimate_max_polls(readings_df, sites_df).collect():
        assert 0 < sum(poll[0] == location for poll in baseline) <= max_polls <= 100


@pytest.fixture
def stepped_site(tmp_path):
    """Write a site history whose demand peaks at mid-range temperatures, which only tree models can fit."""
    rows = history(
        *(
            (hour, float(hour % 11), 900.0 if hour % 11 == 4 else 100.0)
            for hour in range(200)
        )
    )
    return write_tables(tmp_path, site_hours=rows)


def test_live_monitor_saves_progress_without_scanning_line_column(spark, run, tmp_path):
    readings = [temperature(hour, hour, 20.0 - hour) for hour in range(4)]
    data_dir = write_tables(
        tmp_path,
        temp_readings=readings,
        sites=[site(poll_seconds=3600)],
        site_models=[model()],
    )
    _, plans = run("agent_live_stream", data_dir, f"{data_dir}/out")
    (progress,) = spark.read.parquet(f"{data_dir}/out/state/progress/even").collect()
    assert (
        f"a\t{progress.line_no}\t{progress.line}"
        == read_text_lines(tmp_path / "out/logs/decisions")[-1]
    )
    assert (progress.polls, progress.last_sent_ts) == (3, at(2))
    assert not any(
        "line:" in read_schema
        for read_schema in re.findall("ReadSchema: .*alert_sent.*", "".join(plans))
    )


@pytest.fixture
def answers(tmp_path):
    """Write API responses: valid for region `r`, with a deliberately truncated and an empty grid response for `s`."""
    grid_body = json.dumps(
        {"data": [{"OprDt": "2025-08-11", "HourEnding": 1, "TOTAL": 5}]}
    )
    agency_body = json.dumps(
        {"response": {"data": [{"period": "2025-08-11T00", "value": 7}]}}
    )
    responses = [("r", grid_body), ("s", grid_body), ("s", grid_body[:9]), ("s", "{}")]
    return write_tables(
        tmp_path,
        grid_responses=[
            {"response_id": n, "region": region, "body": body}
            for n, (region, body) in enumerate(responses)
        ],
        agency_pages=[{"page_id": 1, "region": "s", "body": agency_body}],
    )


def test_provider_fallback_does_not_cache_parsed_responses(run, answers):
    demand_df, plans = run("fetch_demand_with_fallback", answers)
    assert collect_sorted_tuples(demand_df, "region", "source", "demand_mw") == [
        ("r", "GRID", 5.0),
        ("s", "AGENCY", 7.0),
    ]
    assert "InMemoryRelation" not in "".join(plans)


def test_ingestion_parses_responses_once_without_caching(run, answers, tmp_path):
    ingested_df, plans = run("ingest_grid_responses", answers, f"{answers}/out")
    assert collect_sorted_tuples(ingested_df, "region", "demand_mw") == [
        ("r", 5.0),
        ("s", 5.0),
    ]
    assert documents(tmp_path / "out/quarantine") == [
        {"response_id": 2, "region": "s", "body": '{"data": '}
    ]
    assert "InMemoryRelation" not in "".join(plans)
    assert (
        sum("grid_responses.parquet" in plan or "from_json" in plan for plan in plans)
        == 1
    )


def test_upsert_cleans_and_aggregates_with_one_shuffle_per_feed(run, tmp_path):
    data_dir = write_tables(
        tmp_path,
        temp_readings=[temperature(1, 0, 10.0), temperature(2, 0.5, 20.0, delay=600)],
        demand_readings=[demand(1, 0, 5.0)],
        sites=[site()],
    )
    merged_df, plans = run("combined_incremental_upsert", data_dir)
    assert collect_sorted_tuples(merged_df, "temp_f", "action") == [(15.0, "updated")]
    assert [
        count_shuffles("(?:location|region)", plan)
        for plan in plans
        if "is_new" in plan
    ] == [2, 2]
