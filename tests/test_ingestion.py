"""Ingestion tests. All provider responses, files and log lines are synthetic; malformed ones are intentional."""

import json

import pytest

from tests.helpers import at, documents, collect_sorted_tuples, write_tables
from tsrisk.errors import InvalidSettingError
from tsrisk.plans import history, ingestion, logs
from tsrisk.sources import demand, temperature


@pytest.fixture
def parsed_keys(monkeypatch):
    """Provide a function that spies on a parser and returns a list that accumulates the keys of its input rows."""

    def spy_on_parser(module, parser_name, key_column):
        parse, keys = getattr(module, parser_name), []
        monkeypatch.setattr(
            module,
            parser_name,
            lambda df: keys.extend(
                key for (key,) in collect_sorted_tuples(df, key_column)
            )
            or parse(df),
        )
        return keys

    return spy_on_parser


def archive(response_id, location, timestamps, temperatures):
    body = json.dumps({"hourly": {"time": timestamps, "temperature_2m": temperatures}})
    return {"response_id": response_id, "location": location, "body": body}


def make_snapshot(snapshot_id, location, status, *tiles):
    result = {"map_data": {"features": [{"properties": tile} for tile in tiles]}}
    return {
        "snapshot_id": snapshot_id,
        "location": location,
        "ts": at(),
        "status": status,
        "result": result,
    }


def grid(response_id, region, *entries):
    return {
        "response_id": response_id,
        "region": region,
        "body": json.dumps({"data": entries}),
    }


def make_hour_ending_record(hour, **values):
    return {"OprDt": "2025-08-11", "HourEnding": hour, **values}


def page(page_id, region, *values):
    entries = [
        {"period": f"2025-08-11T{hour:02}", "value": value}
        for hour, value in enumerate(values)
    ]
    return {
        "page_id": page_id,
        "region": region,
        "body": json.dumps({"response": {"data": entries}}),
    }


def test_archive_pairs_timestamps_with_values_and_quarantines_invalid_responses(
    spark, tmp_path
):
    timestamps = ["2025-08-11T00:00", "soon", "2025-08-11T02:00", "2025-08-11T03:00"]
    responses = [
        archive(2, "a", timestamps, [1, 2, "212", 4]),
        archive(1, "a", timestamps, [32.005, 50, None]),
        {"response_id": 3, "location": "a", "body": '{"hourly": {"time": []}}'},
        {
            "response_id": 4,
            "location": "a",
            "body": archive(0, "a", timestamps, [9])["body"][:-1],
        },
    ]
    data_dir = write_tables(tmp_path, weather_responses=responses)
    for _ in range(2):
        stored_df = ingestion.ingest_weather_responses(spark, data_dir, data_dir)
        assert collect_sorted_tuples(stored_df) == [
            ("a", at(0), 32.01, 0.0),
            ("a", at(2), 212.0, 100.0),
            ("a", at(3), 4.0, -15.56),
        ]
        assert sorted(
            row["response_id"] for row in documents(tmp_path / "quarantine")
        ) == [3, 4]


def test_invalid_snapshots_are_reported_with_reason(spark, tmp_path):
    snapshots = [
        make_snapshot(1, "a", "failed", {"temp": 1.0}),
        make_snapshot(2, "a", "completed", {}, None),
        make_snapshot(
            3,
            "a",
            "SUCCEEDED",
            {"temperature": 0.0, "temp": 50.0},
            {"temperature": float("nan"), "value": 20.0},
        ),
        make_snapshot(4, "a", "completed", {"temp": 99.0}),
    ]
    data_dir = write_tables(tmp_path, tile_snapshots=snapshots)
    assert collect_sorted_tuples(
        ingestion.ingest_tile_snapshots(spark, data_dir, data_dir)
    ) == [("a", at(), 3, 2, 50.0, 10.0)]
    reasons = {
        row["snapshot_id"]: row["problem"] for row in documents(tmp_path / "warnings")
    }
    assert reasons == {1: "status is failed", 2: "no tile has a temperature"}


def test_grid_parses_hour_ending_and_falls_back_to_system_total(spark, tmp_path):
    entries = [
        make_hour_ending_record("01", TOTAL=65000),
        make_hour_ending_record(" 2:00 ", **{"N. 'W'": "7.5", "TOTAL": 1}),
        make_hour_ending_record("3", **{"N. 'W'": 0}),
        make_hour_ending_record("3", **{"N. 'W'": 5}),
        make_hour_ending_record("4", **{"N. 'W'": "n/a", "TOTAL": 1}),
        make_hour_ending_record("24:00", **{"N. 'W'": 9}),
        make_hour_ending_record("25", TOTAL=1),
        make_hour_ending_record("0", TOTAL=1),
        17,
        None,
    ]
    data_dir = write_tables(tmp_path, grid_responses=[grid(1, "N. 'W'", *entries)])
    stored_rows = collect_sorted_tuples(
        ingestion.ingest_grid_responses(spark, data_dir, data_dir),
        "ts",
        "region_source",
        "demand_mw",
    )
    assert stored_rows == [
        (at(0), "TOTAL_fallback", 65000.0),
        (at(1), "N. 'W'", 7.5),
        (at(24), "N. 'W'", 9.0),
    ]
    assert documents(tmp_path / "warnings") == [{"region": "N. 'W'", "hours": 1}]
    assert collect_sorted_tuples(ingestion.grid_entry_audit(spark, data_dir)) == [
        ("N. 'W'", 1, 0, 10, 4, 1, 1, 4, True)
    ]
    tokyo_df = ingestion.grid_demand_local_time(spark, data_dir, "Asia/Tokyo")
    assert collect_sorted_tuples(tokyo_df, "local_ts", "ts")[-1] == (at(23), at(14))


@pytest.mark.parametrize(
    "stray",
    [17, None, "text", [], [{"period": "2025-08-11T05", "value": 1}], {"value": [1]}],
)
def test_malformed_array_element_does_not_affect_other_entries(spark, tmp_path, stray):
    entries = [
        {"period": "2025-08-11T00", "value": "1.5"},
        stray,
        {"period": "2025-08-11T01", "value": 2},
    ]
    pages = [
        {
            "page_id": 1,
            "region": "r",
            "body": json.dumps({"response": {"data": entries, "total": 3}}),
        },
        {"page_id": 2, "region": "r", "body": '{"response": {"data": 5}}'},
    ]
    data_dir = write_tables(tmp_path, agency_pages=pages)
    assert collect_sorted_tuples(
        ingestion.ingest_agency_pages(spark, data_dir, data_dir), "ts", "demand_mw"
    ) == [(at(0), 1.5), (at(1), 2.0)]
    assert documents(tmp_path / "quarantine") == pages[1:]


def test_demand_fallback_applies_to_entire_region(spark, tmp_path, parsed_keys):
    parsed_regions = parsed_keys(demand, "parse_agency", "region")
    valid_entry = make_hour_ending_record("1", TOTAL=10)
    data_dir = write_tables(
        tmp_path,
        grid_responses=[
            grid(1, "fine", valid_entry),
            grid(2, "broken", valid_entry),
            {"response_id": 3, "region": "broken", "body": "<html>"},
            grid(4, "only zero", make_hour_ending_record("1", TOTAL=0)),
            grid(5, "nobody"),
        ],
        agency_pages=[
            page(1, "fine", 1, 2),
            page(2, "broken", 3),
            page(3, "only zero", 4),
            page(4, "nobody", None),
        ],
    )
    demand_df = ingestion.fetch_demand_with_fallback(spark, data_dir, data_dir)
    assert collect_sorted_tuples(demand_df, "region", "demand_mw", "source") == [
        ("broken", 3.0, "AGENCY"),
        ("fine", 10.0, "GRID"),
    ]
    sources = {
        row["region"]: row["source"] for row in documents(tmp_path / "provenance")
    }
    assert sources == {"fine": "GRID", "broken": "AGENCY", "only zero": "GRID"}
    assert documents(tmp_path / "warnings") == [{"region": "nobody"}]
    assert parsed_regions == ["broken", "nobody"]


def test_each_site_uses_configured_temperature_mode(spark, tmp_path, parsed_keys):
    parsed_locations = parsed_keys(temperature, "parse_archive", "location")
    modes = {
        "unset": None,
        "working": "TILES",
        "failing": "tiles",
        "strange": "satellite",
    }
    data_dir = write_tables(
        tmp_path,
        sites=[
            {"location": name, "region": "r", "temp_mode": mode}
            for name, mode in modes.items()
        ],
        weather_responses=[
            archive(index, name, ["2025-08-11T00:00"], [70])
            for index, name in enumerate(modes)
        ],
        tile_snapshots=[
            make_snapshot(1, "working", "completed", {"temp": 10.0}),
            make_snapshot(2, "failing", "completed", {"temp": 10.0}),
            make_snapshot(3, "failing", "error"),
        ],
    )
    selected_sources = collect_sorted_tuples(
        ingestion.fetch_temperature_by_mode(spark, data_dir, data_dir),
        "location",
        "source",
        "fell_back",
    )
    assert selected_sources == [
        ("failing", "archive", True),
        ("unset", "archive", False),
        ("working", "tiles", False),
    ]
    assert documents(tmp_path / "warnings") == [
        {"location": "strange", "mode": "satellite"}
    ]
    assert [
        row["location"]
        for row in documents(tmp_path / "provenance")
        if "warning" in row
    ] == ["failing"]
    assert parsed_locations == ["failing", "unset"]
    overridden_df = ingestion.fetch_temperature_by_mode(
        spark, data_dir, mode="archive", save=False
    )
    assert collect_sorted_tuples(overridden_df, "source") == [("archive",)] * 4
    with pytest.raises(InvalidSettingError, match="radar"):
        ingestion.fetch_temperature_by_mode(spark, data_dir, mode="radar")


def test_csv_uploads_are_parsed_with_per_file_headers(spark, tmp_path):
    lines = [
        'demand_mw,note,"timestamp",hour,temp_f,temp_f',
        '"5","a, ""b""",2025-08-11 00:00:00,19,70,1',
        "",
        "6,,2025-08-11 01:00:00,24,71,",
        "7,,2025-08-11 02:00:00,1,72",
        "n/a,,2025-08-11 03:00:00,1,73,1",
    ]
    uploads = [
        {"file_id": 1, "location": "a", "content": "\r\n".join(lines)},
        {
            "file_id": 2,
            "location": "a",
            "content": "Timestamp,temp_f\n2025-08-11 00:00:00,70\n",
        },
    ]
    data_dir = write_tables(tmp_path, csv_uploads=uploads)
    loaded_rows = collect_sorted_tuples(
        history.csv_history_load(spark, data_dir, data_dir),
        "line_no",
        "temp_f",
        "demand_mw",
        "hour",
    )
    assert loaded_rows == [(2, 70.0, 5.0, 19), (4, 71.0, 6.0, 1)]
    reasons = {
        row["line_no"]: row["problem"] for row in documents(tmp_path / "quarantine")
    }
    assert reasons == {5: "wrong number of cells", 6: "bad demand_mw"}
    assert documents(tmp_path / "warnings") == [
        {"file_id": 2, "location": "a", "missing": ["timestamp", "demand_mw"]}
    ]


def test_csv_export_is_lossless_and_overwrites_previous_export(spark, tmp_path):
    names = [
        " padded ",
        'a,"b"',
        "Ñëv",
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "#hash",
        "",
        '""',
    ]
    rows = [
        {
            "row_id": row_id,
            "location": name,
            "region": name,
            "ts": at(seconds=0.000001),
            "temp_f": 0.1 + 0.2,
        }
        for row_id, name in enumerate(names)
    ]
    data_dir = write_tables(tmp_path, site_hours=rows)
    history.combined_csv_roundtrip(spark, data_dir, data_dir)
    assert collect_sorted_tuples(
        history.combined_csv_roundtrip(spark, data_dir, data_dir)
    ) == [(*row.values(), None) for row in rows]


def test_malformed_log_lines_are_quarantined(spark, tmp_path):
    line = "[2025-08-11 00:00 UTC] [ALERT] | a / b / GRID x / GRID y | Temp=-1°F | Demand=1,204 MW | "
    line += "Risk=78.4/100 (threshold=70.0) | one | two $1\t"
    lines = [
        line,
        line.replace("08-11", "02-30"),
        line.replace("1,204", "12,04"),
        f" {line}",
        " \t",
    ]
    rows = [
        {"line_id": n, "location": "a", "log_name": "alerts", "line": text}
        for n, text in enumerate(lines)
    ]
    data_dir = write_tables(tmp_path, log_lines=rows)
    parsed_rows = collect_sorted_tuples(logs.parse_alert_log(spark, data_dir, data_dir))
    assert parsed_rows == [
        (
            0,
            "a",
            at(),
            "a / b",
            "x / GRID y",
            -1.0,
            1204.0,
            78.4,
            70.0,
            "one | two $1\t",
        )
    ]
    assert sorted(row["line_id"] for row in documents(tmp_path / "quarantine")) == [
        1,
        2,
        3,
    ]
