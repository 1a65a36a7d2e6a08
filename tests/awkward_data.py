"""Generate dirty copies of the input tables for testing, corrupted in every way their schemas allow.

Over a third of the rows are skewed to one site and region; timestamps are shifted off the hour or set to one shared
value; reading ids are unrelated to arrival order; and values are replaced with null, NaN or infinity.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import write_tables
from tsrisk.sources.schemas import SCHEMAS

EDGE_CASE_NUMBERS = (None, float("nan"), float("inf"), float("-inf"), 0.0, -7.25)
DIRTY_VALUES = {
    "temp_readings": {
        "temp_f": EDGE_CASE_NUMBERS,
        "temp_c": EDGE_CASE_NUMBERS,
        "ts": [None],
    },
    "demand_readings": {
        "demand_mw": EDGE_CASE_NUMBERS,
        "region_source": [None],
        "ts": [None],
    },
    "site_hours": {
        "temp_f": EDGE_CASE_NUMBERS,
        "demand_mw": EDGE_CASE_NUMBERS,
        "location": ["", ' a,\t"b" '],
    },
    "alert_requests": {
        "region": [None, ""],
        "webhook_up": [None, False],
        "temp_f": [-0.04, -3.25],
        "extra": [
            "[1]",
            "null",
            '{"message":7}',
            '{"b":{},"a":null,"b":1}',
            '{"risk_level":""} x',
            '{"message":""}',
        ],
    },
    "log_lines": {"line": ["  ", "[", "[zzz] ALERT"]},
    "tile_snapshots": {
        "status": [None, " completed"],
        "result": [None, {"map_data": None}],
    },
}


def write_dirty_tables(source_dir: str, output_dir: Path, seed: int = 5) -> str:
    rng = random.Random(seed)
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    sites = tables["sites"]
    models = tables["site_models"]
    for name, values_by_column in DIRTY_VALUES.items():
        _add_skew(tables[name], sites[0], rng)
        for column, values in values_by_column.items():
            for row in rng.sample(tables[name], len(tables[name]) // 25):
                row[column] = rng.choice(values)
    for name in ("temp_readings", "demand_readings"):
        _add_duplicates_and_reorder(tables[name], rng)
    sites[0].update(
        cooldown_minutes=150,
        poll_seconds=700,
        alert_backends="webhook",
        risk_threshold=40.0,
    )
    sites[1].update(
        cooldown_minutes=0, poll_seconds=0, alert_backends=" log,,log , pager"
    )
    sites[2].update(cooldown_minutes=-20, poll_seconds=5400)
    sites[3].update(risk_threshold=float("nan"), alert_backends="")
    models[1].update(p50=-5.0, p75=None, p90=0.0)
    del sites[-1], models[-2]
    return write_tables(output_dir, **tables)


def _add_skew(rows: list[dict], skewed_site: dict, rng: random.Random) -> None:
    skewed_ts = next((row["ts"] for row in rows if row.get("ts")), None)
    for row in rng.sample(rows, len(rows) // 3):
        row.update(
            {key: skewed_site[key] for key in ("location", "region") if key in row}
        )
        if row.get("ts"):
            jitter = timedelta(
                microseconds=rng.choice(
                    [0, 0, 1, 1_800_000_000, rng.randrange(3_600_000_000)]
                )
            )
            row["ts"] = skewed_ts if rng.random() < 0.2 else row["ts"] + jitter


def _add_duplicates_and_reorder(readings: list[dict], rng: random.Random) -> None:
    for row, reading_id in zip(
        readings, rng.sample(range(-len(readings), len(readings)), len(readings))
    ):
        row["reading_id"] = reading_id
    readings.extend(rng.sample(readings, len(readings) // 10))
