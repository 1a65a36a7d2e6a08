"""Tests for the dashboard and forecast using persisted job outputs."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.cases import site
from tests.helpers import make_dataframe, expected, collect_sorted_tuples
from tsrisk.models.registry import save_metadata, load_site_thresholds


def test_site_thresholds_apply_defaults_and_handle_missing_directory(spark, tmp_path):
    sites_df = make_dataframe(spark, "sites", [site("a"), site("b")])
    assert (
        collect_sorted_tuples(
            load_site_thresholds(sites_df, f"{tmp_path}/absent"), "status", "p50"
        )
        == [("missing", None)] * 2
    )
    save_metadata(
        spark.sql(
            "SELECT 'a' AS location, 16e3 AS p50, 0D AS p75, 21e3 AS p90, 0D AS demand_min"
        ),
        str(tmp_path),
    )
    assert collect_sorted_tuples(
        load_site_thresholds(sites_df, str(tmp_path)).drop("saved_at")
    ) == [
        ("a", "ok", 16000, 15000, 21000, 25000, 0, 35000, 3, False),
        ("b", "missing", *[None] * 8),
    ]
