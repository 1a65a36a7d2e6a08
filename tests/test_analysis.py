import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    make_arrow_table,
    at,
    expected,
    collect_sorted_tuples,
    write_tables,
)
from tsrisk.errors import MissingColumnsError
from tsrisk.operators import clock
from tsrisk.plans import features, feeds


def hourly(location, temperatures, demands, first_id=0):
    return [
        {
            "row_id": first_id + hour,
            "location": location,
            "region": "r",
            "ts": at(hour),
            "temp_f": temp_f,
            "demand_mw": demand_mw,
        }
        for hour, (temp_f, demand_mw) in enumerate(zip(temperatures, demands))
    ]


def compute_lag_correlations(history_pdf):
    x = history_pdf["temp_f"].to_numpy()
    y = history_pdf["demand_mw"].to_numpy()
    pairs_by_lag = {
        lag: (x[: len(x) - lag], y[lag:])
        for lag in (0, 1, 2, 3, 6, 12, 24)
        if len(x) >= max(24, lag + 20)
    }
    return {
        lag: (len(a), np.corrcoef(a, b)[0, 1])
        for lag, (a, b) in pairs_by_lag.items()
        if np.ptp(a) and np.ptp(b)
    }


@pytest.fixture(scope="module")
def histories(medium_data):
    return dict(
        iter(
            expected("usable_hours", medium_data)
            .to_pandas()
            .sort_values("place")
            .groupby("location")
        )
    )


def assert_within_rank_error(row, values, percentiles, rank_error):
    values = np.sort(values)
    assert row.row_count == len(values)
    for percentile in percentiles:
        ranks = (
            math.floor((percentile / 100 - rank_error) * len(values)),
            math.ceil((percentile / 100 + rank_error) * len(values)) + 1,
        )
        low, high = values[np.clip(ranks, 1, len(values)) - 1]
        assert low <= row[f"p{percentile}"] <= high


def test_approx_demand_percentiles_are_within_rank_error(spark, medium_data):
    demand_by_region = (
        expected("clean_demand", medium_data).to_pandas().groupby("region")["demand_mw"]
    )
    rows = feeds.approx_risk_thresholds(spark, medium_data).collect()
    assert len(rows) == len(demand_by_region)
    for row in rows:
        assert_within_rank_error(
            row,
            demand_by_region.get_group(row.region),
            (50, 60, 70, 75, 80, 85, 90, 95, 99),
            0.005,
        )


def test_approx_temperature_percentiles_are_within_rank_error(spark, medium_data):
    sites_pdf = spark.read.parquet(f"{medium_data}/sites.parquet").toPandas()
    readings_pdf = (
        expected("clean_temperature", medium_data)
        .to_pandas()
        .merge(sites_pdf)
        .assign(everything="")
    )
    group_keys = {"site": "location", "region": "region", "all": "everything"}
    groups = {
        (scope, name): group["temp_f"]
        for scope, key in group_keys.items()
        for name, group in readings_pdf.groupby(key)
    }
    rows = feeds.approx_temperature_percentiles(spark, medium_data).collect()
    assert len(rows) == len(groups)
    for row in rows:
        assert_within_rank_error(
            row, groups[row.scope, row["name"]], (70, 85, 95), 0.01
        )


def test_fill_value_does_not_corrupt_later_rolling_means(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, site_hours=hourly("a", [70.0, 9.97e36, 71.0, 72.0, 73.0], range(5))
    )
    means = [
        mean
        for _, mean in collect_sorted_tuples(
            features.features_by_clock(spark, data_dir), "ts", "temp_rolling_3h"
        )
    ]
    assert means == pytest.approx([70.0, 9.97e36 / 2, 9.97e36 / 3, 9.97e36 / 3, 72.0])


def test_mixed_magnitude_outliers_do_not_corrupt_later_rolling_means(spark, tmp_path):
    values = [70.0, 9.97e36, 1e20, -1.7e308, 1e11, 71.0, *[72.0] * 40]
    data_dir = write_tables(
        tmp_path, site_hours=hourly("a", values, range(len(values)))
    )
    rows = collect_sorted_tuples(
        features.features_by_clock(spark, data_dir),
        "ts",
        "temp_rolling_3h",
        "temp_rolling_24h",
    )
    assert [mean for _, mean, _ in rows[2:]] == pytest.approx(
        [sum(values[n : n + 3]) / 3 for n in range(44)], rel=1e-12
    )
    assert rows[-1][1:] == (72.0, 72.0)


def test_feature_table_preserves_calendar_columns_and_reports_missing_columns(
    spark, tmp_path
):
    history = make_arrow_table(
        "site_hours", hourly("a", range(25), range(25))
    ).append_column("hour", [[19] * 25])
    pq.write_table(history, tmp_path / "site_hours.parquet")
    features_df = features.feature_table(spark, str(tmp_path))
    assert collect_sorted_tuples(
        features_df, "hour", "day_of_week", "temp_rolling_3h", "temp_delta_24h"
    ) == [(19, 1, 23.0, 24.0)]
    pq.write_table(
        history.drop(["temp_f", "demand_mw"]), tmp_path / "site_hours.parquet"
    )
    with pytest.raises(MissingColumnsError, match="temp_f, demand_mw"):
        features.feature_table(spark, str(tmp_path))
