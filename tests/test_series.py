import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, collect_sorted_tuples
from tsrisk.operators.percentiles import compute_exact_percentiles
from tsrisk.operators.ranking import get_first_n_rows, get_last_n_rows
from tsrisk.operators.series import BLOCK_COLUMN, Series
from tsrisk.operators.skew import BLOCK_ROWS_SETTING, join_lookup


def series_window():
    return Window.partitionBy("key").orderBy("time", "id")


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: a hot key with about half its rows tied on time, a medium-sized key and a single-row key."""
    rng = random.Random(1)
    keys = ["busy"] * 400 + ["middling"] * 60 + ["single"]
    records = [
        (
            key,
            rng.choice([50, rng.randrange(100)]),
            row_id,
            rng.choice([None, *range(-9, 10)]),
        )
        for row_id, key in enumerate(keys)
    ]
    rng.shuffle(records)
    return spark.createDataFrame(
        records, "key string, time int, id int, value int"
    ).cache()


def test_running_aggregates_and_row_numbers_match_native_window(rows, either_way):
    series = Series.of(rows, ["key"], ["time", "id"]).numbered("position", "length")
    actual_df = series.running(
        total=(F.sum, F.col("value")), highest=(F.max, F.col("value"))
    ).to_frame()
    expected_df = rows.withColumns(
        {
            "position": F.count("*").over(series_window()),
            "length": F.count("*").over(Window.partitionBy("key")),
            "total": F.sum("value").over(series_window()),
            "highest": F.max("value").over(series_window()),
        }
    )
    assert_rows_equal(actual_df, expected_df)


def test_look_back_spans_multiple_filtered_blocks(rows, either_way):
    def build_columns(window):
        return {
            "earlier": F.lag("id", 24).over(window),
            "total": F.sum("id").over(window.rowsBetween(-24, 0)),
        }

    actual_df = (
        Series.of(rows, ["key"], ["time", "id"])
        .where("value > 5")
        .look_back(24, build_columns)
        .to_frame()
    )
    assert_rows_equal(
        actual_df, rows.where("value > 5").withColumns(build_columns(series_window()))
    )


def test_block_size_is_bounded_with_duplicate_timestamps(rows, configure):
    configure(BLOCK_ROWS_SETTING, 80)
    series = Series.of(rows, ["key"], ["time", "id"])
    assert collect_sorted_tuples(series.short.select("key").distinct()) == [
        ("middling",),
        ("single",),
    ]
    assert (
        max(
            size for _, size in series.long.rows.groupBy(BLOCK_COLUMN).count().collect()
        )
        <= 2 * 80
    )


def test_single_series_has_consecutive_row_numbers(rows):
    numbered_df = Series.single(rows, ["time", "id"]).numbered("position").to_frame()
    assert numbered_df.columns == [*rows.columns, "position"]
    assert [
        position
        for *_, position in collect_sorted_tuples(numbered_df, "time", "id", "position")
    ] == list(range(1, 462))


def test_percentiles_match_numpy(rows, either_way):
    values_df = rows.selectExpr("key", "id", "double(value) AS value").dropna()
    values_by_key = values_df.toPandas().groupby("key")["value"]
    results = compute_exact_percentiles(
        Series.of(values_df, ["key"], ["id"]), "value", (0, 37, 50, 99, 100)
    ).collect()
    assert len(results) == len(values_by_key)
    for row in results:
        group = values_by_key.get_group(row.key)
        assert [row.p0, row.p37, row.p50, row.p99, row.p100] == pytest.approx(
            np.percentile(group, [0, 37, 50, 99, 100])
        )
        assert (row.row_count, row.lowest, row.highest) == (
            len(group),
            group.min(),
            group.max(),
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_salts_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, configure, how
):
    skewed_df = spark.range(0, 900, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, id, -1) AS key"
    )
    lookup_df = spark.range(-1, 450).selectExpr("id AS key", "-id AS value")
    configure(BLOCK_ROWS_SETTING, 50)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 24)
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how)
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", how))
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 600 / 3
    )


def test_top_n_rows_are_unchanged_above_window_group_limit_threshold(rows, configure):
    def collect_first_and_last_rows():
        order_by = ["time", "id"]
        return collect_sorted_tuples(
            get_first_n_rows(rows, ["key"], order_by, 7, "place")
        ), collect_sorted_tuples(get_last_n_rows(rows, ["key"], order_by, 7))

    baseline = collect_first_and_last_rows()
    configure("spark.sql.optimizer.windowGroupLimitThreshold", 5)
    configure(BLOCK_ROWS_SETTING, 100)
    assert collect_first_and_last_rows() == baseline
    assert len(baseline[0]) == 7 + 7 + 1
