"""Jobs that build feature tables, train/test splits and standardised features."""

from pyspark.sql import DataFrame, SparkSession

from tsrisk.operators.cleaning import clean_temperatures
from tsrisk.operators.clock import compute_time_window_features
from tsrisk.operators.features import (
    FEATURES,
    READING_TREND_NAMES,
    TARGET,
    build_feature_series,
    split_per_site,
    split_pooled,
    standardise_features,
    with_features,
    with_trends,
)
from tsrisk.operators.history import SITE_KEYS
from tsrisk.operators.series import Series
from tsrisk.plans.history import csv_history_load
from tsrisk.sources.tables import open_history, read_history, read_table, table_path


def feature_table(
    spark: SparkSession,
    data_dir: str,
    history_path: str | None = None,
    keep_warm_up: bool = False,
) -> DataFrame:
    """Build the ten model features and the target for every history row with at least 24 preceding rows.

    With `keep_warm_up`, the other rows are also kept, flagged as `warm_up` and with nulls for unavailable features.
    """
    history = open_history(spark, history_path or table_path(data_dir, "site_hours"))
    features_df = build_feature_series(history, keep_warm_up).to_frame()
    return features_df.select(
        "row_id",
        "location",
        "ts",
        *FEATURES,
        TARGET,
        *(["warm_up"] if keep_warm_up else [])
    )


def upload_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_warm_up: bool = True,
) -> DataFrame:
    """Build the ten model features for operator uploads, treating each file as a history with its own timestamps.

    A file's first 24 rows are flagged as `warm_up`, or dropped if `keep_warm_up` is False.
    """
    file_series = Series.of(
        csv_history_load(spark, data_dir, out_dir), ["file_id"], ["ts", "line_no"]
    )
    features_df = with_features(file_series, keep_warm_up=True).to_frame()
    features_df = features_df.select(
        "file_id", "line_no", "location", "ts", *FEATURES, TARGET, "warm_up"
    )
    return features_df if keep_warm_up else features_df.where("NOT warm_up")


def reading_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means and changes over each location's cleaned readings, regardless of sampling interval."""
    readings = read_table(spark, data_dir, "temp_readings")
    cleaned = clean_temperatures(readings).select("location", "ts", "temp_f")
    trends = with_trends(
        Series.of(cleaned, SITE_KEYS, ["ts"], sized_by=readings).numbered("position")
    ).to_frame()
    return trends.select(
        "location", "ts", "position", "temp_f", *READING_TREND_NAMES
    ).withColumnsRenamed(READING_TREND_NAMES)


def features_by_clock(
    spark: SparkSession, data_dir: str, history_path: str | None = None
) -> DataFrame:
    """Compute rolling means and changes over time-based windows, so gaps in the data don't widen the window."""
    return compute_time_window_features(read_history(spark, data_dir, history_path))


def chronological_split(
    spark: SparkSession, data_dir: str, history_path: str | None = None
) -> DataFrame:
    """Number all sites' feature rows in global time order, assigning the first 80% to train and the rest to test."""
    split = split_pooled(read_history(spark, data_dir, history_path))
    return split.selectExpr(
        "row_id", "location", "ts", "position - 1 AS row_index", "split"
    )


def standardised_features(
    spark: SparkSession, data_dir: str, history_path: str | None = None
) -> DataFrame:
    """Standardise each site's feature vectors using statistics from that site's training rows only."""
    split = split_per_site(
        build_feature_series(read_history(spark, data_dir, history_path))
    )
    return standardise_features(split).select("row_id", "location", "split", "features")
