"""Streaming jobs that update per-site metrics incrementally as rows arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrisk.functions.numbers import is_finite
from tsrisk.models.serving import load_scorer
from tsrisk.operators.cleaning import deduplicate_by_arrival
from tsrisk.operators.correlation import MIN_ROWS, fit_lines
from tsrisk.operators.features import (
    READING_TREND_NAMES,
    WARM_UP_ROWS,
    with_default_trends,
    with_trends,
)
from tsrisk.operators.history import SITE_KEYS, usable_rows
from tsrisk.operators.ranking import get_last_n_rows
from tsrisk.operators.series import Series
from tsrisk.sinks.state import StateTable
from tsrisk.storage import resolve_output_dir, checkpoint_rows
from tsrisk.streaming.batches import (
    CATCH_UP_TRIGGER,
    BatchAppendTable,
    TriggerConfig,
    run_batches,
    read_table_stream,
)

_CONDITIONS_SCHEMA = """
    location string, reading_id bigint, ts timestamp_ntz, temp_f double, predicted_demand_mw double,
    risk_score double, risk_level string"""
_CORRELATIONS_SCHEMA = """
    location string, n_samples bigint, last_ts timestamp_ntz, mean_demand_mw double, pearson_r double,
    slope_mw_per_f double, sign_warning boolean"""
_RECENT_READINGS_SCHEMA = "location string, ts timestamp_ntz, temp_f double"
_FEATURES_SCHEMA = f"{_RECENT_READINGS_SCHEMA}, rolling_3 double, rolling_24 double, delta_6 double, delta_24 double"


def stream_latest_conditions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the latest reading and its risk score for each location, regardless of arrival order."""
    scorer = load_scorer(spark, data_dir, model_dir).frozen()
    readings = read_table_stream(spark, data_dir, "temp_readings", pace).where(
        F.col("ts").isNotNull() & is_finite("temp_f")
    )
    aggregated = readings.groupBy("location").agg(
        F.expr("max(struct(ts, ~reading_id, reading_id, temp_f)) AS newest")
    )
    latest_readings = aggregated.select(
        "location", "newest.reading_id", "newest.ts", "newest.temp_f"
    )
    output_path = resolve_output_dir(spark, out_dir)
    return _upsert_current_aggregates(
        latest_readings,
        lambda updates: scorer.score_few(updates, keep_unknown=True),
        _CONDITIONS_SCHEMA,
        output_path,
        pace,
    )


def stream_running_correlation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each site's temperature-demand correlation. The state holds only statistical moments, not rows."""
    regressions = fit_lines(
        usable_rows(read_table_stream(spark, data_dir, "site_hours", pace)), "location"
    )
    has_valid_fit = f"n_samples >= {MIN_ROWS} AND pearson_r IS NOT NULL"

    def build_report(updates: DataFrame) -> DataFrame:
        return updates.selectExpr(
            "location",
            "n_samples",
            "last_ts",
            "mean_demand_mw",
            f"IF({has_valid_fit}, pearson_r, NULL) AS pearson_r",
            f"IF({has_valid_fit}, slope_mw_per_f, NULL) AS slope_mw_per_f",
            f"{has_valid_fit} AND sign_warning AS sign_warning",
        )

    return _upsert_current_aggregates(
        regressions,
        build_report,
        _CORRELATIONS_SCHEMA,
        resolve_output_dir(spark, out_dir),
        pace,
    )


def stream_rolling_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append rolling means and deltas for each reading that is newer than all previous readings at its location.

    Duplicate and out-of-order readings are dropped, so a row never changes once it is written. The state holds the
    last 24 accepted readings per location.
    """
    output_path = resolve_output_dir(spark, out_dir)
    state = StateTable(
        spark, f"{output_path}/state/recent_readings", _RECENT_READINGS_SCHEMA
    )
    features = BatchAppendTable(spark, f"{output_path}/features", _FEATURES_SCHEMA)

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        state_df = state.read(batch_id - 1)
        valid_df = readings.where(F.col("ts").isNotNull() & is_finite("temp_f")).select(
            "reading_id", *state_df.columns
        )
        # Readings loaded from state have no `reading_id`, so they sort before the new ones.
        candidates = deduplicate_by_arrival(
            valid_df, ["location", "ts"], ["reading_id"]
        ).join(state_df, ["location", "ts"], "left_anti")
        combined_df = candidates.unionByName(state_df, allowMissingColumns=True)
        series = Series.of(
            combined_df, SITE_KEYS, ["reading_id", "ts"], sized_by=readings
        )
        accepted = series.running(newest=(F.max, F.col("ts"))).where("ts = newest")
        trends = with_default_trends(
            with_trends(accepted).to_frame()
        ).withColumnsRenamed(READING_TREND_NAMES)
        written_df = features.append(trends.where("reading_id IS NOT NULL"), batch_id)
        updated_state_df = state_df.unionByName(written_df.select(state_df.columns))
        state.write(
            get_last_n_rows(updated_state_df, SITE_KEYS, ["ts"], WARM_UP_ROWS).drop(
                "recency"
            ),
            batch_id,
        )

    run_batches(
        read_table_stream(spark, data_dir, "temp_readings", pace),
        process_batch,
        output_path,
        pace,
    )
    return features.read()


def _upsert_current_aggregates(
    aggregates: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    schema: str,
    out_dir: str,
    pace: TriggerConfig,
) -> DataFrame:
    """Apply `transform` to the updated rows of a per-location streaming aggregate and upsert them into `current`."""
    current_table = StateTable(aggregates.sparkSession, f"{out_dir}/current", schema)

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        current_table.upsert(transform(checkpoint_rows(updates)), "location", batch_id)

    run_batches(aggregates, upsert_batch, out_dir, pace, mode="update")
    return current_table.read()
