"""Streaming decision, logging and alerting jobs whose cooldowns and logs persist across restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrisk.functions.numbers import round_half_away
from tsrisk.functions.risk import alert_level
from tsrisk.models.serving import Scorer, load_scorer, get_scorer_input_paths
from tsrisk.operators.cooldown import apply_cooldown
from tsrisk.operators.decisions import last_lines, number_new_lines, with_trigger
from tsrisk.operators.history import SITE_KEYS, TIME_ORDER
from tsrisk.operators.scoring import RISK_COLUMNS
from tsrisk.operators.series import Series
from tsrisk.operators.settings import (
    DEFAULT_COOLDOWN_MINUTES,
    find_sites_with_invalid_threshold,
)
from tsrisk.parallel import run_concurrently
from tsrisk.sinks.documents import report_warning_rows
from tsrisk.sinks.logs import DECISION_LOG_SCHEMA
from tsrisk.sinks.state import StateTable
from tsrisk.sources.files import source_file
from tsrisk.sources.schemas import LABELS
from tsrisk.sources.tables import read_table, require_inputs, table_path, table_paths
from tsrisk.storage import resolve_output_dir, checkpoint_rows
from tsrisk.streaming.batches import (
    CATCH_UP_TRIGGER,
    BatchAppendTable,
    TriggerConfig,
    read_file_stream,
    run_batches,
    read_table_stream,
)
from tsrisk.streaming.live import DECISION_SCHEMA, LiveMonitor

_REPLAY_DECISIONS_SCHEMA = (
    f"{DECISION_SCHEMA}, row_id bigint, demand_mw double, alert_no bigint"
)
_REPLAY_ALERTS_SCHEMA = """
    location string, alert_no bigint, row_id bigint, ts timestamp_ntz, predicted_demand_mw double,
    risk_score double, threshold double, alert_level string"""
_SENT_REQUESTS_SCHEMA = "request_id bigint, location string, ts timestamp_ntz, risk_score double, suppressed_before bigint"


def agent_live_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    steps: int | None = None,
    threshold: float | None = None,
    model_dir: str | None = None,
    feed_path: str | None = None,
    close_feed: bool = False,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """At every poll, score each site's latest reading from the past hour, log the decision and send any alert.

    The feed watermark drives processing: a poll is finalised and logged only once a reading has been received after
    it. The result also includes provisional decisions for polls after the last arrival. `close_feed` finalises those
    too and permanently closes the feed in `out_dir`. `steps` limits the number of polls per site.

    The feed is read from `data_dir` unless `feed_path` is set. Unreadable files are reported and skipped. Files may be
    processed in any order. If a file arrives after later polls are finalised, the missed polls it has readings for are
    backfilled, and any of its readings that would have changed a finalised poll are listed under `warnings`.
    """
    out = resolve_output_dir(spark, out_dir)
    input_path = feed_path or table_path(data_dir, "temp_readings")
    scorer, sites = _prepare_monitor(
        spark,
        data_dir,
        {LABELS["temp_readings"]: input_path},
        out,
        threshold,
        model_dir,
    )
    monitor = LiveMonitor(scorer, sites, input_path, out, steps, threshold)
    if not monitor.is_closed:
        readings = read_file_stream(
            spark,
            input_path,
            "temp_readings",
            pace,
            ignoreCorruptFiles=True,
            recursiveFileLookup=True,
        )
        run_batches(readings.select(source_file()), monitor.process, out, pace)
    if close_feed or monitor.is_closed:
        monitor.close()
        decisions = monitor.decisions.read()
    else:
        decisions = monitor.decisions.read().unionByName(monitor.open_tail())
    return decisions.select(
        "location",
        F.col("ts").alias("polled_at"),
        "reading_ts",
        round_half_away("temp_f", 1).alias("temp_f"),
        *RISK_COLUMNS,
        "alert_triggered",
        "alert_sent",
    )


def stream_replay_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float | None = None,
    model_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Replay the history as a stream in time order, store every decision, and return the alerts that were sent."""
    out = resolve_output_dir(spark, out_dir)
    scorer, sites = _prepare_monitor(
        spark, data_dir, table_paths(data_dir, "site_hours"), out, threshold, model_dir
    )
    decisions_table = BatchAppendTable(
        spark, f"{out}/decisions", _REPLAY_DECISIONS_SCHEMA
    )
    alerts_table = BatchAppendTable(spark, f"{out}/alerts", _REPLAY_ALERTS_SCHEMA)
    state_table = StateTable(
        spark,
        f"{out}/state/alerts",
        "location string, last_sent_ts timestamp_ntz, alerts bigint",
    )

    def process_batch(history: DataFrame, batch_id: int) -> None:
        previous_state = state_table.read(batch_id - 1)
        series = with_trigger(
            scorer.score_series(history, TIME_ORDER), sites, threshold
        )
        decisions = apply_cooldown(
            series, F.col("cooldown_minutes"), F.col("alert_triggered"), previous_state
        )
        with_sent_count = decisions.running(sent_now=(F.sum, F.expr("int(sent)")))
        numbered = with_sent_count.join(
            previous_state.select("location", "alerts"), "left"
        ).with_columns(
            alert_sent=F.col("sent"),
            alert_no=F.expr("IF(sent, coalesce(alerts, 0) + sent_now, NULL)"),
        )
        sent_alerts = decisions_table.append(numbered.to_frame(), batch_id).where(
            "alert_sent"
        )
        state_updates = sent_alerts.groupBy("location").agg(
            F.max("ts").alias("last_sent_ts"), F.max("alert_no").alias("alerts")
        )
        run_concurrently(
            spark,
            lambda: alerts_table.append(
                sent_alerts.withColumn("alert_level", alert_level("risk_score")),
                batch_id,
            ),
            lambda: state_table.upsert(state_updates, "location", batch_id),
        )

    run_batches(
        read_table_stream(spark, data_dir, "site_hours", pace), process_batch, out, pace
    )
    return alerts_table.read()


def stream_alert_cooldown(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cooldown_minutes: int = DEFAULT_COOLDOWN_MINUTES,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Throttle alert requests in arrival order; return those sent, with the number suppressed before each."""
    out = resolve_output_dir(spark, out_dir)
    alerts_table = BatchAppendTable(spark, f"{out}/alerts", _SENT_REQUESTS_SCHEMA)
    state_table = StateTable(
        spark,
        f"{out}/state/requests",
        "location string, last_sent_ts timestamp_ntz, seen bigint, last_sent_no bigint",
    )

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        previous_state = state_table.read(batch_id - 1)
        series = Series.of(
            requests.select("request_id", "location", "ts", "risk_score"),
            SITE_KEYS,
            ["request_id"],
        )
        with_position = series.join(
            previous_state.drop("last_sent_ts"), "left"
        ).numbered("position")
        numbered = with_position.with_columns(
            request_no=F.expr("coalesce(seen, 0) + position")
        )
        decisions = apply_cooldown(
            numbered, F.lit(cooldown_minutes), state=previous_state
        ).pinned()
        sent_alerts = decisions.where("sent").look_back(
            1, lambda window: {"previous_no": F.lag("request_no").over(window)}
        )
        suppressed_count = F.expr(
            "request_no - coalesce(previous_no, last_sent_no, 0) - 1"
        )
        state_updates = decisions.aggregate(
            F.expr("max_by(IF(sent, ts, last_sent_ts), request_no) AS last_sent_ts"),
            F.expr("max(request_no) AS seen"),
            F.expr("max(IF(sent, request_no, last_sent_no)) AS last_sent_no"),
        )
        run_concurrently(
            spark,
            lambda: alerts_table.append(
                sent_alerts.to_frame().withColumn(
                    "suppressed_before", suppressed_count
                ),
                batch_id,
            ),
            lambda: state_table.upsert(state_updates, "location", batch_id),
        )

    run_batches(
        read_table_stream(spark, data_dir, "alert_requests", pace),
        process_batch,
        out,
        pace,
    )
    return alerts_table.read()


def stream_log_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append incoming decision lines to each site's log, skipping consecutive duplicates."""
    out = resolve_output_dir(spark, out_dir)
    log_table = BatchAppendTable(
        spark, f"{out}/log", f"line_id bigint, {DECISION_LOG_SCHEMA}"
    )
    state_table = StateTable(spark, f"{out}/state/log_ends", DECISION_LOG_SCHEMA)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        numbered = number_new_lines(
            Series.of(lines, SITE_KEYS, ["line_id"]), state_table.read(batch_id - 1)
        )
        appended_lines = log_table.append(
            numbered.to_frame().where("line_no IS NOT NULL"), batch_id
        )
        state_table.upsert(last_lines(appended_lines), "location", batch_id)

    decision_lines = read_table_stream(spark, data_dir, "log_lines", pace).where(
        "log_name = 'decisions'"
    )
    run_batches(decision_lines.drop("log_name"), process_batch, out, pace)
    return log_table.read()


def _prepare_monitor(
    spark: SparkSession,
    data_dir: str,
    feed_paths: dict[str, str],
    out: str,
    threshold: float | None,
    model_dir: str | None,
) -> tuple[Scorer, DataFrame]:
    """Validate a monitor's inputs, report sites with invalid thresholds, and load models and settings once."""
    require_inputs(
        spark,
        feed_paths
        | table_paths(data_dir, "sites")
        | get_scorer_input_paths(spark, data_dir, model_dir),
    )
    sites = read_table(spark, data_dir, "sites")
    scorer, settings, _ = run_concurrently(
        spark,
        load_scorer(spark, data_dir, model_dir).frozen,
        lambda: checkpoint_rows(sites),
        lambda: report_warning_rows(
            find_sites_with_invalid_threshold(sites, threshold),
            out,
            "thresholds_out_of_range",
        ),
    )
    return scorer, settings
