"""Alert delivery and cooldown analysis jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrisk.errors import SPARK_ERRORS
from tsrisk.functions.times import minutes_interval
from tsrisk.operators.alerts import (
    LOG,
    WEBHOOK,
    chat_messages,
    dispatch,
    request_alerts,
    sites_with_unknown_backends,
)
from tsrisk.operators.cooldown import apply_cooldown, last_sent_times
from tsrisk.operators.history import SITE_KEYS
from tsrisk.operators.scoring import score
from tsrisk.operators.series import Series
from tsrisk.operators.settings import DEFAULT_COOLDOWN_MINUTES
from tsrisk.parallel import run_concurrently, repartition_for_parsing
from tsrisk.sinks.documents import report_warning_rows
from tsrisk.sinks.logs import append_once, write_alert_log, write_outbox
from tsrisk.sinks.state import cooldown_state
from tsrisk.sources.ranges import parse_utc_timestamp
from tsrisk.sources.tables import read_table, read_tables
from tsrisk.storage import digest, resolve_output_dir, checkpoint_rows

logger = logging.getLogger(__name__)

REQUEST_ORDER = ("ts", "request_id")
SWEPT_POLICIES = {"threshold": [50, 65, 70, 85], "cooldown_minutes": [60, 180, 720]}


def alert_dispatch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dispatch each request to its site's backends, subject to the cooldown, and record each backend's outcome.

    Accepted alerts go to the alert log and the webhook outbox. Cooldowns resume from the last run in `out_dir`.
    If a backend's write fails, all its alerts count as refused and cooldowns are recomputed from the other backends.
    Rerunning an interrupted run does not deliver duplicates.
    """
    requests, sites = read_tables(spark, data_dir, "alert_requests", "sites")
    output_path = resolve_output_dir(spark, out_dir)
    state_store = cooldown_state(spark, output_path)
    previous_state = state_store.read_or_start_afresh()
    # Write the log first: it accepts every alert for its sites, so its input never depends on the webhook.
    writers = {
        LOG: lambda alerts, batch_id: append_once(
            alerts.select("line"), f"{output_path}/logs/alerts", "text", batch_id
        ),
        WEBHOOK: lambda alerts, batch_id: write_outbox(
            chat_messages(alerts), f"{output_path}/outbox", batch_id
        ),
    }

    def deliver_alerts() -> DataFrame:
        outcomes = checkpoint_rows(dispatch(requests, sites, previous_state))
        failed_backends = []
        for backend, write in writers.items():
            accepted = outcomes.where(F.array_contains("accepted", backend)).select(
                requests.columns
            )
            alerts = request_alerts(accepted, sites)
            batch_id = digest(accepted)
            try:
                write(alerts, batch_id)
            except SPARK_ERRORS as error:
                logger.error(
                    "The %s backend failed and refuses its alerts: %.500s",
                    backend,
                    error,
                )
                failed_backends.append(backend)
                outcomes = checkpoint_rows(
                    dispatch(requests, sites, previous_state, failed_backends)
                )
        state_store.write(
            last_sent_times(outcomes.where("outcome = 'sent'"), previous_state)
        )
        return outcomes

    misconfigured_sites = sites_with_unknown_backends(sites)
    outcomes, _ = run_concurrently(
        spark,
        deliver_alerts,
        lambda: report_warning_rows(
            misconfigured_sites, output_path, "unknown_backends"
        ),
    )
    return outcomes.select(
        "request_id", "location", "ts", "outcome", "accepted", "refused"
    )


def alert_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Format every request as an alert, with no cooldown, and append the lines to the alert log."""
    requests, sites = read_tables(spark, data_dir, "alert_requests", "sites")
    columns = [
        "request_id",
        "alerted_at",
        "location",
        "region",
        "risk_level",
        "message",
        "extra_names",
        "line",
    ]
    alerts = checkpoint_rows(
        request_alerts(repartition_for_parsing(requests), sites).select(columns)
    )
    write_alert_log(alerts, f"{resolve_output_dir(spark, out_dir)}/logs/alerts")
    return alerts


def alert_webhook_bodies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Render every request as a structured chat message and queue it in the outbox."""
    requests, sites = read_tables(spark, data_dir, "alert_requests", "sites")
    messages = chat_messages(request_alerts(repartition_for_parsing(requests), sites))
    messages = checkpoint_rows(
        messages.select(
            "request_id", "location", "marker", "header", "fields", "action", "body"
        )
    )
    write_outbox(
        messages, f"{resolve_output_dir(spark, out_dir)}/outbox", digest(messages)
    )
    return messages.drop("location")


def alert_cooldown(
    spark: SparkSession, data_dir: str, cooldown_minutes: int = DEFAULT_COOLDOWN_MINUTES
) -> DataFrame:
    """Apply a per-location cooldown, reporting the blocking request and remaining time for suppressed requests."""
    series = Series.of(_read_requests(spark, data_dir), SITE_KEYS, REQUEST_ORDER)
    decisions = apply_cooldown(
        series, F.lit(cooldown_minutes), row_id="request_id"
    ).to_frame()
    remaining = F.col("last_sent_ts") + minutes_interval(cooldown_minutes) - F.col("ts")
    return decisions.select(
        "request_id",
        "location",
        "ts",
        "sent",
        "blocked_by",
        F.when(
            F.col("suppressed"), remaining.cast("decimal(24, 6)").cast("double")
        ).alias("remaining_seconds"),
    )


def alert_cooldown_shared(
    spark: SparkSession, data_dir: str, cooldown_minutes: int = DEFAULT_COOLDOWN_MINUTES
) -> DataFrame:
    """Return the alerts sent to one on-call channel shared by all sites, summarising the requests each suppressed."""
    series = Series.single(_read_requests(spark, data_dir, "risk_score"), REQUEST_ORDER)
    decisions = apply_cooldown(series, F.lit(cooldown_minutes)).to_frame()
    # Without a cooldown several sent alerts can share a timestamp, so group by request id instead.
    alert_key = F.expr(
        "IF(sent, ts, last_sent_ts)" if cooldown_minutes > 0 else "request_id"
    ).alias("alert")
    summary = decisions.groupBy(alert_key).agg(
        *(
            F.expr(f"max({name}) FILTER (WHERE sent) AS {name}")
            for name in ("request_id", "location", "ts")
        ),
        F.count_if("suppressed").alias("suppressed"),
        F.expr("max(risk_score) FILTER (WHERE suppressed) AS peak_suppressed_risk"),
    )
    return summary.drop("alert")


def alert_cooldown_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restart_at: str = "2025-08-25 14:30:00",
    cooldown_minutes: int = DEFAULT_COOLDOWN_MINUTES,
) -> DataFrame:
    """Send the requests in two runs split at a restart, and report per location what the saved state suppressed."""
    requests = _read_requests(spark, data_dir, "risk_score")
    output_path = resolve_output_dir(spark, out_dir)
    is_second_run = F.col("ts") >= parse_utc_timestamp(restart_at)
    first_run, second_run = (
        send_alerts(requests.where(condition), output_path, cooldown_minutes)
        for condition in (~is_second_run, is_second_run)
    )
    suppressed_by_state = F.col("suppressed") & (
        F.col("last_sent_ts") < parse_utc_timestamp(restart_at)
    )
    sent = F.col("sent")
    return (
        first_run.unionByName(second_run)
        .groupBy("location")
        .agg(
            F.count_if(sent & ~is_second_run).alias("sent_first"),
            F.count_if(sent & is_second_run).alias("sent_second"),
            F.count_if(suppressed_by_state & is_second_run).alias("held_by_state"),
            F.max(F.when(sent & ~is_second_run, F.col("ts"))).alias("saved_ts"),
            F.max(F.when(sent, F.col("ts"))).alias("final_ts"),
        )
    )


def send_alerts(
    requests: DataFrame, out_dir: str, cooldown_minutes: int = DEFAULT_COOLDOWN_MINUTES
) -> DataFrame:
    """Run one batch: load the cooldown state, append unsuppressed alerts to `alerts`, and save the new state."""
    state_store = cooldown_state(requests.sparkSession, out_dir)
    previous_state = state_store.read_or_start_afresh()
    series = Series.of(requests, SITE_KEYS, REQUEST_ORDER)
    decisions = checkpoint_rows(
        apply_cooldown(series, F.lit(cooldown_minutes), state=previous_state).to_frame()
    )
    sent = decisions.where("sent").select(requests.columns)
    sent.write.mode("append").parquet(f"{out_dir}/alerts")
    state_store.write(last_sent_times(sent, previous_state))
    return decisions


def alert_policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts the stored history would have sent under each of twelve threshold and cooldown pairs."""
    history, models = read_tables(spark, data_dir, "site_hours", "site_models")
    policy_columns = {
        name: F.explode(F.lit(values)) for name, values in SWEPT_POLICIES.items()
    }
    # At most one alert is sent per site and timestamp, so the cooldown is evaluated only once per timestamp.
    triggers = (
        score(history, models)
        .withColumn("threshold", policy_columns["threshold"])
        .where("risk_score >= threshold")
        .groupBy("location", "threshold", "ts")
        .agg(F.count("*").alias("triggered"))
        .withColumn("cooldown_minutes", policy_columns["cooldown_minutes"])
    )
    series = Series.of(
        triggers, ["location", *policy_columns], ["ts"], sized_by=history
    )
    per_site = apply_cooldown(series, F.col("cooldown_minutes")).aggregate(
        F.sum("triggered").alias("triggered"), F.count_if("sent").alias("sent")
    )
    totals = per_site.groupBy(*policy_columns).agg(
        F.sum("triggered").alias("triggered"),
        F.sum("sent").alias("sent"),
        F.count("*").alias("locations"),
    )
    policies = spark.sql("SELECT 1").select(
        *(values.alias(name) for name, values in policy_columns.items())
    )
    return policies.join(totals, list(policy_columns), "left").fillna(0)


def _read_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_requests").select(
        "request_id", "location", "ts", *columns
    )
