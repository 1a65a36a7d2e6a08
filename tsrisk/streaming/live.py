"""Micro-batch processing for the live monitor. Logged decisions and alerts are never revised."""

import logging
from datetime import datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsrisk.functions.messages import format_decision_line
from tsrisk.functions.risk import RISK_LEVELS
from tsrisk.functions.times import hours
from tsrisk.models.serving import Scorer
from tsrisk.operators.alerts import decision_alerts
from tsrisk.operators.decisions import decide, with_trigger
from tsrisk.operators.polls import (
    MAX_READING_AGE_HOURS,
    estimate_max_polls,
    compute_poll_results,
)
from tsrisk.operators.scoring import RISK_COLUMNS
from tsrisk.operators.settings import validate_count
from tsrisk.operators.skew import ROW_WEIGHT_COLUMN
from tsrisk.parallel import run_concurrently
from tsrisk.sinks.documents import report_warning_rows
from tsrisk.sinks.logs import DECISION_LOG_SCHEMA, write_alert_log, write_decision_log
from tsrisk.sinks.state import StateTable
from tsrisk.sinks.tables import overwrite_table
from tsrisk.sources.schemas import SCHEMAS
from tsrisk.sources.tables import create_local_table, create_empty_table
from tsrisk.storage import exists, checkpoint_rows, write_marker
from tsrisk.streaming.batches import BatchAppendTable, get_batch_dir
from tsrisk.streaming.deliveries import Delivery, DeliveryLedger, get_feed_watermark

logger = logging.getLogger(__name__)

DECISION_SCHEMA = """
    location string, region string, ts timestamp_ntz, temp_f double, predicted_demand_mw double, risk_score double,
    risk_level string, threshold double, alert_triggered boolean, alert_sent boolean"""

_POLL_RESULTS_SCHEMA = (
    "location string, ts timestamp_ntz, reading_ts timestamp_ntz, temp_f double"
)
_POLL_DECISIONS_SCHEMA = f"{DECISION_SCHEMA}, reading_ts timestamp_ntz, line_no bigint"
_POLL_PROGRESS_SCHEMA = (
    f"{DECISION_LOG_SCHEMA}, last_sent_ts timestamp_ntz, polls bigint"
)
_POLL_KEYS = ["location", "ts"]


class LiveMonitor:
    """Stateful monitor that tracks the delivery ledger, the readings needed by upcoming polls, and per-site progress."""

    def __init__(
        self,
        scorer: Scorer,
        sites: DataFrame,
        feed_path: str,
        out: str,
        steps: int | None,
        threshold: float | None,
    ):
        self.spark = spark = sites.sparkSession
        self.scorer = scorer
        self.sites = sites
        self.out = out
        self.threshold = threshold
        self.steps = None if steps is None else validate_count(steps, "steps")
        self.ledger = DeliveryLedger(spark, feed_path, out)
        self.decisions = BatchAppendTable(
            spark, f"{out}/decisions", _POLL_DECISIONS_SCHEMA
        )
        self.fresh_readings = StateTable(
            spark, f"{out}/state/fresh_readings", SCHEMAS["temp_readings"]
        )
        self.progress = StateTable(
            spark, f"{out}/state/progress", _POLL_PROGRESS_SCHEMA
        )

    @property
    def is_closed(self) -> bool:
        return exists(self.spark, f"{self.out}/state/_closed")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Finalise the polls between the previous and current watermarks, and backfill any missed earlier polls.

        `batch_df` holds the source file path of each reading in the batch.
        """
        known_deliveries = self.ledger.after(batch_id - 1)
        deliveries = self.ledger.enter(
            batch_id,
            known_deliveries,
            {unquote(file) for (file,) in batch_df.distinct().collect()},
        )
        previous_deliveries = [
            d for d in deliveries if d.batch is not None and d.batch < batch_id
        ]
        # The stream must ignore corrupt files, which can also mask transient errors. This read fails on them instead.
        new_readings = self.ledger.readings(
            [d for d in deliveries if d.batch == batch_id]
        )
        readings = new_readings.unionByName(self.fresh_readings.read(batch_id - 1))
        previous_watermark = get_feed_watermark(known_deliveries)
        watermark = _timestamp_literal(get_feed_watermark(deliveries))
        polls = compute_poll_results(readings, self.sites).where(
            F.col("ts") < watermark
        )
        size_estimates = estimate_max_polls(readings, self.sites)
        if previous_watermark:
            missed_polls = self._missed_polls(
                new_readings, previous_deliveries, previous_watermark, batch_id
            )
            polls = polls.where(
                F.col("ts") >= _timestamp_literal(previous_watermark)
            ).unionByName(missed_polls)
            size_estimates = size_estimates.unionByName(
                missed_polls.select("location", F.lit(1).alias(ROW_WEIGHT_COLUMN))
            )
        fresh_readings = readings.where(
            F.col("ts") >= watermark - hours(MAX_READING_AGE_HOURS)
        )
        run_concurrently(
            self.spark,
            lambda: self._settle(polls, size_estimates, batch_id),
            lambda: self.fresh_readings.write(fresh_readings, batch_id),
            lambda: self._name_unreadable(deliveries),
        )

    def open_tail(self) -> DataFrame:
        """Write and return provisional decisions for pending polls, assuming no more data. None is logged or sent."""
        batch_id = self.fresh_readings.latest_version()
        provisional = self._decided(
            *self._remaining_polls(batch_id), self.progress.read(batch_id)
        )
        return overwrite_table(
            provisional.select(self.decisions.columns),
            f"{self.out}/provisional_decisions",
        )

    def close(self) -> None:
        """Close the feed permanently and finalise the remaining polls. Later files are ignored with a warning."""
        write_marker(self.spark, f"{self.out}/state/_closed")
        batch_id = self.fresh_readings.latest_version()
        if not exists(self.spark, f"{self.out}/state/_settled"):
            self._settle(*self._remaining_polls(batch_id), batch_id + 1)
            write_marker(self.spark, f"{self.out}/state/_settled")
        processed_deliveries = [
            d
            for d in self.ledger.after(batch_id)
            if d.batch is not None or not d.readings
        ]
        for file in self.ledger.unknown_files(processed_deliveries):
            logger.warning(
                "The feed was closed before this delivery was taken in, so it is ignored: %s",
                file,
            )

    def _remaining_polls(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the polls at or after the watermark, and an upper bound on each site's poll count."""
        watermark = _timestamp_literal(get_feed_watermark(self.ledger.after(batch_id)))
        readings = self.fresh_readings.read(batch_id)
        return compute_poll_results(readings, self.sites).where(
            F.col("ts") >= watermark
        ), estimate_max_polls(readings, self.sites)

    def _missed_polls(
        self,
        new_readings: DataFrame,
        previous_deliveries: list[Delivery],
        watermark: datetime,
        batch_id: int,
    ) -> DataFrame:
        """Return the polls before the watermark that had no reading until an out-of-order delivery supplied one.

        Finalised polls are not revised; readings that would have changed them are reported as warnings.
        """
        max_age = timedelta(hours=MAX_READING_AGE_HOURS)
        before_watermark = F.greatest("ts", "received_at") < _timestamp_literal(
            watermark
        )
        late_readings = new_readings.where(
            before_watermark
            & (F.col("received_at") <= F.col("ts") + hours(MAX_READING_AGE_HOURS))
        )
        min_ts, max_ts = late_readings.agg(F.min("ts"), F.max("ts")).first()
        if min_ts is None:
            return create_empty_table(self.spark, _POLL_RESULTS_SCHEMA)

        def ts_between(start: datetime, end: datetime) -> Column:
            return F.col("ts").between(
                _timestamp_literal(start), _timestamp_literal(end)
            )

        previous_readings = self.ledger.readings(
            [
                d
                for d in previous_deliveries
                if d.last_ts and d.last_ts >= min_ts - max_age
            ]
        )
        readings = new_readings.unionByName(previous_readings).where(
            ts_between(min_ts - max_age, max_ts + max_age)
        )
        is_affected = ts_between(min_ts, max_ts + max_age) & (
            F.col("ts") < _timestamp_literal(watermark)
        )
        polls = checkpoint_rows(
            compute_poll_results(readings, self.sites).where(is_affected)
        )
        decisions = self.decisions.read(before=batch_id).where(is_affected)
        changed_polls = polls.join(decisions, _POLL_KEYS, "left_semi").join(
            decisions, polls.columns, "left_anti"
        )
        late_warnings = changed_polls.groupBy("location", "reading_ts").agg(
            F.count("*").alias("polls")
        )
        report_warning_rows(
            late_warnings, self.out, get_batch_dir("readings_too_late", batch_id)
        )
        return polls.join(decisions, _POLL_KEYS, "left_anti")

    def _decided(
        self, polls: DataFrame, size_estimates: DataFrame, progress: DataFrame
    ) -> DataFrame:
        polls_with_region = polls.join(
            self.sites.select("location", "region"), "location", "left"
        ).fillna("", "region")
        polls_with_progress = polls_with_region.join(
            progress.select("location", "polls"), "location", "left"
        )
        series = with_trigger(
            self.scorer.score_series(polls_with_progress, ["ts"], size_estimates),
            self.sites,
            self.threshold,
        )
        if self.steps is not None:
            series = series.numbered("step").where(
                f"coalesce(polls, 0) + step <= {self.steps}"
            )
        return decide(series, progress, progress)

    def _settle(
        self, polls: DataFrame, size_estimates: DataFrame, batch_id: int
    ) -> None:
        progress = self.progress.read(batch_id - 1)
        decisions = self.decisions.append(
            self._decided(polls, size_estimates, progress), batch_id
        )
        alerts = decision_alerts(decisions.where("alert_sent"))
        lines = decisions.withColumn("line", format_decision_line("alert_triggered"))
        run_concurrently(
            self.spark,
            lambda: write_decision_log(
                lines,
                get_batch_dir(f"{self.out}/logs/decisions", batch_id),
                "overwrite",
            ),
            lambda: write_alert_log(
                alerts, get_batch_dir(f"{self.out}/logs/alerts", batch_id), "overwrite"
            ),
            lambda: self.progress.write(
                _update_progress(progress, decisions), batch_id
            ),
        )

    def _name_unreadable(self, deliveries: list[Delivery]) -> None:
        if files := [(d.file,) for d in deliveries if not d.readable]:
            report_warning_rows(
                create_local_table(self.spark, files, "file string"),
                self.out,
                "unreadable_deliveries",
            )


def _timestamp_literal(timestamp: datetime | None) -> Column:
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def _update_progress(progress: DataFrame, decisions: DataFrame) -> DataFrame:
    # Format only each site's last log line. Keeping strings out of the aggregation buffer lets Spark avoid a sort.
    levels = F.lit(list(RISK_LEVELS))
    encoded = decisions.withColumn(
        "risk_level", F.array_position(levels, F.col("risk_level")).cast("int")
    )
    latest = encoded.groupBy("location").agg(
        *(
            F.max_by(name, "line_no").alias(name)
            for name in ("ts", "temp_f", *RISK_COLUMNS, "alert_triggered")
        ),
        F.max("line_no").alias("line_no"),
        F.expr("max(IF(alert_sent, ts, NULL)) AS last_sent_ts"),
        F.count("*").alias("polls"),
    )
    decoded = latest.withColumn("risk_level", F.element_at(levels, F.col("risk_level")))
    updates = decoded.withColumn(
        "line", format_decision_line("alert_triggered")
    ).select(progress.columns)
    return (
        progress.unionByName(updates)
        .groupBy("location")
        .agg(
            *(F.max(name).alias(name) for name in ("line_no", "last_sent_ts")),
            F.max_by("line", "line_no").alias("line"),
            F.sum("polls").alias("polls"),
        )
    )
