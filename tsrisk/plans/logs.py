"""Parse, deduplicate and reconcile the text logs written by earlier monitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrisk.functions.messages import has_text
from tsrisk.operators.recent import distinct_lines
from tsrisk.operators.series import Series
from tsrisk.sinks.documents import quarantine
from tsrisk.sources.logs import parse_alerts, parse_decisions
from tsrisk.sources.tables import read_table
from tsrisk.storage import resolve_output_dir


def parse_decision_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse decision log lines into typed rows, quarantining malformed lines that are not blank."""
    parsed_df = parse_decisions(read_table(spark, data_dir, "log_lines"))
    return _quarantine_malformed_lines(
        parsed_df, resolve_output_dir(spark, out_dir), "decision_lines"
    )


def parse_alert_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse alert log lines into typed rows, quarantining malformed lines that are not blank."""
    parsed_df = parse_alerts(read_table(spark, data_dir, "log_lines"))
    return _quarantine_malformed_lines(
        parsed_df, resolve_output_dir(spark, out_dir), "alert_lines"
    )


def log_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each log's lines and number them in order of first occurrence."""
    log_lines = read_table(spark, data_dir, "log_lines")
    log_series = Series.of(
        distinct_lines(log_lines),
        ["location", "log_name"],
        ["first_line_id"],
        sized_by=log_lines,
    )
    numbered_df = log_series.numbered("position").to_frame()
    return numbered_df.select(
        "location", "log_name", "position", "line", "first_line_id", "copies"
    )


def log_alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triggered decisions with and without a logged alert, and unmatched alerts, per site and day."""
    log_lines = read_table(spark, data_dir, "log_lines")
    triggered_df = (
        parse_decisions(log_lines)
        .where("alert_triggered")
        .selectExpr("location", "ts", "true AS is_decision")
    )
    events = triggered_df.unionByName(
        parse_alerts(log_lines).selectExpr("location", "ts", "false AS is_decision")
    )
    event_flags = (
        events.where("ts IS NOT NULL")
        .groupBy("location", "ts")
        .agg(
            F.expr("bool_or(is_decision) AS decided"),
            F.expr("bool_or(NOT is_decision) AS alerted"),
        )
    )
    return event_flags.groupBy("location", F.expr("date(ts) AS day")).agg(
        F.expr("count_if(decided AND alerted) AS delivered"),
        F.expr("count_if(NOT alerted) AS not_sent"),
        F.expr("count_if(NOT decided) AS unexplained"),
    )


def _quarantine_malformed_lines(
    parsed_df: DataFrame, out_dir: str, name: str
) -> DataFrame:
    quarantine(
        parsed_df.where(F.col("ts").isNull() & has_text("line")).select(
            "line_id", "location", "line"
        ),
        out_dir,
        name,
    )
    return parsed_df.where("ts IS NOT NULL").drop("line")
