"""Templates and formatters for operator-facing log lines, alerts, findings and warnings."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from tsrisk.functions.columns import ColumnOrName, as_column
from tsrisk.functions.numbers import format_decimal, thousands_text
from tsrisk.functions.times import minute_text

# Message templates. Logs written by earlier monitors also use the DECISION_LINE and ALERT_LINE formats.
DECISION_LINE = (
    "[{time}] {flag} | temp={temp}°F | demand≈{demand}MW | risk={risk} | level={level}"
)
ALERT_LINE = (
    "[{time} UTC] [ALERT] | {place} / GRID {region} | Temp={temp}°F | Demand={demand} MW | "
    "Risk={risk}/100 (threshold={threshold}) | {message}"
)
ALERT_MESSAGE = (
    "Grid strain risk is {level} at {risk}/100. Demand forecast ({demand} MW) exceeds threshold. "
    "Grid operators should prepare demand response measures."
)
FINDING = (
    "Every 10°F increase in temperature correlates with a {percent}% {direction} in electricity demand "
    "(Pearson r = {r}, {delay}, n = {hours} hours)."
)
SIGN_WARNING = (
    "UNEXPECTED CORRELATION SIGN: r = {r}. Demand should rise with temperature where cooling drives the load; "
    "check that both series come from consistent sources before quoting the finding."
)
SOURCE_MISMATCH = (
    "DATA SOURCE MISMATCH: temperature is {temperature_kind} ({temperature_source}) but demand is "
    "{demand_kind} ({demand_source}). Correlation and model results may not reflect a genuine physical "
    "relationship. Force both sources to simulate or use both real sources before trusting results."
)
CHAT_MARKERS = ("🟡", "🟠", "🔴")
CHAT_SUMMARY = "{marker} *RISK ALERT* — {location} / GRID {region}"
CHAT_HEADER = "{marker} RISK ALERT — {location}"
CHAT_FIELDS = (
    "*Time (UTC):*\n{time} UTC",
    "*Region:*\nGRID {region}",
    "*Temperature:*\n{temp}°F",
    "*Demand:*\n{demand} MW",
    "*Risk Score:*\n{risk} / 100",
    "*Threshold:*\n{threshold}",
)
CHAT_ACTION = "*Action:* {message}"


def format_template(template: str, **values: ColumnOrName) -> Column:
    """Substitute each `{field}` from `values`, defaulting to the column of that name. Return null if any is null."""
    parts: list[ColumnOrName] = []
    for literal, field, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field:
            parts.append(values.get(field, field))
    return F.concat(*parts)


def format_decision_line(triggered: ColumnOrName) -> Column:
    """Format a scored row as a decision log line."""
    return format_template(
        DECISION_LINE,
        time=minute_text("ts"),
        flag=F.when(as_column(triggered), "ALERT").otherwise("ok"),
        temp=format_decimal("temp_f", 1),
        demand=thousands_text("predicted_demand_mw"),
        risk=format_decimal("risk_score", 1),
        level="risk_level",
    )


def format_alert_fields() -> dict[str, Column]:
    """Return an alert's formatted timestamp and numeric values, keyed by template field."""
    return {
        "time": minute_text("ts"),
        "temp": format_decimal("temp_f", 1),
        "demand": thousands_text("demand_mw"),
        "risk": format_decimal("risk_score", 1),
        "threshold": format_decimal("threshold", 1),
    }


def has_text(line: ColumnOrName) -> Column:
    """Check whether the line contains any character other than Unicode whitespace."""
    return as_column(line).rlike(r"\P{IsWhite_Space}")


def reads_as_alert(line: ColumnOrName) -> Column:
    """Flag a possibly malformed log line for highlighting if it has `ALERT` and no `ok` in its first 30 characters."""
    line = as_column(line)
    return line.contains("ALERT") & ~line.substr(1, 30).contains("ok")
