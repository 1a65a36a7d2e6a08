"""The risk curve, which maps demand to a score from 0 to 100 using a site's demand percentiles."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tsrisk.functions.columns import ColumnOrName, as_column

# Risk curve breakpoints: the score at each demand percentile, and the default MW for a missing percentile.
BREAK_POINT_SCORES = {"p50": 30, "p75": 60, "p90": 80, "p95": 90}
DEFAULT_BREAK_POINTS = {"p50": 10000.0, "p75": 15000.0, "p90": 20000.0, "p95": 25000.0}

RISK_LEVELS = ("unknown", "normal", "elevated", "high", "critical")

# Minimum score for each risk level.
ELEVATED_THRESHOLD = 50
HIGH_THRESHOLD = 70
CRITICAL_THRESHOLD = 85


def break_points() -> dict[str, Column]:
    """Return the `p50`, `p75`, `p90` and `p95` columns, replacing null or zero with the default."""
    return {
        name: F.expr(f"IF({name} <> 0, {name}, {default}D)")
        for name, default in DEFAULT_BREAK_POINTS.items()
    }


def risk_score(demand_col: str) -> Column:
    """Compute the unrounded risk score for `demand_col`. Requires the columns from `break_points()`.

    Scores are linearly interpolated between breakpoints. Above the last one, each 2% of excess demand adds a point.
    """
    when_clauses = " ".join(
        f"WHEN {demand_col} < {upper} THEN {low} + {high - low} * ({demand_col} - {lower}) / ({upper} - {lower})"
        for (lower, low), (upper, high) in pairwise(BREAK_POINT_SCORES.items())
    )
    return F.expr(
        f"CASE WHEN {demand_col} < p50 THEN IF(p50 < 0, 0, greatest(0, 30 * {demand_col} / p50)) {when_clauses} "
        f"WHEN {demand_col} IS NOT NULL THEN least(100, 90 + 50 * ({demand_col} - p95) / greatest(p95, 1)) END"
    )


def risk_level(score: ColumnOrName) -> Column:
    """Classify a score as `normal`, `elevated`, `high` or `critical`, or as `unknown` if it is null."""
    score = as_column(score)
    return (
        F.when(score.isNull(), "unknown")
        .when(score < ELEVATED_THRESHOLD, "normal")
        .otherwise(label_by_severity(score, ("elevated", "high", "critical")))
    )


def label_by_severity(score: ColumnOrName, labels: Sequence[str]) -> Column:
    """Map a score to one of three `labels`, ordered by severity: below high, high and critical."""
    score = as_column(score)
    lowest, high, critical = labels
    return (
        F.when(score >= CRITICAL_THRESHOLD, critical)
        .when(score >= HIGH_THRESHOLD, high)
        .otherwise(lowest)
    )


def alert_level(score: ColumnOrName) -> Column:
    return label_by_severity(score, ("ELEVATED", "HIGH", "CRITICAL"))
