"""Exact percentiles of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsrisk.operators.series import Series, with_global_row_number

# The percentiles stored with a model, and those shown in the analysis report.
THRESHOLD_PERCENTS = (50, 60, 70, 75, 80, 85, 90, 95, 99)
REPORT_PERCENTS = (70, 85, 95)

_DEMAND_RANGE_NAMES = {"lowest": "demand_min", "highest": "demand_max"}


def percentile_names(percents: Sequence[int]) -> list[str]:
    return [f"p{percent}" for percent in percents]


def compute_exact_percentiles(
    series: Series, column: str, percents: Sequence[int]
) -> DataFrame:
    """Compute `row_count`, a linearly interpolated `p<percent>` for each percent, `lowest` and `highest` per key.

    Spark's `percentile` holds all of a group's distinct values in the memory of one task. This avoids that by
    ranking the values and interpolating between the two nearest ranks. Positions use integer arithmetic, so a
    percentile that falls on a rank returns exactly that value.
    """
    return (
        series.sorted_by(column)
        .numbered("_rank", "_count")
        .aggregate(*_build_percentile_aggregates(column, percents))
    )


def compute_demand_thresholds(series: Series) -> DataFrame:
    """Compute the demand percentiles stored with a model, plus `demand_min` and `demand_max`."""
    return compute_exact_percentiles(
        series, "demand_mw", THRESHOLD_PERCENTS
    ).withColumnsRenamed(_DEMAND_RANGE_NAMES)


def compute_pooled_demand_thresholds(df: DataFrame) -> DataFrame:
    """Compute one row of demand thresholds over all rows. Only the demand column is shuffled, and only once."""
    ranked = with_global_row_number(
        df.select("demand_mw"), ["demand_mw"], "_rank", "_count"
    )
    return ranked.agg(
        *_build_percentile_aggregates("demand_mw", THRESHOLD_PERCENTS)
    ).withColumnsRenamed(_DEMAND_RANGE_NAMES)


def _build_percentile_aggregates(column: str, percents: Sequence[int]) -> list[Column]:
    def build_percentile_sql(percent: int) -> str:
        scaled_index = f"(_count - 1) * {percent}"
        lower = f"max(IF(_rank = {scaled_index} div 100 + 1, {column}, NULL))"
        upper = f"max(IF(_rank = ({scaled_index} + 99) div 100 + 1, {column}, NULL))"
        return f"{lower} + ({upper} - {lower}) * ((count(*) - 1) * {percent} % 100 / 100) AS p{percent}"

    return [
        F.count("*").alias("row_count"),
        *(F.expr(build_percentile_sql(percent)) for percent in percents),
        F.min(column).alias("lowest"),
        F.max(column).alias("highest"),
    ]
