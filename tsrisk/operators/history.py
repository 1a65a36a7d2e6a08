"""Filtering, ordering and data quality checks for the stored hourly history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsrisk.functions.numbers import finite_or_null, is_finite
from tsrisk.functions.times import floor_hour
from tsrisk.operators.cleaning import deduplicate_by_arrival
from tsrisk.operators.series import Series

SITE_KEYS = ("location",)
TIME_ORDER = ("ts", "row_id")


def usable_rows(history: DataFrame) -> DataFrame:
    """Return the rows with a finite temperature and demand. Duplicate hours are not removed."""
    return history.where(_is_usable())


def count_usable_rows(history: DataFrame) -> DataFrame:
    """Count `usable_rows` per site, including sites that have only unusable rows."""
    return history.groupBy("location").agg(
        F.count_if(_is_usable()).alias("usable_rows")
    )


def build_site_series(history: DataFrame, *extra_columns: str) -> Series:
    """Build a `Series` of usable rows, keyed by site and ordered by time."""
    usable_df = usable_rows(history).select(
        "row_id", "location", "ts", "temp_f", "demand_mw", *extra_columns
    )
    return Series.of(usable_df, SITE_KEYS, TIME_ORDER, sized_by=history)


def deduplicate_by_timestamp(df: DataFrame) -> DataFrame:
    """Keep the first stored row for each site and timestamp."""
    return deduplicate_by_arrival(df, ["location", "ts"], ["row_id"])


def summarise_history(history: DataFrame) -> DataFrame:
    """Compute total and incomplete row counts and time, temperature and demand ranges, per site and overall."""
    cleaned = history.withColumns(
        {name: finite_or_null(name) for name in ("temp_f", "demand_mw")}
    )
    metrics = {
        "row_count": (F.sum, F.lit(1)),
        "incomplete_rows": (F.sum, F.expr("int(temp_f IS NULL OR demand_mw IS NULL)")),
        "first_ts": (F.min, "ts"),
        "last_ts": (F.max, "ts"),
        "temp_min": (F.min, "temp_f"),
        "temp_max": (F.max, "temp_f"),
        "demand_min": (F.min, "demand_mw"),
        "demand_max": (F.max, "demand_mw"),
    }
    per_site = cleaned.groupBy("location").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in metrics.items())
    )
    overall = per_site.agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in metrics.items())
    )
    return per_site.selectExpr("'site' AS scope", "*").unionByName(
        overall.fillna(0, ["row_count", "incomplete_rows"]).selectExpr(
            "'all' AS scope", "'' AS location", "*"
        )
    )


def find_gaps(history: DataFrame) -> DataFrame:
    """The runs of missing hours between each site's first and last usable hour."""
    # A site's distinct hours are bounded by its date range, so this window is safe even for skewed sites.
    hours = (
        usable_rows(history).select("location", floor_hour("ts").alias("ts")).distinct()
    )
    lagged = hours.withColumn(
        "previous", F.lag("ts").over(Window.partitionBy("location").orderBy("ts"))
    )
    return lagged.where("ts > previous + INTERVAL 1 HOUR").selectExpr(
        "location",
        "previous + INTERVAL 1 HOUR AS gap_start",
        "ts - INTERVAL 1 HOUR AS gap_end",
        "(ts - previous) div INTERVAL 1 HOUR - 1 AS missing_hours",
    )


def _is_usable() -> Column:
    return is_finite("temp_f") & is_finite("demand_mw")
