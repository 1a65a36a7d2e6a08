"""Deduplicate and validate the raw feeds.

Deduplication runs before validation and keeps the first arrival for each series and timestamp. If that reading has
no valid value, the timestamp is dropped even if a valid duplicate arrived later.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsrisk.functions.numbers import finite_or_null, is_finite
from tsrisk.functions.times import hours


@dataclass(frozen=True)
class Feed:
    """A raw feed definition: its source table, series key column and required measure column."""

    name: str
    table: str
    key: str
    measure: str
    positive_only: bool

    def is_valid(self) -> Column:
        finite = is_finite(self.measure)
        return finite & (F.col(self.measure) > 0) if self.positive_only else finite


TEMPERATURE_FEED = Feed(
    "temperature", "temp_readings", "location", "temp_f", positive_only=False
)
DEMAND_FEED = Feed(
    "demand", "demand_readings", "region", "demand_mw", positive_only=True
)


def deduplicate_by_arrival(
    df: DataFrame, keys: Sequence[str], arrival_columns: Sequence[str]
) -> DataFrame:
    """Keep the first row to arrive for each key. Rows that tie on `arrival_columns` must be exact duplicates.

    Both code paths deduplicate before the shuffle, regardless of the number of duplicates. A single numeric arrival
    column uses an aggregation, which avoids a sort as long as only the keys are strings (see `operators.labels`).
    Ordering by multiple columns always requires a sort, so a window ranking is cheaper in that case.
    """
    if len(arrival_columns) > 1:
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy(*arrival_columns)
        )
        return df.withColumn("_place", row_number).where("_place = 1").drop("_place")
    first_values = [
        F.min_by(name, *arrival_columns).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*first_values)


def first_readings(readings: DataFrame, feed: Feed) -> DataFrame:
    """Return the first reading for each series and timestamp, whether or not it is valid."""
    return deduplicate_by_arrival(
        readings.where("ts IS NOT NULL"), [feed.key, "ts"], ["reading_id"]
    )


def clean_temperatures(readings: DataFrame) -> DataFrame:
    valid_df = first_readings(readings, TEMPERATURE_FEED).where(
        TEMPERATURE_FEED.is_valid()
    )
    return valid_df.select(
        "location",
        "ts",
        "reading_id",
        "temp_f",
        finite_or_null("temp_c").alias("temp_c"),
        "source",
    )


def clean_demands(readings: DataFrame) -> DataFrame:
    valid_df = first_readings(readings, DEMAND_FEED).where(DEMAND_FEED.is_valid())
    return valid_df.select(
        "region", "ts", "reading_id", "demand_mw", "region_source", "source"
    )


def is_on_time(late_after_hours: int) -> Column:
    """Check that a reading has an event time and was received at most `late_after_hours` after it. Never null."""
    return F.coalesce(
        F.col("received_at") <= F.col("ts") + hours(late_after_hours), F.lit(False)
    )


def audit_cleaning_rules(readings: DataFrame, feed: Feed) -> DataFrame:
    """Count, per series, the raw rows dropped by each cleaning rule and the valid values lost to deduplication."""
    timestamp_stats = readings.groupBy(F.col(feed.key).alias("series"), "ts").agg(
        F.count("*").alias("copies"),
        F.min_by(is_finite(feed.measure), "reading_id").alias("first_is_finite"),
        F.min_by(feed.is_valid(), "reading_id").alias("first_is_valid"),
        F.bool_or(feed.is_valid()).alias("any_is_valid"),
    )
    counts = timestamp_stats.groupBy("series").agg(
        F.expr("sum(copies) AS raw_rows"),
        F.expr("sum(IF(ts IS NULL, copies, 0)) AS no_time"),
        F.expr("sum(IF(ts IS NULL, 0, copies - 1)) AS repeats"),
        F.expr("count(ts) FILTER (WHERE first_is_finite IS NOT TRUE) AS no_value"),
        F.expr(
            "count(ts) FILTER (WHERE first_is_finite AND NOT first_is_valid) AS not_positive"
        ),
        F.expr("count(ts) FILTER (WHERE first_is_valid) AS kept"),
        F.expr(
            "count(ts) FILTER (WHERE any_is_valid AND first_is_valid IS NOT TRUE) AS lost_good"
        ),
    )
    return counts.select(F.lit(feed.name).alias("feed"), "*")
