"""Determine which reading a live monitor would return at each poll."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsrisk.functions.columns import evaluate_each_once
from tsrisk.functions.numbers import is_finite
from tsrisk.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
)
from tsrisk.operators.cleaning import deduplicate_by_arrival
from tsrisk.operators.history import SITE_KEYS
from tsrisk.operators.settings import DEFAULT_POLL_SECONDS
from tsrisk.operators.skew import (
    ROW_WEIGHT_COLUMN,
    join_lookup,
    repartition_for_expansion,
    find_skewed_keys,
)

MAX_READING_AGE_HOURS = 1


def compute_poll_results(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one row per site and poll (`ts`) that finds a temperature, with its `reading_ts` and `temp_f`.

    A site polls at every multiple of its `poll_seconds` since the epoch, or at the default rate if unconfigured.
    Each poll takes the last hour's readings received so far, applies the standard cleaning and returns the latest.

    Each reading is mapped to the range of polls in which it survives deduplication by timestamp. Only the latest
    reading per range is exploded into polls, so a site that reports every millisecond produces no more exploded rows
    than one that reports once per poll.

    The readings are shuffled once, by site, and the result keeps that partitioning. Skewed sites are first
    pre-aggregated across the cluster to one reading per poll.
    """
    visible_readings = _get_visible_readings(readings, sites)
    if skewed := find_skewed_keys(readings, SITE_KEYS):
        skewed_sites = F.broadcast(skewed.sizes.select(*SITE_KEYS))
        # Later polls get lower ids, so none of these rows supersedes another in the second pass.
        preaggregated = _get_latest_reading_per_poll(
            visible_readings.join(skewed_sites, "location", "left_semi")
        ).selectExpr(
            "* EXCEPT (poll)",
            "-poll AS reading_id",
            "poll AS first_poll",
            "poll AS last_poll",
        )
        visible_readings = visible_readings.join(
            skewed_sites, "location", "left_anti"
        ).unionByName(preaggregated)
    latest = _get_latest_reading_per_poll(
        repartition_for_expansion(visible_readings, SITE_KEYS, sized_by=readings)
    )
    return latest.select(
        "location",
        from_epoch_micros("poll").alias("ts"),
        F.col("ts").alias("reading_ts"),
        "temp_f",
    )


def estimate_max_polls(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Return an upper bound on each site's row count in `compute_poll_results`, for sizing downstream work."""
    summed_polls = "sum((last_poll - first_poll) DIV period + 1)"
    polls_in_span = "(max(last_poll) - min(first_poll)) DIV min(period) + 1"
    upper_bound = F.expr(f"least({summed_polls}, {polls_in_span})")
    return (
        _get_visible_readings(readings, sites)
        .groupBy(*SITE_KEYS)
        .agg(upper_bound.alias(ROW_WEIGHT_COLUMN))
    )


def _get_visible_readings(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """The readings that any poll can see, with the first and last such poll."""
    period = f"bigint(IF(poll_seconds > 0, poll_seconds, {DEFAULT_POLL_SECONDS})) * {MICROS_PER_SECOND} AS period"
    time_columns = evaluate_each_once(
        measured=epoch_micros("ts"),
        visible=epoch_micros(F.greatest("ts", "received_at")),
    )
    with_settings = join_lookup(
        readings.where("ts IS NOT NULL"),
        sites.select("location", "poll_seconds"),
        SITE_KEYS,
        "left",
    )
    with_times = with_settings.select("*", F.expr(period), time_columns)
    expires_at = f"(measured + {MAX_READING_AGE_HOURS * MICROS_PER_HOUR})"
    return with_times.selectExpr(
        "location",
        "ts",
        "reading_id",
        "temp_f",
        "period",
        "visible + pmod(-visible, period) AS first_poll",
        f"{expires_at} - pmod({expires_at}, period) AS last_poll",
    ).where("first_poll <= last_poll")


def _get_latest_reading_per_poll(visible_readings: DataFrame) -> DataFrame:
    # Deduplication bounds the rows per location and timestamp to one for each poll in an hour.
    candidates = deduplicate_by_arrival(
        visible_readings, ["location", "ts", "first_poll"], ["reading_id"]
    )
    lower_id_window = (
        Window.partitionBy("location", "ts")
        .orderBy("reading_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_active_poll = F.least(
        "last_poll", F.min("first_poll").over(lower_id_window) - F.col("period")
    )
    active = candidates.withColumn("last_poll", last_active_poll).where(
        "first_poll <= last_poll"
    )

    latest_aggs = [F.max("ts").alias("ts"), F.max_by("temp_f", "ts").alias("temp_f")]
    ranges = (
        active.where(is_finite("temp_f"))
        .groupBy("location", "first_poll", "last_poll", "period")
        .agg(*latest_aggs)
    )
    polls = ranges.withColumn(
        "poll", F.expr("explode(sequence(first_poll, last_poll, period))")
    )
    return polls.groupBy("location", "poll", "period").agg(*latest_aggs)
