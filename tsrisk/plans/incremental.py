"""Incrementally upsert batches of new and late-arriving readings into the combined table.

Raw readings are stored in a ledger partitioned by day and batch. Each daily partition of the combined table is
rebuilt from the ledger rather than from its own contents, so a merge interrupted at any point is safe to rerun.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrisk.functions.numbers import finite_or_null
from tsrisk.functions.times import calendar
from tsrisk.operators.alignment import (
    COMBINED_CALENDAR,
    HOUR_START,
    align,
    dealt_by_hour,
    hourly_demands,
    hourly_temperatures,
)
from tsrisk.operators.cleaning import DEMAND_FEED, TEMPERATURE_FEED, Feed
from tsrisk.parallel import run_concurrently
from tsrisk.sinks.tables import (
    collect_periods,
    read_period_partitions,
    overwrite_partitions,
    overwrite_table,
    with_period,
)
from tsrisk.sources.ranges import parse_utc_timestamp
from tsrisk.sources.schemas import SCHEMAS
from tsrisk.sources.tables import create_empty_table, read_tables
from tsrisk.storage import resolve_output_dir, checkpoint_rows

MERGED_SCHEMA = """
    location string, ts timestamp_ntz, temp_f double, temp_c double, region string, region_source string,
    demand_mw double, hour int, day_of_week int, month int, is_weekend boolean, week_of_year int, day_of_year int,
    action string, batch int"""


def combined_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_until: str = "2025-09-01 00:00:00",
) -> DataFrame:
    """Load the readings received before a cut-off, upsert the rest and return each hourly row with its merge action."""
    temperatures, demands, sites = read_tables(
        spark, data_dir, TEMPERATURE_FEED.table, DEMAND_FEED.table, "sites"
    )
    output_root = resolve_output_dir(spark, out_dir)
    is_initial_load = F.col("received_at") < parse_utc_timestamp(first_load_until)
    for batch_id, batch_filter in enumerate([is_initial_load, ~is_initial_load]):
        merge_readings(
            temperatures.where(batch_filter),
            demands.where(batch_filter),
            sites,
            output_root,
            batch_id,
        )
    return read_merged(spark, output_root).selectExpr(
        "location",
        "ts",
        "region",
        "temp_f",
        "demand_mw",
        "IF(batch = 1, action, 'kept') AS action",
    )


def merge_readings(
    temperatures: DataFrame,
    demands: DataFrame,
    sites: DataFrame,
    out_dir: str,
    batch_id: int,
) -> list[str]:
    """Merge a batch of raw readings into the table under `out_dir` and return the days that were rewritten.

    Each row in those partitions records the `batch` and its `action`: `inserted`, `updated` if a reading from the
    batch contributes to the row's values, or `kept`.
    """
    spark = sites.sparkSession
    temperatures, demands = (
        readings.where("ts IS NOT NULL") for readings in (temperatures, demands)
    )

    def write_ledger(readings: DataFrame, feed: Feed) -> None:
        entries = with_period(readings, "day").withColumn("batch", F.lit(batch_id))
        overwrite_partitions(entries, f"{out_dir}/ledger/{feed.name}", "day", "batch")

    def read_ledger(feed: Feed, days: list[str]) -> DataFrame:
        return read_period_partitions(
            spark,
            f"{out_dir}/ledger/{feed.name}",
            f"{SCHEMAS[feed.table]}, batch int",
            "day",
            days,
        )

    affected_days, *_ = run_concurrently(
        spark,
        lambda: collect_periods(
            temperatures.select("ts").union(demands.select("ts")), "day"
        ),
        lambda: write_ledger(temperatures, TEMPERATURE_FEED),
        lambda: write_ledger(demands, DEMAND_FEED),
    )
    hourly_df = checkpoint_rows(
        _build_merged_hours(
            read_ledger(TEMPERATURE_FEED, affected_days),
            read_ledger(DEMAND_FEED, affected_days),
            sites,
            batch_id,
        )
    )
    daily_flags = hourly_df.groupBy("day").agg(
        F.bool_or("changed").alias("changed"), F.bool_or("remains").alias("remains")
    )
    changed_days = dict(
        daily_flags.where("changed").selectExpr("string(day)", "remains").collect()
    )
    empty_df = create_empty_table(spark, MERGED_SCHEMA)
    output_df = hourly_df.where(
        F.col("remains") & F.col("day").cast("string").isin(list(changed_days))
    )
    overwrite_partitions(
        output_df.select(*empty_df.columns, "day"), f"{out_dir}/combined_by_day", "day"
    )
    # Dynamic partition overwrite skips days with no remaining rows, so clear those partitions explicitly.
    for day, has_rows in changed_days.items():
        if not has_rows:
            overwrite_table(empty_df, f"{out_dir}/combined_by_day/day={day}")
    return sorted(changed_days)


def read_merged(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_period_partitions(
        spark, f"{out_dir}/combined_by_day", MERGED_SCHEMA, "day"
    )


def _build_merged_hours(
    temperatures: DataFrame, demands: DataFrame, sites: DataFrame, batch_id: int
) -> DataFrame:
    """Build the combined hourly rows with the batch's merge `action` and the `changed` and `remains` flags."""
    temperatures = temperatures.withColumn("temp_c", finite_or_null("temp_c"))
    deduped_temperatures = _get_first_readings(
        temperatures, TEMPERATURE_FEED, batch_id, "temp_c", "source"
    )
    deduped_demands = _get_first_readings(
        demands, DEMAND_FEED, batch_id, "region_source", "source"
    )
    aligned_df = align(
        hourly_temperatures(
            deduped_temperatures, _build_hourly_change_flags(TEMPERATURE_FEED)
        ),
        hourly_demands(deduped_demands, _build_hourly_change_flags(DEMAND_FEED)),
        sites,
    )
    classified_df = aligned_df.drop("readings", "source").selectExpr(
        "* EXCEPT (temperature, demand)",
        "temperature.existed AND demand.existed AS existed",
        "temp_f IS NOT NULL AND demand_mw IS NOT NULL AS remains",
        "(temperature.touched OR demand.touched) AND (existed OR remains) AS changed",
        """CASE WHEN NOT existed THEN 'inserted' WHEN temperature.counts OR demand.counts THEN 'updated'
                ELSE 'kept' END AS action""",
        f"{batch_id} AS batch",
    )
    return with_period(
        classified_df.withColumns(calendar("ts", *COMBINED_CALENDAR)), "day"
    )


def _get_first_readings(
    ledger: DataFrame, feed: Feed, batch_id: int, *columns: str
) -> DataFrame:
    """Deduplicate to the first reading per series and timestamp, setting its values to null if it is invalid.

    `is_new` is true if the reading came from this batch. `existed` is true if the first reading from the other batches
    is valid.
    """
    is_valid = feed.is_valid()
    existing_reading_id = F.when(F.col("batch") != batch_id, F.col("reading_id"))
    return (
        dealt_by_hour(ledger, feed.key)
        .groupBy(feed.key, HOUR_START, "ts")
        .agg(
            *(
                F.min_by(F.when(is_valid, F.col(name)), "reading_id").alias(name)
                for name in (feed.measure, *columns)
            ),
            F.min_by(is_valid, existing_reading_id).alias("existed"),
            (~F.min("reading_id").eqNullSafe(F.min(existing_reading_id))).alias(
                "is_new"
            ),
        )
    )


def _build_hourly_change_flags(feed: Feed) -> Column:
    """Build a struct of change flags aggregated over an hour's readings.

    `existed` means the hour has a valid reading without this batch, `touched` that it has a new reading from the batch,
    and `counts` that a new reading contributes to its value.
    """
    return F.struct(
        F.expr("count_if(existed) > 0 AS existed"),
        F.expr("bool_or(is_new) AS touched"),
        F.expr(f"bool_or(is_new AND {feed.measure} IS NOT NULL) AS counts"),
    ).alias(feed.name)
