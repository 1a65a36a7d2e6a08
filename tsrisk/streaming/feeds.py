"""Streaming jobs that ingest, clean and align readings."""

from collections import defaultdict
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrisk.functions.times import floor_hour
from tsrisk.operators.alignment import align
from tsrisk.operators.cleaning import (
    DEMAND_FEED,
    TEMPERATURE_FEED,
    Feed,
    deduplicate_by_arrival,
    first_readings,
    is_on_time,
)
from tsrisk.parallel import run_concurrently
from tsrisk.sinks.documents import quarantine
from tsrisk.sinks.tables import (
    collect_periods,
    read_period_partitions,
    overwrite_partitioned_table,
    overwrite_partitions,
    with_period,
)
from tsrisk.sources.ranges import parse_utc_timestamp
from tsrisk.sources.schemas import SCHEMAS
from tsrisk.sources.tables import read_tables
from tsrisk.sources.temperature import (
    parse_archive_pairs,
    get_archive_temperatures,
    parse_archive,
)
from tsrisk.storage import cached, exists, resolve_output_dir, write_marker
from tsrisk.streaming.batches import (
    CATCH_UP_TRIGGER,
    BatchAppendTable,
    TriggerConfig,
    DeduplicatedTable,
    get_batch_dir,
    run_batches,
    read_table_stream,
)

LATE_AFTER_HOURS = 2

_TEMPERATURES_SCHEMA = "location string, ts timestamp_ntz, temp_f double, temp_c double, response_id bigint"
_LEDGER_SCHEMA = (
    "response_id bigint, location string, status string, pairs bigint, new_rows bigint"
)
_READINGS_SCHEMA = "location string, ts timestamp_ntz, reading_id bigint, temp_f double"
_MEASUREMENTS_SCHEMA = "feed string, series string, ts timestamp_ntz, value double"
_ALIGNED_SCHEMA = """
    location string, ts timestamp_ntz, region string, temp_f double, temp_count bigint, demand_mw double,
    demand_count bigint"""


def stream_ingest_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Ingest weather archive responses into the temperature table; return each response's status and row counts.

    Unreadable responses are quarantined and empty ones are skipped without stopping the stream.
    """
    out = resolve_output_dir(spark, out_dir)
    temperature_table = DeduplicatedTable(
        spark,
        f"{out}/temperature",
        _TEMPERATURES_SCHEMA,
        ["location", "ts"],
        period="month",
    )
    ledger_table = BatchAppendTable(spark, f"{out}/ledger", _LEDGER_SCHEMA)

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        with cached(parse_archive(responses)) as parsed, cached(
            parse_archive_pairs(parsed)
        ) as pairs:
            unreadable = parsed.where("NOT readable").select(
                "response_id", "location", "body"
            )
            new_rows, _ = run_concurrently(
                spark,
                lambda: temperature_table.append_new(
                    get_archive_temperatures(pairs), batch_id
                ),
                lambda: quarantine(
                    unreadable, out, get_batch_dir("weather_responses", batch_id)
                ),
            )
            entries = parsed.select("response_id", "location", "readable")
            for count_col, df in (("pairs", pairs), ("new_rows", new_rows)):
                entries = entries.join(
                    df.groupBy("response_id").agg(F.count("*").alias(count_col)),
                    "response_id",
                    "left",
                )
            status = F.expr(
                "CASE WHEN NOT readable THEN 'quarantined' WHEN pairs = 0 THEN 'empty' ELSE 'ok' END"
            )
            ledger_table.append(
                entries.fillna(0).withColumn("status", status), batch_id
            )

    run_batches(
        read_table_stream(spark, data_dir, "weather_responses", pace),
        process_batch,
        out,
        pace,
    )
    return ledger_table.read()


def stream_clean_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    late_after_hours: int = LATE_AFTER_HOURS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append valid, deduplicated temperature readings to a table; store late and null-timestamp ones separately.

    Lateness is based on a reading's own event and arrival times, not a watermark, so batch boundaries don't matter.
    """
    out = resolve_output_dir(spark, out_dir)
    dedup_table = DeduplicatedTable(
        spark, f"{out}/first_readings", _READINGS_SCHEMA, ["location", "ts"]
    )
    clean_table = BatchAppendTable(spark, f"{out}/clean_readings", _READINGS_SCHEMA)
    late_table = BatchAppendTable(
        spark, f"{out}/late_readings", SCHEMAS["temp_readings"]
    )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        on_time = is_on_time(late_after_hours)
        new_readings, _ = run_concurrently(
            spark,
            lambda: dedup_table.append_new(
                first_readings(readings.where(on_time), TEMPERATURE_FEED), batch_id
            ),
            lambda: late_table.append(readings.where(~on_time), batch_id),
        )
        clean_table.append(new_readings.where(TEMPERATURE_FEED.is_valid()), batch_id)
        if batch_id and (days := collect_periods(new_readings, "day")):
            dedup_table.compact(dedup_table.fragmented(before=_day_before(days[0])))

    run_batches(
        read_table_stream(spark, data_dir, "temp_readings", pace),
        process_batch,
        out,
        pace,
    )
    return clean_table.read()


def stream_hourly_alignment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    late_after_hours: int = LATE_AFTER_HOURS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Incrementally maintain a table of hourly temperature and demand per site from the two live feeds.

    An hour is written as soon as both feeds have a reading and is updated as more arrive, so nothing waits for a
    watermark and either feed may lag the other by any amount. Ignored readings are counted per batch.

    A live batch overwrites only the affected hourly partitions. Backlogs, and days that the feeds have moved past,
    are written as full-day partitions.
    """
    sites, *_ = read_tables(
        spark, data_dir, "sites", TEMPERATURE_FEED.table, DEMAND_FEED.table
    )
    out = resolve_output_dir(spark, out_dir)
    dedup_table = DeduplicatedTable(
        spark, f"{out}/first_readings", _MEASUREMENTS_SCHEMA, ["feed", "series", "ts"]
    )
    ignored_table = BatchAppendTable(
        spark, f"{out}/ignored_readings", "feed string, late bigint, timeless bigint"
    )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        on_time = is_on_time(late_after_hours)
        ignored_counts = (
            readings.where(~on_time)
            .groupBy("feed")
            .agg(
                F.count("ts").alias("late"), F.expr("count_if(ts IS NULL) AS timeless")
            )
        )
        new_readings, _ = run_concurrently(
            spark,
            lambda: dedup_table.append_new(
                deduplicate_by_arrival(
                    readings.where(on_time), dedup_table.keys, ["reading_id"]
                ),
                batch_id,
            ),
            lambda: ignored_table.append(ignored_counts, batch_id),
        )
        _refresh_hours(new_readings, dedup_table, sites, f"{out}/combined")

    temperatures, demands = (
        _normalise_readings(read_table_stream(spark, data_dir, feed.table, pace), feed)
        for feed in (TEMPERATURE_FEED, DEMAND_FEED)
    )
    run_batches(temperatures.unionByName(demands), process_batch, out, pace)
    return read_period_partitions(
        spark, f"{out}/combined", _ALIGNED_SCHEMA, "day"
    ).drop("hours")


def _normalise_readings(readings: DataFrame, feed: Feed) -> DataFrame:
    """Map a feed to the shared schema. Invalid readings are kept with a null `value` so later duplicates are dropped."""
    value = F.when(feed.is_valid(), F.col(feed.measure)).alias("value")
    key_cols = [F.lit(feed.name).alias("feed"), F.col(feed.key).alias("series")]
    return readings.select(*key_cols, "ts", value, "reading_id", "received_at")


def _refresh_hours(
    new_readings: DataFrame, dedup_table: DeduplicatedTable, sites: DataFrame, path: str
) -> None:
    """Recompute the hours affected by new readings in a table partitioned as `day=<date>/hours=<hour or all>`."""
    spark = new_readings.sparkSession
    hours_by_day = defaultdict(set)
    for day, hour in (
        new_readings.selectExpr("string(date(ts))", "hour(ts)").distinct().collect()
    ):
        hours_by_day[day].add(hour)
    if not hours_by_day:
        return
    days_to_compact = dedup_table.fragmented(before=_day_before(min(hours_by_day)))
    live_days = {
        day
        for day, hours in hours_by_day.items()
        if len(hours) <= 12 and day >= _day_before(max(hours_by_day))
    }
    full_refresh_days = {*days_to_compact, *hours_by_day} - live_days
    hour_partitioned_days = {
        day
        for day in full_refresh_days | live_days
        if exists(spark, f"{path}/day={day}/_by_hours")
    }

    def align_days(
        days: Collection[str], partition_col: Column, predicate: Column | None = None
    ) -> DataFrame:
        readings = dedup_table.read(days).where("value IS NOT NULL")
        return _align_readings(
            readings if predicate is None else readings.where(predicate), sites
        ).withColumn("hours", partition_col)

    full_day_partition = F.lit("all")
    hourly_partition = F.format_string("%02d", F.hour("ts"))
    if days := full_refresh_days - hour_partitioned_days:
        overwrite_partitions(
            with_period(align_days(days, full_day_partition), "day"),
            path,
            "day",
            "hours",
        )
    for day in full_refresh_days & hour_partitioned_days:
        overwrite_partitioned_table(
            align_days([day], full_day_partition), f"{path}/day={day}", "hours"
        )
    for day in live_days - hour_partitioned_days:
        overwrite_partitioned_table(
            align_days([day], hourly_partition), f"{path}/day={day}", "hours"
        )
        write_marker(spark, f"{path}/day={day}/_by_hours")
    for day in live_days & hour_partitioned_days:
        predicate = (
            F.col("ts") >= parse_utc_timestamp(f"{day} {min(hours_by_day[day]):02}:00")
        ) & F.hour("ts").isin(hours_by_day[day])
        overwrite_partitions(
            align_days([day], hourly_partition, predicate), f"{path}/day={day}", "hours"
        )
    dedup_table.compact(days_to_compact)


def _day_before(day: str) -> str:
    return f"{date.fromisoformat(day) - timedelta(days=1)}"


def _align_readings(readings: DataFrame, sites: DataFrame) -> DataFrame:
    def compute_hourly_means(feed: Feed, count_col: str) -> DataFrame:
        feed_readings = readings.where(F.col("feed") == feed.name)
        per_hour = feed_readings.groupBy(
            F.col("series").alias(feed.key), floor_hour("ts").alias("ts")
        )
        return per_hour.agg(
            F.avg("value").alias(feed.measure), F.count("*").alias(count_col)
        )

    return align(
        compute_hourly_means(TEMPERATURE_FEED, "temp_count"),
        compute_hourly_means(DEMAND_FEED, "demand_count"),
        sites,
    )
