"""Clean, store and summarise the raw temperature and demand feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrisk.operators.alignment import (
    hourly_temperatures,
    roll_up_demands,
    with_region_as_default,
)
from tsrisk.operators.cleaning import (
    DEMAND_FEED,
    TEMPERATURE_FEED,
    audit_cleaning_rules,
    clean_demands,
    clean_temperatures,
)
from tsrisk.operators.fallback import feed_sources, with_mismatch_flag
from tsrisk.operators.history import SITE_KEYS
from tsrisk.operators.labels import with_numbered_labels
from tsrisk.operators.percentiles import (
    REPORT_PERCENTS,
    THRESHOLD_PERCENTS,
    percentile_names,
)
from tsrisk.operators.ranking import get_last_n_rows
from tsrisk.operators.recent import latest_with_previous
from tsrisk.sinks.documents import read_documents, overwrite_documents
from tsrisk.sinks.tables import (
    read_period_partitions,
    overwrite_daily_table,
    overwrite_table,
)
from tsrisk.sources.ranges import DateRange
from tsrisk.sources.tables import read_table, read_tables, table_path
from tsrisk.storage import (
    compute_path_fingerprint,
    exists,
    resolve_output_dir,
    checkpoint_rows,
    write_marker,
)

# Both settings give approximate percentiles a relative rank error of about 0.1% within each group.
PERCENTILE_ACCURACY = 1000
SKETCH_SIZE = 2000

PROVENANCE_SCHEMA = """
    location string, temperature_source string, demand_source string, source_mismatch boolean,
    mismatch_message string"""


def clean_temperature(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate temperature readings, drop missing values and write the result sorted by location and time."""
    clean_df = with_numbered_labels(
        read_table(spark, data_dir, "temp_readings"), clean_temperatures
    )
    return overwrite_table(
        clean_df.orderBy("location", "ts"),
        f"{resolve_output_dir(spark, out_dir)}/clean_temperature",
    )


def clean_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate demand readings, drop missing or non-positive values and write them sorted by region and time."""
    clean_df = with_numbered_labels(
        read_table(spark, data_dir, "demand_readings"), clean_demands
    )
    return overwrite_table(
        clean_df.orderBy("region", "ts"),
        f"{resolve_output_dir(spark, out_dir)}/clean_demand",
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each cleaning rule removes per series, accounting for every raw reading in both feeds."""
    temperatures, demands = read_tables(
        spark, data_dir, TEMPERATURE_FEED.table, DEMAND_FEED.table
    )
    return audit_cleaning_rules(temperatures, TEMPERATURE_FEED).unionByName(
        audit_cleaning_rules(demands, DEMAND_FEED)
    )


def temperature_range_read(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str | None = "2025-08-20",
    end: str | None = "2025-08-26",
    run_date: str = "2025-09-07",
) -> DataFrame:
    """Read cleaned temperatures for a date range, scanning only the matching daily partitions.

    The table in `out_dir` is built on the first read and rebuilt only when the feed's files change. If `start` and
    `end` are None, the range covers `run_date` and the 30 days before it.
    """
    date_range = DateRange.parse(start, end, run_date)
    clean_df = clean_temperatures(read_table(spark, data_dir, "temp_readings")).drop(
        "reading_id", "source"
    )
    path = f"{resolve_output_dir(spark, out_dir)}/temperature_by_day"
    marker_path = f"{path}/_built_from_{compute_path_fingerprint(spark, table_path(data_dir, 'temp_readings'))}"
    if not exists(spark, marker_path):
        overwrite_daily_table(clean_df, path)
        write_marker(spark, marker_path)
    return date_range.select(
        read_period_partitions(
            spark, path, clean_df.schema, "day", date_range.days(), keep_period=True
        )
    ).drop("day")


def hourly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean temperature readings of any cadence as one row per location and hour."""
    readings = read_table(spark, data_dir, "temp_readings")
    return with_numbered_labels(
        readings, lambda df: hourly_temperatures(clean_temperatures(df))
    )


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean demand readings as one row per region and hour, with where the value came from."""
    readings = read_table(spark, data_dir, "demand_readings")
    hourly_df = with_numbered_labels(
        readings, lambda df: roll_up_demands(clean_demands(df)).drop("source")
    )
    return with_region_as_default(hourly_df)


def latest_reading_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's latest cleaned temperature reading and its change from the previous reading."""
    last_two = get_last_n_rows(
        clean_temperatures(read_table(spark, data_dir, "temp_readings")),
        SITE_KEYS,
        ["ts"],
        2,
    )
    return latest_with_previous(last_two, "ts", "temp_f").selectExpr(
        "location",
        "ts",
        "temp_f",
        "previous_ts",
        "temp_f - previous_temp_f AS temp_change",
    )


def source_mismatch_flags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record each site's current sources and flag sites that pair a synthetic series with a real one."""
    tables = read_tables(spark, data_dir, "sites", "temp_readings", "demand_readings")
    flags = checkpoint_rows(with_mismatch_flag(feed_sources(*tables)))
    overwrite_documents(flags, f"{resolve_output_dir(spark, out_dir)}/provenance/sites")
    return flags


def load_provenance(spark: SparkSession, out_dir: str) -> DataFrame:
    """Load the site provenance saved under `out_dir`, or return an empty DataFrame if there is none."""
    return read_documents(spark, f"{out_dir}/provenance/sites", PROVENANCE_SCHEMA)


def approx_risk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demand percentiles per region using mergeable summaries, which avoids sorting the feed."""
    clean_df = clean_demands(read_table(spark, data_dir, "demand_readings"))
    estimates = F.percentile_approx(
        "demand_mw",
        [percent / 100 for percent in THRESHOLD_PERCENTS],
        PERCENTILE_ACCURACY,
    )
    return clean_df.groupBy("region").agg(
        F.count("*").alias("row_count"),
        *(
            estimates[index].alias(name)
            for index, name in enumerate(percentile_names(THRESHOLD_PERCENTS))
        ),
        F.min("demand_mw").alias("demand_min"),
        F.max("demand_mw").alias("demand_max"),
    )


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature percentiles at site, region and system level.

    Only site-level KLL sketches are built from readings; they are merged to produce the region and system sketches.
    """
    readings, sites = read_tables(spark, data_dir, "temp_readings", "sites")
    sketch_agg = F.kll_sketch_agg_double("temp_f", SKETCH_SIZE).alias("sketch")
    merge_agg = F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    per_location = clean_temperatures(readings).groupBy("location").agg(sketch_agg)
    per_site = checkpoint_rows(
        per_location.join(sites.select("location", "region"), "location")
    )
    per_region = per_site.groupBy(F.col("region").alias("name")).agg(merge_agg)
    sketches = (
        per_site.selectExpr("'site' AS scope", "location AS name", "sketch")
        .unionByName(per_region.selectExpr("'region' AS scope", "*"))
        .unionByName(
            per_region.groupBy(
                F.lit("all").alias("scope"), F.lit("").alias("name")
            ).agg(merge_agg)
        )
    )
    estimates = (
        f"kll_sketch_get_quantile_double(sketch, {percent}e-2) AS p{percent}"
        for percent in REPORT_PERCENTS
    )
    return sketches.selectExpr(
        "scope", "name", "kll_sketch_get_n_double(sketch) AS row_count", *estimates
    )
