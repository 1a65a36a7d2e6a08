"""Ingest raw provider responses into clean temperature and demand tables."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrisk.operators import fallback
from tsrisk.operators.history import SITE_KEYS
from tsrisk.operators.skew import join_lookup
from tsrisk.parallel import run_concurrently
from tsrisk.sinks.documents import quarantine, overwrite_documents, report_warning_rows
from tsrisk.sinks.tables import overwrite_table
from tsrisk.sources import demand, temperature
from tsrisk.sources.ranges import DateRange
from tsrisk.sources.tables import read_table, read_tables
from tsrisk.storage import cached, resolve_output_dir, checkpoint_rows, materialise

TEMPERATURE_COLUMNS = ("location", "ts", "temp_f", "temp_c")
DEMAND_COLUMNS = ("region", "ts", "region_source", "demand_mw")


def ingest_weather_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one archive temperature per location and timestamp, and quarantine unreadable responses."""
    output_root = resolve_output_dir(spark, out_dir)
    with cached(
        temperature.parse_archive(read_table(spark, data_dir, "weather_responses"))
    ) as responses:
        readings = temperature.get_archive_temperatures(
            temperature.parse_archive_pairs(responses)
        )
        written_df, _ = run_concurrently(
            spark,
            lambda: overwrite_table(
                readings.select(*TEMPERATURE_COLUMNS),
                f"{output_root}/archive_temperature",
            ),
            lambda: quarantine(
                _get_unreadable_responses(responses, "response_id", "location"),
                output_root,
                "weather_responses",
            ),
        )
    return written_df


def ingest_tile_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one temperature per site and hour from heat-map snapshots, and report unusable ones with the reason."""
    output_root = resolve_output_dir(spark, out_dir)
    with cached(
        temperature.parse_snapshots(read_table(spark, data_dir, "tile_snapshots"))
    ) as snapshots:
        unusable_df = snapshots.where("problem IS NOT NULL").select(
            "snapshot_id", "location", "ts", "problem"
        )
        written_df, _ = run_concurrently(
            spark,
            lambda: overwrite_table(
                temperature.get_snapshot_temperatures(snapshots),
                f"{output_root}/tile_temperature",
            ),
            lambda: report_warning_rows(unusable_df, output_root, "unusable_snapshots"),
        )
    return written_df


def ingest_grid_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the grid operator's demand per region and hour, and report fallbacks to the system total."""
    output_root = resolve_output_dir(spark, out_dir)
    responses = demand.parse_grid(read_table(spark, data_dir, "grid_responses"))
    # Parsed responses are many times larger than their files, so materialise only the typed entries for both outputs.
    entries = materialise(demand.grid_entries(responses, keep_empty=True))
    readings = demand.clean_provider_demand(entries.drop(*demand.RESPONSE_COLUMNS))
    unreadable_df = _get_unreadable_responses(
        entries.withColumnRenamed("arrival", "response_id"), "response_id", "region"
    )
    written_df, _ = run_concurrently(
        spark,
        lambda: overwrite_table(
            readings.select(*DEMAND_COLUMNS), f"{output_root}/grid_demand"
        ),
        lambda: quarantine(unreadable_df, output_root, "grid_responses"),
    )
    fallback_df = written_df.where(F.col("region_source") == demand.TOTAL_FALLBACK)
    report_warning_rows(
        fallback_df.groupBy("region").agg(F.count("*").alias("hours")),
        output_root,
        "system_total_used",
    )
    return written_df


def ingest_agency_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the demand from all agency pages to one table, and quarantine unreadable pages."""
    output_root = resolve_output_dir(spark, out_dir)
    responses = demand.parse_agency(read_table(spark, data_dir, "agency_pages"))
    entries = materialise(demand.agency_entries(responses, keep_empty=True))
    readings = demand.clean_provider_demand(entries.drop(*demand.RESPONSE_COLUMNS))
    unreadable_df = entries.where("NOT has_list").selectExpr(
        "arrival AS page_id", "region", "body"
    )
    written_df, _ = run_concurrently(
        spark,
        lambda: overwrite_table(
            readings.select(*DEMAND_COLUMNS), f"{output_root}/agency_demand"
        ),
        lambda: quarantine(unreadable_df, output_root, "agency_pages"),
    )
    return written_df


def fetch_temperature_by_mode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: str | None = None,
    save: bool = True,
) -> DataFrame:
    """Return each site's temperatures from its configured provider.

    If a site's heat map failed, all its readings come from the archive. `mode` overrides the per-site setting. The
    selected source for each site is saved under `provenance`; sites with an unknown mode produce no rows and are
    reported in a warning.
    """
    return select_temperatures_by_provider(
        spark, data_dir, resolve_output_dir(spark, out_dir) if save else None, mode
    )


def select_temperatures_by_provider(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    mode: str | None,
    date_range: DateRange | None = None,
) -> DataFrame:
    """Select each site's temperature provider, parsing a provider's responses only for the sites that need them.

    Provider selection considers all dates, but readings outside `date_range` are filtered out before any shuffle.
    """
    sites, responses, raw_snapshots = read_tables(
        spark, data_dir, "sites", "weather_responses", "tile_snapshots"
    )
    modes = fallback.temperature_modes(sites, mode)
    tile_sites = modes.where(F.col("mode") == fallback.TILES).select("location")
    snapshots = checkpoint_rows(
        temperature.parse_snapshots(join_lookup(raw_snapshots, tile_sites, SITE_KEYS))
    )
    selected_sources = materialise(
        fallback.choose_temperature_sources(modes, snapshots)
    )
    if out_dir:
        run_concurrently(
            spark,
            lambda: overwrite_documents(
                selected_sources.where("source IS NOT NULL"),
                f"{out_dir}/provenance/temperature",
            ),
            lambda: report_warning_rows(
                selected_sources.where("source IS NULL").select("location", "mode"),
                out_dir,
                "unknown_modes",
            ),
        )

    def filter_by_source(df: DataFrame, source: str) -> DataFrame:
        return join_lookup(
            df,
            selected_sources.where(F.col("source") == source).select("location"),
            SITE_KEYS,
        )

    pairs = temperature.parse_archive_pairs(
        temperature.parse_archive(filter_by_source(responses, fallback.ARCHIVE))
    )
    archive_readings = temperature.get_archive_temperatures(
        _filter_by_date_range(date_range, pairs)
    )
    tile_readings = temperature.get_snapshot_temperatures(
        _filter_by_date_range(date_range, filter_by_source(snapshots, fallback.TILES))
    )
    readings = archive_readings.select(*TEMPERATURE_COLUMNS).union(
        tile_readings.select(*TEMPERATURE_COLUMNS)
    )
    return join_lookup(
        readings,
        selected_sources.select("location", "source", "fell_back"),
        SITE_KEYS,
        sized_by=responses,
    )


def fetch_demand_with_fallback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, save: bool = True
) -> DataFrame:
    """Return each region's demand from the grid operator, falling back to the agency if the grid data is unusable.

    The selected source for each region is saved under `provenance`; regions where both providers failed produce no
    rows and are reported in a warning.
    """
    return select_demands_by_provider(
        spark, data_dir, resolve_output_dir(spark, out_dir) if save else None
    )


def select_demands_by_provider(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    date_range: DateRange | None = None,
) -> DataFrame:
    """Select each region's demand provider, parsing agency pages only for regions where the grid operator failed.

    Provider selection considers all dates, but entries outside `date_range` are filtered out before any shuffle.
    """
    responses, pages = read_tables(spark, data_dir, "grid_responses", "agency_pages")
    validation_results, provider_dfs = {}, []

    def evaluate_provider(
        source: str,
        parsed_responses: DataFrame,
        extract_entries: Callable[..., DataFrame],
    ) -> None:
        entries = materialise(
            extract_entries(parsed_responses, keep_empty=True).drop("body")
        )
        usable_entries = demand.filter_usable_entries(entries).drop(
            *demand.RESPONSE_COLUMNS
        )
        validation_results[source] = materialise(
            fallback.provider_verdicts(entries, usable_entries)
        )
        accepted_entries = join_lookup(
            _filter_by_date_range(date_range, usable_entries),
            validation_results[source].where("qualifies"),
            ["region"],
        )
        provider_dfs.append(accepted_entries.withColumn("source", F.lit(source)))

    evaluate_provider(demand.GRID, demand.parse_grid(responses), demand.grid_entries)
    fallback_pages = fallback.unanswered(pages, validation_results[demand.GRID])
    evaluate_provider(
        demand.AGENCY, demand.parse_agency(fallback_pages), demand.agency_entries
    )
    if out_dir:
        selected_sources = fallback.choose_demand_sources(validation_results)
        run_concurrently(
            spark,
            lambda: overwrite_documents(
                selected_sources.where("source IS NOT NULL"),
                f"{out_dir}/provenance/demand",
            ),
            lambda: report_warning_rows(
                selected_sources.where("source IS NULL"),
                out_dir,
                "all_demand_providers_failed",
            ),
        )
    return demand.clean_provider_demand(
        reduce(DataFrame.unionByName, provider_dfs)
    ).select(*DEMAND_COLUMNS, "source")


def grid_demand_local_time(
    spark: SparkSession, data_dir: str, time_zone: str = "America/Chicago"
) -> DataFrame:
    """Return the grid operator's demand with its dates and hours interpreted in `time_zone` and converted to UTC."""
    responses = demand.parse_grid(read_table(spark, data_dir, "grid_responses"))
    readings = demand.clean_provider_demand(demand.grid_entries(responses, time_zone))
    return readings.select("region", "ts", "local_ts", "region_source", "demand_mw")


def grid_entry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per region, the grid operator's responses and entries that were unusable or used the system total."""
    responses = demand.parse_grid(read_table(spark, data_dir, "grid_responses"))
    entry_class = (
        F.when(F.col("ts").isNull(), "bad_time")
        .when(F.col("demand_mw").isNull(), "no_value")
        .when(F.col("region_source") == demand.TOTAL_FALLBACK, "total_fallback")
        .otherwise("zone_value")
    )
    entries = demand.grid_entries(responses).select(
        "region", entry_class.alias("entry_class")
    )
    class_names = ("bad_time", "no_value", "total_fallback", "zone_value")
    counts = (
        responses.select("region", "readable")
        .unionByName(entries, allowMissingColumns=True)
        .groupBy("region")
        .agg(
            F.count("readable").alias("responses"),
            F.expr("count_if(NOT readable) AS unreadable"),
            F.count("entry_class").alias("entries"),
            *(
                F.expr(f"count_if(entry_class = '{name}') AS {name}")
                for name in class_names
            ),
        )
    )
    return counts.withColumn("warn", F.col("total_fallback") > 0)


def provider_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare agency demand with the grid operator's zone values per region to measure the error of a fallback."""
    responses, pages = read_tables(spark, data_dir, "grid_responses", "agency_pages")
    grid_demand = demand.clean_provider_demand(
        demand.grid_entries(demand.parse_grid(responses))
    )
    zone_demand = grid_demand.where(
        F.col("region_source") != demand.TOTAL_FALLBACK
    ).selectExpr("region", "ts", "demand_mw AS grid")
    agency_demand = demand.clean_provider_demand(
        demand.agency_entries(demand.parse_agency(pages))
    )
    joined_df = zone_demand.join(
        agency_demand.selectExpr("region", "ts", "demand_mw AS agency"),
        ["region", "ts"],
        "full",
    )
    return joined_df.groupBy("region").agg(
        F.expr("count(grid) AS grid_hours"),
        F.expr("count(agency) AS agency_hours"),
        F.expr("count(agency - grid) AS shared_hours"),
        F.expr("avg(agency - grid) AS mean_diff_mw"),
        F.expr("avg(abs(agency - grid)) AS mae_mw"),
        F.expr("max(abs(agency - grid)) AS max_diff_mw"),
    )


def _filter_by_date_range(date_range: DateRange | None, df: DataFrame) -> DataFrame:
    return date_range.select(df) if date_range else df


def _get_unreadable_responses(responses: DataFrame, *id_columns: str) -> DataFrame:
    return responses.where("NOT readable").select(*id_columns, "body")
