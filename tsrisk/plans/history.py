"""Load, export and inspect the stored hourly history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrisk.functions.messages import has_text
from tsrisk.functions.numbers import finite_or_null
from tsrisk.functions.times import calendar
from tsrisk.operators.correlation import MIN_ROWS
from tsrisk.operators.features import MIN_FEATURE_ROWS, WARM_UP_ROWS
from tsrisk.operators.history import find_gaps, summarise_history, count_usable_rows
from tsrisk.parallel import run_concurrently
from tsrisk.sinks.documents import quarantine, report_warning_rows
from tsrisk.sinks.tables import read_csv, overwrite_csv, overwrite_table
from tsrisk.sources.schemas import LABELS
from tsrisk.sources.tables import read_history, read_table, read_tables
from tsrisk.sources.uploads import parse_lines, with_headers
from tsrisk.storage import cached, resolve_output_dir


def history_run_summary(
    spark: SparkSession, data_dir: str, history_path: str | None = None
) -> DataFrame:
    """Summarise the history's row counts, incomplete rows and ranges, per site and overall."""
    return summarise_history(read_history(spark, data_dir, history_path))


def history_gaps(
    spark: SparkSession, data_dir: str, history_path: str | None = None
) -> DataFrame:
    """Find gaps in each site's history, which row-based lags and rolling means silently span."""
    return find_gaps(read_history(spark, data_dir, history_path))


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive UTC calendar columns for every row of the hourly history."""
    return (
        read_history(spark, data_dir).select("row_id", "ts").withColumns(calendar("ts"))
    )


def preflight_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's missing inputs and whether it is ready for analysis, training and replay."""
    table_names = ("temp_readings", "demand_readings", "site_hours", "site_models")
    sites, temperatures, demands, history, models = read_tables(
        spark, data_dir, "sites", *table_names
    )
    row_counts = (
        temperatures.groupBy("location").count(),
        demands.groupBy("region").count(),
        count_usable_rows(history),
        models.groupBy("location").count(),
    )
    for name, counts in zip(table_names, row_counts):
        join_key = counts.columns[0]
        sites = sites.join(counts.toDF(join_key, name), join_key, "left")
    missing_inputs_sql = ", ".join(
        f"IF({name} IS NULL, '{LABELS[name]}', NULL)" for name in table_names
    )
    return sites.selectExpr(
        "location",
        f"array_compact(array({missing_inputs_sql})) AS missing",
        "coalesce(site_hours, 0) AS usable_rows",
        f"greatest(usable_rows - {WARM_UP_ROWS}, 0) AS feature_rows",
        f"usable_rows >= {MIN_ROWS} AS can_analyse",
        f"feature_rows >= {MIN_FEATURE_ROWS} AS can_train",
        """site_hours IS NOT NULL AND site_models IS NOT NULL
           AND (risk_threshold BETWEEN 0 AND 100) IS NOT FALSE AS can_replay""",
    )


def csv_history_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load operators' CSV files into one typed table, report files with missing columns and quarantine bad lines."""
    output_root = resolve_output_dir(spark, out_dir)
    files = with_headers(read_table(spark, data_dir, "csv_uploads"))
    rejected_files = files.where("size(missing) > 0").select(
        "file_id", "location", "missing"
    )
    with cached(
        parse_lines(files).withColumn("line", F.expr("IF(problem IS NULL, NULL, line)"))
    ) as lines:
        bad_lines = lines.where(has_text("line")).select(
            "file_id", "line_no", "problem", "line"
        )
        written_df, *_ = run_concurrently(
            spark,
            lambda: overwrite_table(
                lines.where("problem IS NULL").drop("line", "problem"),
                f"{output_root}/uploaded_history",
            ),
            lambda: quarantine(bad_lines, output_root, "csv_uploads"),
            lambda: report_warning_rows(
                rejected_files, output_root, "files_without_required_columns"
            ),
        )
    return written_df


def combined_csv_roundtrip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history_path: str | None = None,
) -> DataFrame:
    """Export the history to CSV and read it back. Non-finite measures are written as empty fields."""
    history = read_history(spark, data_dir, history_path)
    path = f"{resolve_output_dir(spark, out_dir)}/history.csv"
    overwrite_csv(
        history.withColumns(
            {name: finite_or_null(name) for name in ("temp_f", "demand_mw")}
        ),
        path,
    )
    # The CSV reader turns empty strings into nulls. Restore them, since location and region are never null.
    return read_csv(spark, path, history.schema).fillna("", ["location", "region"])
