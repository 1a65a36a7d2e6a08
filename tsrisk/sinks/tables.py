"""Read and write Parquet and CSV tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tsrisk.sources.tables import create_empty_table
from tsrisk.storage import glob_paths

# Compression codec for tables that grow with every batch or run.
COMPACT_CODEC = "zstd"

# Standard UTF-8 CSV that preserves leading and trailing whitespace, quotes, line endings and microseconds.
LOSSLESS_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def overwrite_table(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        path, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_daily_table(df: DataFrame, path: str) -> None:
    """Overwrite a table, partitioning it by `day` so that range reads can prune partitions."""
    overwrite_partitioned_table(with_period(df, "day"), path, "day")


def overwrite_partitioned_table(
    df: DataFrame, path: str, *partition_columns: str
) -> None:
    _write_partitions(df, path, partition_columns, "static")


def overwrite_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
    _write_partitions(df, path, partition_columns, "dynamic")


def read_period_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    period: str,
    period_starts: Sequence[str] | None = None,
    keep_period: bool = False,
) -> DataFrame:
    """Read the given day or month partitions, or all by default. Files in other partitions are not listed."""
    partition_paths = list_partition_paths(spark, path, period, period_starts)
    df = (
        spark.read.schema(schema).option("basePath", path).parquet(*partition_paths)
        if partition_paths
        else create_empty_table(spark, schema)
    )
    return df if keep_period else df.drop(period)


def list_partition_paths(
    spark: SparkSession, path: str, period: str, period_starts: Sequence[str] | None
) -> list[str]:
    requested = None if period_starts is None else set(period_starts)
    partition_paths = glob_paths(spark, f"{path}/{period}=*")
    return [
        partition_path
        for partition_path in partition_paths
        if requested is None or partition_path.rpartition("=")[2] in requested
    ]


def with_period(df: DataFrame, period: str) -> DataFrame:
    """Add a `day` or `month` column holding `ts` truncated to the start date of that period."""
    day = F.col("ts").cast("date")
    return df.withColumn(period, day if period == "day" else F.trunc(day, period))


def collect_periods(df: DataFrame, period: str) -> list[str]:
    """Collect the distinct days or months in `df`. The result size is bounded by the date span, not the row count."""
    periods_df = (
        with_period(df, period)
        .select(period)
        .distinct()
        .selectExpr(f"string({period})")
    )
    return sorted(start for (start,) in periods_df.collect())


def overwrite_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**LOSSLESS_CSV_OPTIONS).csv(path, header=True)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table written by `overwrite_csv`. A header or value that doesn't match the schema raises an error."""
    reader = spark.read.schema(schema).options(**LOSSLESS_CSV_OPTIONS)
    return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")


def _write_partitions(
    df: DataFrame, path: str, partition_columns: Sequence[str], overwrite_mode: str
) -> None:
    # Rebalancing writes a small partition as one file while still splitting a large one across many tasks.
    writer = df.hint("rebalance", *partition_columns).write.partitionBy(
        *partition_columns
    )
    writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode).parquet(
        path, compression=COMPACT_CODEC
    )
