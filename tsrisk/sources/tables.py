"""Locate, validate and read the input tables.

Each table is stored in the data directory as `<name>.parquet`, either a single file or a directory of files.
"""

import logging
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tsrisk.errors import MissingColumnsError, MissingInputError
from tsrisk.sources.schemas import LABELS, OPTIONAL_HISTORY_COLUMNS, SCHEMAS
from tsrisk.storage import exists

logger = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table_paths(data_dir: str, *names: str) -> dict[str, str]:
    """Return table paths keyed by label, as expected by `require_inputs`."""
    return {LABELS[name]: table_path(data_dir, name) for name in names}


def require_inputs(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Raise a single error listing the label and path of every missing input, if any."""
    missing = [
        f"- {label}: {path}" for label, path in paths.items() if not exists(spark, path)
    ]
    if missing:
        raise MissingInputError("\n".join(["These inputs do not exist:", *missing]))


def require_columns(df: DataFrame, columns: Iterable[str], label: str) -> None:
    """Raise a single error listing every missing column, if any."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"Columns missing from the {label}: {', '.join(missing)}"
        )


def require_declared_columns(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Check the file schemas for missing columns, which a read with an explicit schema would fill with nulls."""
    require_inputs(spark, table_paths(data_dir, *names))
    for name in names:
        stored_df = spark.read.parquet(table_path(data_dir, name))
        require_columns(
            stored_df, StructType.fromDDL(SCHEMAS[name]).names, LABELS[name]
        )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Check that all the tables exist, then read each with its declared schema."""
    require_inputs(spark, table_paths(data_dir, *names))
    return [
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
        for name in names
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_tables(spark, data_dir, name)[0]


def read_history(
    spark: SparkSession, data_dir: str, history_path: str | None = None
) -> DataFrame:
    """Read the hourly history from `history_path` if given (see `open_history`), otherwise from `site_hours`."""
    return (
        open_history(spark, history_path)
        if history_path
        else read_table(spark, data_dir, "site_hours")
    )


def open_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet or CSV table of timestamps, temperatures and demand, and apply `normalise_history`."""
    require_inputs(spark, {LABELS["site_hours"]: path})
    is_csv = path.endswith(".csv")
    return normalise_history(
        spark.read.csv(path, header=True, escape='"')
        if is_csv
        else spark.read.parquet(path)
    )


def normalise_history(df: DataFrame) -> DataFrame:
    """Conform a history table to the `site_hours` schema.

    `timestamp` is accepted as an alias for `ts`, and calendar columns are kept if present. Rows with unparseable
    timestamp strings are dropped and counted in a warning. A table without location and region columns is treated as
    a single series. A missing `row_id` defaults to a hash of location and timestamp, so that pair should then be
    unique, as in a combined table.
    """
    df = df if "ts" in df.columns else df.withColumnRenamed("timestamp", "ts")
    require_columns(df, ["ts", "temp_f", "demand_mw"], LABELS["site_hours"])
    if ("ts", "string") in df.dtypes and (
        invalid_count := df.where("try_cast(ts AS timestamp_ntz) IS NULL").count()
    ):
        logger.warning(
            "%d rows of the history have no readable time and are left out.",
            invalid_count,
        )
    for name, default in (
        ("location", F.lit("")),
        ("region", F.lit("")),
        ("row_id", F.xxhash64("location", "ts")),
    ):
        df = df if name in df.columns else df.withColumn(name, default)
    target_schema = StructType.fromDDL(
        f"{SCHEMAS['site_hours']}, {OPTIONAL_HISTORY_COLUMNS}"
    )
    typed_columns = [
        F.col(field.name).try_cast(field.dataType)
        for field in target_schema
        if field.name in df.columns
    ]
    return df.select(typed_columns).where("ts IS NOT NULL")


def create_local_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow so that reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema).coalesce(1)


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimiser detect the empty relation and eliminate joins to it."""
    return spark.createDataFrame([], schema).limit(0)
