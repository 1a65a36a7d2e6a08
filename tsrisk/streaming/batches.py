"""Micro-batch processing of file streams with idempotent outputs.

Spark's per-key stateful operators send all of a key's rows in a batch to one task, unordered. That fails when a
backlog is skewed towards one site, so order-dependent jobs run the batch operators inside `foreachBatch` and keep
their state in tables versioned by batch ID. Jobs whose state is a simple aggregate use Spark's built-in state store.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tsrisk.sinks.tables import (
    COMPACT_CODEC,
    list_partition_paths,
    collect_periods,
    overwrite_partitions,
    overwrite_table,
    with_period,
)
from tsrisk.sources.schemas import SCHEMAS
from tsrisk.sources.tables import (
    create_empty_table,
    require_inputs,
    table_path,
    table_paths,
)
from tsrisk.storage import exists, glob_paths, checkpoint_rows

_ADAPTIVE_EXECUTION_SETTING = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class TriggerConfig:
    """`files_per_batch` limits the size of a micro-batch. With `trigger_seconds` a stream runs until stopped."""

    files_per_batch: int | None = None
    trigger_seconds: int | None = None


CATCH_UP_TRIGGER = TriggerConfig()


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, pace: TriggerConfig
) -> DataFrame:
    require_inputs(spark, table_paths(data_dir, table_name))
    return read_file_stream(spark, table_path(data_dir, table_name), table_name, pace)


def read_file_stream(
    spark: SparkSession, path: str, table_name: str, pace: TriggerConfig, **options
) -> DataFrame:
    """Stream the Parquet files under `path` with the table's declared schema, regardless of file age."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        maxFileAge="36500d", **options
    )
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # Use a glob pattern so that the path can be a single file; a plain path must be a directory.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    pace: TriggerConfig,
    mode: str = "append",
) -> None:
    """Call `process_batch` with each micro-batch and its ID. The last batch is replayed after a failure."""
    session_aqe_setting = stream.sparkSession.conf.get(_ADAPTIVE_EXECUTION_SETTING)

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # The stream's session disables adaptive query execution, which would leave skewed joins and writes unsplit.
        conf = batch_df.sparkSession.conf
        stream_aqe_setting = conf.get(_ADAPTIVE_EXECUTION_SETTING)
        conf.set(_ADAPTIVE_EXECUTION_SETTING, session_aqe_setting)
        try:
            process_batch(batch_df, batch_id)
        finally:
            conf.set(_ADAPTIVE_EXECUTION_SETTING, stream_aqe_setting)

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch_with_aqe)
    trigger = (
        {"processingTime": f"{pace.trigger_seconds} seconds"}
        if pace.trigger_seconds
        else {"availableNow": True}
    )
    query = (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class BatchAppendTable:
    """A table partitioned by micro-batch ID. Replaying a batch overwrites its partition."""

    spark: SparkSession
    path: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the declared columns to the batch's partition and return a DataFrame that reads it back."""
        return overwrite_table(
            df.select(self.columns), get_batch_dir(self.path, batch_id), COMPACT_CODEC
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than `before`."""
        if not exists(self.spark, self.path):
            return create_empty_table(self.spark, self.schema)
        df = self.spark.read.schema(f"{self.schema}, batch bigint").parquet(self.path)
        return (df if before is None else df.where(F.col("batch") < before)).drop(
            "batch"
        )


@dataclass(frozen=True)
class DeduplicatedTable:
    """An append-only table deduplicated by key, no matter how late a duplicate arrives.

    The table is partitioned by the day or month of `ts`. Each batch is anti-joined only against the partitions it
    overlaps, from its earliest timestamp onwards, so no in-memory state or watermark is needed. Each batch adds a
    subdirectory to its partitions until `compact` merges them.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    period: str = "day"

    def append_new(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the rows whose keys appear in no earlier batch. `df` must already be deduplicated."""
        df = df.select(create_empty_table(self.spark, self.schema).columns)
        if exists(self.spark, self.path):
            df = checkpoint_rows(df)
            (min_ts,) = df.selectExpr("string(min(ts))").first()
            candidate_filter = (F.col("batch") < batch_id) & (
                F.col("ts") >= F.lit(min_ts).cast("timestamp_ntz")
            )
            existing_df = self._read(collect_periods(df, self.period)).where(
                candidate_filter
            )
            df = df.join(existing_df, list(self.keys), "left_anti")
        new_df = checkpoint_rows(df)
        output_df = with_period(new_df, self.period).withColumns(
            {"batch": F.lit(batch_id), "part": F.lit(batch_id)}
        )
        overwrite_partitions(output_df, self.path, self.period, "part")
        return new_df

    def read(self, period_starts: Sequence[str] | None = None) -> DataFrame:
        return self._read(period_starts).drop("batch")

    def fragmented(self, before: str) -> list[str]:
        """Return the periods that start before the given date and have more than one batch subdirectory."""
        part_dirs = glob_paths(self.spark, f"{self.path}/{self.period}=*/part=*")
        part_counts = Counter(
            part_dir.rsplit("/", 2)[1].partition("=")[2] for part_dir in part_dirs
        )
        return sorted(
            start
            for start, count in part_counts.items()
            if count > 1 and start < before
        )

    def compact(self, period_starts: Sequence[str]) -> None:
        """Compact the given partitions into a few large files, preserving each row's batch ID."""
        if period_starts:
            overwrite_partitions(
                with_period(checkpoint_rows(self._read(period_starts)), self.period),
                self.path,
                self.period,
            )

    def _read(self, period_starts: Sequence[str] | None) -> DataFrame:
        schema = f"{self.schema}, batch int"
        partition_paths = list_partition_paths(
            self.spark, self.path, self.period, period_starts
        )
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return (
            reader.parquet(*partition_paths)
            if partition_paths
            else create_empty_table(self.spark, schema)
        )


def get_batch_dir(path: str, batch_id: int) -> str:
    return f"{path}/batch={batch_id}"
