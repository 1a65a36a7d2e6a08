"""Storage helpers for job outputs and intermediate data on any file system that Spark can access."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrisk.errors import InvalidSettingError

logger = logging.getLogger(__name__)

type Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach. Only a local session may do without `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise InvalidSettingError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(_create_temp_dir(spark, f"file://{tempfile.gettempdir()}"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return `out_dir` if given, otherwise generate and log a new path under the shared directory."""
    if out_dir:
        return out_dir
    default_dir = f"{get_shared_dir(spark)}/tsrisk-{uuid.uuid4().hex}"
    logger.info("No output folder was given; this job writes to %s", default_dir)
    return default_dir


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, so that it survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame as a temporary Parquet table that is deleted when the application exits.

    Unlike `checkpoint_rows`, this gives downstream steps accurate size statistics and column pruning.
    """
    spark = rows.sparkSession
    return _materialise_in_dir(_create_temp_dir(spark, get_shared_dir(spark)), rows)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `materialise` whose tables are deleted when the context exits.

    Shuffle file cleanup is enabled for each write, as upstream shuffles are not needed once the table is written.
    """
    scratch_dir = _create_temp_dir(spark, get_shared_dir(spark))

    def write_scratch_table(rows: DataFrame) -> DataFrame:
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
        try:
            return _materialise_in_dir(scratch_dir, rows)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)

    try:
        yield write_scratch_table
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across multiple writes, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the files a scan of `path` would read. Spark distributes the listing for large directories."""
    if not exists(spark, path):
        return []
    return sorted(
        unquote(file).replace(":///", ":/", 1)
        for file in _read_file_metadata(spark, path).inputFiles()
    )


def compute_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the file metadata under `path` to detect added, deleted or rewritten data files without opening them."""
    return digest(_read_file_metadata(spark, path)) if exists(spark, path) else "absent"


def digest(rows: DataFrame) -> str:
    """Return an order-independent hash of the DataFrame's contents."""
    (hash_sum,) = rows.agg(F.sum(F.xxhash64("*").cast("decimal(38, 0)"))).first()
    return f"x{int(hash_sum or 0) % 2**64:016x}"


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file that tells later runs a step has completed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def _create_temp_dir(spark: SparkSession, parent_dir: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    temp_dir = f"{parent_dir}/tsrisk-scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return temp_dir


def _materialise_in_dir(parent_dir: str, rows: DataFrame) -> DataFrame:
    path = f"{parent_dir}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _read_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .drop("content")
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
