"""Read and write JSON Lines documents: reports, provenance, metadata and warning details."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tsrisk.sources.tables import create_empty_table
from tsrisk.storage import exists

logger = logging.getLogger(__name__)

MAX_WARNING_EXAMPLES = 5

_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def overwrite_documents(df: DataFrame, path: str) -> None:
    """Overwrite `path` with one JSON document per row, omitting null fields."""
    df.write.mode("overwrite").options(**_JSON_TIMESTAMP_OPTIONS).json(
        path, ignoreNullFields=True
    )


def read_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the JSON documents in `path`, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return create_empty_table(spark, schema)
    return spark.read.schema(schema).options(**_JSON_TIMESTAMP_OPTIONS).json(path)


def report_warning_rows(df: DataFrame, out_dir: str, topic: str) -> None:
    """Write all rows to `warnings/<topic>` and, if there are any, log a warning with the path and a few examples."""
    path = f"{out_dir}/warnings/{topic}"
    overwrite_documents(df, path)
    examples = [
        document
        for (document,) in df.sparkSession.read.text(path).take(MAX_WARNING_EXAMPLES)
    ]
    if examples:
        logger.warning(
            "%s: all are listed in %s, such as %s",
            topic.replace("_", " "),
            path,
            " ".join(examples),
        )


def quarantine(df: DataFrame, out_dir: str, name: str) -> None:
    """Write unreadable input records in full to `quarantine/<name>` for manual review."""
    overwrite_documents(df, f"{out_dir}/quarantine/{name}")
