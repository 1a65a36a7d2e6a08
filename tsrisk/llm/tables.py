"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tsrisk.parallel import repartition_for_parsing
from tsrisk.sources.tables import require_columns, require_inputs, table_path

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    path = table_path(data_dir, table_name)
    require_inputs(spark, {table_name: path})
    df = spark.read.parquet(path)
    require_columns(df, COLUMNS[table_name], table_name)
    return df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if the input is too small to use all cores."""
    return repartition_for_parsing(read_corpus_table(spark, data_dir, "documents"))
