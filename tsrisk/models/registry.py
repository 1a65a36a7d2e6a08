"""Save and load per-site models and their metadata.

A model directory contains `models` (a Parquet table, one row per site) and `metadata` (one JSON document per site).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrisk.functions.risk import DEFAULT_BREAK_POINTS, break_points
from tsrisk.models.boosting import FOREST_COLUMNS
from tsrisk.operators.features import FEATURES
from tsrisk.operators.percentiles import THRESHOLD_PERCENTS, percentile_names
from tsrisk.sinks.documents import read_documents, overwrite_documents
from tsrisk.sinks.tables import COMPACT_CODEC, overwrite_table
from tsrisk.sources.tables import create_empty_table, require_inputs

MODEL_SCHEMA = f"location string, model_type string, intercept double, weights array<double>, {FOREST_COLUMNS}"

# Fallback demand range in MW, used when the model metadata doesn't specify one.
DEFAULT_DEMAND_RANGE = {"demand_min": 8000.0, "demand_max": 35000.0}

_THRESHOLDS_FIELD = "demand_percentile_thresholds_mw"
_THRESHOLD_METADATA_SCHEMA = f"""
    location string, saved_at timestamp_ntz, demand_min double, demand_max double,
    {_THRESHOLDS_FIELD} struct<p50: double, p75: double, p90: double, p95: double>"""


def get_model_paths(model_dir: str) -> dict[str, str]:
    return {
        "model artifact": f"{model_dir}/models",
        "model metadata": f"{model_dir}/metadata",
    }


def save_models(models: DataFrame, model_dir: str) -> None:
    """Overwrite the model table. Columns that a model type doesn't use may be omitted."""
    empty_df = create_empty_table(models.sparkSession, MODEL_SCHEMA)
    aligned_df = empty_df.unionByName(models, allowMissingColumns=True)
    overwrite_table(
        aligned_df.select(empty_df.columns), f"{model_dir}/models", COMPACT_CODEC
    )


def save_metadata(metadata: DataFrame, model_dir: str) -> None:
    """Overwrite the metadata with one document per row, adding the feature order and nesting the percentiles."""
    percentiles = [
        name
        for name in percentile_names(THRESHOLD_PERCENTS)
        if name in metadata.columns
    ]
    extra_columns: dict[str, Column] = {
        "features": F.lit(list(FEATURES)),
        _THRESHOLDS_FIELD: F.struct(*percentiles),
    }
    if "saved_at" not in metadata.columns:
        extra_columns["saved_at"] = F.expr("convert_timezone('UTC', localtimestamp())")
    overwrite_documents(
        metadata.withColumns(extra_columns).drop(*percentiles), f"{model_dir}/metadata"
    )


def load_models(spark: SparkSession, model_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the published models and their thresholds. All missing inputs are reported in a single error."""
    require_inputs(spark, get_model_paths(model_dir))
    return spark.read.schema(MODEL_SCHEMA).parquet(
        f"{model_dir}/models"
    ), load_thresholds(spark, model_dir)


def load_thresholds(spark: SparkSession, model_dir: str) -> DataFrame:
    """Load each metadata document's break points and demand range, filling missing values with defaults.

    `defaults_used` counts the defaults applied. `flat` is true if the first and last stored break points are equal.
    The result is empty if the directory doesn't exist.
    """
    documents = read_documents(
        spark, f"{model_dir}/metadata", _THRESHOLD_METADATA_SCHEMA
    )
    raw_df = documents.select(
        "location", "saved_at", f"{_THRESHOLDS_FIELD}.*", *DEFAULT_DEMAND_RANGE
    )
    range_columns = {
        name: F.coalesce(name, F.lit(default))
        for name, default in DEFAULT_DEMAND_RANGE.items()
    }
    filled = break_points() | range_columns
    num_defaults = sum(
        (~value.eqNullSafe(F.col(name))).cast("int") for name, value in filled.items()
    )
    thresholds = F.array(*DEFAULT_BREAK_POINTS)
    return raw_df.withColumns(
        {**filled, "defaults_used": num_defaults, "flat": F.expr("p50 <=> p95")}
    ).withColumn("ascending", thresholds == F.sort_array(thresholds))


def load_test_results(spark: SparkSession, model_dir: str) -> DataFrame:
    """Load each published model's type, test metrics and stored break points, without applying defaults."""
    schema = f"{_THRESHOLD_METADATA_SCHEMA}, model_type string, test_rmse double, test_r2 double"
    documents = read_documents(spark, f"{model_dir}/metadata", schema)
    return documents.select(
        "location", "model_type", "test_rmse", "test_r2", f"{_THRESHOLDS_FIELD}.*"
    )


def load_site_thresholds(sites: DataFrame, model_dir: str) -> DataFrame:
    """Left join sites to their thresholds, setting `status` to `missing` for sites without published metadata."""
    thresholds = (
        load_thresholds(sites.sparkSession, model_dir)
        .drop("flat")
        .selectExpr("'ok' AS status", "*")
    )
    return (
        sites.select("location")
        .join(thresholds, "location", "left")
        .fillna("missing", "status")
    )
