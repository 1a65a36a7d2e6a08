"""Score hypothetical weather cases against every site's model."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrisk.functions.numbers import is_finite
from tsrisk.models.per_site import HOT_AFTERNOON
from tsrisk.models.pooled import pooled_model_exists
from tsrisk.models.serving import load_scorer
from tsrisk.sources.tables import read_table, require_columns, require_inputs

# Approximate number of rows from each side (sites and cases) in one cross join tile.
TILE_SIDE = 1000


def score_cases(
    spark: SparkSession,
    data_dir: str,
    cases_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score cases from a Parquet table or `.csv` file against every site's model. Defaults to a hot afternoon case."""
    if cases_path is None:
        cases = spark.range(1).select(
            *(F.lit(value).alias(name) for name, value in HOT_AFTERNOON.items())
        )
    else:
        require_inputs(spark, {"cases": cases_path})
        is_csv = cases_path.endswith(".csv")
        cases = (
            spark.read.csv(cases_path, header=True, inferSchema=True)
            if is_csv
            else spark.read.parquet(cases_path)
        )
    return what_if(cases, data_dir, model_dir)


def what_if(cases: DataFrame, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Return the case columns, predicted demand and risk for each site with a model and case with a finite temperature.

    Cases require `temp_f`, `hour`, `day_of_week` and `month`. Null or missing rolling means default to `temp_f`, and
    null or missing temperature changes to 0. Uses the deployed models unless `model_dir` points to published ones.
    """
    spark = cases.sparkSession
    require_columns(cases, HOT_AFTERNOON, "cases")
    scorer = load_scorer(spark, data_dir, model_dir)
    is_pooled = model_dir and pooled_model_exists(spark, model_dir)
    sites = (
        read_table(spark, data_dir, "sites") if is_pooled else scorer.models
    ).select("location")
    return scorer.score_few(
        _tiled_cross_join(sites, cases.drop("location").where(is_finite("temp_f")))
    )


def _tiled_cross_join(sites: DataFrame, cases: DataFrame) -> DataFrame:
    """Cross join by hashing both sides into blocks and joining every block pair, so neither side has to be small."""
    num_site_blocks, num_case_blocks = (
        max(math.ceil(df.count() / TILE_SIDE), 1) for df in (sites, cases)
    )

    def assign_block_id(num_blocks: int) -> Column:
        return F.pmod(F.hash("*"), F.lit(num_blocks))

    def explode_block_ids(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    left = sites.select(
        "*",
        assign_block_id(num_site_blocks).alias("_site_block"),
        explode_block_ids(num_case_blocks).alias("_case_block"),
    )
    right = cases.select(
        "*",
        assign_block_id(num_case_blocks).alias("_case_block"),
        explode_block_ids(num_site_blocks).alias("_site_block"),
    )
    return left.join(right, ["_site_block", "_case_block"]).drop(
        "_site_block", "_case_block"
    )
