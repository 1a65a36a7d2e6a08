"""Batch inference with trained per-site linear and boosted models."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tsrisk.functions.numbers import is_finite
from tsrisk.functions.risk import DEFAULT_BREAK_POINTS
from tsrisk.models.arrow_batches import to_matrix
from tsrisk.models.boosting import BOOSTED
from tsrisk.models.linear import LINEAR, build_linear_prediction
from tsrisk.models.trees import TREE_ARRAYS, sum_leaf_values
from tsrisk.operators.features import FEATURES, with_serving_features
from tsrisk.operators.history import SITE_KEYS
from tsrisk.operators.scoring import RISK_COLUMNS, with_risk
from tsrisk.operators.skew import join_lookup

ROWS_PER_CHUNK = 50_000


def predict(df: DataFrame, models: DataFrame) -> DataFrame:
    """Add a `prediction` column using each site's model. Rows for sites without a model are dropped."""
    linear_models = models.where(F.col("model_type") == LINEAR).select(
        "location", "intercept", "weights"
    )
    linear_df = join_lookup(df, linear_models, SITE_KEYS).select(
        *df.columns, build_linear_prediction().alias("prediction")
    )
    return linear_df.unionByName(
        predict_boosted(df, models.where(F.col("model_type") == BOOSTED))
    )


def predict_boosted(
    df: DataFrame, forests: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Add a `prediction` column using each site's forest.

    A forest is too large to join onto every row. Instead, each site's rows are salted into chunks of bounded size,
    and each chunk is cogrouped with one copy of the forest.
    """
    num_chunks = F.ceil(F.count("*") / rows_per_chunk).alias("_pieces")
    chunk_counts = (
        df.groupBy("location").agg(num_chunks).join(forests, "location", "left_semi")
    )
    forests_with_counts = forests.select("location", "intercept", *TREE_ARRAYS).join(
        chunk_counts, "location"
    )
    replicated_forests = forests_with_counts.withColumn(
        "_piece", F.expr("explode(sequence(0L, _pieces - 1))")
    )
    salted_df = join_lookup(df, chunk_counts, SITE_KEYS).select(
        *df.columns, F.pmod(F.xxhash64(*df.columns), F.col("_pieces")).alias("_piece")
    )

    def predict_chunk(chunk: pa.Table, forest: pa.Table) -> pa.Table:
        tree_columns = (forest[name][0].values for name in TREE_ARRAYS)
        arrays = (
            trees.flatten().to_numpy().reshape(len(trees), -1) for trees in tree_columns
        )
        predictions = forest["intercept"][0].as_py() + sum_leaf_values(
            to_matrix(chunk, FEATURES), *arrays
        )
        return chunk.append_column("prediction", pa.array(predictions))

    schema = StructType([*salted_df.schema, StructField("prediction", DoubleType())])
    cogrouped = salted_df.groupBy("location", "_piece").cogroup(
        replicated_forests.groupBy("location", "_piece")
    )
    return cogrouped.applyInArrow(predict_chunk, schema).drop("_piece")


def score_with_trained_models(
    df: DataFrame, models: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Score rows like `operators.scoring.score`, using trained models and their published thresholds."""
    predictions = predict(with_serving_features(df.where(is_finite("temp_f"))), models)
    joined_df = join_lookup(
        predictions,
        thresholds.select("location", *DEFAULT_BREAK_POINTS),
        SITE_KEYS,
        sized_by=df,
    )
    return with_risk(joined_df, F.col("prediction")).select(*df.columns, *RISK_COLUMNS)
