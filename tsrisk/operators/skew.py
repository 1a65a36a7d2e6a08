"""Skewed key detection and skew-aware joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrisk.functions.columns import unique_column_name
from tsrisk.storage import checkpoint_rows

BLOCK_ROWS_SETTING = "spark.tsrisk.blockRows"
DEFAULT_BLOCK_ROWS = 100_000
MAX_UNSPLIT_ROWS = 5_000_000

# Block size grows to stay within this limit, so it also bounds the number of skewed keys and any per-block table.
MAX_BLOCKS = 100_000

# Optional column in a table used only for sizing: the number of rows that each of its rows represents.
ROW_WEIGHT_COLUMN = "_stands_for"


@dataclass(frozen=True)
class SkewedKeys:
    """Skewed keys with a row `count` each, their total row count, and the number of blocks to split them into."""

    sizes: DataFrame
    rows: int
    blocks: int


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> SkewedKeys | None:
    """Return the keys whose row count exceeds the block size, or None if there are none.

    Unless the block size is set explicitly, a key no larger than an average task is not considered skewed, up to
    `MAX_UNSPLIT_ROWS`: splitting it would cost more than it saves.
    """
    spark = df.sparkSession
    key_counts = df.groupBy(*keys).agg(
        (
            F.sum(ROW_WEIGHT_COLUMN)
            if ROW_WEIGHT_COLUMN in df.columns
            else F.count("*")
        ).alias("count")
    )
    total_rows, max_key_rows = key_counts.agg(F.sum("count"), F.max("count")).first()
    if not total_rows:
        return None
    threshold = _get_rows_per_block(spark, total_rows)
    if spark.conf.get(BLOCK_ROWS_SETTING, None) is None:
        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        threshold = max(threshold, min(total_rows // num_tasks, MAX_UNSPLIT_ROWS))
    if max_key_rows <= threshold:
        return None
    skewed_counts = checkpoint_rows(key_counts.where(F.col("count") > threshold))
    (total_skewed_rows,) = skewed_counts.agg(F.sum("count")).first()
    return SkewedKeys(
        skewed_counts, total_skewed_rows, compute_block_count(spark, total_skewed_rows)
    )


def compute_block_count(spark: SparkSession, total_rows: int) -> int:
    return min(
        max(
            math.ceil(total_rows / _get_rows_per_block(spark, total_rows)),
            spark.sparkContext.defaultParallelism,
        ),
        MAX_BLOCKS,
    )


def repartition_for_expansion(
    df: DataFrame, keys: Sequence[str], sized_by: DataFrame
) -> DataFrame:
    """Repartition by key before a step that multiplies rows. Spark may coalesce partitions only for small inputs."""
    spark = df.sparkSession
    if (
        compute_block_count(spark, sized_by.count())
        <= spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    return df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join a lookup table that has one row per key and may grow with the data.

    The lookup table is broadcast if its estimated size is within Spark's broadcast threshold. Otherwise a shuffle
    join is used, with each skewed key salted in proportion to its row count. If `df` is expensive to compute, pass
    its source table as `sized_by` to detect skew on that instead.
    """
    keys = list(keys)
    if _can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    skewed = find_skewed_keys(df if sized_by is None else sized_by, keys)
    if skewed is None:
        return df.join(lookup_df, keys, how)
    salt_count_column = unique_column_name(df, "salts")
    salt_column = unique_column_name(df, "salt")
    salt_counts = F.broadcast(
        skewed.sizes.select(
            *keys,
            F.ceil(F.col("count") / skewed.rows * skewed.blocks).alias(
                salt_count_column
            ),
        )
    )
    num_salts = F.coalesce(salt_count_column, F.lit(1))
    # Salt by input partition id: it is stable across task retries and can spread even exact duplicates.
    salted = df.join(salt_counts, keys, "left").withColumn(
        salt_column, F.spark_partition_id() % num_salts
    )
    replicated = lookup_df.join(salt_counts, keys, "left").withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop(salt_count_column)
        .join(replicated.drop(salt_count_column), [*keys, salt_column], how)
        .drop(salt_column)
    )


def _can_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _get_rows_per_block(spark: SparkSession, total_rows: int) -> int:
    configured_rows = int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
    return max(configured_rows, math.ceil(total_rows / MAX_BLOCKS))
