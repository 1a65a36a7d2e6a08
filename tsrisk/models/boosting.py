"""Gradient-boosted demand models, one per site.

The algorithm in `models.trees` has two execution strategies. Sites small enough for a single task are fitted in batches
within tasks. Larger sites are split into blocks whose histograms are summed, with all such sites sharing the same jobs.
Both strategies use every training row and produce bit-identical forests regardless of cluster size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tsrisk.models.arrow_batches import (
    iter_consecutive_groups,
    to_record_batches,
    to_matrix,
)
from tsrisk.models.block_boosting import fit_in_blocks
from tsrisk.models.trees import (
    TREE_ARRAYS,
    BoostingParams,
    fit_forests,
    sum_leaf_values,
)
from tsrisk.operators.features import FEATURES, TARGET
from tsrisk.operators.history import SITE_KEYS
from tsrisk.operators.skew import join_lookup, compute_block_count
from tsrisk.parallel import run_concurrently
from tsrisk.storage import checkpoint_rows, materialise

BOOSTED = "GradientBoosting"
FOREST_COLUMNS = """
    split_features array<array<tinyint>>, split_values array<array<double>>, leaf_values array<array<double>>"""

# Block-wise fitting runs one job per level of each tree; a single task fits this many rows in a fraction of that time.
TASK_FIT_ROWS_SETTING = "spark.tsrisk.taskFitRows"
DEFAULT_TASK_FIT_ROWS = 250_000

_SCHEMA = f"location string, intercept double, {FOREST_COLUMNS}"
_TEST_RESULT_COLUMNS = "test_demands array<double>, test_predictions array<double>"
_FIT_BATCH_ROWS = 16_000


def fit_boosted(
    train_df: DataFrame, params: BoostingParams, test_df: DataFrame | None = None
) -> DataFrame:
    """Eagerly fit one forest per `location`. Each location's rows must be numbered by `position`, starting at 1.

    A forest is larger than most sites' data, so `test_df` is scored in the task that fits the forest. This adds the
    array columns `test_demands` and `test_predictions`, which are null for sites too large for a single task.
    """
    spark = train_df.sparkSession
    schema = StructType.fromDDL(_SCHEMA)
    columns = ["location", "position", *FEATURES, TARGET]
    df = train_df.select(*columns, F.lit(False).alias("is_test"))
    site_counts = df.groupBy("location").count()
    if test_df is not None:
        df = df.union(test_df.select(*columns, F.lit(True)))
    max_task_rows = int(
        spark.conf.get(TASK_FIT_ROWS_SETTING, str(DEFAULT_TASK_FIT_ROWS))
    )
    is_large = F.col("count") > max_task_rows
    num_small_site_rows, num_large_sites = site_counts.agg(
        F.sum(F.when(~is_large, F.col("count"))), F.count_if(is_large)
    ).first()
    num_partitions = compute_block_count(spark, num_small_site_rows or 0)
    columns_to_drop = (
        StructType.fromDDL(_TEST_RESULT_COLUMNS).names if test_df is None else []
    )
    if not num_large_sites:
        return _fit_in_tasks(df, num_partitions, params).drop(*columns_to_drop)
    joined_df = join_lookup(
        df, materialise(site_counts.where(is_large)), SITE_KEYS, "left"
    )
    small_site_models, large_site_models = run_concurrently(
        spark,
        lambda: _fit_in_tasks(
            joined_df.where("count IS NULL").drop("count"), num_partitions, params
        ),
        lambda: fit_in_blocks(
            joined_df.where("count IS NOT NULL AND NOT is_test"),
            max_task_rows,
            params,
            schema,
        ),
    )
    return small_site_models.unionByName(
        large_site_models, allowMissingColumns=True
    ).drop(*columns_to_drop)


def _fit_in_tasks(
    df: DataFrame, num_partitions: int, params: BoostingParams
) -> DataFrame:
    columns = [*FEATURES, TARGET, "is_test"]
    schema = StructType.fromDDL(f"{_SCHEMA}, {_TEST_RESULT_COLUMNS}")

    def iter_site_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, np.ndarray]]:
        samples = {}
        for key, group_batches in iter_consecutive_groups(batches, ["location"]):
            samples[key["location"]] = np.concatenate(
                [to_matrix(batch, columns) for batch in group_batches]
            )
            if sum(map(len, samples.values())) >= _FIT_BATCH_ROWS:
                yield samples
                samples = {}
        if samples:
            yield samples

    def score_test_set(location: str, forest: dict, test_set: np.ndarray) -> dict:
        predictions = forest["intercept"] + sum_leaf_values(
            test_set, *(np.array(forest[name]) for name in TREE_ARRAYS)
        )
        return {
            "location": location,
            **forest,
            "test_demands": test_set[:, -1],
            "test_predictions": predictions,
        }

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for samples in iter_site_batches(batches):
            train_sets, test_sets = (
                [rows[rows[:, -1] == is_test, :-1] for rows in samples.values()]
                for is_test in (False, True)
            )
            yield from to_record_batches(
                map(
                    score_test_set, samples, fit_forests(train_sets, params), test_sets
                ),
                schema,
            )

    # Set the partition count explicitly because fitting costs far more than the data size suggests. Hashing the
    # location stops Spark from treating an earlier, coalesced shuffle by location as an equivalent partitioning.
    partitioned_df = df.repartition(
        num_partitions, F.xxhash64("location")
    ).sortWithinPartitions("location", "position")
    return checkpoint_rows(
        partitioned_df.drop("position").mapInArrow(fit_partition, schema)
    )
