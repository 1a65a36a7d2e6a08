"""Pooled model: a single model trained on the combined rows of all sites."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrisk.errors import NotEnoughDataError
from tsrisk.models.arrow_batches import to_matrix
from tsrisk.models.boosting import BOOSTED, fit_boosted
from tsrisk.models.linear import LINEAR, fit_linear
from tsrisk.models.metrics import baseline_rmse, error_metrics, with_winner
from tsrisk.models.registry import MODEL_SCHEMA
from tsrisk.models.trees import (
    TREE_ARRAYS,
    BoostingParams,
    iter_leaf_values_by_tree,
    sum_leaf_values,
)
from tsrisk.operators.features import FEATURES, MIN_FEATURE_ROWS, TARGET, split_pooled
from tsrisk.operators.percentiles import compute_pooled_demand_thresholds
from tsrisk.parallel import run_concurrently
from tsrisk.sinks.tables import overwrite_table
from tsrisk.sources.tables import require_inputs
from tsrisk.storage import exists, checkpoint_rows


@dataclass(frozen=True)
class FittedPooledModel:
    """A fitted model, stored as one row of `MODEL_SCHEMA`.

    Expects unscaled features: scaling is folded into the linear weights, and trees are scale-invariant.
    """

    fields: dict

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column. The input must contain all ten features."""
        intercept = F.lit(self.fields["intercept"])
        if self.fields["model_type"] == LINEAR:
            terms = (
                weight * F.col(name)
                for weight, name in zip(self.fields["weights"], FEATURES)
            )
            return df.withColumn("prediction", sum(terms, intercept))
        forest = self._forest()

        def evaluate_forest(*features: pa.Array) -> pa.Array:
            return pa.array(
                sum_leaf_values(
                    to_matrix(pa.table(features, FEATURES), FEATURES), *forest
                )
            )

        return df.withColumn(
            "prediction", intercept + F.arrow_udf(evaluate_forest, "double")(*FEATURES)
        )

    def rmse_by_trees(self, df: DataFrame) -> list[float]:
        """Return a boosted model's RMSE after each boosting iteration, computed in a single pass."""
        intercept = self.fields["intercept"]
        forest = self._forest()

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = np.ascontiguousarray(to_matrix(batch, [*FEATURES, TARGET]).T)
                errors, sse_by_tree = intercept - columns[-1], []
                for leaves in iter_leaf_values_by_tree(columns, *forest):
                    errors += leaves
                    sse_by_tree.append(np.square(errors).sum())
                tree_ids = np.arange(len(sse_by_tree))
                row_counts = np.full(len(sse_by_tree), len(batch))
                yield pa.record_batch(
                    {"tree": tree_ids, "squares": sse_by_tree, "rows": row_counts}
                )

        sse_df = df.select(*FEATURES, TARGET).mapInArrow(
            sum_squared_errors, "tree bigint, squares double, rows bigint"
        )
        rmse_df = sse_df.groupBy("tree").agg(F.expr("sqrt(sum(squares) / sum(rows))"))
        return [rmse for _, rmse in sorted(rmse_df.collect())]

    def _forest(self) -> list[np.ndarray]:
        return [np.array(self.fields[name]) for name in TREE_ARRAYS]


@dataclass(frozen=True)
class PooledDataset:
    """Feature rows for all sites with a chronological train/test split. Models are fitted on the training set only."""

    rows: DataFrame
    train_rows: int
    test_rows: int
    train_mean: float
    train_deviation: float

    @classmethod
    def of(cls, history: DataFrame) -> Self:
        split_df = split_pooled(history, *FEATURES, TARGET)
        training_demand = F.when(F.col("split") == "train", F.col(TARGET))
        total, train_rows, mean, stddev = split_df.agg(
            F.count("*"),
            F.count(training_demand),
            F.avg(training_demand),
            F.stddev_pop(training_demand),
        ).first()
        if total < MIN_FEATURE_ROWS:
            raise NotEnoughDataError(
                f"Training needs at least {MIN_FEATURE_ROWS} feature rows; there are {total}."
            )
        return cls(split_df, train_rows, total - train_rows, mean, stddev)

    @property
    def train(self) -> DataFrame:
        return self.rows.where("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.where("split = 'test'")

    def fit_linear(self) -> FittedPooledModel:
        model = fit_linear(self.train, []).first()
        return FittedPooledModel(
            {
                "model_type": LINEAR,
                "intercept": model.intercept,
                "weights": model.weights,
            }
        )

    def fit_boosted(self, settings: BoostingParams) -> FittedPooledModel:
        model = fit_boosted(
            self.train.withColumn("location", F.lit("")), settings
        ).first()
        return FittedPooledModel({"model_type": BOOSTED, **model.asDict()})

    def compare_models(
        self, settings: BoostingParams
    ) -> tuple[FittedPooledModel, DataFrame]:
        """Fit a linear and a boosted model. Return the best model and one row of metadata to publish with it."""
        linear, boosted, thresholds = run_concurrently(
            self.rows.sparkSession,
            self.fit_linear,
            lambda: self.fit_boosted(settings),
            lambda: compute_pooled_demand_thresholds(self.rows)
            .drop("row_count")
            .first(),
        )
        models = {LINEAR: linear, BOOSTED: boosted}
        predictions = self.test
        for name, model in models.items():
            predictions = model.transform(predictions).withColumnRenamed(
                "prediction", name
            )
        metrics = predictions.agg(
            F.lit(self.train_rows).cast("bigint").alias("train_rows"),
            F.count("*").alias("test_rows"),
            baseline_rmse(F.lit(self.train_mean)),
            *(F.struct(*error_metrics(name)).alias(name) for name in models),
            *(F.lit(value).alias(name) for name, value in thresholds.asDict().items()),
        )
        metadata = checkpoint_rows(with_winner(metrics))
        return models[metadata.first().model_type], metadata


def save_pooled_model(
    spark: SparkSession, model: FittedPooledModel, model_dir: str
) -> None:
    overwrite_table(
        spark.createDataFrame([model.fields], MODEL_SCHEMA), f"{model_dir}/model"
    )


def pooled_model_exists(spark: SparkSession, model_dir: str) -> bool:
    return exists(spark, f"{model_dir}/model")


def get_pooled_model_paths(model_dir: str) -> dict[str, str]:
    return {
        "model artifact": f"{model_dir}/model",
        "model metadata": f"{model_dir}/metadata",
    }


def load_pooled_model(spark: SparkSession, model_dir: str) -> FittedPooledModel:
    require_inputs(spark, get_pooled_model_paths(model_dir))
    return FittedPooledModel(
        spark.read.schema(MODEL_SCHEMA).parquet(f"{model_dir}/model").first().asDict()
    )
