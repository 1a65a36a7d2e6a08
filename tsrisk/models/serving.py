"""A common scoring interface for deployed, trained per-site and pooled models."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrisk.functions.numbers import is_finite
from tsrisk.functions.risk import DEFAULT_BREAK_POINTS
from tsrisk.models.linear import LINEAR
from tsrisk.models.pooled import (
    FittedPooledModel,
    pooled_model_exists,
    load_pooled_model,
    get_pooled_model_paths,
)
from tsrisk.models.prediction import score_with_trained_models
from tsrisk.models.registry import load_models, load_thresholds, get_model_paths
from tsrisk.operators.features import with_serving_features
from tsrisk.operators.history import SITE_KEYS
from tsrisk.operators.scoring import (
    RISK_COLUMNS,
    apply_attached_model,
    score,
    prepare_serving_models,
    with_risk,
)
from tsrisk.operators.series import Series
from tsrisk.sources.tables import read_table, table_paths
from tsrisk.storage import checkpoint_rows


class Scorer(Protocol):
    """Adds predicted demand, risk score and risk level to rows with a timestamp and temperature."""

    def score(self, df: DataFrame) -> DataFrame:
        """Score any number of rows per site. Rows that can't be scored are dropped."""

    def score_few(self, df: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Score a small number of rows per site.

        Rows for sites without a model are dropped, or kept with risk level `unknown` if `keep_unknown` is set.
        """

    def score_series(
        self, df: DataFrame, order_by: Sequence[str], sized_by: DataFrame | None = None
    ) -> Series:
        """Score any number of rows per site and return an ordered series. Rows that can't be scored are dropped.

        If `df` is expensive to compute, pass `sized_by` (see `Series.of`).
        """

    def frozen(self) -> Self:
        """Return a snapshot that is read once and unaffected by model updates while a stream is running."""

    def model_types(self, sites: DataFrame) -> DataFrame:
        """Add each location's `model_type`, which is null if it has no model."""


@dataclass(frozen=True)
class DeployedModelScorer:
    """Scores with the linear models in `site_models`, evaluated as column expressions."""

    models: DataFrame

    def score(self, df: DataFrame) -> DataFrame:
        return score(df, self.models)

    def score_few(self, df: DataFrame, keep_unknown: bool = False) -> DataFrame:
        return apply_attached_model(
            df.join(self.models, "location", "left" if keep_unknown else "inner")
        )

    def score_series(
        self, df: DataFrame, order_by: Sequence[str], sized_by: DataFrame | None = None
    ) -> Series:
        return (
            _build_temperature_series(df, order_by, sized_by)
            .join(self.models)
            .transform(apply_attached_model)
        )

    def frozen(self) -> Self:
        return DeployedModelScorer(checkpoint_rows(self.models))

    def model_types(self, sites: DataFrame) -> DataFrame:
        return sites.join(
            self.models.select("location", F.lit(LINEAR).alias("model_type")),
            "location",
            "left",
        )


@dataclass(frozen=True)
class TrainedModelScorer:
    """Scores with one published linear or boosted model per site."""

    models: DataFrame
    thresholds: DataFrame

    def score(self, df: DataFrame) -> DataFrame:
        return score_with_trained_models(df, self.models, self.thresholds)

    def score_few(self, df: DataFrame, keep_unknown: bool = False) -> DataFrame:
        df = checkpoint_rows(df)
        scored_df = self.score(df)
        if not keep_unknown:
            return scored_df
        unmatched_df = df.join(self.models, "location", "left_anti")
        return scored_df.unionByName(unmatched_df, allowMissingColumns=True).fillna(
            "unknown", "risk_level"
        )

    def score_series(
        self, df: DataFrame, order_by: Sequence[str], sized_by: DataFrame | None = None
    ) -> Series:
        df = df if sized_by is None else checkpoint_rows(df)
        return Series.of(self.score(df), SITE_KEYS, order_by, sized_by=df)

    def frozen(self) -> Self:
        return TrainedModelScorer(
            checkpoint_rows(self.models), checkpoint_rows(self.thresholds)
        )

    def model_types(self, sites: DataFrame) -> DataFrame:
        return sites.join(
            self.models.select("location", "model_type"), "location", "left"
        )


@dataclass(frozen=True)
class PooledModelScorer:
    """Scores all sites with a single in-memory model and risk curve, so no site is unknown."""

    model: FittedPooledModel
    break_points: dict[str, float]

    def score(self, df: DataFrame) -> DataFrame:
        return self.score_few(df.where(is_finite("temp_f")))

    def score_few(self, df: DataFrame, keep_unknown: bool = False) -> DataFrame:
        threshold_columns = {
            name: F.lit(demand) for name, demand in self.break_points.items()
        }
        predictions = self.model.transform(with_serving_features(df)).withColumns(
            threshold_columns
        )
        return with_risk(predictions, F.col("prediction")).select(
            *df.columns, *RISK_COLUMNS
        )

    def score_series(
        self, df: DataFrame, order_by: Sequence[str], sized_by: DataFrame | None = None
    ) -> Series:
        return _build_temperature_series(df, order_by, sized_by).transform(
            self.score_few
        )

    def frozen(self) -> Self:
        return self

    def model_types(self, sites: DataFrame) -> DataFrame:
        return sites.withColumn("model_type", F.lit(self.model.fields["model_type"]))


def score_tables(scorer: Scorer, *tables: DataFrame) -> list[DataFrame]:
    """Apply `score_few` to several tables in one pass over the models.

    Rows for sites without a model are kept with risk level `unknown`.
    """
    tagged_dfs = (
        with_serving_features(df).withColumn("_table", F.lit(i))
        for i, df in enumerate(tables)
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    scored_df = checkpoint_rows(scorer.score_few(union_df, keep_unknown=True))
    return [
        scored_df.where(f"_table = {i}").select(*df.columns, *RISK_COLUMNS)
        for i, df in enumerate(tables)
    ]


def get_scorer_input_paths(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> dict[str, str]:
    """Return the paths that `load_scorer` requires, so a job can validate all its inputs at once."""
    if not model_dir:
        return table_paths(data_dir, "site_models")
    return (
        get_pooled_model_paths(model_dir)
        if pooled_model_exists(spark, model_dir)
        else get_model_paths(model_dir)
    )


def load_scorer(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> Scorer:
    """Load a pooled or per-site scorer from `model_dir` if given, otherwise use the deployed models in `data_dir`."""
    if not model_dir:
        return DeployedModelScorer(
            prepare_serving_models(read_table(spark, data_dir, "site_models"))
        )
    if not pooled_model_exists(spark, model_dir):
        return TrainedModelScorer(*load_models(spark, model_dir))
    model = load_pooled_model(spark, model_dir)
    return PooledModelScorer(
        model,
        load_thresholds(spark, model_dir)
        .select(*DEFAULT_BREAK_POINTS)
        .first()
        .asDict(),
    )


def _build_temperature_series(
    df: DataFrame, order_by: Sequence[str], sized_by: DataFrame | None
) -> Series:
    return Series.of(
        df.where(is_finite("temp_f")),
        SITE_KEYS,
        order_by,
        df if sized_by is None else sized_by,
    )
