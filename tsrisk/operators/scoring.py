"""Predict demand with the deployed linear models and convert the predictions to risk scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsrisk.functions.columns import evaluate_each_once
from tsrisk.functions.numbers import is_finite, round_half_away
from tsrisk.functions.risk import (
    DEFAULT_BREAK_POINTS,
    break_points,
    risk_level,
    risk_score,
)
from tsrisk.operators.features import FEATURES, with_serving_features
from tsrisk.operators.history import SITE_KEYS
from tsrisk.operators.skew import join_lookup

RISK_COLUMNS = ("predicted_demand_mw", "risk_score", "risk_level")

_MODEL_COLUMNS = (
    "intercept",
    *(f"w_{name}" for name in FEATURES),
    *DEFAULT_BREAK_POINTS,
)


def prepare_serving_models(models: DataFrame) -> DataFrame:
    """Select each site's weights and break points, filling missing break points with defaults."""
    return models.select("location", *_MODEL_COLUMNS).withColumns(break_points())


def build_deployed_prediction() -> Column:
    """Build the expression that predicts demand from a row's joined model weights and its ten features."""
    return F.expr(
        " + ".join(["intercept", *(f"w_{name} * {name}" for name in FEATURES)])
    )


def with_risk(rows: DataFrame, prediction: Column) -> DataFrame:
    """Add `RISK_COLUMNS` to rows with break points. The risk level is derived from the unrounded score."""
    unrounded = (
        rows.drop(*RISK_COLUMNS)
        .withColumn("_demand", prediction)
        .withColumn("_score", risk_score("_demand"))
    )
    output_columns = evaluate_each_once(
        predicted_demand_mw=round_half_away("_demand", 1),
        risk_score=round_half_away("_score", 1),
        risk_level=risk_level("_score"),
    )
    return unrounded.select("*", output_columns).drop("_demand", "_score")


def apply_attached_model(rows: DataFrame) -> DataFrame:
    """Replace the model columns from `prepare_serving_models` with `RISK_COLUMNS`. Missing trends are assumed flat."""
    passthrough_columns = [name for name in rows.columns if name not in _MODEL_COLUMNS]
    return with_risk(with_serving_features(rows), build_deployed_prediction()).select(
        *passthrough_columns, *RISK_COLUMNS
    )


def score(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Add `RISK_COLUMNS`, dropping rows that have no finite temperature or whose site has no model."""
    return apply_attached_model(
        join_lookup(
            rows.where(is_finite("temp_f")), prepare_serving_models(models), SITE_KEYS
        )
    )
