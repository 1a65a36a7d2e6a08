"""Score the stored history and evaluate the deployed models against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrisk.functions.numbers import is_finite
from tsrisk.functions.risk import break_points, risk_level, risk_score
from tsrisk.models.metrics import NEGLIGIBLE, error_metrics
from tsrisk.models.serving import load_scorer, get_scorer_input_paths
from tsrisk.operators.decisions import episodes
from tsrisk.operators.features import (
    build_feature_series,
    get_default_trends,
    with_serving_features,
    with_trends,
)
from tsrisk.operators.history import SITE_KEYS, TIME_ORDER, usable_rows
from tsrisk.operators.percentiles import (
    compute_demand_thresholds,
    compute_exact_percentiles,
)
from tsrisk.operators.scoring import (
    RISK_COLUMNS,
    build_deployed_prediction,
    score,
    prepare_serving_models,
    with_risk,
)
from tsrisk.operators.series import Series
from tsrisk.operators.settings import DEFAULT_THRESHOLD, validate_threshold
from tsrisk.operators.skew import join_lookup
from tsrisk.sinks.documents import report_warning_rows
from tsrisk.sources.schemas import LABELS
from tsrisk.sources.tables import read_history, read_tables, require_inputs, table_path
from tsrisk.storage import resolve_output_dir

# Demand often equals one of its own percentiles, so a score within this tolerance of a level's bound gets that level.
_LEVEL_TOLERANCE = 1e-9


def risk_thresholds(
    spark: SparkSession, data_dir: str, history_path: str | None = None
) -> DataFrame:
    """Compute each site's risk curve breakpoints as exact demand percentiles over the rows used for training."""
    return compute_demand_thresholds(
        build_feature_series(read_history(spark, data_dir, history_path))
    )


def risk_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute predicted demand, risk score and risk level for every stored hour. Warn about sites without a model."""
    input_paths = {
        LABELS["site_hours"]: history_path or table_path(data_dir, "site_hours")
    }
    require_inputs(
        spark, input_paths | get_scorer_input_paths(spark, data_dir, model_dir)
    )
    history = read_history(spark, data_dir, history_path)
    scorer = load_scorer(spark, data_dir, model_dir)
    sites_without_model = (
        scorer.model_types(history.groupBy("location").count())
        .where("model_type IS NULL")
        .drop("model_type")
    )
    report_warning_rows(
        sites_without_model, resolve_output_dir(spark, out_dir), "sites_without_model"
    )
    return scorer.score(history).select("row_id", "location", "ts", *RISK_COLUMNS)


def risk_scores_with_history(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score every stored hour with its actual trend features and compare with the score served without history."""
    history, models = read_tables(spark, data_dir, "site_hours", "site_models")
    threshold = validate_threshold(threshold)
    valid_df = history.where(is_finite("temp_f")).select(
        "row_id", "location", "ts", "temp_f"
    )
    trends = with_trends(Series.of(valid_df, SITE_KEYS, TIME_ORDER, sized_by=history))
    features = with_serving_features(
        trends.join(prepare_serving_models(models)).to_frame()
    )
    serving_features = features.withColumn(
        "informed", build_deployed_prediction()
    ).withColumns(get_default_trends())
    served_scores = with_risk(
        serving_features, build_deployed_prediction()
    ).withColumnRenamed("risk_score", "served_score")
    trigger_differs = (F.col("risk_score") >= threshold) != (
        F.col("served_score") >= threshold
    )
    return with_risk(served_scores, F.col("informed")).select(
        "row_id",
        "location",
        *RISK_COLUMNS,
        "served_score",
        trigger_differs.alias("trigger_differs"),
    )


def observed_demand_risk(
    spark: SparkSession, data_dir: str, history_path: str | None = None
) -> DataFrame:
    """Score observed demand against each site's own percentiles, without using a model."""
    history = read_history(spark, data_dir, history_path)
    valid_df = history.where(is_finite("demand_mw")).select(
        "row_id", "location", "demand_mw"
    )
    series = Series.of(valid_df, SITE_KEYS, ["row_id"], sized_by=history)
    risk_curves = compute_exact_percentiles(
        series, "demand_mw", (50, 75, 90, 95)
    ).withColumns(break_points())
    scored_df = (
        series.join(risk_curves)
        .to_frame()
        .select(*valid_df.columns, risk_score("demand_mw").alias("risk_score"))
    )
    return scored_df.withColumn(
        "risk_level", risk_level(F.col("risk_score") + _LEVEL_TOLERANCE)
    )


def deployed_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's errors on the history, with actual (`history`) and default (`served`) trends."""
    history, models = read_tables(spark, data_dir, "site_hours", "site_models")
    history_predictions = (
        build_feature_series(history)
        .join(models)
        .to_frame()
        .withColumn("history", build_deployed_prediction())
    )
    predictions = history_predictions.withColumns(get_default_trends()).withColumn(
        "served", build_deployed_prediction()
    )
    metric_structs = (
        F.struct(*error_metrics(mode)).alias(mode) for mode in ("history", "served")
    )
    best_mode = F.expr(
        f"IF(history.rmse - served.rmse >= {NEGLIGIBLE}, 'served', 'history')"
    )
    site_metrics = (
        predictions.groupBy("location")
        .agg(*metric_structs)
        .withColumn("best", best_mode)
    )
    unpivoted_df = site_metrics.unpivot(
        ["location", "best"], ["history", "served"], "mode", "errors"
    )
    return unpivoted_df.selectExpr(
        "location", "mode", "errors.*", "mode = best AS is_best"
    )


def daily_risk_summary(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Summarise risk per region and day: hours by level, triggered hours, and the location and time of the peak."""
    count_conditions = {
        f"{level}_rows": F.col("risk_level") == level
        for level in ("normal", "elevated", "high", "critical")
    }
    count_conditions["triggered_rows"] = F.col("risk_score") >= validate_threshold(
        threshold
    )
    per_site = (
        _score_history(spark, data_dir)
        .groupBy("region", F.expr("date(ts) AS day"), "location")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.expr(
                "min(struct(-risk_score AS minus_risk, ts, row_id, location)) AS peak"
            ),
        )
    )
    per_region = per_site.groupBy("region", "day").agg(
        F.count("*").alias("locations"),
        *(F.sum(name).alias(name) for name in count_conditions),
        F.min("peak").alias("peak"),
    )
    return per_region.selectExpr(
        "* EXCEPT (peak)",
        "-peak.minus_risk AS peak_risk",
        "peak.location AS peak_location",
        "peak.ts AS peak_ts",
    )


def risk_episodes(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find each site's grid strain episodes (runs of consecutive triggered hours) and their peaks."""
    return episodes(
        _score_history(spark, data_dir).where(
            F.col("risk_score") >= validate_threshold(threshold)
        )
    )


def alert_backtest(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Backtest alerts against observed demand, returning confusion matrix counts, precision and recall per site."""
    history, models = read_tables(spark, data_dir, "site_hours", "site_models")
    threshold = validate_threshold(threshold)
    features = with_serving_features(
        join_lookup(usable_rows(history), prepare_serving_models(models), SITE_KEYS)
    )
    scored_df = with_risk(features, build_deployed_prediction())
    labelled_df = scored_df.withColumns(
        {
            "predicted": F.col("risk_score") >= threshold,
            "actual": risk_score("demand_mw") >= threshold,
        }
    )
    confusion_counts = labelled_df.groupBy("location").agg(
        F.expr("count_if(predicted AND actual) AS hits"),
        F.expr("count_if(predicted AND NOT actual) AS false_alarms"),
        F.expr("count_if(actual AND NOT predicted) AS misses"),
        F.expr("count_if(NOT predicted AND NOT actual) AS quiet"),
    )
    return confusion_counts.selectExpr(
        "*",
        "try_divide(hits, hits + false_alarms) AS precision",
        "try_divide(hits, hits + misses) AS recall",
    )


def _score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(*read_tables(spark, data_dir, "site_hours", "site_models"))
