"""Document quality classification from text features and site-level priors, using hierarchical empirical Bayes.

A logistic regression on text metrics gives each document's log-odds. Documents under the same path, and paths on the
same host, tend to have similar quality, so a site's rate of good documents is used as the prior. A path with few
documents is shrunk towards its host and a small host towards the corpus, by amounts estimated from the corpus itself.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsrisk.functions.columns import unique_column_name
from tsrisk.llm.columns import sigmoid
from tsrisk.llm.learning import MAX_LABELLED, fit_logistic, sample_labelled_texts
from tsrisk.llm.text_measures import compute_text_metrics
from tsrisk.operators.skew import join_lookup
from tsrisk.storage import materialise

# Ratio features as numerator -> denominator. The remaining features are word count and mean word length.
RATIO_DENOMINATORS = {
    "n_symbols": "word_chars",
    "n_capitals": "word_chars",
    "n_digits": "word_chars",
    "n_controls": "word_chars",
    "n_stops": "word_chars",
    "n_exclamations": "word_chars",
    "n_repeat_words": "n_words",
    "n_stutters": "n_words",
    "n_short_words": "n_words",
    "n_letterless_words": "n_words",
    "n_dup_lines": "n_lines",
}
# Bounds on prior strength, as a document pseudo-count. The upper bound represents zero between-group variance.
PRIOR_STRENGTH_RANGE = 1.0, 1e9


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression coefficients and the base log-odds of a good document in the training data."""

    intercept: float
    weights: tuple[float, ...]
    base_log_odds: float


@dataclass(frozen=True)
class Priors:
    """The corpus-wide rate of good documents, and the pseudo-counts for host-to-corpus and path-to-host shrinkage."""

    mean: float
    host_strength: float
    path_strength: float


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> QualityModel:
    """Fit to `labels.quality` (1 = good) on at most `max_labelled` documents. With no labels, the model is neutral."""
    sample = sample_labelled_texts(docs, labels, "quality", max_labelled)
    metrics_df = sample.select(
        "doc_id", "label", compute_text_metrics("text").alias("measures")
    )
    features = [
        feature.alias(f"feature_{n}")
        for n, feature in enumerate(_build_features(F.col("measures")))
    ]
    table = metrics_df.select("doc_id", "label", *features).toArrow().sort_by("doc_id")
    y = table["label"].to_numpy()
    intercept, weights = fit_logistic(
        np.column_stack([column.to_numpy() for column in table.columns[2:]]), y
    )
    return QualityModel(
        intercept,
        tuple(weights.tolist()),
        math.log((y.sum() + 1) / ((1 - y).sum() + 1)),
    )


def with_text_log_odds(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `text_log_odds`, the log-odds of good quality from the full `text` alone, or null if it has no words."""
    metrics_col = unique_column_name(docs, "measures")
    metrics = F.col(metrics_col)
    log_odds = sum(
        (weight * x for weight, x in zip(model.weights, _build_features(metrics))),
        F.lit(model.intercept),
    )
    metrics_df = docs.withColumn(metrics_col, compute_text_metrics("text"))
    return metrics_df.withColumn(
        "text_log_odds", F.when(metrics["n_words"] > 0, log_odds)
    ).drop(metrics_col)


def classify_by_site(
    scored_docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    min_score: float = 0.5,
) -> DataFrame:
    """Apply site priors to the output of `with_text_log_odds`, adding `host_rate`, `path_rate`, `score` and `kept`.

    The rates are leave-one-out posterior rates of good documents, so a site's only document gets the corpus prior.
    A null host or path forms its own group. A text with no words scores 0 and is excluded from its site's statistics.
    Duplicate rows are each counted. The `min_score` threshold is inclusive.

    The input is scanned twice, so materialise it first if it is narrow. It is pre-aggregated by site before any
    shuffle, and the aggregates are joined back with a size-checked broadcast or a salted join.
    """
    site_key = unique_column_name(scored_docs, "site")
    stats_col = unique_column_name(scored_docs, "sums")
    keyed_docs = scored_docs.withColumn(
        site_key, F.struct(host.alias("host"), path.alias("path"))
    )
    text_prob = sigmoid(F.col("text_log_odds"))
    site_stats = _aggregate_by_site(
        keyed_docs.select(F.col(site_key).alias("site"), text_prob.alias("good"))
    )
    priors = _estimate_priors(site_stats)
    site_lookup = materialise(
        site_stats.select(
            F.col("site").alias(site_key),
            F.struct(*site_stats.drop("site").columns).alias(stats_col),
        )
    )

    def smoothed_rate(level: str, parent_rate: Column, strength: float) -> Column:
        other_good = F.greatest(
            F.col(stats_col)[f"{level}_good"] - F.coalesce(text_prob, F.lit(0.0)),
            F.lit(0.0),
        )
        other_docs = F.col(stats_col)[f"{level}_docs"] - text_prob.isNotNull().cast(
            "int"
        )
        return (other_good + strength * parent_rate) / (other_docs + strength)

    prior = F.least(F.greatest("path_rate", F.lit(1e-9)), F.lit(1 - 1e-9))
    posterior = sigmoid(
        F.col("text_log_odds") - model.base_log_odds + F.log(prior / (1 - prior))
    )
    return (
        join_lookup(keyed_docs, site_lookup, [site_key], "left")
        .withColumn(
            "host_rate", smoothed_rate("host", F.lit(priors.mean), priors.host_strength)
        )
        .withColumn(
            "path_rate", smoothed_rate("path", F.col("host_rate"), priors.path_strength)
        )
        .withColumn("score", F.coalesce(posterior, F.lit(0.0)))
        .withColumn("kept", F.col("score") >= min_score)
        .drop(site_key, stats_col)
    )


def _build_features(metrics: Column) -> list[Column]:
    """Build the feature columns. Square roots amplify small ratios, so a little junk in a long text is detectable."""

    def ratio(numerator: str, denominator: str) -> Column:
        return metrics[numerator] / F.greatest(metrics[denominator], F.lit(1))

    ratio_features = [
        F.sqrt(ratio(numerator, denominator))
        for numerator, denominator in RATIO_DENOMINATORS.items()
    ]
    return [
        F.log1p(metrics["n_words"]),
        F.log1p(ratio("word_chars", "n_words")),
        *ratio_features,
    ]


def _aggregate_by_site(docs: DataFrame) -> DataFrame:
    """Compute each site's document count and expected number of good documents, at both path and host level."""
    aggs = F.count("good").alias("path_docs"), F.coalesce(
        F.sum("good"), F.lit(0.0)
    ).alias("path_good")
    paths = materialise(
        docs.groupBy("site").agg(*aggs).withColumn("host", F.struct("site.host"))
    )
    hosts = paths.groupBy("host").agg(
        F.sum("path_docs").alias("host_docs"), F.sum("path_good").alias("host_good")
    )
    return join_lookup(paths, materialise(hosts), ["host"]).drop("host")


def _estimate_priors(site_stats: DataFrame) -> Priors:
    """Estimate priors by nested method of moments, treating variance beyond sampling noise as between-site variance."""
    sums = (
        site_stats.where("path_docs > 0")
        .selectExpr(
            "sum(path_docs) AS docs",
            "sum(path_good) AS good",
            "count(*) AS paths",
            "sum(path_docs / host_docs) AS hosts",
            "sum(pow(path_good, 2) / path_docs) AS path_squares",
            "sum(path_good * host_good / host_docs) AS host_squares",
            "sum(pow(path_docs, 2) / host_docs) AS path_sizes_in_hosts",
            "sum(pow(path_docs, 2)) / sum(path_docs) AS path_size",
            "sum(double(path_docs) * host_docs) / sum(path_docs) AS host_size",
        )
        .first()
    )
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    if not sums.docs:
        return Priors(0.5, max_strength, max_strength)
    mean = (sums.good + 1) / (sums.docs + 2)
    sampling_var = mean * (1 - mean)

    def estimate_variance(excess: float, weight: float) -> float:
        return max(excess, 0.0) / weight if weight > 0.5 else 0.0

    def to_strength(between_var: float) -> float:
        return (
            min(max(sampling_var / between_var - 1, min_strength), max_strength)
            if between_var
            else max_strength
        )

    path_excess = (
        sums.path_squares - sums.host_squares - (sums.paths - sums.hosts) * sampling_var
    )
    path_var = estimate_variance(path_excess, sums.docs - sums.path_sizes_in_hosts)
    host_excess = (
        sums.host_squares - sums.good**2 / sums.docs - (sums.hosts - 1) * sampling_var
    )
    host_excess -= (sums.path_sizes_in_hosts - sums.path_size) * path_var
    return Priors(
        mean,
        to_strength(estimate_variance(host_excess, sums.docs - sums.host_size)),
        to_strength(path_var),
    )
