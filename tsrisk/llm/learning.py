"""Shared training utilities for small supervised models: labelled text sampling and logistic regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LABELLED = 20_000


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """Sample up to `max_labelled` rows (`doc_id`, `text`, `label`) deterministically by a hash of the id.

    Null texts and labels other than 0 and 1 are dropped. Conflicting labels for an id resolve to 1, and multiple texts
    resolve to the lexicographic minimum. Only the bounded sample of labels is broadcast; the corpus is not shuffled.
    """
    valid_labels = (
        labels.where(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    texts = (
        docs.select("doc_id", "text")
        .where("text IS NOT NULL")
        .join(F.broadcast(sample), "doc_id")
    )
    return texts.groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("label").alias("label")
    )


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression with Newton's method and return the intercept and weights (all 0 for empty input).

    The L2 penalty applies to standardised features and keeps the weights finite when the classes are separable.
    """
    if not len(labels):
        return 0.0, np.zeros(features.shape[1])
    mean = features.mean(axis=0)
    scale = features.std(axis=0)
    scale[scale < 1e-9] = np.inf
    design = np.column_stack([np.ones(len(labels)), (features - mean) / scale])
    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (
            design.T * (probabilities * (1 - probabilities))
        ) @ design + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - l2_penalty * weights
        )
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    coefficients = weights[1:] / scale
    return float(weights[0] - coefficients @ mean), coefficients
