"""Distributed least-squares regression for any number of groups of any size.

Each partition is pre-aggregated into moments (count, means and centred cross products), and only those are shuffled.
The moments are then merged per group and the resulting 10x10 normal equations are solved.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tsrisk.functions.numbers import FLOAT_TOLERANCE
from tsrisk.models.arrow_batches import (
    iter_consecutive_groups,
    to_record_batches,
    to_matrix,
)
from tsrisk.operators.features import FEATURES, TARGET

LINEAR = "LinearRegression"

_COLUMNS = (*FEATURES, TARGET)
_MOMENTS_SCHEMA = "count bigint, means array<double>, products array<double>, lows array<double>, highs array<double>"
_SOLUTION_SCHEMA = (
    "train_rows bigint, train_mean double, intercept double, weights array<double>"
)

# Singular values of the correlation matrix below this fraction of the largest are treated as exact collinearity.
_RANK_TOLERANCE = 1e-12


def fit_linear(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a least-squares model of demand on the ten features for each key. See `solve_least_squares`."""
    return solve_least_squares(compute_partial_moments(df, keys), keys)


def build_linear_prediction() -> Column:
    """Build an expression that predicts demand from a row's features, `intercept` and `weights`."""
    return F.expr(
        " + ".join(
            [
                "intercept",
                *(f"weights[{index}] * {name}" for index, name in enumerate(FEATURES)),
            ]
        )
    )


def compute_partial_moments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute moments per key within each partition. They can be regrouped freely before `solve_least_squares`."""
    schema = _build_keyed_schema(df, keys, _MOMENTS_SCHEMA)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            key
            | _merge_moments(
                _compute_moments(to_matrix(batch, _COLUMNS)) for batch in group_batches
            )
            for key, group_batches in iter_consecutive_groups(batches, keys)
        )
        return to_record_batches(results, schema)

    projected_df = df.select(*keys, *_COLUMNS)
    return (
        projected_df.sortWithinPartitions(*keys) if keys else projected_df
    ).mapInArrow(aggregate_partition, schema)


def solve_least_squares(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `train_rows`, `train_mean`, `intercept` and `weights` (in MW per unscaled feature unit) for each key.

    Constant features get weight 0. When features are collinear, such as month and season in a short history, the
    solution is not unique and the one with the minimum-norm standardised weights is returned.
    """
    schema = _build_keyed_schema(moments, keys, _SOLUTION_SCHEMA)

    def solve_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            key
            | _solve_normal_equations(
                _merge_moments(
                    partial for batch in group_batches for partial in batch.to_pylist()
                )
            )
            for key, group_batches in iter_consecutive_groups(batches, keys)
        )
        return to_record_batches(results, schema)

    partitioned_df = (
        moments.repartition(*keys).sortWithinPartitions(*keys)
        if keys
        else moments.repartition(1)
    )
    return partitioned_df.mapInArrow(solve_groups, schema)


def _build_keyed_schema(
    df: DataFrame, keys: Sequence[str], fields_ddl: str
) -> StructType:
    return StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(fields_ddl)]
    )


def _compute_moments(values: np.ndarray) -> dict:
    means = values.mean(axis=0)
    centred = values - means
    products = (centred.T @ centred).ravel()
    return {
        "count": len(values),
        "means": means,
        "products": products,
        "lows": values.min(0),
        "highs": values.max(0),
    }


def _merge_moments(partials: Iterable[dict]) -> dict:
    """Merge partial moments with the Chan-Golub-LeVeque pairwise update, which avoids catastrophic cancellation."""
    count = 0
    means = 0.0
    products = 0.0
    minima = np.inf
    maxima = -np.inf
    for partial in partials:
        delta = np.asarray(partial["means"]) - means
        weight = partial["count"] / (count + partial["count"])
        products = (
            products
            + np.asarray(partial["products"])
            + np.outer(delta, delta).ravel() * (count * weight)
        )
        count = count + partial["count"]
        means = means + delta * weight
        minima = np.minimum(minima, partial["lows"])
        maxima = np.maximum(maxima, partial["highs"])
    return {
        "count": count,
        "means": means,
        "products": products,
        "lows": minima,
        "highs": maxima,
    }


def _solve_normal_equations(moments: dict) -> dict:
    means, maxima = moments["means"], moments["highs"]
    products = moments["products"].reshape(len(means), -1)
    has_variance = maxima - moments["lows"] > FLOAT_TOLERANCE * np.maximum(
        np.abs(maxima), 1
    )
    active = np.flatnonzero(has_variance[:-1] & has_variance[-1])
    scales = np.sqrt(products[active, active])
    correlations = products[np.ix_(active, active)] / np.outer(scales, scales)
    weights = np.zeros(len(means) - 1)
    weights[active] = (
        np.linalg.lstsq(correlations, products[active, -1] / scales, _RANK_TOLERANCE)[0]
        / scales
    )
    return {
        "train_rows": moments["count"],
        "train_mean": means[-1],
        "intercept": means[-1] - weights @ means[:-1],
        "weights": weights,
    }
