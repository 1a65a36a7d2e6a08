import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import at, expected, collect_sorted_tuples
from tsrisk.errors import MissingInputError
from tsrisk.models import trees
from tsrisk.models.boosting import TASK_FIT_ROWS_SETTING, fit_boosted
from tsrisk.models.registry import load_models
from tsrisk.models.trees import BoostingParams, fit_forests, sum_leaf_values
from tsrisk.operators.features import FEATURES
from tsrisk.plans.features import feature_table

# Block-wise training runs several Spark jobs per tree, so its tests use fewer trees and a higher learning rate.
FEW_TREES = BoostingParams(trees=12, learning_rate=0.15)
TWO_TREES = BoostingParams(trees=2)
PERCENTILES = [50, 60, 70, 75, 80, 85, 90, 95, 99]


def feature_rows(data_dir):
    return expected("feature_table", data_dir).to_pandas().sort_values(["ts", "row_id"])


def get_trainable_sites(data_dir):
    return {
        location: pdf
        for location, pdf in feature_rows(data_dir).groupby("location")
        if len(pdf) >= 100
    }


def split(pdf):
    return pdf[: len(pdf) * 4 // 5], pdf[len(pdf) * 4 // 5 :]


def fit_least_squares(train):
    x = train[list(FEATURES)].to_numpy(float)
    y = train["demand_mw"].to_numpy()
    scales = np.where(np.ptp(x, axis=0) > 1e-9, x.std(axis=0), np.inf)
    weights = (
        np.linalg.lstsq((x - x.mean(axis=0)) / scales, y - y.mean(), rcond=1e-9)[0]
        / scales
    )
    return y.mean() - x.mean(axis=0) @ weights, weights


def compute_linear_errors(train, test):
    intercept, weights = fit_least_squares(train)
    return (
        intercept
        + test[list(FEATURES)].to_numpy(float) @ weights
        - test["demand_mw"].to_numpy()
    )


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def close(value):
    return pytest.approx(value, rel=1e-7, abs=2e-6)


def predict_forest(forest, features):
    arrays = (
        np.array(forest[name])
        for name in ("split_features", "split_values", "leaf_values")
    )
    return forest["intercept"] + sum_leaf_values(features, *arrays)


class TestLinear:

    def test_missing_artifact_and_metadata_are_reported_in_one_error(
        self, spark, tmp_path
    ):
        with pytest.raises(
            MissingInputError, match=r"model artifact: .*\n- model metadata: "
        ):
            load_models(spark, str(tmp_path))


class TestTrees:
    @staticmethod
    def sample(seed, num_rows):
        rng = np.random.default_rng(seed)
        x = rng.integers(0, 12, (num_rows, 3)).astype(float)
        return np.column_stack(
            [x, np.sin(x[:, 0]) * x[:, 1] + rng.normal(0, 0.3, num_rows)]
        )

    def test_matches_exhaustive_split_search(self):
        def fit_reference_tree(x, residuals, depth):
            masks = [
                x[:, feature] <= value
                for feature in range(x.shape[1])
                for value in np.unique(x[:, feature])[:-1]
            ]
            predictions = np.full(len(x), residuals.mean())
            if depth and masks:
                left = min(
                    masks,
                    key=lambda mask: sum(
                        residuals[child].var() * child.sum() for child in (mask, ~mask)
                    ),
                )
                for child in (left, ~left):
                    predictions[child] = fit_reference_tree(
                        x[child], residuals[child], depth - 1
                    )
            return predictions

        sample = self.sample(1, 300)
        x, y = sample[:, :-1], sample[:, -1]
        expected_predictions = np.full(len(y), y.mean())
        for _ in range(8):
            expected_predictions += 0.3 * fit_reference_tree(
                x, y - expected_predictions, 3
            )
        (forest,) = fit_forests(
            [sample], BoostingParams(trees=8, depth=3, learning_rate=0.3, subsample=1.0)
        )
        assert predict_forest(forest, x) == pytest.approx(expected_predictions)

    def test_forest_generalizes_and_is_independent_of_other_sites_in_batch(self):
        train = self.sample(2, 1500)
        holdout = self.sample(3, 500)
        (standalone,) = fit_forests([train], BoostingParams())
        _, batched, constant = fit_forests(
            [self.sample(4, 2000), train, np.ones((5, 4))], BoostingParams()
        )
        predictions = predict_forest(standalone, holdout[:, :-1])
        assert np.array_equal(predictions, predict_forest(batched, holdout[:, :-1]))
        assert rmse(predictions - holdout[:, -1]) < 0.15 * holdout[:, -1].std()
        assert set(predict_forest(constant, holdout[:, :-1])) == {1.0}

    def test_split_search_skips_unused_bins(self, monkeypatch):
        histogram_sizes, original = [], trees.best_splits
        monkeypatch.setattr(
            trees,
            "best_splits",
            lambda *args: histogram_sizes.append(args[0].size) or original(*args),
        )
        fit_forests([self.sample(1, 300)], BoostingParams(trees=1))
        assert histogram_sizes == [2 * num_nodes * 3 * 12 for num_nodes in (1, 2, 4, 8)]

    def test_large_batch_prediction_avoids_lookups_and_matches_small_batches(
        self, monkeypatch
    ):
        (forest,) = fit_forests([self.sample(1, 300)], BoostingParams())
        rows = self.sample(2, 13_000)
        small_batch_predictions = np.concatenate(
            [predict_forest(forest, batch) for batch in np.split(rows, 26)]
        )
        monkeypatch.delattr(np, "take_along_axis")
        assert np.array_equal(predict_forest(forest, rows), small_batch_predictions)

    def test_small_sites_use_integer_weights_and_produce_identical_forests(
        self, monkeypatch
    ):
        samples = [self.sample(num_rows, num_rows) for num_rows in (2048, 2047, 90)]
        dtype_by_row_count = {}
        original_as_weights = trees.as_weights

        def as_weights_spy(residuals, max_rows):
            weights = original_as_weights(residuals, max_rows)
            dtype_by_row_count[len(weights)] = weights.dtype
            return weights

        monkeypatch.setattr(trees, "as_weights", as_weights_spy)
        params = BoostingParams(trees=12, learning_rate=1.0, subsample=1.0)
        forests = fit_forests(samples, params)
        assert dtype_by_row_count == {2047 + 90: np.int64, 2048: complex}
        monkeypatch.setattr(trees, "as_weights", lambda residuals, _: residuals + 1j)
        for forest, sample in zip(forests, samples):
            np.testing.assert_equal([forest], fit_forests([sample], params))


class TestBlocks:
    @pytest.fixture
    def long_site(self, spark, configure):
        configure(TASK_FIT_ROWS_SETTING, 100)
        sample = np.random.default_rng(5).normal(size=(950, len(FEATURES) + 1))
        columns = {
            "location": ["long"] * len(sample),
            "position": np.arange(len(sample)) + 1,
        }
        return sample, spark.createDataFrame(
            pa.table(columns | dict(zip([*FEATURES, "demand_mw"], sample.T)))
        )

    @staticmethod
    def check_forest(actual_forest, sample, params):
        (expected_forest,) = fit_forests([sample], params)
        assert all(
            np.array_equal(actual_forest[name], values)
            for name, values in expected_forest.items()
        )

    def test_runs_one_stage_per_tree_level(self, spark, long_site):
        sample, df = long_site
        sc = spark.sparkContext
        tracker = spark.sparkContext.statusTracker()

        def count_stages(num_trees):
            sc.setLocalProperty("spark.jobGroup.id", f"{num_trees} trees")
            models_df = fit_boosted(df, BoostingParams(trees=num_trees))
            sc.setLocalProperty("spark.jobGroup.id", None)
            self.check_forest(
                models_df.first(), sample, BoostingParams(trees=num_trees)
            )
            return sum(
                len(tracker.getJobInfo(job).stageIds)
                for job in tracker.getJobIdsForGroup(f"{num_trees} trees")
            )

        assert count_stages(7) - count_stages(1) < 1.5 * 6 * BoostingParams().depth
