"""Tests comparing the random forest with reference trees built by exhaustive split search."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from hazecast.models import forest, trees
from hazecast.models.binning import compute_feature_levels, quantize_features
from hazecast.models.dataset import as_vector
from hazecast.models.store import ModelStore
from hazecast.models.trees import RandomForest
from tests.support import collect_column
from tests.training_support import make_noisy_training_set


def brute_force_tree_predictions(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, depth: int
) -> np.ndarray:
    def compute_squared_error(mask: np.ndarray) -> float:
        return (
            weights[mask] @ (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
        )

    candidate_splits = (
        [values <= threshold for values in x.T for threshold in np.unique(values)]
        if depth
        else []
    )
    valid_splits = [
        left
        for left in candidate_splits
        if min(weights[left].sum(), weights[~left].sum()) >= 2
    ]
    predicted = np.full(len(y), np.average(y, weights=weights))
    if valid_splits:
        errors = np.array(
            [
                compute_squared_error(mask) + compute_squared_error(~mask)
                for mask in valid_splits
            ]
        )
        # Two features can produce the same split. Break ties by feature order, ignoring floating-point error.
        left = valid_splits[np.argmax(errors < errors.min() + 1e-8)]
        for mask in (left, ~left):
            predicted[mask] = brute_force_tree_predictions(
                x[mask], y[mask], weights[mask], depth - 1
            )
    return predicted


@pytest.mark.parametrize(
    ("task_rows", "depth"),
    [(1000, 14), (150, 14), (0, 3)],
    ids=["tasks", "both", "histograms"],
)
def test_forest_matches_exhaustive_split_search_for_each_training_strategy(
    spark, monkeypatch, task_rows, depth
):
    settings = {
        "FOREST_TREES": 4,
        "FOREST_DEPTH": depth,
        "FOREST_TASK_ROWS": task_rows,
        "BLOCK_ROWS": 200,
    }
    for name, value in settings.items():
        monkeypatch.setattr(trees, name, value)
    monkeypatch.setattr(forest, "NODES_PER_PASS", 6)
    data = make_noisy_training_set(spark, 600)
    quantized_df = quantize_features(
        data.shuffled_train(200), compute_feature_levels(data.train, data.features, 32)
    )
    indexed_pdf = quantized_df.selectExpr(
        "*", "spark_partition_id() AS block"
    ).toPandas()
    indexed_pdf["number"] = (
        indexed_pdf["block"].astype(int) * 2**32
        + indexed_pdf.groupby("block").cumcount()
    )
    sorted_pdf = indexed_pdf.sort_values("city_id")
    x = sorted_pdf[list(data.features)].to_numpy()
    y = sorted_pdf["aqi_score"].to_numpy()
    bootstrap_weights = forest.bootstrap_draws(
        sorted_pdf["number"].to_numpy(), range(4), 42
    )
    expected = np.mean(
        [
            brute_force_tree_predictions(x, y, weights.astype(float), depth)
            for weights in bootstrap_weights
        ],
        axis=0,
    )
    actual = collect_column(
        RandomForest.fit(data).predict(data.rows), "predicted_aqi_score", "city_id"
    )
    np.testing.assert_allclose(actual, expected)


def test_bootstrap_samples_match_dataset_size_and_are_independent():
    weights = np.array(list(forest.bootstrap_draws(np.arange(200_000), range(5), 42)))
    np.testing.assert_allclose(
        [weights.mean(axis=1), weights.var(axis=1)], 1, atol=0.02
    )
    np.testing.assert_allclose((weights == 0).mean(axis=1), np.exp(-1), atol=0.01)
    np.testing.assert_allclose(np.corrcoef(weights), np.eye(5), atol=0.01)


def test_store_loads_forest_in_legacy_spark_ml_format(spark, tmp_path):
    data = make_noisy_training_set(spark, 100)
    store = ModelStore(spark, str(tmp_path))
    regressor = RandomForestRegressor(**trees._COMMON_SETTINGS, numTrees=2, maxDepth=2)
    legacy_model = RandomForest(
        data.features,
        regressor.fit(data.rows.withColumn("_features", as_vector(data.features))),
    )
    store.register(legacy_model, {}, {})
    assert (
        store.load().model.predict(data.rows).collect()
        == legacy_model.predict(data.rows).collect()
    )
