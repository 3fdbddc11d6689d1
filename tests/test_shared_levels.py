"""Tests that tree models in the same training run share one feature binning scan."""

from unittest import mock

from hazecast.models import dataset, trees
from hazecast.models.binning import compute_feature_levels
from hazecast.session import run_concurrently
from tests.training_support import make_noisy_training_set


def test_random_forest_and_gradient_boosting_share_one_binning_scan(spark, monkeypatch):
    monkeypatch.setattr(trees, "FOREST_TREES", 2)
    monkeypatch.setattr(trees, "BOOSTING_ROUNDS", 2)
    data = make_noisy_training_set(spark, 300)
    with mock.patch.object(
        dataset, "value_cells", wraps=dataset.value_cells
    ) as scan_spy:
        run_concurrently(
            spark,
            lambda: trees.RandomForest.fit(data),
            lambda: trees.GradientBoosting.fit(data),
        )
    scan_spy.assert_called_once()
    assert compute_feature_levels(
        data.train, data.features, 32, data.cells
    ) == compute_feature_levels(data.train, data.features, 32)
