"""Tests for random forest feature importances with distributed and task-local node splitting."""

import pytest

from hazecast.models import trees
from hazecast.models.trees import RandomForest
from tests.training_support import make_noisy_training_set


def test_importances_match_for_distributed_and_task_local_splits(spark, monkeypatch):
    monkeypatch.setattr(trees, "FOREST_TREES", 8)
    monkeypatch.setattr(trees, "BLOCK_ROWS", 200)
    data = make_noisy_training_set(spark, 600)
    local_importances = RandomForest.fit(data).importances()
    monkeypatch.setattr(trees, "FOREST_TASK_ROWS", 150)
    assert RandomForest.fit(data).importances() == pytest.approx(local_importances)
    assert sum(local_importances.values()) == pytest.approx(1)
    assert (
        local_importances["pm2_5"] > 0.9
        and local_importances["co"] > local_importances["o3"] == 0
    )
