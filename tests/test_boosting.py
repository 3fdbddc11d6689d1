"""Tests comparing the gradient-boosted trees with Spark ML's implementation."""

import pytest
from pyspark.ml.regression import GBTRegressor

from hazecast.models import trees
from hazecast.models.dataset import as_vector
from hazecast.models.trees import GradientBoosting
from tests.support import collect_column
from tests.training_support import make_noisy_training_set


@pytest.mark.parametrize("block_rows", [1000, 200], ids=["one block", "several blocks"])
def test_blockwise_boosting_matches_spark_ml(spark, monkeypatch, block_rows):
    monkeypatch.setattr(trees, "BOOSTING_ROUNDS", 23)
    monkeypatch.setattr(trees, "BLOCK_ROWS", block_rows)
    data = make_noisy_training_set(spark, 600)
    # Spark fits the gradient of the squared error, which is twice the residual.
    regressor = GBTRegressor(
        **trees._COMMON_SETTINGS,
        maxIter=23,
        stepSize=0.03,
        maxDepth=3,
        minInstancesPerNode=5
    )
    reference_model = GradientBoosting(
        data.features,
        regressor.fit(data.rows.withColumn("_features", as_vector(data.features))),
    )
    blockwise_model = GradientBoosting.fit(data)
    actual, expected = (
        collect_column(model.predict(data.rows), "predicted_aqi_score", "city_id")
        for model in (blockwise_model, reference_model)
    )
    assert actual == pytest.approx(expected, abs=1e-9)
