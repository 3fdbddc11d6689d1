"""Tests for recursive forecasting with the random forest, as used when a cold start selects it."""

import pytest

from hazecast.models import recursion, trees
from hazecast.models.trees import RandomForest
from hazecast.session import materialize
from tests.support import collect_column
from tests.training_support import make_noisy_training_set


def test_task_holds_at_most_three_forest_copies(spark, monkeypatch):
    monkeypatch.setattr(trees, "FOREST_TREES", 4)
    data = make_noisy_training_set(spark, 200)
    udf_counts = []
    model = RandomForest.fit(data)

    def count_udfs_and_materialize(df):
        udf_counts.append(
            df._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
        )
        return materialize(df)

    monkeypatch.setattr(recursion, "materialize", count_udfs_and_materialize)
    feature_exprs = (
        f"double(3 * id) AS {name}" for name in recursion.EXOGENOUS_FEATURES
    )
    inputs_df = spark.range(1, 8).selectExpr(
        "1L AS city_id", "int(id) AS forecast_horizon", *feature_exprs
    )
    actual = collect_column(
        recursion.forecast_with_model(inputs_df, data.rows, model),
        "predicted_aqi_score",
        "forecast_horizon",
    )
    assert actual == pytest.approx(
        collect_column(
            model.predict(inputs_df), "predicted_aqi_score", "forecast_horizon"
        )
    )
    assert udf_counts == [0, 3, 3]
