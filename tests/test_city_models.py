"""Tests for per-city models."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from hazecast.jobs import city_training
from hazecast.models import city_ridge, network
from hazecast.models.city_ridge import Moments
from hazecast.models.registry import validate_model_schemas
from hazecast.plans import learning, runs
from hazecast.session import GROUP_ROWS_SETTING
from hazecast.sinks.warehouse import Warehouse
from hazecast.sources.inputs import Inputs
from tests import brute_force
from tests.support import (
    NOW,
    assert_same_rows,
    time_at,
    collect_column,
    collect_records,
    session_setting,
)


def fit_reference_city_ridges(folder: str) -> list[dict]:
    expected = []
    for city_id, city_pdf in brute_force.feature_table(folder).groupby("city_id"):
        if city_pdf["aqi_score"].count() >= 24:
            train, test, features = brute_force.split(city_pdf)
            metrics = brute_force.compute_metrics(
                brute_force.ExactRidge(train, features).predict(test), test["aqi_score"]
            )
            counts = {
                "training_rows": len(train) + len(test),
                "test_rows": len(test),
                "feature_count": len(features),
            }
            expected.append({"city_id": city_id, **counts, **metrics})
    return expected


@pytest.mark.parametrize("folder_name", ["medium_folder", "awkward_folder"])
def test_per_city_ridge_matches_exact_solution(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    with (
        session_setting(spark, GROUP_ROWS_SETTING, "100"),
        session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "37"),
    ):
        actual = collect_records(learning.ridge_per_city(spark, folder))
    assert_same_rows(actual, fit_reference_city_ridges(folder), tolerance=6e-7)


def test_merged_moments_match_single_pass_and_give_constant_features_zero_weight():
    matrix = np.column_stack(
        [np.full(50, 0.1), np.random.default_rng(3).normal(1e6, 1, (50, 2))]
    )
    merged = Moments.of(matrix[:7]).merge(Moments.of(matrix[7:]))
    expected = Moments.of(matrix)
    np.testing.assert_allclose(merged.scatter, expected.scatter, atol=1e-7)
    assert merged.ridge()[0][0] == 0


def test_task_functions_unpickle_on_workers_without_hazecast():
    task_functions = [
        city_ridge._compute_partial_moments,
        city_ridge._solve_ridge_models,
        network._train_epoch,
    ]
    worker_script = "import pickle, sys; sys.modules['hazecast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(task_functions),
        check=True,
    )


def test_city_training_registers_next_ridge_version_with_baselines(
    spark, awkward_folder
):
    comparison_df = runs.city_ridge_training_job(spark, awkward_folder)
    expected = fit_reference_city_ridges(awkward_folder)
    assert_same_rows(
        collect_records(comparison_df.where("selected").select(*expected[0])), expected
    )
    comparison_pdf = comparison_df.toPandas()
    history = brute_force.feature_table(awkward_folder)
    for city_id, baselines in comparison_pdf[~comparison_pdf["selected"]].groupby(
        "city_id"
    ):
        train, test, _ = brute_force.split(history[history["city_id"] == city_id])
        baseline_predictions = [
            test["aqi_rolling_24h"],
            test["aqi_lag_1h"],
            train["aqi_score"].mean(),
        ]
        expected_rmse = [
            brute_force.compute_metrics(predicted, test["aqi_score"])["rmse"]
            for predicted in baseline_predictions
        ]
        assert baselines.sort_values("candidate")["rmse"].tolist() == pytest.approx(
            expected_rmse, abs=1e-9
        )
    assert comparison_pdf.groupby("city_id")["model_version"].max().to_dict() == {
        -3: 2,
        1: 11,
        2: 6,
        3: 10,
        4: 1,
        5: 2,
        9: 2,
    }


def test_city_training_is_idempotent_and_independent_of_group_size(
    spark, small_folder, tmp_path
):
    with session_setting(spark, GROUP_ROWS_SETTING, "10"):
        small_group_run = city_training.run(spark, small_folder, str(tmp_path), NOW)
    rerun = city_training.run(spark, small_folder, str(tmp_path), NOW)
    assert_same_rows(
        collect_records(small_group_run.entries), collect_records(rerun.entries)
    )
    assert set(collect_column(validate_model_schemas(rerun.entries), "verdict")) == {
        "ok"
    }

    next_day_run = city_training.run(spark, small_folder, str(tmp_path), time_at(24))
    imported_count = Inputs(spark, small_folder)["model_versions"].count()
    assert (
        Warehouse(spark, str(tmp_path)).registry.read().count()
        == imported_count + 2 * next_day_run.cities_trained
    )
