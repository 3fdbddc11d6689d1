"""Tests for global models trained across all cities."""

import json
from functools import partial
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark import SparkContext

from hazecast.jobs import training
from hazecast.models import network, trees
from hazecast.models.binning import compute_feature_levels, quantize_features
from hazecast.models.dataset import TooFewRowsError, TrainingSet
from hazecast.models.holdout import Holdout, regression_metrics
from hazecast.models.network import DenseNetwork
from hazecast.models.ridge import Ridge
from hazecast.models.store import ModelStore, UnusableModelError
from hazecast.models.trees import GradientBoosting, RandomForest
from hazecast.plans import learning, runs, serving
from hazecast.schemas import KEY_COLUMNS, LAGS
from hazecast.session import run_concurrently
from tests import brute_force
from tests.support import (
    NOW,
    assert_same_rows,
    time_at,
    collect_column,
    frame,
    collect_records,
    run_reference_sql,
    session_setting,
    write_inputs,
)

HOLDOUT_SORT_COLUMNS = ("event_time", "city_id")


@pytest.fixture(scope="module")
def data(spark, small_folder):
    return learning.load_training_set(spark, small_folder)


@pytest.fixture(scope="module")
def fitted(data):
    model_classes = (Ridge, RandomForest, GradientBoosting, DenseNetwork)
    return dict(
        zip(
            model_classes,
            run_concurrently(
                data.rows.sparkSession,
                *(partial(model_class.fit, data) for model_class in model_classes),
            ),
        )
    )


@pytest.fixture(scope="module")
def answers(spark, small_folder):
    """Run the queries that fit tree models concurrently, since a single query leaves most cores idle."""
    queries = (
        learning.random_forest_holdout,
        learning.gradient_boosting_holdout,
        learning.forest_feature_importance,
        learning.forest_shapley_attribution,
        serving.recursive_forecast_trees,
        runs.model_training_job,
        runs.leak_free_model_training_job,
        runs.backfill_train_forecast_job,
    )
    results = run_concurrently(
        spark,
        *(
            lambda query=query: query(spark, small_folder).toPandas()
            for query in queries
        ),
    )
    return dict(zip(queries, results))


def write_single_city_inputs(folder: Path, scores) -> str:
    rows = [
        {"city_id": 1, "event_time": time_at(hour), "aqi_score": score, "co": 0.1}
        for hour, score in enumerate(scores)
    ]
    return write_inputs(folder, stored_features=rows)


@pytest.mark.parametrize("size", [0, 1, 2, 5, 61, 200])
def test_holdout_split_is_exact_with_tied_timestamps(spark, tiny_groups, size):
    keys = sorted(
        (time_at(-1) if i % 7 else time_at(-i), (-1) ** i * 3 ** (i % 40) + i)
        for i in range(size)
    )
    df = frame(
        spark,
        "stored_features",
        [
            {"event_time": event_time, "city_id": city_id}
            for event_time, city_id in keys
        ],
    )
    train = collect_records(df.where(Holdout.of(df).is_train), *HOLDOUT_SORT_COLUMNS)
    assert [(row["event_time"], row["city_id"]) for row in train] == keys[
        : int(0.8 * size)
    ]


@pytest.mark.parametrize(
    ("pairs", "r2"),
    [
        ([(5.0, 5.0)], 0),
        ([(0.1, 0.1)] * 3, 1),
        ([(0.1, 0.1), (0.1, 0.2)], 0),
        ([(0.0, 1.0), (4.0, 3.0)], 0.75),
    ],
)
def test_r2_of_degenerate_holdouts(spark, pairs, r2):
    test_df = spark.createDataFrame(pairs, "aqi_score double, guess double")
    assert collect_column(regression_metrics(test_df, {"guess": "guess"}), "r2") == [r2]


@pytest.mark.parametrize("folder_name", ["small_folder", "awkward_folder"])
def test_ridge_matches_exact_solution(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    train, _, features = brute_force.split(brute_force.feature_table(folder))
    reference = brute_force.ExactRidge(train, features)
    actual = learning.ridge_fit(spark, folder).toPandas().set_index("feature")
    assert list(actual.index) == features
    np.testing.assert_allclose(actual["weight"], reference.weights.round(4), atol=1e-9)
    np.testing.assert_allclose(
        actual[["train_mean", "train_std"]].T,
        [reference.mean, reference.std],
        rtol=1e-10,
    )
    np.testing.assert_allclose(actual["intercept"], reference.intercept)
    assert actual.loc["forecast_horizon", ["train_std", "weight"]].tolist() == [0, 0]


def test_leak_free_ridge_matches_exact_solution(spark, awkward_folder, tiny_groups):
    features_pdf = brute_force.with_serving_lags(
        brute_force.feature_table(awkward_folder)
    )
    train, test, features = brute_force.split(features_pdf, train_medians=True)
    actual = collect_column(
        learning.leak_free_ridge_holdout(spark, awkward_folder),
        "predicted_aqi_score",
        *HOLDOUT_SORT_COLUMNS,
    )
    np.testing.assert_allclose(
        actual, brute_force.ExactRidge(train, features).predict(test), atol=1e-7
    )


def relative_rmse(predictions_df, data) -> float:
    pdf = predictions_df.toPandas()
    rmse = brute_force.compute_metrics(pdf["predicted_aqi_score"], pdf["aqi_score"])[
        "rmse"
    ]
    return (
        rmse
        / brute_force.compute_metrics(data.scaling["aqi_score"].mean, pdf["aqi_score"])[
            "rmse"
        ]
    )


@pytest.mark.parametrize("kind", [Ridge, RandomForest, GradientBoosting])
def test_model_halves_mean_baseline_rmse(data, fitted, kind):
    assert relative_rmse(fitted[kind].predict(data.test), data) < 0.5


def test_network_halves_mean_baseline_rmse_on_medium_dataset(spark, medium_folder):
    predictions_df = learning.dense_network_holdout(spark, medium_folder)
    assert (
        relative_rmse(predictions_df, learning.load_training_set(spark, medium_folder))
        < 0.5
    )


def test_network_beats_mean_baseline_on_small_dataset_with_out_of_range_spike(
    data, fitted
):
    assert relative_rmse(fitted[DenseNetwork].predict(data.test), data) < 1


@pytest.mark.parametrize("kind", [Ridge, RandomForest, GradientBoosting, DenseNetwork])
def test_save_and_load_preserves_predictions(spark, data, fitted, kind, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.register(fitted[kind], {}, {})
    assert collect_records(
        store.load().model.predict(data.test), *KEY_COLUMNS
    ) == collect_records(fitted[kind].predict(data.test), *KEY_COLUMNS)


def test_forest_has_expected_tree_count_and_predicts_within_label_range(data, fitted):
    forest = fitted[RandomForest]
    assert (forest.ensemble.getNumTrees, forest.ensemble.getSeed()) == (250, 42)
    min_score, max_score = data.train.selectExpr(
        "min(aqi_score)", "max(aqi_score)"
    ).first()
    assert all(
        min_score <= score <= max_score
        for score in collect_column(forest.predict(data.test), "predicted_aqi_score")
    )


def test_boosting_outperforms_first_tree_on_medium_dataset(spark, medium_folder):
    data = learning.load_training_set(spark, medium_folder)
    model = GradientBoosting.fit(data)
    first_tree = (
        model.ensemble.trees[0]
        .setFeaturesCol("_features")
        .setPredictionCol("predicted_aqi_score")
    )
    first_tree_error = relative_rmse(
        GradientBoosting(model.features, first_tree).predict(data.test), data
    )
    assert model.ensemble.getNumTrees == 250
    assert relative_rmse(model.predict(data.test), data) < 0.75 * first_tree_error


def test_boosting_round_applies_learning_rate_to_residuals_of_all_training_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(trees, "BOOSTING_ROUNDS", 2)
    monkeypatch.setattr(trees, "BOOSTING_DEPTH", 1)
    df = spark.range(40).selectExpr(
        "id AS city_id", "now() AS event_time", "id % 2 AS co", "id DIV 2 % 2 AS o3"
    )
    df = df.selectExpr("*", "100D * co + 2 * o3 + pow(city_id DIV 4, 2) AS aqi_score")
    model = GradientBoosting.fit(
        TrainingSet(df, Holdout(40, 40, "true"), ("co", "o3"), {})
    )
    predicted = collect_column(
        model.predict(df.where("city_id < 4")), "predicted_aqi_score", "city_id"
    )
    assert predicted == pytest.approx(
        [29.5 - 0.06, 129.5 - 0.06, 29.5 + 0.06, 129.5 + 0.06]
    )


def test_forest_and_network_are_independent_of_parallelism_and_batch_size(
    spark, small_folder, data, fitted
):
    model_classes = (RandomForest, DenseNetwork)
    with (
        mock.patch.object(SparkContext, "defaultParallelism", 1),
        session_setting(spark, "spark.sql.shuffle.partitions", "3"),
        session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "37"),
    ):
        reloaded_data = learning.load_training_set(spark, small_folder)
        refitted = run_concurrently(
            spark,
            *(partial(model_class.fit, reloaded_data) for model_class in model_classes),
        )
    for model_class, model in zip(model_classes, refitted):
        assert_same_rows(
            collect_records(model.predict(data.test)),
            collect_records(fitted[model_class].predict(data.test)),
            tolerance=1e-6,
        )


@pytest.mark.parametrize(
    ("query", "kind"),
    [
        (learning.random_forest_holdout, RandomForest),
        (learning.gradient_boosting_holdout, GradientBoosting),
    ],
)
def test_holdout_queries_score_all_test_rows_and_match_training_job_metrics(
    data, answers, query, kind
):
    predictions = answers[query]
    job_metrics = answers[runs.model_training_job].set_index("candidate").loc[kind.name]
    assert len(predictions) == data.holdout.test_rows == job_metrics["test_rows"]
    expected = brute_force.compute_metrics(
        predictions["predicted_aqi_score"], predictions["aqi_score"]
    )
    assert job_metrics[list(expected)].to_dict() == pytest.approx(expected)


def test_leak_free_training_includes_network_as_candidate(small_folder, answers):
    comparison = answers[runs.leak_free_model_training_job].set_index("candidate")
    features_pdf = brute_force.with_serving_lags(
        brute_force.feature_table(small_folder)
    )
    train, test, features = brute_force.split(features_pdf, train_medians=True)
    reference = brute_force.ExactRidge(train, features)
    for name, predicted in {
        "baseline_persistence": test["aqi_lag_1h"],
        "ridge": reference.predict(test),
    }.items():
        assert comparison.loc[name, "rmse"] == pytest.approx(
            brute_force.compute_metrics(predicted, test["aqi_score"])["rmse"]
        )
    assert list(comparison.index[3:]) == [
        "ridge",
        "random_forest",
        "hist_gradient_boosting",
        "dense_network",
    ]
    assert list(comparison.index[comparison["selected"]]) == [
        comparison["rmse"].iloc[3:].idxmin()
    ]


def test_cold_start_forecasts_every_input_row_with_one_model(small_folder, answers):
    forecasts = answers[runs.backfill_train_forecast_job]
    assert len(forecasts) == len(
        run_reference_sql("forecast_input_frame", small_folder)
    )
    assert set(forecasts["training_rows"]) == {
        len(run_reference_sql("history_backfill_job", small_folder))
    }
    assert (
        forecasts["model_name"].nunique() == 1
        and forecasts["predicted_aqi_score"].between(0, 500).all()
    )


def test_quantization_uses_all_levels_covers_tails_and_rounds_to_nearest(spark):
    features_df = spark.range(5000).selectExpr(
        "exp(id / 500) AS pm2_5", "exp(id * 37 % 5000 / 500) AS co", "7D AS o3"
    )
    train_df = features_df.selectExpr("*", "pm2_5 AS aqi_score")
    quantized = quantize_features(
        train_df, compute_feature_levels(train_df, features_df.columns, 128)
    ).toPandas()
    assert quantized[features_df.columns].nunique().tolist() == [128, 128, 1]
    assert quantized["pm2_5"].max() > quantized["aqi_score"].quantile(0.999)
    distances = np.abs(
        quantized["aqi_score"].to_numpy()[:, None] - quantized["pm2_5"].unique()
    )
    np.testing.assert_array_equal(
        (quantized["aqi_score"] - quantized["pm2_5"]).abs(), distances.min(axis=1)
    )


def test_forest_importances_are_ranked_and_normalized(answers):
    ranked = answers[learning.forest_feature_importance].sort_values("importance_rank")
    importances = ranked.set_index("feature")["importance"]
    assert importances.is_monotonic_decreasing
    assert importances.sum() == pytest.approx(1)
    assert importances["forecast_horizon"] == 0
    assert importances[["pm2_5", "pm10", *LAGS]].sum() > 0.8


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(9, 4))
    y = rng.normal(size=9)
    dropout_mask = (rng.random((9, 48)) > 0.1) / 0.9
    parameters = network._initial_parameters(4)
    direction = rng.normal(size=len(network._initial_parameters(4)))

    def compute_loss(step: float) -> float:
        output = network._forward(
            network._get_layer_views(parameters + step * direction, 4), x, dropout_mask
        )[-1]
        return np.mean((output.ravel() - y) ** 2)

    gradient = network._gradient(
        network._get_layer_views(parameters, 4), x, y, dropout_mask
    )
    assert gradient @ direction == pytest.approx(
        (compute_loss(1e-7) - compute_loss(-1e-7)) / 2e-7, rel=1e-5
    )


def test_ridge_shapley_values_equal_centered_linear_terms(spark, small_folder):
    train, test, features = brute_force.split(brute_force.feature_table(small_folder))
    reference = brute_force.ExactRidge(train, features)
    expected = (
        (test[features].tail(100) - test[features].tail(50).mean())
        * reference.weights
        / reference.std.replace(0, np.inf)
    )
    attributions = learning.ridge_shapley_attribution(spark, small_folder).toPandas()
    actual = attributions.pivot(
        index=list(HOLDOUT_SORT_COLUMNS), columns="feature", values="attribution"
    )
    np.testing.assert_allclose(actual[features], expected, atol=1e-7)


def test_recursive_tree_forecast_updates_lags_from_predictions(small_folder, answers):
    forecasts = answers[serving.recursive_forecast_trees].sort_values(
        ["city_id", "forecast_horizon"]
    )
    inputs = (
        run_reference_sql("forecast_input_frame", small_folder)
        .to_pandas()
        .sort_values(["city_id", "forecast_horizon"])
    )
    history = brute_force.feature_table(small_folder)
    for city_id, steps in forecasts.groupby("city_id"):
        series = brute_force.get_initial_history(
            history.loc[history["city_id"] == city_id, "aqi_score"]
        )
        for _, step in steps.iterrows():
            assert step[list(LAGS)].tolist() == pytest.approx(
                brute_force.compute_next_lags(series)
            )
            series.append(step["predicted_aqi_score"])
    assert forecasts["predicted_aqi_score"].between(0, 500).all()
    baseline_metrics = brute_force.compute_metrics(
        history["aqi_score"].mean(), inputs["aqi_score"]
    )
    assert (
        brute_force.compute_metrics(
            forecasts["predicted_aqi_score"], inputs["aqi_score"]
        )["mae"]
        < baseline_metrics["mae"]
    )


@pytest.mark.parametrize(
    "query",
    [
        learning.ridge_fit,
        learning.leak_free_ridge_holdout,
        learning.random_forest_holdout,
        learning.gradient_boosting_holdout,
        learning.dense_network_holdout,
        learning.forest_feature_importance,
        learning.forest_shapley_attribution,
        learning.ridge_per_city,
        runs.city_ridge_training_job,
        serving.recursive_forecast_trees,
    ],
)
def test_queries_return_empty_below_minimum_labeled_rows(spark, tmp_path, query):
    assert (
        query(
            spark,
            write_single_city_inputs(
                tmp_path, [*map(float, range(23)), None, float("nan")]
            ),
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "query",
    [
        learning.leak_free_ridge_holdout,
        learning.random_forest_holdout,
        learning.gradient_boosting_holdout,
    ],
)
def test_models_fit_minimum_rows_with_constant_label(spark, tmp_path, query):
    assert collect_column(
        query(spark, write_single_city_inputs(tmp_path, [57.3] * 24)),
        "predicted_aqi_score",
    ) == pytest.approx([57.3] * 5)


def test_training_raises_on_too_few_rows_and_registers_nothing(spark, tmp_path):
    folder = write_single_city_inputs(tmp_path / "input", map(float, range(23)))
    with pytest.raises(TooFewRowsError):
        training.run(
            spark,
            f"{folder}/stored_features.parquet",
            f"{folder}/cities.parquet",
            str(tmp_path / "models"),
            NOW,
        )
    assert not (tmp_path / "models").exists()


def test_training_selects_explains_and_registers_best_model(
    spark, small_folder, tmp_path
):
    table_paths = (
        f"{small_folder}/stored_features.parquet",
        f"{small_folder}/cities.parquet",
    )
    run = training.run(spark, *table_paths, str(tmp_path), NOW)
    comparison = collect_records(run.comparison)
    baselines_df = run.comparison.where("candidate LIKE 'baseline%'").select(
        "candidate", "rmse", "mae", "r2", "test_rows"
    )
    assert_same_rows(
        collect_records(baselines_df),
        run_reference_sql("baseline_metrics", small_folder).to_pylist(),
    )
    assert [row["candidate"] for row in comparison[3:]] == [
        "ridge",
        "random_forest",
        "hist_gradient_boosting",
    ]
    assert [row for row in comparison if row["selected"]] == [
        min(comparison[3:], key=lambda row: row["rmse"])
    ]

    metadata = json.loads(Path(run.folder, "metadata.json").read_text())
    assert (
        len(metadata["feature_columns"]) + len(metadata["excluded_feature_columns"])
        == 25
    )
    summary = json.loads(Path(run.folder, "explanation_summary.json").read_text())
    assert [summary[name] for name in ("status", "scope", "model_version")] == [
        "ok",
        "latest_holdout_rows",
        1,
    ]
    assert (summary["computed_at"], summary["metrics"]["candidate"]) == (
        "2025-04-01T00:00:00Z",
        run.model_name,
    )
    assert summary["feature_columns"] == metadata["feature_columns"]
    assert json.loads(Path(run.folder, "feature_importance.json").read_text())[
        "top_features"
    ]
    assert (
        f"Selected: {run.model_name}"
        in Path(run.folder, "training_report.md").read_text()
    )

    second_run = training.run(
        spark, *table_paths, str(tmp_path), NOW, candidates=["dense_network"]
    )
    summary = json.loads(
        Path(second_run.folder, "explanation_summary.json").read_text()
    )
    assert (second_run.version, summary["model_version"], summary["status"]) == (
        2,
        2,
        "skipped",
    )
    assert ModelStore(spark, str(tmp_path)).load(pinned=1).folder == run.folder


def test_store_prefers_pinned_then_latest_approved_then_latest_version(
    spark, fitted, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    store.register(fitted[Ridge], {}, {})
    store.register(fitted[Ridge], {}, {})
    assert store.load().version == 2
    store.register(fitted[Ridge], {"approval": "APPROVED"}, {})
    store.register(fitted[Ridge], {}, {})
    assert (store.load().version, store.load(pinned=4).version) == (3, 4)
    with pytest.raises(UnusableModelError, match="model_registry_unavailable"):
        store.load(pinned=9)


@pytest.mark.parametrize(
    ("damage", "verdict"),
    [
        ({"model_name": "abacus"}, "unsupported_model_type"),
        ({"feature_columns": []}, "missing_feature_schema"),
        ({"feature_columns": ["co", "moon_phase"]}, "unknown_feature_schema"),
        ({"folder": "data/gone"}, "missing_model_artifact"),
        ({"feature_columns": ["co"]}, "feature_count_mismatch"),
    ],
)
def test_store_rejects_version_with_invalid_metadata(
    spark, fitted, tmp_path, damage, verdict
):
    store = ModelStore(spark, str(tmp_path))
    store.log.publish(2, store.register(fitted[Ridge], {}, {}).metadata | damage)
    with pytest.raises(UnusableModelError, match=verdict):
        store.load()
