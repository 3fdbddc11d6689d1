"""Tests for batch job outputs, failure recovery and idempotency."""

import json
from pathlib import Path
from unittest import mock

import pytest

from hazecast import cli
from hazecast.jobs import (
    backfill,
    cold_start,
    forecast,
    hourly,
    model_reports,
    repair,
    training,
)
from hazecast.plans import runs, serving
from hazecast.schemas import KEY_COLUMNS
from hazecast.sinks.documents import DocumentFolder, report_relative_path
from hazecast.sinks.warehouse import Warehouse
from hazecast.sources.inputs import Inputs
from tests import brute_force
from tests.support import (
    NOW,
    assert_same_rows,
    time_at,
    collect_column,
    collect_records,
    run_reference_sql,
    stopped_before_publishing,
    write_inputs,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def read_json_documents(folder: str) -> list[dict]:
    return [
        json.loads(line)
        for file in Path(folder).glob("*.json")
        for line in file.read_text().splitlines()
    ]


def keys(rows) -> set[tuple]:
    return {(row["city_id"], row["event_time"]) for row in rows}


def test_hourly_run_recovers_from_failure_and_populates_all_tables(
    spark, awkward_folder, warehouse
):
    initial_rows = collect_records(Inputs(spark, awkward_folder)["stored_features"])
    with stopped_before_publishing("raw_weather"):
        hourly.run(spark, awkward_folder, warehouse.folder, NOW)
    assert_same_rows(
        collect_records(warehouse.features.read()), initial_rows, tolerance=0
    )
    with stopped_before_publishing("raw_air"):
        hourly.run(spark, awkward_folder, warehouse.folder, NOW)
    rows_after_failure = collect_records(warehouse.features.read())
    run = hourly.run(spark, awkward_folder, warehouse.folder, NOW)

    expected = run_reference_sql("hourly_feature_job", awkward_folder).to_pylist()
    assert_same_rows(
        collect_records(warehouse.features.read()), rows_after_failure, tolerance=0
    )
    assert run.rows_inserted == len(expected) == warehouse.raw_air.read().count()
    assert len(rows_after_failure) == len(keys(initial_rows) | keys(expected))
    assert keys(collect_records(warehouse.raw_weather.read())) == keys(
        run_reference_sql("current_weather_flatten", awkward_folder).to_pylist()
    )

    latest_time_by_city = dict(sorted(keys(expected))) | {8: time_at(5), 12: time_at(5)}
    assert keys(collect_records(warehouse.latest.read())) == set(
        latest_time_by_city.items()
    )

    expected_quarantine = (
        run_reference_sql("payload_quarantine", awkward_folder)
        .to_pandas()
        .query("endpoint == 'current'")
    )
    quarantine_df = warehouse.quarantine.read()
    assert sorted(collect_column(quarantine_df, "response_id")) == sorted(
        set(expected_quarantine["response_id"])
    )
    assert "<html>busy</html>" in collect_column(quarantine_df, "payload")


def make_response(response_id: int, hour: float, body: dict) -> dict:
    item = {"dt": int(time_at(hour).timestamp()), **body}
    payload = json.dumps({"list": [item]} if "components" in body else item)
    return {
        "response_id": response_id,
        "city_id": 1,
        "endpoint": "current",
        "fetched_at": time_at(hour),
        "payload": payload,
    }


def test_hourly_runs_ingest_each_response_once_and_match_weather_across_runs(
    spark, warehouse, tmp_path
):
    responses = {"pollution_responses": [], "weather_responses": []}

    def ingest(**new_responses: list[dict]) -> int:
        for source, rows in new_responses.items():
            responses[f"{source}_responses"] += rows
        return hourly.run(
            spark, write_inputs(tmp_path / "input", **responses), warehouse.folder, NOW
        ).rows_inserted

    def run_repair() -> int:
        return repair.run(
            spark,
            warehouse.path("features"),
            str(tmp_path / "input" / "cities.parquet"),
        ).rows_written

    readings = [
        make_response(10 + hour, hour, {"components": {"pm2_5": 10 * hour}})
        for hour in (1, 4, 8)
    ]
    assert (
        ingest(
            pollution=readings[:2],
            weather=[make_response(1, 7, {"main": {"temp": 20}})],
        )
        == 2
    )
    assert run_repair() == 1
    assert ingest(weather=[make_response(2, 3, {"main": {"temp": 15}})]) == 0
    assert run_repair() == 0
    assert ingest(pollution=readings[2:]) == 1
    assert (
        ingest(pollution=[make_response(3, -2000, {"components": {"pm2_5": 1}})]) == 1
    )
    assert collect_column(warehouse.features.read(), "temperature", "event_time") == [
        None,
        None,
        15,
        20,
    ]
    assert collect_column(warehouse.latest.read(), "event_time") == [time_at(8)]


def test_backfill_reports_row_counts_and_is_idempotent(
    spark, awkward_folder, warehouse
):
    run = backfill.run(spark, awkward_folder, warehouse.folder, NOW)
    tables = (
        warehouse.features,
        warehouse.raw_air,
        warehouse.raw_weather,
        warehouse.quarantine,
    )
    snapshots = [collect_records(table.read()) for table in tables]
    expected = run_reference_sql("backfill_run_summary", awkward_folder).to_pylist()
    assert_same_rows(
        read_json_documents(warehouse.backfill_summary.location("cities")), expected
    )
    assert run.rows_inserted == sum(row["rows_inserted"] for row in expected)
    assert run.rows_inserted + run.missing_hours == 1441 * len(expected)

    backfill.run(spark, awkward_folder, warehouse.folder, NOW)
    for table, rows in zip(tables, snapshots):
        assert rows
        assert_same_rows(collect_records(table.read()), rows, tolerance=0)


def test_second_repair_run_is_a_no_op(spark, awkward_folder, warehouse):
    inputs = Inputs(spark, awkward_folder)
    warehouse.features.start_from(inputs["stored_features"])
    first_run, second_run = (
        repair.run(spark, warehouse.path("features"), inputs.path("cities"))
        for _ in range(2)
    )
    totals = (
        run_reference_sql("repair_run_summary", awkward_folder)
        .to_pandas()
        .drop(columns="city_id")
        .sum()
        .tolist()
    )
    assert [
        first_run.rows_read,
        first_run.rows_written,
        first_run.corrected_score_rows,
        first_run.corrected_primary_rows,
    ] == totals
    assert (
        second_run.rows_read,
        second_run.rows_written,
        warehouse.features.version,
    ) == (first_run.rows_read, 0, 2)


def test_forecast_rerun_overwrites_results_and_preserves_skipped_city_document(
    spark, small_folder, warehouse
):
    short_run = forecast.run(spark, small_folder, warehouse.folder, NOW, horizon=6)
    skipped_city_id = min(collect_column(short_run.predictions, "city_id"))
    registry_df = Inputs(spark, small_folder)["model_versions"]
    warehouse.registry.upsert(registry_df.where(f"city_id <> {skipped_city_id}"))
    long_run = forecast.run(spark, small_folder, warehouse.folder, NOW, horizon=30)

    alerts = collect_records(warehouse.alerts.read())
    assert (
        warehouse.prediction_history.read().count()
        == long_run.prediction_rows
        > short_run.prediction_rows
    )
    assert len(alerts) == long_run.alert_rows > 0
    documents = read_json_documents(warehouse.forecast_documents.location("cities"))
    expected_horizons = dict.fromkeys(
        collect_column(long_run.predictions, "city_id"), 30
    ) | {skipped_city_id: 6}
    assert sorted(
        (row["city_id"], row["horizon_hours"]) for row in documents
    ) == sorted(expected_horizons.items())

    entries_by_id = {entry["entry_id"]: entry for entry in collect_records(registry_df)}
    for row in alerts + collect_records(
        warehouse.predictions.read_keys(long_run.predictions.select(*KEY_COLUMNS))
    ):
        entry = entries_by_id[row["entry_id"]]
        terms = (
            weight * (row[name] or 0)
            for name, weight in zip(entry["feature_columns"], entry["weights"])
        )
        assert row["predicted_aqi_score"] == pytest.approx(
            min(max(entry["intercept"] + sum(terms), 0), 500), abs=1e-6
        )


def test_forecast_writes_nothing_when_store_is_false(spark, small_folder, warehouse):
    assert (
        forecast.run(
            spark, small_folder, warehouse.folder, NOW, store=False
        ).prediction_rows
        > 0
    )
    assert not Path(warehouse.folder).exists()


def test_shorter_horizon_does_not_change_earlier_predictions(spark, awkward_folder):
    short_df, long_df = (
        serving.recursive_forecast(spark, awkward_folder, horizon)
        for horizon in (24, 72)
    )
    assert_same_rows(
        collect_records(short_df),
        collect_records(long_df.where("forecast_horizon <= 24")),
        tolerance=0,
    )


def test_exploratory_report_covers_every_city(spark, small_folder):
    reports = collect_records(runs.exploratory_report_job(spark, small_folder))
    assert {row["city_id"] for row in reports} == set(
        run_reference_sql("dataset_coverage", small_folder)["city_id"].to_pylist()
    )
    assert {row["report"].count("\n## ") for row in reports} == {9}


def test_model_reports_include_updated_feature_importances(
    spark, awkward_folder, tmp_path
):
    run = model_reports.run(
        spark, f"{awkward_folder}/model_versions.parquet", awkward_folder, str(tmp_path)
    )
    ranked_features = (
        run.importances.orderBy("importance_rank")
        .toPandas()
        .groupby("city_id")["feature"]
        .agg(list)
        .to_dict()
    )
    for name in ("explanation_summary", "feature_importance", "metadata"):
        documents = read_json_documents(
            DocumentFolder(spark, str(tmp_path)).location(name)
        )
        assert {
            row["city_id"]: [entry["feature"] for entry in row["top_features"]]
            for row in documents
        } == ranked_features
    for city_id, features in ranked_features.items():
        report_path = Path(run.folder, report_relative_path(city_id))
        lines = (
            report_path.read_text()
            .split("## Most important features")[1]
            .strip()
            .splitlines()[2:]
        )
        assert [line.split()[1] for line in lines] == features[:8]


def test_cold_start_resumes_from_failed_stage_and_matches_reference_model(
    spark, small_folder, warehouse, tmp_path
):
    with pytest.raises(FileExistsError, match="would hide"):
        cold_start.run(spark, small_folder, warehouse.folder, NOW)
    with stopped_before_publishing("predictions"):
        cold_start.run(
            spark,
            small_folder,
            warehouse.folder,
            NOW,
            candidates=["ridge"],
            ignore_delivered=True,
        )
    with mock.patch.object(backfill, "run", None), mock.patch.object(
        training, "run", None
    ):
        run = cold_start.run(spark, small_folder, warehouse.folder)
    assert set(collect_column(run.predictions, "created_at")) == {NOW}

    backfilled_rows = run_reference_sql(
        "history_backfill_job", small_folder
    ).to_pylist()
    cities = collect_records(Inputs(spark, small_folder)["cities"])
    history = brute_force.feature_table(
        write_inputs(
            tmp_path / "backfilled", stored_features=backfilled_rows, cities=cities
        )
    )
    train, _, features = brute_force.split(history)
    inputs = run_reference_sql("forecast_input_frame", small_folder).to_pandas()
    expected = brute_force.forecast_recursively(
        brute_force.ExactRidge(train, features).predict, inputs, history
    )
    assert collect_column(
        run.predictions, "predicted_aqi_score", "city_id", "forecast_horizon"
    ) == pytest.approx(expected, abs=1e-6)
    assert (run.model_version, run.training_rows) == (1, len(backfilled_rows))
    assert keys(collect_records(warehouse.predictions.read())) == keys(
        collect_records(run.predictions)
    )


def test_cli_trains_and_forecasts(spark, small_folder, warehouse, tmp_path, capsys):
    common_args = [
        "--models",
        f"{tmp_path}/models",
        "--as-of",
        "2025-04-01T05:30+05:30",
    ]
    table_args = [
        "--features",
        f"{small_folder}/stored_features.parquet",
        "--cities",
        f"{small_folder}/cities.parquet",
    ]
    cli.main(["train", *table_args, *common_args, "--candidates", "ridge"])
    cli.main(
        [
            "forecast",
            "--input",
            small_folder,
            "--output",
            warehouse.folder,
            *common_args,
        ]
    )
    cli.main(["model-info", "--models", f"{tmp_path}/models"])
    train_summary, forecast_summary, model_info = map(
        json.loads, capsys.readouterr().out.splitlines()
    )
    assert (model_info["version"], model_info["model_name"], model_info["folder"]) == (
        1,
        "ridge",
        train_summary["folder"],
    )
    assert train_summary["training_rows"] == len(
        run_reference_sql("training_frame", small_folder)
    )

    forecast_inputs = run_reference_sql("forecast_input_frame", small_folder)
    history = collect_records(warehouse.prediction_history.read())
    assert (forecast_summary["prediction_rows"], keys(history)) == (
        len(forecast_inputs),
        keys(forecast_inputs.to_pylist()),
    )
    assert len({row["predicted_aqi_score"] for row in history}) > 1
    for document in read_json_documents(
        warehouse.forecast_documents.location("cities")
    ):
        model_metadata = [
            document["model"][name]
            for name in ("model_name", "model_version", "model_rmse", "feature_count")
        ]
        assert model_metadata == [
            "ridge",
            1,
            model_info["candidate_metrics"][3]["rmse"],
            len(model_info["feature_columns"]),
        ]


def test_cli_writes_named_query_result(spark, small_folder, tmp_path):
    cli.main(
        [
            "query",
            "worst_hours",
            "--input",
            small_folder,
            "--to",
            str(tmp_path / "worst"),
        ]
    )
    assert_same_rows(
        collect_records(spark.read.parquet(str(tmp_path / "worst"))),
        run_reference_sql("worst_hours", small_folder).to_pylist(),
    )
