"""Tests for input table resolution and for jobs that read the output of upstream jobs."""

import json
import os
import shutil
from pathlib import Path

import pytest

from hazecast import cli
from hazecast.jobs import alert_feed, backfill, forecast, hourly
from hazecast.plans import ingestion, monitoring, serving
from hazecast.schemas import INPUT_SCHEMAS, KEY_COLUMNS
from hazecast.sources.inputs import Inputs
from tests.support import (
    NOW,
    assert_same_rows,
    time_at,
    collect_column,
    collect_records,
    run_reference_sql,
    write_inputs,
)


def copy_input_tables(source: str, target: Path, *table_names: str) -> str:
    target.mkdir(exist_ok=True)
    for name in table_names:
        shutil.copyfile(f"{source}/{name}.parquet", target / f"{name}.parquet")
    return str(target)


def make_response(response_id: int, endpoint: str, hours: float, body: dict) -> dict:
    """Build a synthetic API response for city 1."""
    metadata = {
        "response_id": response_id,
        "city_id": 1,
        "endpoint": endpoint,
        "fetched_at": time_at(hours),
    }
    return metadata | {"payload": json.dumps(body)}


def make_pollution_response(response_id: int, endpoint: str, hours: float) -> dict:
    reading = {"dt": int(time_at(hours).timestamp()), "components": {"pm2_5": 80}}
    return make_response(response_id, endpoint, hours, {"list": [reading]})


def test_missing_stored_table_is_empty_but_missing_cities_or_folder_raises(
    spark, tmp_path
):
    assert Inputs(spark, str(tmp_path))["stored_features"].count() == 0
    for folder, table in (
        (tmp_path, "cities"),
        (tmp_path / "mistyped", "stored_features"),
    ):
        with pytest.raises(FileNotFoundError, match=table):
            Inputs(spark, str(folder))[table]


def test_json_response_files_give_same_results_as_parquet_table(
    spark, awkward_folder, tmp_path
):
    responses = collect_records(Inputs(spark, awkward_folder)["weather_responses"])
    for row in responses:
        partition_dir = (
            tmp_path
            / "weather_responses"
            / f"endpoint={row['endpoint']}"
            / f"city_id={row['city_id']}"
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        file = partition_dir / f"{row['response_id']}.json"
        file.write_bytes((row["payload"] or "").encode())
        os.utime(file, (0, row["fetched_at"].timestamp()))
    for query in (
        ingestion.current_weather_flatten,
        ingestion.forecast_weather_flatten,
    ):
        assert_same_rows(
            collect_records(query(spark, str(tmp_path))),
            run_reference_sql(query.__name__, awkward_folder).to_pylist(),
        )


def test_warehouse_table_overrides_input_table_and_conforms_to_schema(
    spark, small_folder, tmp_path
):
    inputs = Inputs(spark, small_folder, str(tmp_path))
    updates_df = spark.createDataFrame(
        [(1, NOW, "n/a", "7.5")],
        "city_id long, event_time timestamp, co string, o3 string",
    )
    inputs.warehouse.features.upsert(updates_df)
    [row] = collect_records(inputs["stored_features"])
    assert set(row) == set(
        spark.createDataFrame([], INPUT_SCHEMAS["stored_features"]).columns
    )
    assert (row["co"], row["o3"], row["aqi_category"]) == (None, 7.5, None)


def test_incremental_hourly_run_skips_earlier_responses(spark, tmp_path):
    folder = write_inputs(
        tmp_path,
        pollution_responses=[
            make_pollution_response(hour, "current", hour) for hour in (-3, -2, -1)
        ],
    )
    run = hourly.run(spark, folder, None, NOW, since=time_at(-2))
    assert collect_column(run.written, "event_time", *KEY_COLUMNS) == [
        time_at(-2),
        time_at(-1),
    ]


def test_backfill_uses_weather_cached_by_hourly_runs(spark, tmp_path):
    weather = make_response(
        3, "current", -5, {"dt": int(time_at(-4.7).timestamp()), "main": {"temp": 31.5}}
    )
    history = [
        make_pollution_response(1, "history", -5),
        make_pollution_response(2, "history", -9),
    ]
    folder = write_inputs(
        tmp_path, pollution_responses=history, weather_responses=[weather]
    )
    hourly.run(spark, folder, None, NOW)
    assert collect_column(
        backfill.run(spark, folder, None, NOW).written, "temperature", *KEY_COLUMNS
    ) == [None, 31.5]


def test_summaries_and_alerts_use_latest_forecast_run(spark, awkward_folder, tmp_path):
    required_tables = (
        "cities",
        "pollution_responses",
        "weather_responses",
        "stored_features",
        "model_versions",
    )
    folder = copy_input_tables(awkward_folder, tmp_path, *required_tables)
    forecast.run(spark, folder, None, time_at(-1), horizon=2)
    predictions = forecast.run(spark, folder, None, NOW).predictions.toPandas()
    alert_hours = (
        (predictions["alert_level"] != "normal").groupby(predictions["city_id"]).sum()
    )

    assert (
        collect_column(
            serving.forecast_alert_summary(spark, folder), "alert_hours", "city_id"
        )
        == alert_hours.tolist()
    )
    stored_alerts_df = alert_feed.run(spark, folder, forecast=False).where(
        "alert_source = 'stored_alerts'"
    )
    known_city_ids = set(collect_column(Inputs(spark, folder)["cities"], "city_id"))
    assert (
        set(collect_column(stored_alerts_df, "city_id"))
        == set(alert_hours[alert_hours > 0].index) & known_city_ids
        != set()
    )


def test_cli_pipeline_runs_end_to_end_from_only_cities_and_responses(
    spark, small_folder, tmp_path, capsys
):
    folder = copy_input_tables(
        small_folder, tmp_path, "cities", "pollution_responses", "weather_responses"
    )
    now = NOW.isoformat()
    repair_args = [
        "--features",
        f"{folder}/features",
        "--cities",
        f"{folder}/cities.parquet",
    ]
    for command in (
        ["backfill", "--input", folder, "--end", now],
        ["hourly", "--input", folder, "--as-of", now],
        ["repair", *repair_args],
        ["train-cities", "--input", folder, "--as-of", now],
        ["forecast", "--input", folder, "--as-of", now],
        [
            "model-reports",
            "--registry",
            f"{folder}/registry",
            "--input",
            folder,
            "--reports",
            f"{folder}/reports",
        ],
    ):
        cli.main(command)
    backfilled, ingested, repaired, trained, predicted, reported = map(
        json.loads, capsys.readouterr().out.splitlines()
    )

    assert (
        0
        < backfilled["rows_inserted"]
        < repaired["rows_read"]
        <= backfilled["rows_inserted"] + ingested["rows_inserted"]
    )
    assert 0 < repaired["rows_written"] and repaired["corrected_score_rows"] == 0
    assert set(
        collect_column(monitoring.repair_run_summary(spark, folder), "rows_written")
    ) == {0}
    assert (
        predicted["prediction_rows"]
        == serving.recursive_forecast(spark, folder).count()
        > 0
    )
    ready_city_count = (
        monitoring.city_readiness_check(spark, folder)
        .where("model_status = 'ok'")
        .count()
    )
    assert (
        0
        < ready_city_count
        <= len(list(Path(reported["folder"]).glob("*/*.md")))
        <= trained["cities_trained"]
    )
