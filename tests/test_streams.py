"""Tests that streaming output is unaffected by arrival order and mid-batch failures."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from hazecast import cli
from hazecast.operators.batching import split_into_batches
from hazecast.plans import streams
from hazecast.sinks.tables import KeyedTable
from hazecast.sources.inputs import Inputs
from hazecast.streaming.alerts import PredictionAlerts
from hazecast.streaming.closed_hours import ClosedHours
from hazecast.streaming.features import CurrentFeatures
from hazecast.streaming.ingest import HourlyLastReading, LatestRecord, PayloadIngest
from hazecast.streaming.lags import LagsOnArrival, LateRowRepair
from hazecast.streaming.weather import WeatherMatch
from tests.support import (
    assert_same_rows,
    time_at,
    collect_column,
    frame,
    collect_records,
    run_reference_sql,
    stopped_before_publishing,
    write_inputs,
)


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    return str(tmp_path / "landing"), str(tmp_path / "output")


def write_to_landing(job, feed: str, df) -> None:
    df.coalesce(1).write.mode("append").parquet(job.landing(feed))


@pytest.mark.parametrize(
    ("job_class", "feed", "arrival", "last_table", "query"),
    [
        (
            PayloadIngest,
            "pollution_responses",
            "-response_id",
            "quarantine",
            "stream_payload_ingest",
        ),
        (
            HourlyLastReading,
            "air_readings",
            "hash(reading_id)",
            "hourly_readings",
            "stream_hourly_last_reading",
        ),
        (
            LatestRecord,
            "air_readings",
            "-reading_id",
            "latest_readings",
            "stream_latest_record",
        ),
        (
            LateRowRepair,
            "air_readings",
            "-reading_id",
            "repaired_scores",
            "stream_late_row_repair",
        ),
        (
            LateRowRepair,
            "air_readings",
            "-coalesce(unix_micros(event_time), 0)",
            "repaired_scores",
            "stream_late_row_repair",
        ),
        (
            LateRowRepair,
            "air_readings",
            "coalesce(unix_micros(event_time), 0)",
            "repaired_scores",
            "stream_late_row_repair",
        ),
        (
            LagsOnArrival,
            "stored_features",
            "unix_micros(event_time)",
            "recent_scores",
            "stream_lags_on_arrival",
        ),
    ],
)
def test_stream_resumes_after_failure(
    spark, awkward_folder, folders, job_class, feed, arrival, last_table, query
):
    first_batch, second_batch, third_batch = split_into_batches(
        Inputs(spark, awkward_folder)[feed], arrival, 3
    )
    job = job_class(spark, *folders)
    write_to_landing(job, feed, first_batch)
    job.catch_up()
    write_to_landing(job, feed, second_batch)
    with stopped_before_publishing(last_table):
        job.catch_up()
    write_to_landing(job, feed, third_batch)
    job_class(spark, *folders).catch_up()
    assert_same_rows(
        collect_records(job.result()),
        run_reference_sql(query, awkward_folder).to_pylist(),
    )


@pytest.mark.parametrize(
    "feeds",
    [("air_readings", "weather_readings"), ("weather_readings", "air_readings")],
)
def test_weather_match_is_independent_of_feed_arrival_order(
    spark, awkward_folder, folders, feeds
):
    inputs = Inputs(spark, awkward_folder)
    job = WeatherMatch(spark, *folders)
    leading_feed, lagging_feed = feeds
    first_batch, second_batch = split_into_batches(
        inputs[lagging_feed], f"-{inputs[lagging_feed].columns[0]}", 2
    )
    write_to_landing(job, leading_feed, inputs[leading_feed])
    write_to_landing(job, lagging_feed, first_batch)
    job.catch_up()
    write_to_landing(job, lagging_feed, second_batch)
    with stopped_before_publishing("matched_readings"):
        job.catch_up()
    job.catch_up()
    assert_same_rows(
        collect_records(job.result()),
        run_reference_sql("stream_weather_match", awkward_folder).to_pylist(),
    )


def test_alert_stream_limits_files_per_batch_and_processes_each_file_once(
    spark, awkward_folder, folders
):
    inputs = Inputs(spark, awkward_folder)
    job = PredictionAlerts(spark, *folders, inputs.path("cities"))
    for batch in split_into_batches(inputs["prediction_log"], "hash(prediction_id)", 4):
        write_to_landing(job, "prediction_log", batch)
    cli_args = [
        "--landing",
        folders[0],
        "--output",
        folders[1],
        "--cities",
        inputs.path("cities"),
    ]
    for _ in range(2):
        cli.main(["stream", "alerts", *cli_args, "--files-per-batch", "1"])
    assert (
        len(
            list(
                Path(folders[1], "checkpoints", job.table_name, "commits").glob(
                    "[0-9]*"
                )
            )
        )
        == 4
    )
    assert_same_rows(
        collect_records(job.result()),
        run_reference_sql("stream_alerts", awkward_folder).to_pylist(),
    )


def test_closed_hours_emits_each_window_once_and_quarantines_late_and_future_readings(
    spark, folders
):
    job = ClosedHours(spark, *folders, lateness=timedelta(hours=2))
    for batch_index, hours in enumerate(
        [[0.2, 2.9, 40_000], [0.5, 3.0], [0.7, -96, 9.0]]
    ):
        rows = [
            {
                "reading_id": batch_index,
                "city_id": 1,
                "event_time": time_at(hour),
                "received_at": time_at(9),
            }
            for hour in hours
        ]
        write_to_landing(job, "air_readings", frame(spark, "air_readings", rows))
        with stopped_before_publishing("closed_hours_watermark"):
            job.catch_up()
        job.catch_up()
    assert collect_column(job.closed.read(), "measured_at", "window_start") == [
        time_at(0.5),
        time_at(2.9),
        time_at(3.0),
    ]
    assert collect_column(job.result().filter("NOT is_closed"), "measured_at") == [
        time_at(9)
    ]
    quarantined = [
        (row["event_time"], row["reason"])
        for row in collect_records(job.set_aside.read(), "event_time")
    ]
    assert quarantined == [
        (time_at(-96), "too_late"),
        (time_at(0.7), "too_late"),
        (time_at(40_000), "ahead_of_arrival"),
    ]


def test_closed_hours_drops_no_windows_when_replayed_in_arrival_order(
    spark, medium_folder
):
    actual_df = streams.stream_closed_hours(spark, medium_folder)
    expected = run_reference_sql(
        "stream_hourly_last_reading", medium_folder
    ).to_pylist()
    assert_same_rows(collect_records(actual_df.drop("is_closed")), expected)
    watermark = max(row["measured_at"] for row in expected) - timedelta(days=5)
    assert (
        actual_df.filter("is_closed").count()
        == sum(row["window_end"] <= watermark for row in expected)
        > 0
    )


def test_feature_stream_preserves_existing_features(spark, folders):
    landing_dir, output_dir = folders
    write_inputs(
        Path(output_dir),
        stored_features=[{"city_id": 1, "event_time": time_at(-50), "aqi_score": 7.0}],
    )
    job = CurrentFeatures(
        spark, landing_dir, output_dir, f"{output_dir}/cities.parquet"
    )
    payload = '{"list": [{"dt": 1743465600}]}'
    response = {
        "response_id": 1,
        "city_id": 1,
        "endpoint": "current",
        "fetched_at": time_at(),
        "payload": payload,
    }
    write_to_landing(
        job, "pollution_responses", frame(spark, "pollution_responses", [response])
    )
    write_to_landing(job, "weather_responses", frame(spark, "weather_responses", []))
    job.catch_up()
    assert collect_column(
        Inputs(spark, output_dir)["stored_features"], "event_time", "event_time"
    ) == [time_at(-50), time_at()]


@pytest.mark.parametrize(
    ("ahead", "behind"),
    [
        ("pollution_responses", "weather_responses"),
        ("weather_responses", "pollution_responses"),
    ],
)
def test_current_features_are_independent_of_feed_arrival_order(
    spark, awkward_folder, folders, ahead, behind
):
    inputs = Inputs(spark, awkward_folder)
    job = CurrentFeatures(spark, *folders, inputs.path("cities"))
    newer_batch, older_batch = split_into_batches(inputs[behind], "-response_id", 2)
    write_to_landing(job, ahead, inputs[ahead])
    write_to_landing(job, behind, newer_batch)
    job.catch_up()
    write_to_landing(job, behind, older_batch)
    with stopped_before_publishing("features"):
        job.catch_up()
    job.catch_up()
    assert_same_rows(
        collect_records(job.result()),
        run_reference_sql("hourly_feature_job", awkward_folder).to_pylist(),
    )


def test_late_row_repair_reads_only_partitions_within_24_rows_of_new_readings(
    spark, folders, monkeypatch
):
    job = LateRowRepair(spark, *folders)
    scanned_files = []
    original_read_around = KeyedTable.read_around

    def spy_read_around(table: KeyedTable, lookup_df):
        scanned_files[:] = (df := original_read_around(table, lookup_df)).inputFiles()
        return df

    def ingest_and_get_scanned_days(*readings: tuple[int, float, int]) -> set[int]:
        rows = [
            {
                "city_id": city_id,
                "event_time": time_at(hour),
                "reading_id": aqi,
                "ow_aqi": aqi,
            }
            for city_id, hour, aqi in readings
        ]
        write_to_landing(job, "air_readings", frame(spark, "air_readings", rows))
        job.catch_up()
        return {
            day
            for day in range(-11, 2)
            if any(f"part={time_at(days=day).date()}" in file for file in scanned_files)
        }

    monkeypatch.setattr(KeyedTable, "read_around", spy_read_around)
    ingest_and_get_scanned_days(
        (2, -230, 5), *((1, hour, 1) for hour in range(-240, 0))
    )
    assert ingest_and_get_scanned_days((1, 0, 2), (1, -180.5, 2)) == {-9, -8, -7, -1}
    assert ingest_and_get_scanned_days((2, 1, 2)) == {-10}
    assert ingest_and_get_scanned_days((3, -100, 2)) == set()
    assert collect_column(
        job.result().filter("reading_id = 2"), "aqi_rolling_24h", "city_id"
    ) == [25, 25, 250, 75]
    assert job.result().filter("city_id = 1 AND aqi_rolling_24h > 25").count() == 24


def test_stream_handles_min_and_max_sentinel_timestamps(spark, folders):
    job = WeatherMatch(spark, *folders)
    for row_id, event_time in enumerate([datetime.min, datetime.max, datetime.min]):
        row = {"city_id": 1, "event_time": event_time.replace(tzinfo=timezone.utc)}
        write_to_landing(
            job,
            "air_readings",
            frame(spark, "air_readings", [row | {"reading_id": row_id}]),
        )
        write_to_landing(
            job,
            "weather_readings",
            frame(spark, "weather_readings", [row | {"weather_id": row_id}]),
        )
        job.catch_up()
    assert collect_column(
        job.result().select("reading_id", "weather_id"), "weather_id", "reading_id"
    ) == [2, 1, 2]
