"""Tests for AQI scoring and local time conversion using hand-picked values."""

from datetime import datetime, timezone

import pytest

from hazecast.functions import scale
from hazecast.operators.calendar import with_calendar, with_local_text
from hazecast.operators.frames import cast_to_finite_doubles, nullify_non_finite
from hazecast.operators.scoring import (
    with_prediction_labels,
    with_scores,
    with_subscores,
)
from hazecast.schemas import SCORE_COLUMNS
from hazecast.settings import HourWindow, clamp_horizon, clamp_limit
from tests.support import time_at, collect_column, frame, collect_records

READINGS = [
    (
        {
            "pm2_5": 80.0,
            "pm10": 140.0,
            "co": 1200.0,
            "no2": 40.0,
            "o3": 70.0,
            "so2": 12.0,
        },
        (168, "Unhealthy", "pm2_5"),
    ),
    ({"pm2_5": 9.0, "pm10": 54.0}, (50, "Good", "pm2_5")),
    ({"pm2_5": 325.4}, (500, "Hazardous", "pm2_5")),
    ({"pm10": 13.5}, (12, "Good", "pm10")),
    ({"pm10": 40.5}, (38, "Good", "pm10")),
    ({"pm2_5": 9.05, "ow_aqi": 3}, (125, "Unhealthy for Sensitive Groups", "unknown")),
    ({"pm2_5": 325.41, "ow_aqi": 5}, (250, "Very Unhealthy", "unknown")),
    ({"pm2_5": -1.0, "ow_aqi": 6}, (0, "Good", "unknown")),
    (
        {"pm2_5": float("nan"), "nh3": 900.0, "nitric_oxide": 900.0},
        (0, "Good", "unknown"),
    ),
]

PREDICTIONS = [
    (-3.0, 0, "Good", "normal"),
    (50.0, 50, "Good", "normal"),
    (51.0, 51, "Moderate", "normal"),
    (100.0, 100, "Moderate", "normal"),
    (100.5, 100.5, "Unhealthy for Sensitive Groups", "normal"),
    (101.0, 101, "Unhealthy for Sensitive Groups", "sensitive_groups"),
    (150.0, 150, "Unhealthy for Sensitive Groups", "sensitive_groups"),
    (151.0, 151, "Unhealthy", "unhealthy"),
    (200.0, 200, "Unhealthy", "unhealthy"),
    (201.0, 201, "Very Unhealthy", "very_unhealthy"),
    (300.0, 300, "Very Unhealthy", "very_unhealthy"),
    (301.0, 301, "Hazardous", "hazardous"),
    (731.0, 500, "Hazardous", "hazardous"),
    (float("nan"), None, None, "normal"),
    (float("inf"), None, None, "normal"),
]


def test_scoring_handles_ties_breakpoint_gaps_and_fallbacks(spark):
    df = frame(
        spark,
        "air_readings",
        [
            {"reading_id": reading_id, **values}
            for reading_id, (values, _) in enumerate(READINGS)
        ],
    )
    scored_df = (
        with_scores(nullify_non_finite(df)).orderBy("reading_id").select(*SCORE_COLUMNS)
    )
    assert scored_df.collect() == [expected for _, expected in READINGS]


@pytest.mark.parametrize("pollutant", ["pm2_5", "pm10"])
def test_subscores_at_every_breakpoint(spark, pollutant):
    breakpoints = [
        point
        for band in scale.BANDS[pollutant]
        for point in ((band.low, band.low_score), (band.high, band.high_score))
    ]
    df = frame(
        spark,
        "air_readings",
        [{pollutant: float(concentration)} for concentration, _ in breakpoints],
    )
    assert collect_column(
        with_subscores(df), f"{pollutant}_score", pollutant
    ) == pytest.approx([score for _, score in breakpoints])


def test_prediction_labels_at_every_boundary(spark):
    rows = [
        {"prediction_id": prediction_id, "predicted_aqi_score": case[0]}
        for prediction_id, case in enumerate(PREDICTIONS)
    ]
    labelled_df = with_prediction_labels(
        nullify_non_finite(frame(spark, "prediction_log", rows))
    ).orderBy("prediction_id")
    assert labelled_df.select(
        "predicted_aqi_score", "aqi_category", "alert_level"
    ).collect() == [case[1:] for case in PREDICTIONS]


@pytest.mark.parametrize(
    ("zone", "moment", "text", "hour_day_weekday"),
    [
        (
            "Asia/Tashkent",
            "2026-05-30T20:00:00",
            "2026-05-31T01:00:00+0500",
            (1, 31, 6),
        ),
        (
            "Europe/Berlin",
            "2025-03-30T00:59:59.999999",
            "2025-03-30T01:59:59+0100",
            (1, 30, 6),
        ),
        (
            "Europe/Berlin",
            "2025-03-30T01:00:00",
            "2025-03-30T03:00:00+0200",
            (3, 30, 6),
        ),
        (
            "America/St_Johns",
            "2025-01-01T02:00:00",
            "2024-12-31T22:30:00-0330",
            (22, 31, 1),
        ),
        (
            "europe/berlin",
            "2025-03-31T23:00:00",
            "2025-03-31T23:00:00+0000",
            (23, 31, 0),
        ),
        ("PST", "1969-12-31T23:59:59.5", "1969-12-31T23:59:59+0000", (23, 31, 2)),
    ],
)
def test_local_time(spark, zone, moment, text, hour_day_weekday):
    df = frame(
        spark,
        "stored_features",
        [{"city_id": 1, "event_time": datetime.fromisoformat(f"{moment}Z")}],
    )
    [row] = collect_records(
        with_local_text(
            with_calendar(df, frame(spark, "cities", [{"city_id": 1, "tz_name": zone}]))
        )
    )
    assert (row["event_time_local"], row["hour"], row["day"], row["weekday"]) == (
        text,
        *hour_day_weekday,
    )


def test_cast_to_finite_doubles_nullifies_invalid_and_missing_values(spark):
    df = spark.createDataFrame(
        [("1.5", "high", float("inf"))], "co string, o3 string, so2 double"
    )
    assert collect_records(cast_to_finite_doubles(df, ["co", "o3", "so2", "nh3"])) == [
        {"co": 1.5, "o3": None, "so2": None, "nh3": None}
    ]


def test_arguments_are_clamped():
    assert [clamp_horizon(hours) for hours in (None, 0, -5, 24, 999)] == [
        72,
        72,
        1,
        24,
        72,
    ]
    assert [clamp_limit(limit) for limit in (-1, 0, 20, 9999)] == [1, 1, 20, 500]


def test_window_end_is_truncated_to_utc_hour():
    window = HourWindow.ending(datetime(2025, 4, 1, 0, 59))
    assert (window.start, window.end, window.hours) == (
        datetime(2025, 1, 31, tzinfo=timezone.utc),
        time_at(),
        1441,
    )
