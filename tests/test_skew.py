"""Tests that skewed cities are split across groups without changing the results."""

import random

import numpy as np
import pandas as pd
import pytest

from hazecast.operators.city_sets import MAX_LISTED_CITIES, CitySet
from hazecast.operators.clock_lags import compute_time_based_lags
from hazecast.operators.lags import with_lags
from hazecast.operators.matching import find_dense_cities, match_feeds
from hazecast.operators.quality import daily_coverage
from hazecast.operators.quantiles import city_quantiles
from hazecast.operators.timeline import with_history_columns, with_position
from hazecast.plans import monitoring
from hazecast.schemas import KEY_COLUMNS, LAGS, POLLUTANTS
from hazecast.session import BROADCAST_ROWS_SETTING, GROUP_ROWS_SETTING
from tests.support import (
    assert_same_rows,
    time_at,
    collect_column,
    frame,
    collect_records,
    session_setting,
)


def make_score_series(spark, seconds, city_id=1):
    rows = [
        {
            "city_id": city_id,
            "event_time": time_at(seconds=second),
            "aqi_score": None if second % 7 == 3 else float(second % 90),
        }
        for second in seconds
    ]
    return frame(spark, "stored_features", rows).select(*KEY_COLUMNS, "aqi_score")


@pytest.mark.parametrize("group_rows", [1, 7, 24, 100])
def test_lags_and_positions_are_independent_of_slice_size(spark, group_rows):
    burst_seconds = [
        *range(55),
        *range(600, 9000, 61),
        *range(10**6, 10**6 + 130),
        10**7,
    ]
    df = make_score_series(spark, burst_seconds).union(
        make_score_series(spark, [5], city_id=2)
    )
    expected = collect_records(with_position(with_lags(df)))
    with session_setting(spark, GROUP_ROWS_SETTING, str(group_rows)):
        assert_same_rows(
            collect_records(with_position(with_lags(df))), expected, tolerance=0
        )


def test_window_partition_size_is_bounded(spark):
    size_expr = "count(*) OVER ({history} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    with session_setting(spark, GROUP_ROWS_SETTING, "200"):
        sizes_df = with_history_columns(
            make_score_series(spark, range(0, 30_000, 10)),
            {"size": size_expr},
            lookback=24,
        )
    assert max(collect_column(sizes_df, "size")) <= 200 + 24 + 2 * 6


@pytest.mark.parametrize("size", [0, 3, MAX_LISTED_CITIES + 1])
def test_city_set_of_any_size_filters_and_flags_rows(spark, size):
    df = spark.range(-2, 2000).toDF("city_id")
    cities = CitySet.of(df.where(f"city_id < {size - 2}"))
    assert (cities.count, cities.inside(df).count(), cities.outside(df).count()) == (
        size,
        size,
        2002 - size,
    )
    assert collect_column(cities.marked(df, "chosen"), "chosen", "city_id") == [
        True
    ] * size + [False] * (2002 - size)
    assert len(cities.ids) <= MAX_LISTED_CITIES


def test_time_based_lags_match_row_lags_on_contiguous_hourly_series(spark):
    df = make_score_series(spark, range(0, 80 * 3600, 3600))
    assert_same_rows(
        collect_records(compute_time_based_lags(df).select(*KEY_COLUMNS, *LAGS)),
        collect_records(with_lags(df).select(*KEY_COLUMNS, *LAGS)),
    )


@pytest.mark.parametrize("group_rows", ["2", "20000"], ids=["by_minute", "by_hour"])
def test_time_based_lags_match_pandas_rolling_windows(spark, group_rows):
    seconds = sorted(
        {
            random.Random(step).choice([0, 0, 1, 59]) + 900 * (step // 3)
            for step in range(400)
        }
    )
    df = make_score_series(spark, seconds)
    scores = df.toPandas().set_index("event_time")["aqi_score"]
    with session_setting(spark, GROUP_ROWS_SETTING, group_rows):
        actual_pdf = compute_time_based_lags(df).orderBy("event_time").toPandas()
    expected_lag = (
        scores.rolling("1h", closed="left")
        .apply(lambda window: window.dropna().iloc[-1])
        .fillna(scores)
    )
    np.testing.assert_array_equal(actual_pdf["aqi_lag_1h"], expected_lag)
    for window_size in ("3h", "24h"):
        rolling_means = scores.rolling(window_size, closed="left").mean()
        np.testing.assert_allclose(
            actual_pdf[f"aqi_rolling_{window_size}"], rolling_means.fillna(expected_lag)
        )


def test_quantiles_of_skewed_cities_are_exact(spark, tiny_groups):
    rng = np.random.default_rng(0)
    values_by_city = {
        1: rng.normal(0, 1e4, 301),
        2: 1013 + rng.random(200) * 1e-6,
        3: np.r_[np.zeros(90), -1e300, 1e300, 5e-324, rng.integers(-2, 3, 40)],
        4: np.array([3.0, 4.0]),
    }
    rows = [
        {"city_id": city_id, "co": float(value)}
        for city_id, values in values_by_city.items()
        for value in values
    ]
    probabilities = [0, 0.1, 0.5, 0.9, 1]
    actual_df = city_quantiles(
        frame(spark, "stored_features", rows + [{"city_id": 5}] * 30),
        ["co"],
        probabilities,
    )
    expected = [
        pytest.approx(np.quantile(values, probabilities), rel=1e-13)
        for values in values_by_city.values()
    ]
    assert collect_column(actual_df, "co_quantiles", "city_id") == [*expected, None]


@pytest.mark.parametrize(
    "group_rows", ["2", "20000"], ids=["by_minute", "by_three_hours"]
)
@pytest.mark.parametrize("seed", range(3))
def test_nearest_weather_join_matches_pandas_merge_asof(spark, seed, group_rows):
    rng = random.Random(seed)

    def make_feed(id_column: str, size: int) -> list[dict]:
        event_times = (
            time_at(rng.randrange(300) / 2, microseconds=rng.choice([0, 0, 1, -1]))
            for _ in range(size)
        )
        return [
            {
                id_column: row_id,
                "city_id": rng.choice([1, 1, 2]),
                "event_time": event_time,
            }
            for row_id, event_time in enumerate(event_times)
        ]

    readings = make_feed("reading_id", 400)
    weather = make_feed("weather_id", 120)
    left_pdf, right_pdf = (
        pd.DataFrame(rows).sort_values("event_time", kind="stable")
        for rows in (readings, weather)
    )
    merged_pdf = pd.merge_asof(
        left_pdf,
        right_pdf,
        on="event_time",
        by="city_id",
        direction="nearest",
        tolerance=pd.Timedelta("90min"),
    )
    with session_setting(spark, GROUP_ROWS_SETTING, group_rows):
        matched_df = match_feeds(
            frame(spark, "air_readings", readings),
            frame(spark, "weather_readings", weather * 2),
        )
    expected = merged_pdf.sort_values("reading_id")["weather_id"].fillna(-1).tolist()
    assert collect_column(matched_df.fillna(-1), "weather_id", "reading_id") == expected


def test_find_dense_cities_detects_bursts_but_not_long_histories(spark, tiny_groups):
    hourly_df = make_score_series(spark, range(0, 10**6, 3600), city_id=1)
    burst_df = make_score_series(spark, range(11), city_id=2)
    assert (
        find_dense_cities(hourly_df, burst_df).ids
        == find_dense_cities(burst_df, hourly_df).ids
        == (2,)
    )


@pytest.mark.parametrize("folder_name", ["medium_folder", "awkward_folder"])
def test_daily_sketches_stay_within_error_bounds(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    readings_pdf = pd.read_parquet(f"{folder}/air_readings.parquet").dropna(
        subset="event_time"
    )
    readings_by_date = dict(
        iter(readings_pdf.groupby(readings_pdf["event_time"].dt.date))
    )

    quantiles = collect_records(monitoring.approx_pollutant_quantiles(spark, folder))
    assert len(quantiles) == sum(
        np.isfinite(day_pdf[list(POLLUTANTS)]).any().sum()
        for day_pdf in readings_by_date.values()
    )
    for row in quantiles:
        values = readings_by_date[row["event_date"]][row["pollutant"]].loc[np.isfinite]
        assert row["value_count"] == len(values)
        for percentile in (10, 25, 50, 75, 90):
            ranks = np.flatnonzero(np.sort(values) == row[f"p{percentile}"]) + 1
            assert (
                np.abs(ranks - percentile / 100 * len(values)).min()
                <= 0.01 * len(values) + 1
            )

    for row in collect_records(monitoring.approx_fleet_continuity(spark, folder)):
        day_pdf = readings_by_date.pop(row.pop("event_date"))
        city_hours = len(set(zip(day_pdf["city_id"], day_pdf["event_time"].dt.hour)))
        assert list(row.values()) == [
            len(day_pdf),
            day_pdf["city_id"].nunique(),
            city_hours,
        ]
    assert not readings_by_date


def test_high_cardinality_coverage_estimates_ignore_duplicates_and_row_order(spark):
    day_df = spark.range(150_000).selectExpr(
        "id DIV 3 AS city_id", "timestamp_seconds(id % 3 * 3600) AS event_time"
    )
    baseline, with_duplicates = (
        daily_coverage(df).first()
        for df in (day_df, day_df.union(day_df).repartition(5))
    )
    assert (
        baseline[2:]
        == with_duplicates[2:]
        == pytest.approx((50_000, 150_000), rel=0.05)
    )
