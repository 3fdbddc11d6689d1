"""Build feature rows from raw readings and weather data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazecast.functions.clock import floor_hour, in_window, format_utc_timestamp
from hazecast.operators.calendar import with_calendar, with_local_text, with_zone
from hazecast.operators.city_sets import CitySet, find_skewed_cities
from hazecast.operators.frames import summarize, union_all, with_columns
from hazecast.operators.lags import with_lags
from hazecast.operators.matching import find_dense_cities, with_nearest_weather
from hazecast.operators.merging import select_first_available_source
from hazecast.operators.ranking import keep_last, get_latest_rows
from hazecast.operators.scoring import with_scores
from hazecast.schemas import (
    FEATURE_ROW_COLUMNS,
    KEY_COLUMNS,
    MEASUREMENTS,
    POLLUTANTS,
    SCORE_COLUMNS,
    WEATHER,
)
from hazecast.settings import HourWindow


def deduplicate_by_timestamp(feed: DataFrame, arrival_cols: Sequence[str]) -> DataFrame:
    """Keep the last row to arrive for each city and timestamp. Rows with a null ``event_time`` are dropped."""
    return keep_last(feed.filter("event_time IS NOT NULL"), KEY_COLUMNS, arrival_cols)


def deduplicate_by_hour(feed: DataFrame, arrival_cols: Sequence[str]) -> DataFrame:
    """Keep the latest row per city and UTC hour. ``event_time`` is floored to the hour; ``measured_at`` keeps the original."""
    timestamped = feed.filter("event_time IS NOT NULL")
    floored = with_columns(
        timestamped,
        {"event_time": floor_hour("event_time"), "measured_at": "event_time"},
    )
    return keep_last(floored, KEY_COLUMNS, ["measured_at", *arrival_cols])


def clean_hourly_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading per city and UTC hour, with the number of distinct readings in that hour."""
    value_cols = ("ow_aqi", *POLLUTANTS)
    distinct_readings = (
        readings.filter("event_time IS NOT NULL")
        .selectExpr(*KEY_COLUMNS, "reading_id", *value_cols)
        .distinct()
    )
    hourly = summarize(
        with_columns(
            distinct_readings,
            {"event_time": floor_hour("event_time"), "measured_at": "event_time"},
        ),
        KEY_COLUMNS,
        readings_in_hour="count(*)",
        latest=f"max(struct(measured_at, reading_id, {', '.join(value_cols)}))",
    )
    flattened = hourly.selectExpr("*", "latest.*")
    return flattened.selectExpr(
        *KEY_COLUMNS, "measured_at", "reading_id", "readings_in_hour", *value_cols
    )


def hourly_weather(weather: DataFrame, window: HourWindow) -> DataFrame:
    """Return the cached weather within ``window``, deduplicated to one row per city and hour."""
    hourly = deduplicate_by_hour(
        weather.drop("received_at").filter(in_window("event_time", window)),
        ["weather_id"],
    )
    return hourly.selectExpr(*KEY_COLUMNS, "weather_id", *WEATHER)


def build_feature_rows(
    lagged: DataFrame, weather: DataFrame, cities: DataFrame, dense_cities: CitySet
) -> DataFrame:
    """Add weather and local calendar features to readings that already have score and lag columns."""
    enriched = with_calendar(
        with_nearest_weather(lagged, weather, dense_cities), cities
    )
    return with_columns(enriched, {"forecast_horizon": "0"}).selectExpr(
        *FEATURE_ROW_COLUMNS
    )


def build_features_without_history(
    readings: DataFrame, weather: DataFrame, cities: DataFrame, dense_cities: CitySet
) -> DataFrame:
    """Build feature rows when no history is available. Lags default to the row's own score and the change rate to 0."""
    default_lags = dict.fromkeys(
        ("aqi_lag_1h", "aqi_rolling_3h", "aqi_rolling_24h"), "aqi_score"
    )
    return build_feature_rows(
        with_columns(with_scores(readings), default_lags | {"aqi_change_rate": "0D"}),
        weather,
        cities,
        dense_cities,
    )


def build_features_from_feeds(
    readings: DataFrame, weather: DataFrame, cities: DataFrame
) -> DataFrame:
    """Build the feature table from the raw feeds. A correction replaces the earlier row for the same city and timestamp."""
    deduped_readings = deduplicate_by_timestamp(
        readings.selectExpr(*KEY_COLUMNS, "reading_id", "ow_aqi", *POLLUTANTS),
        ["reading_id"],
    )
    deduped_weather = deduplicate_by_timestamp(
        weather.selectExpr(*KEY_COLUMNS, "weather_id", *WEATHER), ["weather_id"]
    )
    skewed_cities = find_skewed_cities(union_all([readings, weather]))
    lagged = with_lags(with_scores(deduped_readings), skewed_cities)
    return build_feature_rows(
        lagged,
        deduped_weather,
        cities,
        find_dense_cities(readings, weather, skewed_cities),
    )


def get_latest_features_per_city(
    store_rows: DataFrame, csv_rows: DataFrame, limit: int = 24
) -> DataFrame:
    """Return each city's latest rows, numbered oldest first. Cities with no rows in the store fall back to the CSV cache."""
    value_cols = (*SCORE_COLUMNS, *MEASUREMENTS)
    sources = {
        "store": store_rows.selectExpr(*KEY_COLUMNS, *value_cols),
        "csv_cache": csv_rows.selectExpr(*KEY_COLUMNS, *value_cols),
    }
    latest = get_latest_rows(
        select_first_available_source(sources, "data_source"), limit
    )
    return latest.selectExpr(
        *KEY_COLUMNS,
        "row_number() OVER (PARTITION BY city_id ORDER BY event_time) AS row_no",
        "data_source",
        *value_cols,
    )


def get_latest_features_overall(features: DataFrame, limit: int) -> DataFrame:
    """Return the latest rows across all cities. Each task emits only its local top ``limit`` rows."""
    projected = features.selectExpr(*KEY_COLUMNS, *SCORE_COLUMNS, *MEASUREMENTS)
    return projected.orderBy("event_time", "city_id", ascending=False).limit(limit)


def export_records(features: DataFrame, cities: DataFrame) -> DataFrame:
    """Format feature rows for downstream systems, with the event time as both UTC and local timestamp strings."""
    return with_local_text(with_zone(features, cities)).selectExpr(
        "city_id",
        f"{format_utc_timestamp('event_time')} AS event_time",
        "event_time_local",
        "event_timezone",
        "ow_aqi",
        *SCORE_COLUMNS,
        *MEASUREMENTS,
    )
