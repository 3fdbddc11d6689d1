"""Queries that read API responses, CSV feature exports and the weather cache."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs.common import set_aside
from hazecast.operators.features import (
    hourly_weather,
    get_latest_features_overall,
    get_latest_features_per_city,
)
from hazecast.plans import SNAPSHOT_TIME
from hazecast.session import new_scratch_path
from hazecast.settings import HourWindow
from hazecast.sinks.warehouse import Warehouse
from hazecast.sources import payloads
from hazecast.sources.feature_csv import load_feature_csv
from hazecast.sources.inputs import Inputs


def pollution_payload_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten pollution responses into one typed row per timestamped item.

    ``item_no`` is the item's position in the payload. Malformed payloads and items without epoch seconds are dropped,
    and non-numeric values become null without affecting other fields. Duplicate timestamps are kept because only a
    downstream step can determine which response takes precedence.
    """
    return payloads.pollution_rows(
        payloads.parse_pollution(Inputs(spark, folder).responses("pollution"))
    )


def current_weather_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each usable current-weather response into one typed row.

    A payload without a valid timestamp falls back to its fetch time and is flagged ``time_assumed``, so it can still be
    joined to readings.
    """
    return payloads.extract_current_weather(
        payloads.parse_current_weather(Inputs(spark, folder).responses("weather"))
    )


def forecast_weather_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten weather forecast responses into one typed row per timestamped item.

    These rows supply the weather features for forecasts. Invalid input is handled as in ``pollution_payload_flatten``.
    """
    return payloads.forecast_weather_rows(
        payloads.parse_forecast_weather(Inputs(spark, folder).responses("weather"))
    )


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid responses and return one row per validation error.

    Ingestion skips invalid input silently, so use this query to see what was dropped. ``item_no`` is 0 for
    payload-level errors ('empty_body', 'not_json_object' or 'no_items'); other values identify a 'bad_time' item.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark, new_scratch_path(spark, "quarantine"))
    set_aside(
        warehouse,
        payloads.parse_pollution(inputs.responses("pollution")),
        payloads.parse_current_weather(inputs.responses("weather")),
        payloads.parse_forecast_weather(inputs.responses("weather")),
    )
    errors_df = warehouse.quarantine.read().selectExpr("*", "inline(faults)")
    return errors_df.selectExpr(
        "feed", "response_id", "item_no", "city_id", "endpoint", "reason"
    )


def feature_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cities' CSV feature exports into a typed table, deduplicated by city and timestamp.

    The files are append-only, so the last line for each key is kept. Headers and malformed lines are skipped, and
    non-numeric values in numeric columns become null.
    """
    return load_feature_csv(Inputs(spark, folder)["feature_csv_lines"])


def feature_read_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Read each city's latest 24 rows from the feature store, falling back to its CSV export.

    The fallback keeps a city available while it is missing from the store. Each city uses a single source, recorded in
    ``data_source``. ``row_no`` numbers its rows from earliest to latest.
    """
    return get_latest_features_per_city(
        Inputs(spark, folder)["stored_features"], feature_csv_load(spark, folder)
    )


def newest_feature_rows(
    spark: SparkSession, folder: str, limit: int = 200
) -> DataFrame:
    """Return the latest feature rows across all cities."""
    return get_latest_features_overall(Inputs(spark, folder)["stored_features"], limit)


def weather_window_hourly(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the last 60 days of cached weather, with one row per city and hour.

    All values in a row come from that hour's latest observation. Backfills join against this data.
    """
    return hourly_weather(
        Inputs(spark, folder)["weather_readings"], HourWindow.ending(as_of)
    )
