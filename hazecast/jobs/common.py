"""Warehouse write helpers shared across jobs."""

from pyspark.sql import DataFrame

from hazecast.operators.frames import union_all
from hazecast.schemas import (
    FEATURE_ROW_COLUMNS,
    KEY_COLUMNS,
    POLLUTANTS,
    SCORE_COLUMNS,
    WEATHER,
)
from hazecast.session import run_concurrently
from hazecast.sinks.warehouse import Warehouse
from hazecast.sources.payloads import faulty_responses


def set_aside(warehouse: Warehouse, *parsed_responses: DataFrame) -> None:
    """Upsert invalid responses into the quarantine table."""
    warehouse.quarantine.upsert(union_all(map(faulty_responses, parsed_responses)))


def upsert_weather(warehouse: Warehouse, weather: DataFrame) -> None:
    """Upsert weather observations. Expects one row per city and timestamp."""
    warehouse.raw_weather.upsert(weather.selectExpr(*KEY_COLUMNS, *WEATHER))


def upsert_features(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Upsert feature rows and their raw readings, and return the feature rows read back from the table."""
    table = warehouse.features
    readings = features.selectExpr(*KEY_COLUMNS, "ow_aqi", *SCORE_COLUMNS, *POLLUTANTS)
    partition_dates = table.days_of(features)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.raw_air.upsert(readings, within=partition_dates),
        lambda: table.upsert(features, within=partition_dates),
    )
    return table.read_keys(features, within=partition_dates).selectExpr(
        *FEATURE_ROW_COLUMNS
    )
