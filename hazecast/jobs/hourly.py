"""Hourly ingestion: load current pollution and weather responses into the raw, feature and latest-record tables."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.clock import timestamp_literal
from hazecast.jobs.common import set_aside, upsert_features, upsert_weather
from hazecast.operators.features import (
    build_features_without_history,
    deduplicate_by_timestamp,
)
from hazecast.operators.frames import union_all
from hazecast.operators.matching import (
    find_dense_cities,
    filter_by_buckets,
    get_affected_buckets,
    with_nearest_weather,
)
from hazecast.operators.ranking import keep_last
from hazecast.schemas import KEY_COLUMNS, WEATHER
from hazecast.session import cached, run_concurrently, materialize
from hazecast.sinks.warehouse import Warehouse
from hazecast.sources import payloads
from hazecast.sources.inputs import Inputs
from hazecast.sources.ledger import ResponseLedger


@dataclass(frozen=True)
class HourlyRun:
    """Result of an hourly run: the number of feature rows written for new readings, and those rows as read back."""

    rows_inserted: int
    written: DataFrame


def run(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None,
    as_of: datetime,
    since: datetime | None = None,
) -> HourlyRun:
    """Ingest unprocessed responses from the 'current' endpoints, optionally only those fetched at or after ``since``.

    A reading and its weather may arrive in different runs, in either order. Historical scores are not read, so the lag
    columns of new rows are placeholders. Training recomputes them and the repair job rewrites them.
    """
    inputs = Inputs(spark, input_folder, output_folder)
    warehouse = inputs.warehouse
    response_filter = "endpoint = 'current'" + (
        f" AND fetched_at >= {timestamp_literal(since)}" if since else ""
    )
    pollution_ledger = ResponseLedger(warehouse, "pollution")
    weather_ledger = ResponseLedger(warehouse, "weather")
    new_pollution, new_weather = run_concurrently(
        spark,
        lambda: pollution_ledger.pending(
            inputs.responses("pollution").filter(response_filter)
        ),
        lambda: weather_ledger.pending(
            inputs.responses("weather").filter(response_filter)
        ),
    )
    has_run_before = pollution_ledger.table.exists()
    with (
        cached(payloads.parse_pollution(new_pollution)) as parsed_pollution,
        cached(payloads.parse_current_weather(new_weather)) as parsed_weather,
    ):
        raw_readings = payloads.pollution_rows(parsed_pollution)
        weather = deduplicate_by_timestamp(
            payloads.extract_current_weather(parsed_weather), ["response_id"]
        )
        candidate_weather = _merge_stored_weather(warehouse, weather, raw_readings)

        def build_features() -> DataFrame:
            readings = deduplicate_by_timestamp(
                raw_readings, ["response_id", "item_no"]
            )
            return materialize(
                build_features_without_history(
                    readings,
                    candidate_weather,
                    inputs["cities"],
                    find_dense_cities(raw_readings, candidate_weather),
                )
            )

        features, *_ = run_concurrently(
            spark,
            build_features,
            lambda: set_aside(warehouse, parsed_pollution, parsed_weather),
            lambda: upsert_weather(warehouse, weather),
            lambda: inputs.take_over("stored_features"),
            lambda: inputs.take_over("latest_records"),
        )
        if has_run_before:
            _rematch_earlier_readings(warehouse, weather)
    rows_inserted, written_df, _ = run_concurrently(
        spark,
        features.count,
        lambda: upsert_features(warehouse, features),
        lambda: _upsert_latest_readings(
            warehouse, features, as_of, keep_newer=has_run_before
        ),
    )
    # Mark responses as processed last, so that an interrupted run is retried in full.
    run_concurrently(
        spark,
        lambda: pollution_ledger.record(new_pollution),
        lambda: weather_ledger.record(new_weather),
    )
    return HourlyRun(rows_inserted, written_df)


def _merge_stored_weather(
    warehouse: Warehouse, weather: DataFrame, readings: DataFrame
) -> DataFrame:
    """Union new weather with stored weather around the dates of ``readings``, deduplicating by timestamp."""
    table = warehouse.raw_weather
    if not table.exists():
        return weather
    return deduplicate_by_timestamp(
        union_all([table.read_days(table.days_of(readings), margin=1), weather]),
        ["response_id"],
    )


def _rematch_earlier_readings(warehouse: Warehouse, weather: DataFrame) -> None:
    """Update only the weather columns of previously ingested readings whose nearest weather record is new."""
    affected_buckets = get_affected_buckets(weather)
    days = warehouse.raw_air.days_of(affected_buckets)
    if not days:
        return
    readings = warehouse.raw_air.read_days(days)
    candidate_weather = warehouse.raw_weather.read_days(days, margin=1)
    stored_df = warehouse.features.read_keys(
        filter_by_buckets(readings, affected_buckets).select(*KEY_COLUMNS), within=days
    )
    weather_struct = f"struct({', '.join(WEATHER)})"
    dense_cities = find_dense_cities(readings, candidate_weather)
    matched_df = with_nearest_weather(
        stored_df.selectExpr("*", f"{weather_struct} AS before"),
        candidate_weather,
        dense_cities,
    )
    warehouse.features.upsert(
        matched_df.filter(f"{weather_struct} IS DISTINCT FROM before").drop("before")
    )


def _upsert_latest_readings(
    warehouse: Warehouse, features: DataFrame, as_of: datetime, keep_newer: bool
) -> None:
    """Upsert the latest reading for each city.

    The first run overwrites imported records. Later runs set ``keep_newer`` so that a late-arriving response never
    overwrites a newer reading.
    """
    latest_df = keep_last(features, ["city_id"], ["event_time"]).selectExpr(
        "*", f"{timestamp_literal(as_of)} AS updated_at"
    )
    if keep_newer:
        stored_times = warehouse.latest.read().selectExpr(
            "city_id", "event_time AS held"
        )
        latest_df = (
            latest_df.join(stored_times, "city_id", "left")
            .filter("held IS NULL OR held <= event_time")
            .drop("held")
        )
    warehouse.latest.upsert_fields(latest_df)
