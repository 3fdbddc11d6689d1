"""Backfill hourly features from pollution history responses and cached weather."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession

from hazecast.functions.clock import in_window
from hazecast.jobs.common import set_aside, upsert_features, upsert_weather
from hazecast.operators.city_sets import NO_CITIES
from hazecast.operators.features import (
    build_feature_rows,
    hourly_weather,
    deduplicate_by_hour,
)
from hazecast.operators.frames import summarize
from hazecast.operators.lags import with_lags
from hazecast.operators.matching import with_nearest_weather
from hazecast.operators.quality import backfill_summary
from hazecast.operators.scoring import with_scores
from hazecast.schemas import KEY_COLUMNS
from hazecast.session import cached, run_concurrently, materialize
from hazecast.settings import BACKFILL_DAYS, HourWindow
from hazecast.sinks.documents import json_lines_writer
from hazecast.sources import payloads
from hazecast.sources.inputs import Inputs


@dataclass(frozen=True)
class BackfillRun:
    """Backfill result: run totals, the per-city ``summary``, and the upserted feature rows read back from the table."""

    rows_inserted: int
    missing_hours: int
    weather_coverage_fraction: float
    summary: DataFrame
    written: DataFrame


def preview(
    spark: SparkSession, input_folder: str, end: datetime, days: int = BACKFILL_DAYS
) -> DataFrame:
    """Return the per-city summary that ``run`` would report, without scoring or writing anything (dry run)."""
    inputs = Inputs(spark, input_folder)
    window = HourWindow.ending(end, days)
    hourly_keys = _get_hourly_readings(
        _parse_history_responses(inputs), window
    ).selectExpr(*KEY_COLUMNS)
    matched = with_nearest_weather(
        hourly_keys, hourly_weather(inputs["weather_readings"], window), NO_CITIES
    )
    return _build_summary(inputs, matched, window)


def run(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None,
    end: datetime,
    days: int = BACKFILL_DAYS,
    import_stored: bool = True,
) -> BackfillRun:
    """Upsert one feature row for each city and hour with a reading in the ``days`` days up to ``end``.

    Unlike the pollution service, the weather service has no history, so weather comes from the input cache and from
    earlier hourly runs. A new feature table is seeded from the input feature table unless ``import_stored`` is false.
    """
    inputs = Inputs(spark, input_folder, output_folder)
    window = HourWindow.ending(end, days)
    warehouse = inputs.warehouse
    import_tasks = (
        [lambda: inputs.take_over("stored_features")] if import_stored else []
    )
    with (
        cached(_parse_history_responses(inputs)) as parsed_responses,
        cached(hourly_weather(inputs["weather_readings"], window)) as weather,
    ):
        # No skew handling is needed because each city has at most one row per hour of the window.
        lagged = with_lags(
            with_scores(_get_hourly_readings(parsed_responses, window)), NO_CITIES
        )
        features, *_ = run_concurrently(
            spark,
            lambda: materialize(
                build_feature_rows(lagged, weather, inputs["cities"], NO_CITIES)
            ),
            lambda: set_aside(warehouse, parsed_responses),
            lambda: upsert_weather(warehouse, weather),
            *import_tasks,
        )
    written, (totals, summary) = run_concurrently(
        spark,
        lambda: upsert_features(warehouse, features),
        lambda: _compute_totals(_build_summary(inputs, features, window)),
    )
    warehouse.backfill_summary.publish(cities=json_lines_writer(summary))
    return BackfillRun(**totals.asDict(), summary=summary, written=written)


def _parse_history_responses(inputs: Inputs) -> DataFrame:
    return payloads.parse_pollution(inputs.responses("pollution"), ["history"])


def _get_hourly_readings(parsed_responses: DataFrame, window: HourWindow) -> DataFrame:
    readings = payloads.pollution_rows(parsed_responses).filter(
        in_window("event_time", window)
    )
    return deduplicate_by_hour(readings, ["response_id", "item_no"])


def _build_summary(
    inputs: Inputs, hourly_rows: DataFrame, window: HourWindow
) -> DataFrame:
    return backfill_summary(
        hourly_rows,
        inputs["pollution_responses"].filter("endpoint = 'history'"),
        window,
    )


def _compute_totals(summary: DataFrame) -> tuple[Row, DataFrame]:
    """Return the totals across all cities and the summary, materialized to avoid recomputation."""
    summary = materialize(summary)
    weighted_coverage = (
        "try_divide(sum(rows_inserted * weather_coverage_fraction), sum(rows_inserted))"
    )
    totals = summarize(
        summary,
        [],
        rows_inserted="coalesce(sum(rows_inserted), 0)",
        missing_hours="coalesce(sum(missing_hours), 0)",
        weather_coverage_fraction=f"coalesce({weighted_coverage}, 0D)",
    )
    return totals.first(), summary
