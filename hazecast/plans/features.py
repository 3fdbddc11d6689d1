"""Queries for AQI scoring and feature engineering."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.clock import weekday_name
from hazecast.functions.scale import SCORED_POLLUTANTS
from hazecast.operators.calendar import with_calendar, with_local_text
from hazecast.operators.clock_lags import compute_time_based_lags
from hazecast.operators.features import clean_hourly_readings, build_features_from_feeds
from hazecast.operators.lags import next_hour_lags, with_lags
from hazecast.operators.matching import match_feeds
from hazecast.operators.scoring import (
    SUBSCORES,
    with_prediction_labels,
    with_scores,
    with_subscores,
)
from hazecast.schemas import KEY_COLUMNS, SCORE_COLUMNS
from hazecast.sources.inputs import Inputs


def pollutant_subscores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each reading's unrounded subscores for the six scored pollutants.

    Gases are converted to ppm or ppb, and each concentration is interpolated within its breakpoint band. The subscore
    is null if the concentration is missing or outside all bands. Duplicate readings are removed.
    """
    readings = Inputs(spark, folder)["air_readings"].selectExpr(
        "reading_id", *SCORED_POLLUTANTS
    )
    return with_subscores(readings).selectExpr("reading_id", *SUBSCORES).distinct()


def reading_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the AQI score, category and primary pollutant for each reading.

    The score is the maximum pollutant subscore. If no pollutant can be scored, it falls back to the source's coarse AQI
    level and the pollutant is 'unknown', so the score is never null.
    """
    return (
        with_scores(Inputs(spark, folder)["air_readings"])
        .selectExpr("reading_id", *KEY_COLUMNS, *SCORE_COLUMNS)
        .distinct()
    )


def prediction_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Clamp each logged prediction and add its level, category, color and alert text.

    Predictions are not rounded first. A null prediction has no level and triggers no alert.
    """
    prediction_log = Inputs(spark, folder)["prediction_log"]
    return with_prediction_labels(
        prediction_log.selectExpr("prediction_id", *KEY_COLUMNS, "predicted_aqi_score")
    )


def local_calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute calendar features and a display time for each feature row in its city's time zone.

    Local time, including daylight saving, is used because traffic and heating patterns depend on it. The time zone
    defaults to UTC if the city is not in the cities table or its zone is not an exact IANA name.
    """
    inputs = Inputs(spark, folder)
    calendar_df = with_calendar(
        inputs["stored_features"].selectExpr(*KEY_COLUMNS), inputs["cities"]
    )
    return with_local_text(
        calendar_df.selectExpr("*", f"{weekday_name('weekday')} AS weekday_name")
    )


def hourly_readings_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest reading and the reading count for each city and hour.

    Some cities are polled many times an hour, and corrections reuse a timestamp. ``event_time`` is truncated to the
    UTC hour and ``measured_at`` keeps the original timestamp. Ties are broken by highest ID.
    """
    return clean_hourly_readings(Inputs(spark, folder)["air_readings"])


def nearest_weather_match(spark: SparkSession, folder: str) -> DataFrame:
    """Join each reading to its city's nearest weather observation within 90 minutes.

    The feeds' timestamps are not aligned, so the match may precede or follow the reading; ties go to the earlier
    observation. Readings with no match or no timestamp are kept with null weather columns.
    """
    inputs = Inputs(spark, folder)
    return match_feeds(inputs["air_readings"], inputs["weather_readings"])


def lag_rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature row's previous score, rolling means and score change using row-based windows.

    The means cover the preceding 3 and 24 rows and ignore null scores. Rows with no history fall back to their own
    score. Stored lag columns are ignored because they may be placeholders.
    """
    return with_lags(
        Inputs(spark, folder)["stored_features"].selectExpr(*KEY_COLUMNS, "aqi_score")
    )


def clock_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lag features using time-based windows, for series with gaps or frequent polling.

    The windows cover the 1, 3 and 24 hours before each row, and ``scores_in_24h`` counts the scores in the 24-hour
    window. On an hourly series with no gaps, the values match ``lag_rolling_features``.
    """
    return compute_time_based_lags(Inputs(spark, folder)["stored_features"])


def feature_frame_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full table of 25 features from the raw pollution and weather feeds.

    Readings are deduplicated by city and exact timestamp, keeping the latest correction, then scored and enriched with
    the nearest weather, local calendar features and lags. Imputation is left to training.
    """
    inputs = Inputs(spark, folder)
    return build_features_from_feeds(
        inputs["air_readings"], inputs["weather_readings"], inputs["cities"]
    )


def recent_history_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the initial lag values for each city's next forecast.

    Uses the last 24 scores in the city's latest 48 rows. A city with no scores defaults to a neutral score of 100, with
    ``scores_used`` set to 0.
    """
    inputs = Inputs(spark, folder)
    return next_hour_lags(inputs["stored_features"], inputs["cities"])
