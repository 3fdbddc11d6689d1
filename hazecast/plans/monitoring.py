"""Data quality and monitoring queries for feeds and tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs import backfill
from hazecast.models.registry import check_city_readiness
from hazecast.operators import quality
from hazecast.operators.repair import repair_counts, recompute_scores_and_lags
from hazecast.plans import SNAPSHOT_TIME
from hazecast.settings import HourWindow
from hazecast.sources.inputs import Inputs

KEYED_BY_CITY_AND_TIME = (
    "air_readings",
    "weather_readings",
    "stored_features",
    "prediction_log",
)


def city_readiness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each city has valid settings and a servable model.

    Run this before a forecast to see which cities will be skipped and why. ``model_status`` is the validation result
    for the registry entry selected for the city.
    """
    inputs = Inputs(spark, folder)
    return check_city_readiness(inputs["model_versions"], inputs["cities"])


def primary_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and duplicate primary keys in the feeds and tables, by city.

    The key is city and timestamp. Violations are expected in raw feeds but never in keyed tables. ``surplus_rows`` is
    the number of duplicate rows that an upsert would remove.
    """
    inputs = Inputs(spark, folder)
    return quality.audit_primary_keys(
        {name: inputs[name] for name in KEYED_BY_CITY_AND_TIME}
    )


def backfill_run_summary(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Preview a 60-day backfill, reporting each city's row count, missing hours and weather coverage.

    Returns one row per city with a history response, valid or not. ``weather_strategy`` flags cities where fewer than
    half of the rows have weather data, in which case training excludes the weather features.
    """
    return backfill.preview(spark, folder, as_of)


def repair_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that the score repair would update for each city.

    This is a dry run of ``runs.score_repair_job``, used to assess a scoring rule change before anything is written.
    """
    return repair_counts(
        recompute_scores_and_lags(Inputs(spark, folder)["stored_features"]), ["city_id"]
    )


def hourly_continuity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the expected, observed and missing hours in each city's feed.

    A city is expected to report in every UTC hour between its first and last reading. Lag windows are row-based, so
    missing hours silently widen the time range they cover.
    """
    return quality.hourly_continuity(Inputs(spark, folder)["air_readings"])


def missing_hour_gaps(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find each city's ranges of consecutive missing hours in the last 60 days, so that they can be refetched.

    Returns one row per configured city and gap, with the first and last missing hour. A city with no rows has a single
    gap.
    """
    inputs = Inputs(spark, folder)
    return quality.find_hour_gaps(
        inputs["stored_features"], inputs["cities"], HourWindow.ending(as_of)
    )


def weather_feature_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Identify weather columns that are too sparse to train on.

    Returns one row per column, aggregated across all cities. A column that is missing in more than half of the rows is
    excluded because it would consist mostly of imputed medians.
    """
    return quality.assess_weather_features(Inputs(spark, folder)["stored_features"])


def feature_freshness(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Check whether each city's latest feature row is fresh, stale or missing.

    A row is 'fresh' for three hours, allowing for two missed hourly runs. A configured city with no rows is 'unknown'.
    """
    inputs = Inputs(spark, folder)
    return quality.check_freshness(inputs["stored_features"], inputs["cities"], as_of)


def unscored_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pollutant values excluded from scoring, by city and reason.

    Each value in the deduplicated readings is classified as scored, missing, negative, between two breakpoint bands, or
    above the highest band. The last case matters most because it excludes the worst pollution from the score.
    """
    return quality.count_scoring_outcomes(Inputs(spark, folder)["air_readings"])


def latest_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's current conditions from its latest feature row.

    The result has one row per configured city. Missing values are not forward-filled from older rows.
    """
    inputs = Inputs(spark, folder)
    return quality.current_conditions(inputs["stored_features"], inputs["cities"])


def approx_pollutant_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate daily percentiles for each pollutant across the whole feed.

    Returns one row per UTC day and pollutant. Mergeable quantile sketches reveal drift in the source data without a
    full sort.
    """
    return quality.daily_pollutant_quantiles(Inputs(spark, folder)["air_readings"])


def approx_fleet_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct cities and city-hours in the feed for each day.

    Returns one row per UTC day, using approximate distinct counts. Use this as a cheap first check for outages, then
    ``hourly_continuity_report`` for the details.
    """
    return quality.daily_coverage(Inputs(spark, folder)["air_readings"])
