"""Data quality checks for feeds and tables: primary keys, continuity, freshness and missing values."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from hazecast.functions import clock, scale
from hazecast.functions.numbers import double_literal
from hazecast.operators.calendar import city_zones, with_local_text
from hazecast.operators.frames import (
    melt,
    melted_name,
    stack_by_name,
    summarize,
    union_all,
    with_columns,
)
from hazecast.operators.ranking import keep_last
from hazecast.schemas import (
    KEY_COLUMNS,
    MEASUREMENTS,
    POLLUTANTS,
    SCORE_COLUMNS,
    WEATHER,
)
from hazecast.settings import HourWindow

FRESH_MINUTES = 180
MAX_WEATHER_MISSING = 0.5
MIN_WEATHER_COVERAGE = 0.5
PERCENTILES = (10, 25, 50, 75, 90)

HAS_WEATHER = f"coalesce({', '.join(WEATHER)}) IS NOT NULL"
_OUTCOMES = ("scored", "missing", "negative", "gap", "over_range")
_HOUR_NO = clock.period_number("event_time", clock.HOUR)


def audit_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate and null ``event_time`` keys for each table and city."""
    keys = union_all(
        df.selectExpr(f"'{name}' AS table_name", *KEY_COLUMNS)
        for name, df in tables.items()
    )
    key_counts = summarize(keys, ["table_name", *KEY_COLUMNS], copies="count(*)")
    city_counts = summarize(
        key_counts,
        ["table_name", "city_id"],
        row_count="sum(copies)",
        null_time_rows="sum(if(event_time IS NULL, copies, 0))",
        distinct_keys="count(event_time)",
        repeated_keys="count_if(event_time IS NOT NULL AND copies > 1)",
    )
    return city_counts.selectExpr(
        "*",
        "row_count - null_time_rows - distinct_keys AS surplus_rows",
        "row_count = distinct_keys AS key_ok",
    )


def _observed_hours(df: DataFrame) -> DataFrame:
    return (
        df.filter("event_time IS NOT NULL")
        .selectExpr("city_id", f"{_HOUR_NO} AS hour_no")
        .distinct()
    )


def hourly_continuity(readings: DataFrame) -> DataFrame:
    """Count the expected, observed and missing hours between each city's first and last reading."""
    hour_ranges = summarize(
        _observed_hours(readings),
        ["city_id"],
        earliest="min(hour_no)",
        latest="max(hour_no)",
        seen="count(*)",
    )
    return hour_ranges.selectExpr(
        "city_id",
        f"{clock.hour_start('earliest')} AS first_hour",
        f"{clock.hour_start('latest')} AS last_hour",
        "latest - earliest + 1 AS expected_hours",
        "seen AS observed_hours",
        "latest - earliest + 1 - seen AS missing_hours",
    )


def find_hour_gaps(
    features: DataFrame, cities: DataFrame, window: HourWindow
) -> DataFrame:
    """Find the ranges of consecutive missing hours in ``window`` for each city in ``cities``.

    Gaps are derived from adjacent observed hours, so the full hourly sequence is never generated. Rows are deduplicated
    to one per city and hour of the window before sorting.
    """
    first_hour, last_hour = (
        int(bound.timestamp()) // clock.HOUR for bound in (window.start, window.end)
    )
    lower_bound = clock.timestamp_literal(window.start)
    upper_bound = clock.timestamp_literal(window.end + timedelta(hours=1))
    in_window = features.filter(
        f"event_time >= {lower_bound} AND event_time < {upper_bound}"
    )
    observed = _observed_hours(in_window).join(cities, "city_id", "left_semi")
    # Treat the hours just outside the window as observed, so that leading and trailing gaps are detected.
    padded = observed.unionByName(
        cities.selectExpr("city_id", f"{last_hour + 1}L AS hour_no")
    )
    lagged = padded.selectExpr(
        "*",
        f"lag(hour_no, 1, {first_hour - 1}L) OVER (PARTITION BY city_id ORDER BY hour_no) AS previous",
    )
    return lagged.filter("hour_no - previous > 1").selectExpr(
        "city_id",
        f"{clock.hour_start('previous + 1')} AS gap_start",
        f"{clock.hour_start('hour_no - 1')} AS gap_end",
        "hour_no - previous - 1 AS missing_hours",
    )


def backfill_summary(
    hourly_rows: DataFrame, requested_cities: DataFrame, window: HourWindow
) -> DataFrame:
    """Report each requested city's backfilled hours and whether its weather coverage is sufficient for training."""
    city_stats = summarize(
        hourly_rows,
        ["city_id"],
        hours="count(*)",
        coverage=f"count_if({HAS_WEATHER}) / count(*)",
    )
    return (
        requested_cities.select("city_id")
        .distinct()
        .join(city_stats, "city_id", "left")
        .selectExpr(
            "city_id",
            "coalesce(hours, 0) AS rows_inserted",
            f"{window.hours}L AS expected_hours",
            f"{window.hours} - coalesce(hours, 0) AS missing_hours",
            "coalesce(coverage, 0D) AS weather_coverage_fraction",
            f"""if(coverage >= {MIN_WEATHER_COVERAGE}, 'cached_hourly_weather',
               'weather_sparse_training_excludes_high_missingness_columns') AS weather_strategy""",
        )
    )


def assess_weather_features(
    features: DataFrame, max_missing: float = MAX_WEATHER_MISSING
) -> DataFrame:
    """Compute each weather column's null fraction and flag the columns to exclude from training."""
    null_counts = summarize(
        features,
        [],
        row_count="count(*)",
        **{name: f"count(*) - count({name})" for name in WEATHER},
    )
    null_fractions = melt(null_counts, ["row_count"], WEATHER).selectExpr(
        f"{melted_name(WEATHER)} AS feature",
        "bigint(value) AS missing_rows",
        "coalesce(try_divide(value, row_count), 1D) AS missing_fraction",
    )
    return null_fractions.selectExpr(
        "*", f"missing_fraction > {double_literal(max_missing)} AS excluded"
    )


def check_freshness(
    features: DataFrame, cities: DataFrame, as_of: datetime
) -> DataFrame:
    """Classify each listed city's latest row as 'fresh' or 'stale' at ``as_of``, or 'unknown' if it has none."""
    latest_times = summarize(features, ["city_id"], latest_event_time="max(event_time)")
    localized = with_local_text(
        city_zones(cities).join(latest_times, "city_id", "left"), "latest_event_time"
    )
    with_age = localized.drop("event_timezone").selectExpr(
        "*", f"{clock.age_minutes('latest_event_time', as_of)} AS age_minutes"
    )
    return with_age.selectExpr(
        "*",
        f"""CASE WHEN age_minutes IS NULL THEN 'unknown' WHEN age_minutes <= {FRESH_MINUTES} THEN 'fresh' ELSE 'stale'
            END AS freshness""",
    )


def current_conditions(features: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the latest feature row for each city in ``cities``, or nulls if it has none."""
    value_columns = (*SCORE_COLUMNS, *MEASUREMENTS)
    latest_rows = keep_last(
        features.selectExpr(*KEY_COLUMNS, *value_columns), ["city_id"], ["event_time"]
    )
    localized = with_local_text(
        city_zones(cities, "city").join(latest_rows, "city_id", "left")
    )
    return localized.selectExpr(
        "city_id", "city", "event_time", "event_time_local", *value_columns
    )


def _scoring_outcome(pollutant: str) -> str:
    """Build a SQL expression that maps a converted concentration to the index of its outcome in ``_OUTCOMES``."""
    return f"""CASE WHEN {pollutant} IS NULL THEN {_OUTCOMES.index("missing")}
                    WHEN {scale.in_any_band(pollutant, pollutant)} THEN {_OUTCOMES.index("scored")}
                    WHEN {pollutant} < 0 THEN {_OUTCOMES.index("negative")}
                    WHEN {pollutant} < {double_literal(scale.BANDS[pollutant][-1].high)} THEN {_OUTCOMES.index("gap")}
                    ELSE {_OUTCOMES.index("over_range")}
               END"""


def count_scoring_outcomes(readings: DataFrame) -> DataFrame:
    """Count scored readings, and unscored readings by reason, for each city and scored pollutant."""
    pollutants = scale.SCORED_POLLUTANTS
    concentrations = with_columns(
        readings, {name: scale.convert_concentration(name) for name in pollutants}
    )
    outcomes = concentrations.selectExpr(
        "reading_id",
        "city_id",
        *(f"{_scoring_outcome(name)} AS {name}" for name in pollutants),
    )
    # Each city has few distinct outcome combinations, so aggregate before unpivoting.
    combinations = summarize(
        outcomes.distinct(), ["city_id", *pollutants], readings="count(*)"
    )
    count_exprs = {
        f"{outcome}_values": f"sum(if(outcome = {index}, readings, 0))"
        for index, outcome in enumerate(_OUTCOMES)
    }
    by_pollutant = stack_by_name(
        combinations, ["city_id", "readings"], "pollutant", pollutants, outcome="{0}"
    )
    return summarize(by_pollutant, ["city_id", "pollutant"], **count_exprs)


def _with_event_date(readings: DataFrame) -> DataFrame:
    return readings.filter("event_time IS NOT NULL").selectExpr(
        "*", f"{clock.utc_date('event_time')} AS event_date"
    )


def daily_pollutant_quantiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate percentiles per pollutant and UTC day. Relative rank error is at most 1/``accuracy``."""
    fractions = ", ".join(double_literal(percent / 100) for percent in PERCENTILES)
    daily_stats = summarize(
        _with_event_date(readings),
        ["event_date"],
        **{f"{name}_count": f"count({name})" for name in POLLUTANTS},
        **{
            f"{name}_quantiles": f"percentile_approx({name}, array({fractions}), {accuracy})"
            for name in POLLUTANTS
        },
    )
    percentiles = {
        f"p{percent}": f"{{0}}_quantiles[{index}]"
        for index, percent in enumerate(PERCENTILES)
    }
    stacked = stack_by_name(
        daily_stats,
        ["event_date"],
        "pollutant",
        POLLUTANTS,
        value_count="{0}_count",
        **percentiles,
    )
    return stacked.filter("value_count > 0")


def daily_coverage(readings: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct cities and city-hours with readings on each UTC day.

    Theta sketches are exact up to 2 ** ``sketch_bits`` values, have about 1% error beyond that, and don't depend on row
    order.
    """

    def estimate_distinct(expr: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg({expr}, {sketch_bits}))"

    return summarize(
        _with_event_date(readings),
        ["event_date"],
        row_count="count(*)",
        reporting_cities=estimate_distinct("city_id"),
        observed_city_hours=estimate_distinct(f"xxhash64(city_id, {_HOUR_NO})"),
    )
