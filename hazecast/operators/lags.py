"""Lag and rolling features of the AQI score."""

from pyspark.sql import DataFrame

from hazecast.functions.series import (
    LOOKBACK_ROWS,
    SERIES_LENGTH,
    SHORT_LENGTH,
    series_lags,
    initial_series,
)
from hazecast.operators.city_sets import CitySet
from hazecast.operators.frames import summarize, with_columns
from hazecast.operators.ranking import get_latest_rows
from hazecast.operators.timeline import with_history_columns
from hazecast.schemas import KEY_COLUMNS


def with_lag_defaults(df: DataFrame) -> DataFrame:
    """Fill null lags and set the change rate. Without history, lags default to the row's own score and the change to 0."""
    previous_score = "coalesce(aqi_lag_1h, aqi_score)"
    return with_columns(
        df,
        {
            "aqi_lag_1h": previous_score,
            "aqi_rolling_3h": f"coalesce(aqi_rolling_3h, {previous_score})",
            "aqi_rolling_24h": f"coalesce(aqi_rolling_24h, {previous_score})",
            "aqi_change_rate": f"coalesce(aqi_score - {previous_score}, 0D)",
        },
    )


def over_preceding(aggregate: str, num_rows: int) -> str:
    """Build a window expression over up to ``num_rows`` preceding rows per city, for ``timeline.with_history_columns``."""
    return f"{aggregate} OVER ({{history}} ROWS BETWEEN {num_rows} PRECEDING AND 1 PRECEDING)"


def with_lags(
    df: DataFrame, skewed_cities: CitySet | None = None, **extra_exprs: str
) -> DataFrame:
    """Set the four lag columns from each city's preceding rows, regardless of the time gaps between them.

    ``extra_exprs`` are additional window expressions that share the same sort. They may look back at most 24 rows.
    """
    window_exprs = {
        "aqi_lag_1h": "lag(aqi_score) OVER ({history})",
        "aqi_rolling_3h": over_preceding("avg(aqi_score)", SHORT_LENGTH),
        "aqi_rolling_24h": over_preceding("avg(aqi_score)", SERIES_LENGTH),
    }
    return with_lag_defaults(
        with_history_columns(
            df, window_exprs | extra_exprs, SERIES_LENGTH, skewed_cities
        )
    )


def with_serving_lags(df: DataFrame) -> DataFrame:
    """Set the four lag columns as they would be computed at serving time, so that none leaks the row's own score."""
    with_history = with_history_columns(
        df,
        {"_scores": over_preceding("collect_list(aqi_score)", LOOKBACK_ROWS)},
        LOOKBACK_ROWS,
    )
    with_series = with_columns(with_history, {"_scores": initial_series("_scores")})
    return with_columns(with_series, series_lags("_scores")).drop("_scores")


def recent_scores(features: DataFrame) -> DataFrame:
    """Collect the non-null scores from each city's 48 latest rows into a ``scores`` array, oldest first."""
    latest = get_latest_rows(
        features.selectExpr(*KEY_COLUMNS, "aqi_score"), LOOKBACK_ROWS
    )
    timestamped_scores = "collect_list(struct(event_time, aqi_score)) FILTER (WHERE aqi_score IS NOT NULL)"
    return summarize(
        latest, ["city_id"], scores=f"sort_array({timestamped_scores}).aqi_score"
    )


def next_hour_lags(features: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute the initial lag values for the next forecast of every city in ``cities`` or ``features``."""
    city_scores = cities.select("city_id").join(
        recent_scores(features), "city_id", "full"
    )
    with_series = city_scores.selectExpr(
        "city_id",
        f"least(coalesce(array_size(scores), 0), {SERIES_LENGTH}) AS scores_used",
        f"{initial_series('scores')} AS series",
    )
    return with_columns(with_series, series_lags("series")).drop("series")
