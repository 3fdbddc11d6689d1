"""Backtest forecasts on historical data to measure how error grows with the forecast horizon."""

from pyspark.sql import DataFrame

from hazecast.functions.series import LOOKBACK_ROWS, initial_series
from hazecast.models.linear import coefficient, linear_score
from hazecast.models.recursion import (
    EXOGENOUS_FEATURES,
    LAG_WEIGHTS,
    collect_steps,
    linear_series,
)
from hazecast.operators.calendar import with_calendar
from hazecast.operators.city_sets import CitySet, find_skewed_cities
from hazecast.operators.frames import summarize, with_columns
from hazecast.operators.timeline import with_position
from hazecast.schemas import KEY_COLUMNS
from hazecast.session import materialize_lookup, run_concurrently
from hazecast.settings import MAX_HORIZON


def backtest(features: DataFrame, cities: DataFrame, models: DataFrame) -> DataFrame:
    """Compute error by horizon for the per-city linear models and a persistence baseline, using 72-row blocks.

    Each block is initialized from the preceding observations, never from predictions, so all blocks run in parallel.
    """
    skewed_cities, weights_df = run_concurrently(
        features.sparkSession,
        lambda: find_skewed_cities(features),
        lambda: materialize_lookup(
            models.selectExpr("city_id", "intercept", "coefficients")
        ),
    )
    joined_df = with_calendar(features, cities).join(weights_df, "city_id")
    history_df = joined_df.selectExpr(
        *KEY_COLUMNS, "aqi_score", f"{linear_score(EXOGENOUS_FEATURES)} AS known_part"
    )
    blocks_df = with_columns(
        _build_backtest_blocks(history_df, skewed_cities).join(weights_df, "city_id"),
        LAG_WEIGHTS,
    )
    series = linear_series(
        f"step.known_part + {coefficient('forecast_horizon')} * step.forecast_horizon"
    )
    steps_df = blocks_df.selectExpr("*", f"{series} AS series").selectExpr(
        "start", "series", "inline_outer(steps)"
    )
    errors_df = steps_df.filter("aqi_score IS NOT NULL").selectExpr(
        "forecast_horizon",
        "element_at(series, size(start) + forecast_horizon) - aqi_score AS error",
        "element_at(start, -1) - aqi_score AS persistence_error",
    )
    return summarize(
        errors_df,
        ["forecast_horizon"],
        pair_count="count(*)",
        rmse="sqrt(avg(error * error))",
        mae="avg(abs(error))",
        persistence_rmse="sqrt(avg(persistence_error * persistence_error))",
    )


def _build_backtest_blocks(history_df: DataFrame, skewed_cities: CitySet) -> DataFrame:
    """Build each block's ``steps`` and, from the previous block, its ``start`` series. Skip each city's first block."""
    numbered_df = with_position(history_df, skewed_cities).selectExpr(
        "*",
        f"(position - 1) DIV {MAX_HORIZON} AS block",
        f"int((position - 1) % {MAX_HORIZON}) + 1 AS forecast_horizon",
    )
    # Replicate the last 48 rows of each block into the next block as its lookback window.
    is_lookback = (
        f"forecast_horizon > {MAX_HORIZON - LOOKBACK_ROWS} AND aqi_score IS NOT NULL"
    )
    exploded_df = numbered_df.selectExpr(
        "*",
        f"explode(if({is_lookback}, array(block, block + 1), array(block))) AS target",
    )
    blocks_df = summarize(
        exploded_df.filter("target > 0"),
        ["city_id", "target"],
        steps=collect_steps("known_part", "aqi_score", where="target = block"),
        earlier=collect_steps("aqi_score", where="target > block"),
    )
    return blocks_df.selectExpr(
        "city_id", "steps", f"{initial_series('earlier.aqi_score')} AS start"
    )
