"""Build the model input rows for each hour of the forecast horizon."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hazecast.operators.calendar import city_zones, with_local_calendar
from hazecast.operators.city_sets import NO_CITIES, CitySet
from hazecast.operators.frames import with_columns
from hazecast.operators.matching import with_nearest_weather
from hazecast.operators.ranking import top_n_per_group, keep_last
from hazecast.operators.scoring import with_scores
from hazecast.schemas import CALENDAR, MEASUREMENTS, SCORE_COLUMNS
from hazecast.session import materialize
from hazecast.settings import MAX_HORIZON, clamp_horizon

INPUT_ROW = (
    "city_id",
    "forecast_horizon",
    "event_time",
    *SCORE_COLUMNS,
    *MEASUREMENTS,
    *CALENDAR,
)


def parse_latest_usable_responses(
    responses: DataFrame, flatten: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows of each city's latest response for which ``flatten`` yields any rows.

    The latest response per city is parsed first. Older responses are parsed only if it yields no rows.
    """
    latest = materialize(flatten(keep_last(responses, ["city_id"], ["response_id"])))
    missing_cities = CitySet.of(
        responses.select("city_id").distinct().join(latest, "city_id", "left_anti")
    )
    if not missing_cities.count:
        return latest
    recency_rank = (
        "rank() OVER (PARTITION BY city_id ORDER BY response_id DESC) AS _age"
    )
    return latest.unionByName(
        flatten(missing_cities.inside(responses))
        .selectExpr("*", recency_rank)
        .filter("_age = 1")
        .drop("_age")
    )


def build_forecast_inputs(
    pollution: DataFrame,
    weather: DataFrame,
    cities: DataFrame,
    horizon: int | None = None,
) -> DataFrame:
    """Score one pollution forecast per city up to the horizon, and add forecast weather and local calendar features.

    Each city uses its own ``forecast_hours`` unless ``horizon`` is given. Either value is clamped to 1..72.
    """
    horizon_limit = (
        clamp_horizon(horizon)
        if horizon
        else f"greatest(coalesce(nullif(forecast_hours, 0), {MAX_HORIZON}), 1)"
    )
    ranked = top_n_per_group(
        pollution, ["city_id"], "event_time, item_no", MAX_HORIZON, "forecast_horizon"
    )
    within_horizon = ranked.join(
        city_zones(cities, "forecast_hours"), "city_id", "left"
    ).filter(f"forecast_horizon <= {horizon_limit}")
    with_timezone = with_columns(
        within_horizon, {"event_timezone": "coalesce(event_timezone, 'UTC')"}
    )
    # No dense-city handling is needed, as each city has only the items of a single response.
    with_weather = with_nearest_weather(
        with_scores(with_timezone), weather, NO_CITIES, arrival="item_no"
    )
    return with_local_calendar(with_weather).selectExpr(*INPUT_ROW)
