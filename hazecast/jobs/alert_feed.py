"""Build each city's alert list from the cheapest source that has alerts."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs.forecast import read_forecast_inputs
from hazecast.models.recursion import forecast_with_linear_models
from hazecast.models.registry import get_serving_models
from hazecast.operators.city_sets import CitySet
from hazecast.operators.frames import with_columns
from hazecast.operators.outlook import forecast_alert_lists, stored_alert_lists
from hazecast.operators.ranking import keep_last
from hazecast.schemas import KEY_COLUMNS, SCORE_COLUMNS
from hazecast.session import materialize
from hazecast.settings import DEFAULT_ALERT_LIMIT, clamp_limit
from hazecast.sources.inputs import Inputs


def run(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    limit: int = DEFAULT_ALERT_LIMIT,
    forecast: bool = True,
) -> DataFrame:
    """Return up to ``limit`` alerts for each city in the cities table.

    Stored alerts take priority, followed by alerts from stored predictions. Cities with neither fall back to a new
    forecast if ``forecast`` is true. A city with no alerts gets one placeholder row with ``alert_no`` 0. Tables in
    ``output_folder`` are read but not modified.
    """
    inputs = Inputs(spark, input_folder, output_folder)
    limit = clamp_limit(limit)
    city_ids = inputs["cities"].select("city_id")
    predictions = inputs["prediction_log"].selectExpr(
        *KEY_COLUMNS, "prediction_id", "predicted_aqi_score"
    )
    alerts = stored_alert_lists(
        inputs["stored_alerts"],
        keep_last(predictions, KEY_COLUMNS, ["prediction_id"]),
        limit,
    )
    if forecast:
        alerts = materialize(alerts)
        cities_without_alerts = CitySet.of(
            city_ids.join(alerts.filter("alert_no = 1"), "city_id", "left_anti")
        )
        alerts = alerts.unionByName(
            forecast_alert_lists(
                _compute_forecast(inputs, cities_without_alerts), limit
            )
        )
    placeholders = {
        "alert_no": "coalesce(alert_no, 0)",
        "alert_source": "coalesce(alert_source, 'none')",
    }
    return with_columns(city_ids.join(alerts, "city_id", "left"), placeholders)


def _compute_forecast(inputs: Inputs, target_cities: CitySet) -> DataFrame:
    forecast_inputs = read_forecast_inputs(inputs, only=target_cities).drop(
        *SCORE_COLUMNS
    )
    history = target_cities.inside(inputs["stored_features"])
    registry = target_cities.inside(inputs["model_versions"])
    return forecast_with_linear_models(
        forecast_inputs, history, get_serving_models(registry, inputs["cities"])
    )
