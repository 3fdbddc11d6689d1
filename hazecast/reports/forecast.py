"""Published forecast documents: one per city, with model metadata and the input features for every hour."""

from pyspark.sql import DataFrame

from hazecast.functions.clock import format_utc_timestamp
from hazecast.operators.calendar import city_zones, with_local_text
from hazecast.operators.frames import summarize, with_columns
from hazecast.schemas import CALENDAR, LAGS, MEASUREMENTS

MODEL_SCHEMA = """
    entry_id bigint, model_version int, model_name string, trained_at timestamp,
    model_rmse double, model_mae double, model_r2 double, feature_count int"""
MODEL_FIELDS = tuple(field.split()[0] for field in MODEL_SCHEMA.split(","))

_HOUR_FIELDS = (
    *MEASUREMENTS,
    *CALENDAR,
    *LAGS,
    "primary_pollutant",
    "predicted_aqi_score",
    "aqi_category",
    "alert_level",
)


def build_city_documents(predictions: DataFrame, cities: DataFrame) -> DataFrame:
    """Nest the labelled predictions of one forecast run into one document per city.

    Each input row must have its feature columns and a ``model`` struct matching ``MODEL_SCHEMA``.
    """
    joined_df = predictions.join(city_zones(cities, "city"), "city_id", "left")
    localized_df = with_local_text(
        with_columns(joined_df, {"event_timezone": "coalesce(event_timezone, 'UTC')"})
    )
    hour_fields_sql = f"forecast_horizon, {format_utc_timestamp('event_time')} AS event_time, event_time_local, {', '.join(_HOUR_FIELDS)}"
    nested_df = summarize(
        localized_df,
        ["city_id", "city", "event_timezone", "created_at"],
        model="any_value(model)",
        predictions=f"sort_array(collect_list(struct({hour_fields_sql})))",
    )
    return with_local_text(nested_df, "created_at").selectExpr(
        "city_id",
        "city",
        f"{format_utc_timestamp('created_at')} AS generated_at",
        "created_at_local AS generated_at_local",
        "event_timezone",
        "size(predictions) AS horizon_hours",
        "model",
        "predictions",
    )


def flatten_city_documents(documents: DataFrame) -> DataFrame:
    """Flatten the output of ``build_city_documents`` to one row per city and forecast hour."""
    return documents.selectExpr("*", "inline(predictions)").selectExpr(
        "city_id",
        "forecast_horizon",
        "city",
        "timestamp(event_time) AS event_time",
        "event_time_local",
        "event_timezone",
        "model.*",
        *_HOUR_FIELDS,
    )
