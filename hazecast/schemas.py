"""Column groups and the declared schemas of the input tables."""

from collections.abc import Iterable

KEY_COLUMNS = ("city_id", "event_time")
SCORE_COLUMNS = ("aqi_score", "aqi_category", "primary_pollutant")
POLLUTANTS = ("co", "nitric_oxide", "no2", "o3", "so2", "pm2_5", "pm10", "nh3")
WEATHER = (
    "temperature",
    "feels_like",
    "pressure",
    "humidity",
    "wind_speed",
    "wind_deg",
    "clouds",
)
MEASUREMENTS = (*POLLUTANTS, *WEATHER)
CALENDAR = ("hour", "day", "month", "weekday", "is_weekend")
LAGS = ("aqi_lag_1h", "aqi_rolling_3h", "aqi_rolling_24h", "aqi_change_rate")
FEATURES = (*MEASUREMENTS, *CALENDAR, *LAGS, "forecast_horizon")
FEATURE_ROW_COLUMNS = (*KEY_COLUMNS, "ow_aqi", *SCORE_COLUMNS, *FEATURES)


def columns_ddl(columns: Iterable[str], sql_type: str) -> str:
    """Return a DDL schema string that declares all ``columns`` as ``sql_type``."""
    return ", ".join(f"{column} {sql_type}" for column in columns)


_RESPONSE_SCHEMA = "response_id bigint, city_id bigint, endpoint string, fetched_at timestamp, payload string"

INPUT_SCHEMAS = {
    "cities": """
        city_id bigint, city string, lat double, lon double, tz_name string, forecast_hours int, pinned_version int""",
    "air_readings": f"""
        reading_id bigint, city_id bigint, event_time timestamp, received_at timestamp, ow_aqi int,
        {columns_ddl(POLLUTANTS, "double")}""",
    "weather_readings": f"""
        weather_id bigint, city_id bigint, event_time timestamp, received_at timestamp, {columns_ddl(WEATHER, "double")}""",
    "pollution_responses": _RESPONSE_SCHEMA,
    "weather_responses": _RESPONSE_SCHEMA,
    "stored_features": f"""
        city_id bigint, event_time timestamp, ow_aqi int, aqi_score double, aqi_category string,
        primary_pollutant string, {columns_ddl((*MEASUREMENTS, *LAGS), "double")}""",
    "feature_csv_lines": "city_id bigint, line_no bigint, csv_line string",
    "prediction_log": """
        prediction_id bigint, city_id bigint, created_at timestamp, event_time timestamp, forecast_horizon int,
        predicted_aqi_score double, primary_pollutant string""",
    "stored_alerts": """
        alert_id bigint, city_id bigint, created_at timestamp, event_time timestamp, predicted_aqi_score double,
        alert_level string, primary_pollutant string""",
    "latest_records": f"""
        city_id bigint, event_time timestamp, ow_aqi int, {columns_ddl(MEASUREMENTS, "double")}, updated_at timestamp""",
    "model_versions": """
        entry_id bigint, city_id bigint, version_text string, approval string,
        model_tags array<struct<tag_name string, tag_value string>>,
        model_type string, training_rows bigint, test_rows bigint,
        feature_columns array<string>, weights array<double>, intercept double,
        candidate_metrics array<struct<candidate string, rmse double, mae double, r2 double>>,
        weather_missing array<struct<feature string, fraction double>>,
        top_features array<struct<feature string, importance double>>,
        trained_at timestamp""",
}
