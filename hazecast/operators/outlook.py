"""User-facing forecast outputs: summaries, headlines, documents, alerts and accuracy metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions import scale
from hazecast.functions.clock import floor_hour, format_utc_timestamp
from hazecast.operators.calendar import with_calendar, with_local_text, with_zone
from hazecast.operators.frames import summarize, union_all, with_columns
from hazecast.operators.ranking import top_n_per_group, keep_last, get_latest_rows
from hazecast.operators.scoring import with_prediction_labels
from hazecast.schemas import KEY_COLUMNS, SCORE_COLUMNS
from hazecast.settings import DEFAULT_ALERT_LIMIT, clamp_limit

ALERT_TIMES_SHOWN = 8
PREDICTIONS_SEARCHED = 200

_SCORE = "predicted_aqi_score"


def get_latest_runs(prediction_log: DataFrame) -> DataFrame:
    """Return the rows of each city's most recent forecast run."""
    latest_run_times = summarize(
        prediction_log, ["city_id"], created_at="max(created_at)"
    )
    return prediction_log.join(latest_run_times, ["city_id", "created_at"], "left_semi")


def _clean_predictions(predictions: DataFrame) -> DataFrame:
    return with_columns(
        predictions.filter(f"{_SCORE} IS NOT NULL"), {_SCORE: scale.clamp(_SCORE)}
    )


def daily_summary(run: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate a run's scores by city and local date, with the category of the worst hour."""
    daily_stats = summarize(
        with_calendar(_clean_predictions(run), cities),
        ["city_id", "local_date"],
        hour_count="count(*)",
        min_score=f"min({_SCORE})",
        mean_score=f"avg({_SCORE})",
        max_score=f"max({_SCORE})",
    )
    return daily_stats.selectExpr("*", f"{scale.category('max_score')} AS aqi_category")


def alert_summary(run: DataFrame) -> DataFrame:
    """Return the number of alert hours, the worst level and the first alert times for each city in a run."""
    totals = summarize(
        run,
        ["city_id"],
        alert_hours=f"count_if({scale.is_alert(_SCORE)})",
        worst=f"max({_SCORE})",
    )
    earliest_alerts = top_n_per_group(
        run.filter(scale.is_alert(_SCORE)).selectExpr(*KEY_COLUMNS),
        ["city_id"],
        "event_time",
        ALERT_TIMES_SHOWN,
    )
    alert_times = summarize(
        earliest_alerts, ["city_id"], times="sort_array(collect_list(event_time))"
    )
    return totals.join(alert_times, "city_id", "left").selectExpr(
        "city_id",
        "alert_hours",
        f"{scale.alert_level('worst')} AS worst_level",
        f"{scale.alert_text('worst')} AS alert_text",
        "coalesce(times, array()) AS first_alert_times",
    )


def headline_summary(run: DataFrame, features: DataFrame) -> DataFrame:
    """Return the current, next-hour and worst forecast score for each city in a run.

    Category, pollutant and color fall back to the next-hour forecast when there is no observation.
    """
    forecast = summarize(
        _clean_predictions(run),
        ["city_id"],
        next_hour_score=f"min_by({_SCORE}, struct(event_time, prediction_id))",
        next_hour_pollutant="min_by(primary_pollutant, struct(event_time, prediction_id))",
        worst_forecast_score=f"max({_SCORE})",
    )
    observed = keep_last(
        features.selectExpr(*KEY_COLUMNS, *SCORE_COLUMNS), ["city_id"], ["event_time"]
    )
    pollutant = "coalesce(nullif(primary_pollutant, ''), nullif(next_hour_pollutant, ''), 'unknown')"
    return forecast.join(observed, "city_id", "left").selectExpr(
        "city_id",
        "aqi_score AS current_score",
        "next_hour_score",
        "worst_forecast_score",
        f"coalesce(nullif(aqi_category, ''), {scale.category('next_hour_score')}) AS aqi_category",
        f"upper({pollutant}) AS primary_pollutant",
        f"{scale.color('coalesce(aqi_score, next_hour_score)')} AS color",
    )


def forecast_documents(
    run: DataFrame, cities: DataFrame, versions: DataFrame, tie_break: str
) -> DataFrame:
    """Build one nested document per city and run, with hourly predictions sorted by time and then ``tie_break``.

    ``versions`` provides the ``model_version`` served for each city.
    """
    hour_struct = f"struct({format_utc_timestamp('event_time')} AS event_time, forecast_horizon, {_SCORE}, aqi_category, alert_level)"
    nested = summarize(
        with_prediction_labels(run),
        ["city_id", "created_at"],
        predictions=f"sort_array(collect_list(struct(event_time, {tie_break}, {hour_struct} AS hour))).hour",
    )
    enriched = with_zone(nested, cities).join(
        versions.selectExpr("city_id", "model_version"), "city_id", "left"
    )
    return with_local_text(enriched, "created_at").selectExpr(
        "city_id",
        f"{format_utc_timestamp('created_at')} AS generated_at",
        "created_at_local AS generated_at_local",
        "event_timezone",
        "size(predictions) AS horizon_hours",
        "model_version",
        "predictions",
    )


def error_by_horizon(prediction_log: DataFrame, features: DataFrame) -> DataFrame:
    """Compute error and alert metrics by horizon, against the last score observed in each predicted hour."""
    hour_expr = f"{floor_hour('event_time')} AS hour"
    scored = features.filter("aqi_score IS NOT NULL").selectExpr(
        *KEY_COLUMNS, "aqi_score", hour_expr
    )
    observed = summarize(
        scored, ["city_id", "hour"], observed="max_by(aqi_score, event_time)"
    )
    predicted = _clean_predictions(prediction_log).selectExpr(
        "city_id", hour_expr, "forecast_horizon", f"{_SCORE} AS predicted"
    )
    alert_predicted = scale.is_alert("predicted")
    alert_observed = scale.is_alert("observed")
    return summarize(
        predicted.join(observed, ["city_id", "hour"]),
        ["forecast_horizon"],
        pair_count="count(*)",
        rmse="sqrt(avg(pow(predicted - observed, 2)))",
        mae="avg(abs(predicted - observed))",
        bias="avg(predicted - observed)",
        alert_hits=f"count_if({alert_predicted} AND {alert_observed})",
        false_alerts=f"count_if({alert_predicted} AND NOT {alert_observed})",
        missed_alerts=f"count_if({alert_observed} AND NOT {alert_predicted})",
    )


def get_latest_alerts(
    alerts: DataFrame, cities: DataFrame, limit: int = DEFAULT_ALERT_LIMIT
) -> DataFrame:
    """Return the latest alerts across all cities, with the city name. ``limit`` is clamped to 1..500."""
    latest_alerts = alerts.orderBy(F.desc("event_time"), F.desc("alert_id")).limit(
        clamp_limit(limit)
    )
    ranked = latest_alerts.selectExpr(
        "row_number() OVER (ORDER BY event_time DESC, alert_id DESC) AS alert_no", "*"
    )
    enriched = ranked.join(cities.selectExpr("city_id", "city"), "city_id", "left")
    detail_columns = (
        "event_time",
        "created_at",
        _SCORE,
        "alert_level",
        "primary_pollutant",
    )
    return enriched.selectExpr(
        "alert_no", "alert_id", "city_id", "city", *detail_columns
    )


def _select_alert_columns(
    ranked_alerts: DataFrame, source: str, level_expr: str
) -> DataFrame:
    return ranked_alerts.selectExpr(
        "city_id",
        "alert_no",
        f"'{source}' AS alert_source",
        "event_time",
        _SCORE,
        f"{level_expr} AS alert_level",
    )


def stored_alert_lists(
    stored_alerts: DataFrame, predictions: DataFrame, limit: int
) -> DataFrame:
    """Return each city's latest stored alerts, falling back to the latest alerts in its stored predictions."""
    latest_stored = top_n_per_group(
        stored_alerts, ["city_id"], "event_time DESC, alert_id DESC", limit, "alert_no"
    )
    recent_alerts = get_latest_rows(
        predictions.selectExpr(*KEY_COLUMNS, _SCORE), PREDICTIONS_SEARCHED
    ).filter(scale.is_alert(_SCORE))
    predicted_alerts = top_n_per_group(
        get_latest_rows(recent_alerts, limit),
        ["city_id"],
        "event_time",
        limit,
        "alert_no",
    )
    fallback_alerts = predicted_alerts.join(
        stored_alerts.select("city_id").distinct(), "city_id", "left_anti"
    )
    return union_all(
        [
            _select_alert_columns(latest_stored, "stored_alerts", "alert_level"),
            _select_alert_columns(
                fallback_alerts, "prediction_feature_group", scale.alert_level(_SCORE)
            ),
        ]
    )


def forecast_alert_lists(forecast: DataFrame, limit: int) -> DataFrame:
    """Return each city's earliest alerts in the current forecast."""
    earliest_alerts = top_n_per_group(
        forecast.filter(scale.is_alert(_SCORE)),
        ["city_id"],
        "forecast_horizon",
        limit,
        "alert_no",
    )
    return _select_alert_columns(
        earliest_alerts, "current_forecast", scale.alert_level(_SCORE)
    )
