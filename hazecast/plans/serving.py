"""Queries that select serving models, generate forecasts and summarise the results."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs.forecast import read_forecast_inputs
from hazecast.models import recursion, registry
from hazecast.models.backtest import backtest
from hazecast.models.base import PREDICTION
from hazecast.models.linear import predict_stored_rows
from hazecast.models.trees import GradientBoosting
from hazecast.operators import outlook
from hazecast.plans.learning import empty_if_too_few_rows, load_training_set
from hazecast.schemas import LAGS, SCORE_COLUMNS, columns_ddl
from hazecast.settings import DEFAULT_ALERT_LIMIT
from hazecast.sources.inputs import Inputs

_STEP = ("city_id", "forecast_horizon", "event_time")
_TREE_FORECAST_SCHEMA = f"""
    city_id bigint, forecast_horizon int, event_time timestamp, {columns_ddl((*LAGS, PREDICTION), "double")}"""


def _load_serving_models(inputs: Inputs) -> DataFrame:
    return registry.get_serving_models(inputs["model_versions"], inputs["cities"])


def serving_version_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Select each city's serving model version, in order of precedence: pinned, latest approved, latest.

    Returns one row per known city, with the applied rule in ``choice``. If the pinned version does not exist, the
    result is 'none', to avoid serving an unintended model.
    """
    inputs = Inputs(spark, folder)
    return registry.select_model_versions(inputs["model_versions"], inputs["cities"])


def model_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each registry entry's model type, features and weights for serving.

    ``verdict`` is 'ok' or the first validation error. This catches models trained on features that the current release
    doesn't compute.
    """
    return registry.validate_model_schemas(Inputs(spark, folder)["model_versions"])


def candidate_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Select the best candidate from each past training run and report whether it beat the naive baselines.

    Returns one row per registry entry. Candidates are ranked by holdout RMSE, and ties go to the earlier candidate.
    """
    return registry.select_best_candidates(Inputs(spark, folder)["model_versions"])


def serving_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each city's serving model to all of its stored feature rows.

    Features are prepared as in serving, with missing values imputed with 0. Predictions are not clamped, so
    ``residual`` shows the extent of model drift.
    """
    inputs = Inputs(spark, folder)
    return predict_stored_rows(
        inputs["stored_features"], inputs["cities"], _load_serving_models(inputs)
    )


def forecast_input_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Build each city's forecast input rows from its latest forecast responses.

    Concentrations forecast by the pollution service are scored and joined with forecast weather. ``forecast_horizon``
    numbers the rows from 1 up to the city's configured horizon, or 72 by default.
    """
    return read_forecast_inputs(Inputs(spark, folder))


def recursive_forecast(
    spark: SparkSession, folder: str, horizon: int | None = None
) -> DataFrame:
    """Forecast recursively up to 72 hours ahead with each city's serving model.

    Each clamped prediction is appended to the series used to compute the next hour's lags. The lags are returned with
    the predictions. Cities without a valid model are skipped.
    """
    inputs = Inputs(spark, folder)
    future_df = read_forecast_inputs(inputs, horizon).drop(*SCORE_COLUMNS)
    forecast_df = recursion.forecast_with_linear_models(
        future_df, inputs["stored_features"], _load_serving_models(inputs)
    )
    return forecast_df.selectExpr(*_STEP, "entry_id", *LAGS, PREDICTION)


@empty_if_too_few_rows(_TREE_FORECAST_SCHEMA)
def recursive_forecast_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one gradient-boosted tree model on all cities and forecast each city up to 72 hours ahead.

    Uses the same recursion as ``recursive_forecast`` but bypasses the registry, so every city with a forecast response
    is included.
    """
    inputs = Inputs(spark, folder)
    model = GradientBoosting.fit(load_training_set(spark, folder))
    future_df = read_forecast_inputs(inputs).drop(*SCORE_COLUMNS)
    forecast_df = recursion.forecast_with_model(
        future_df, inputs["stored_features"], model
    )
    return forecast_df.selectExpr(*_STEP, *LAGS, PREDICTION)


def recursive_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the recursive forecast over all stored history and report the error by horizon.

    Each city's rows are split into blocks of 72, and every block after the first is forecast from the preceding rows.
    Returns one row per horizon, including the error of a persistence baseline that repeats the last known score.
    """
    inputs = Inputs(spark, folder)
    return backtest(
        inputs["stored_features"], inputs["cities"], _load_serving_models(inputs)
    )


def forecast_error_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error metrics and alert hits for logged predictions against observed scores.

    Returns one row per horizon, aggregated across all cities and runs. Each prediction is compared with the last
    observed score in its UTC hour, and is excluded if there is none yet.
    """
    inputs = Inputs(spark, folder)
    return outlook.error_by_horizon(inputs["prediction_log"], inputs["stored_features"])


def daily_forecast_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each city's latest forecast by local day.

    Reports the range and mean of the clamped scores. A day's category is that of its worst hour, since that is what
    people plan around.
    """
    inputs = Inputs(spark, folder)
    return outlook.daily_summary(
        outlook.get_latest_runs(inputs["prediction_log"]), inputs["cities"]
    )


def forecast_alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the alert hours, highest alert level and earliest alert times in each city's latest forecast.

    Returns one row per city with a forecast run, listing up to eight times. A forecast with no alerts is 'normal' and
    has an empty list.
    """
    return outlook.alert_summary(
        outlook.get_latest_runs(Inputs(spark, folder)["prediction_log"])
    )


def dashboard_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's current score, next-hour forecast, peak forecast, category and primary pollutant.

    Category, pollutant and color come from the latest observation, falling back to the next forecast hour when they are
    missing.
    """
    inputs = Inputs(spark, folder)
    return outlook.headline_summary(
        outlook.get_latest_runs(inputs["prediction_log"]), inputs["stored_features"]
    )


def newest_stored_alerts(
    spark: SparkSession, folder: str, limit: int = DEFAULT_ALERT_LIMIT
) -> DataFrame:
    """Return the latest stored alerts across all cities; ``limit`` is clamped to 1..500."""
    inputs = Inputs(spark, folder)
    return outlook.get_latest_alerts(inputs["stored_alerts"], inputs["cities"], limit)
