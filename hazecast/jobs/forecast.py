"""Batch prediction: forecast up to 72 hours for every city, and store predictions, alerts and documents."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.clock import timestamp_literal
from hazecast.models.base import PREDICTION
from hazecast.models.recursion import (
    EXOGENOUS_FEATURES,
    MODEL_IDENTITY,
    forecast_with_linear_models,
    forecast_with_model,
)
from hazecast.models.registry import get_serving_model_details
from hazecast.models.store import ModelStore, StoredModel
from hazecast.operators.city_sets import CitySet
from hazecast.operators.forecast_input import (
    build_forecast_inputs,
    parse_latest_usable_responses,
)
from hazecast.operators.frames import create_local_df
from hazecast.operators.ranking import keep_last
from hazecast.operators.scoring import with_prediction_labels
from hazecast.reports.forecast import MODEL_FIELDS, MODEL_SCHEMA, build_city_documents
from hazecast.schemas import KEY_COLUMNS, LAGS
from hazecast.session import run_concurrently, materialize
from hazecast.settings import as_utc
from hazecast.sinks.warehouse import Warehouse
from hazecast.sources import payloads
from hazecast.sources.inputs import Inputs

PREDICTION_OUTPUT_COLUMNS = (
    *KEY_COLUMNS,
    "forecast_horizon",
    PREDICTION,
    "predicted_aqi_level",
    "aqi_category",
    "alert_level",
    "primary_pollutant",
    "created_at",
)
# Store the features and model identity so that predictions and alerts can be explained later.
_STORED_COLUMNS = (
    *PREDICTION_OUTPUT_COLUMNS,
    *(f"model.{name}" for name in MODEL_IDENTITY),
    *EXOGENOUS_FEATURES,
    *LAGS,
)
_IS_ALERT = "alert_level <> 'normal'"


@dataclass(frozen=True)
class ForecastRun:
    """Result of a forecast run: row counts, labelled ``predictions`` (one per city and horizon) and ``documents``."""

    prediction_rows: int
    alert_rows: int
    predictions: DataFrame
    documents: DataFrame


def read_forecast_inputs(
    inputs: Inputs, horizon: int | None = None, only: CitySet | None = None
) -> DataFrame:
    """Read the forecast input rows for all cities, or for those in ``only``. Cities are filtered before parsing."""

    def read_latest_responses(
        feed: str, parse: Callable, flatten: Callable
    ) -> DataFrame:
        responses = inputs[f"{feed}_responses"].filter("endpoint = 'forecast'")
        return parse_latest_usable_responses(
            only.inside(responses) if only else responses, lambda df: flatten(parse(df))
        )

    pollution, weather = run_concurrently(
        inputs.spark,
        lambda: read_latest_responses(
            "pollution", payloads.parse_pollution, payloads.pollution_rows
        ),
        lambda: read_latest_responses(
            "weather", payloads.parse_forecast_weather, payloads.forecast_weather_rows
        ),
    )
    return build_forecast_inputs(pollution, weather, inputs["cities"], horizon)


def _forecast_with_city_models(inputs: Inputs, future_df: DataFrame) -> DataFrame:
    models = get_serving_model_details(inputs["model_versions"], inputs["cities"])
    model_metadata = models.selectExpr(
        "city_id", f"struct({', '.join(MODEL_FIELDS)}) AS model"
    )
    return forecast_with_linear_models(
        future_df, inputs["stored_features"], models
    ).join(model_metadata, "city_id")


def _forecast_with_fleet_model(
    inputs: Inputs, future_df: DataFrame, stored: StoredModel
) -> DataFrame:
    name = stored.model.name
    trained_at = stored.metadata.get("trained_at")
    metrics = next(
        (
            row
            for row in stored.metadata.get("candidate_metrics", [])
            if row["candidate"] == name
        ),
        {},
    )
    model_stats = (*map(metrics.get, ("rmse", "mae", "r2")), len(stored.model.features))
    fields = (
        None,
        stored.version,
        name,
        trained_at and datetime.fromisoformat(trained_at),
        *model_stats,
    )
    model_metadata = (
        create_local_df(inputs.spark, [fields], MODEL_SCHEMA)
        .selectExpr("struct(*)")
        .scalar()
    )
    return forecast_with_model(
        future_df, inputs["stored_features"], stored.model
    ).withColumn("model", model_metadata)


def _import_prediction_log(inputs: Inputs) -> None:
    """Seed a new prediction table with the latest logged prediction for each city and timestamp."""
    if inputs.is_delivered("prediction_log"):
        latest_df = keep_last(inputs["prediction_log"], KEY_COLUMNS, ["prediction_id"])
        inputs.warehouse.predictions.start_from(
            with_prediction_labels(latest_df).selectExpr(*PREDICTION_OUTPUT_COLUMNS)
        )


def _write_forecast(
    warehouse: Warehouse, predictions: DataFrame, documents: DataFrame, as_of: datetime
) -> None:
    """Write the forecast outputs. Appended batches are keyed by run time, so reruns are idempotent in every table."""
    batch_id = as_utc(as_of).isoformat()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.predictions.upsert(
            keep_last(predictions, KEY_COLUMNS, ["forecast_horizon"])
        ),
        lambda: warehouse.prediction_history.put(predictions, batch_id),
        lambda: warehouse.alerts.put(predictions.filter(_IS_ALERT), batch_id),
        lambda: warehouse.forecast_documents.update_json(
            "cities", documents, key="city_id"
        ),
    )


def run(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None,
    as_of: datetime,
    horizon: int | None = None,
    store: bool = True,
    model_folder: str | None = None,
    model_version: int | None = None,
    import_stored: bool = True,
) -> ForecastRun:
    """Forecast every city that has a usable model and forecast response. Other cities' outputs are left unchanged.

    Args:
        horizon: Number of hours to forecast, overriding the per-city setting.
        store: If false, nothing is written to ``output_folder``.
        model_folder: A store of fleet-wide models to serve instead of the per-city registry entries.
        model_version: The version to serve from ``model_folder``. Defaults to the latest approved version.
        import_stored: Whether to seed a new prediction table from the input's ``prediction_log``.
    """
    inputs = Inputs(spark, input_folder, output_folder)

    def predict() -> DataFrame:
        # Recursive forecasting fills missing features with 0 and drops the columns, so keep the originals in a struct.
        future_df = read_forecast_inputs(inputs, horizon).selectExpr(
            "* EXCEPT (aqi_score, aqi_category)",
            f"struct({', '.join(EXOGENOUS_FEATURES)}) AS conditions",
        )
        if model_folder is None:
            predicted_df = _forecast_with_city_models(inputs, future_df)
        else:
            predicted_df = _forecast_with_fleet_model(
                inputs, future_df, ModelStore(spark, model_folder).load(model_version)
            )
        labelled_df = with_prediction_labels(predicted_df).selectExpr(
            "*", f"{timestamp_literal(as_of)} AS created_at"
        )
        return materialize(
            labelled_df.selectExpr(
                *PREDICTION_OUTPUT_COLUMNS, "model", "conditions.*", *LAGS
            )
        )

    import_tasks = (
        [lambda: _import_prediction_log(inputs)] if store and import_stored else []
    )
    forecast, *_ = run_concurrently(spark, predict, *import_tasks)
    predictions = forecast.selectExpr(*_STORED_COLUMNS)
    documents = build_city_documents(forecast, inputs["cities"])
    if store:
        _write_forecast(inputs.warehouse, predictions, documents, as_of)
    prediction_count, alert_count = predictions.selectExpr(
        "count(*)", f"count_if({_IS_ALERT})"
    ).first()
    return ForecastRun(prediction_count, alert_count, predictions, documents)
