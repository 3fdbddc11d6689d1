"""Queries that run a batch job end to end in a new scratch directory and return its main output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs import (
    alert_feed,
    backfill,
    city_training,
    cold_start,
    exploration,
    forecast,
    hourly,
    model_reports,
    repair,
    training,
)
from hazecast.models.linear import build_model_cards
from hazecast.models.registry import MODEL_VERSION
from hazecast.models.review import evaluate_versions
from hazecast.models.ridge import Ridge
from hazecast.models.store import MODEL_CLASSES
from hazecast.operators.repair import CHANGE_FLAGS
from hazecast.plans import SNAPSHOT_TIME
from hazecast.reports.forecast import flatten_city_documents
from hazecast.schemas import CALENDAR, KEY_COLUMNS, LAGS, SCORE_COLUMNS
from hazecast.session import new_scratch_path
from hazecast.sinks.tables import KeyedTable
from hazecast.sinks.warehouse import Warehouse
from hazecast.sources.inputs import Inputs


def hourly_feature_job(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the hourly ingestion and return the feature rows written.

    Current responses are parsed, scored and joined with weather, then upserted into the raw, feature and latest-record
    tables. Lag columns are placeholders. See ``jobs.hourly``.
    """
    return hourly.run(spark, folder, new_scratch_path(spark, "hourly"), as_of).written


def history_backfill_job(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run a 60-day backfill and return the feature rows written.

    History responses are converted to one row per city and hour, with cached weather and computed lags, so that a model
    can be trained for a new city immediately. See ``jobs.backfill``.
    """
    return backfill.run(
        spark, folder, new_scratch_path(spark, "backfill"), as_of
    ).written


def model_training_job(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the daily training, explain and register the best model, and return the model comparison.

    The result has one row each for the three baselines, ridge, random forest and gradient boosting, evaluated on the
    holdout set across all cities. Fails with fewer than 24 labelled rows. See ``jobs.training``.
    """
    inputs = Inputs(spark, folder)
    models_path = new_scratch_path(spark, "models")
    return training.run(
        spark, inputs.path("stored_features"), inputs.path("cities"), models_path, as_of
    ).comparison


def leak_free_model_training_job(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the daily training with point-in-time lags, adding the neural network as a fourth candidate.

    No feature leaks the label, so the comparison reflects real predictive performance. The network is included only if
    there are at least 96 training rows.
    """
    inputs = Inputs(spark, folder)
    models_path = new_scratch_path(spark, "models")
    table_paths = (inputs.path("stored_features"), inputs.path("cities"))
    return training.run(
        spark,
        *table_paths,
        models_path,
        as_of,
        candidates=list(MODEL_CLASSES),
        leak_free=True,
    ).comparison


def model_version_review_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each city's valid model versions by their error on observations recorded after all of them were trained.

    Shows whether the serving version is still the best and beats the persistence baseline, to help decide which version
    to approve or pin. The registry is not modified.
    """
    inputs = Inputs(spark, folder)
    return evaluate_versions(
        inputs["model_versions"], inputs["stored_features"], inputs["cities"]
    )


def city_ridge_training_job(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Train and register a ridge model per city, and return its version and metrics alongside the three baselines.

    The result has four rows for each city with at least 24 labelled rows. Climate and pollution sources vary, so a
    per-city model may outperform the global model. See ``jobs.city_training``.
    """
    entries = city_training.run(
        spark, folder, new_scratch_path(spark, "city-models"), as_of
    ).entries
    return entries.selectExpr("*", "inline(candidate_metrics)").selectExpr(
        "city_id",
        "candidate",
        "rmse",
        "mae",
        "r2",
        f"candidate = '{Ridge.name}' AS selected",
        "entry_id",
        f"{MODEL_VERSION} AS model_version",
        "training_rows",
        "test_rows",
        "size(feature_columns) AS feature_count",
    )


def city_model_forecast_job(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run a daily cycle: train and approve a ridge model per city, then forecast with each city's serving model.

    Returns one row per city and horizon. ``is_new_model`` is false if an older version is still served because it is
    pinned or there is too little training data.
    """
    output_path = new_scratch_path(spark, "city-forecast")
    training_result = city_training.run(
        spark, folder, output_path, as_of, approval="approved"
    )
    new_versions = training_result.entries.selectExpr(
        "city_id", f"{MODEL_VERSION} AS new_version"
    )
    return (
        forecast.run(spark, folder, output_path, as_of)
        .predictions.join(new_versions, "city_id", "left")
        .selectExpr(
            "city_id",
            "forecast_horizon",
            "event_time",
            "model_version",
            "model_version <=> new_version AS is_new_model",
            "predicted_aqi_score",
            "aqi_category",
            "alert_level",
        )
    )


def batch_forecast_job(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run a forecast and return the full prediction table, with this run's rows flagged ``is_new``.

    Each city is forecast with its registered model. New rows are upserted by city and hour, and also written to the
    history table, the alerts table and one document per city. See ``jobs.forecast``.
    """
    warehouse = Warehouse(spark, new_scratch_path(spark, "forecast"))
    result = forecast.run(spark, folder, warehouse.folder, as_of)
    new_keys = result.predictions.selectExpr(*KEY_COLUMNS, "true AS is_new").distinct()
    flagged_df = warehouse.predictions.read().join(new_keys, list(KEY_COLUMNS), "left")
    return flagged_df.selectExpr(
        *forecast.PREDICTION_OUTPUT_COLUMNS, "is_new IS NOT NULL AS is_new"
    )


def forecast_publication_job(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish the per-city forecast documents and read back each hourly prediction with its inputs and model.

    The prediction, history and alerts tables store the same features and registry entry, so past alerts can be
    explained. Missing inputs remain null, although they are imputed with 0 for inference. See ``jobs.forecast``.
    """
    warehouse = Warehouse(spark, new_scratch_path(spark, "publication"))
    result = forecast.run(spark, folder, warehouse.folder, as_of, import_stored=False)
    return flatten_city_documents(
        warehouse.forecast_documents.read_json("cities", like=result.documents)
    )


def score_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repair a copy of the stored features and return the updated rows with their change flags.

    Scores, categories and lags are recomputed under the current rules, and only changed rows are written back. The
    repair is idempotent. See ``jobs.repair``.
    """
    inputs = Inputs(spark, folder)
    scratch_path = new_scratch_path(spark, "repair")
    KeyedTable(spark, scratch_path).start_from(inputs["stored_features"])
    changed_df = repair.run(spark, scratch_path, inputs.path("cities")).changed
    return changed_df.selectExpr(
        *KEY_COLUMNS, *SCORE_COLUMNS, *CALENDAR, *LAGS, *CHANGE_FLAGS
    )


def exploratory_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write a Markdown report for each city and return it with the city's coverage metrics.

    Each report profiles the city's data using the nine statistics in ``plans.exploration``. See
    ``jobs.exploration``.
    """
    inputs = Inputs(spark, folder)
    output_path = new_scratch_path(spark, "exploration")
    return exploration.run(
        spark, inputs.path("stored_features"), inputs.path("cities"), output_path
    ).reports


def model_report_sync_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the reports for each city's serving model and return its top features.

    The result has up to 20 rows per city, ranked by mean absolute Shapley value on its latest holdout rows, so reports
    stay current without retraining. See ``jobs.model_reports``.
    """
    registry_path = Inputs(spark, folder).path("model_versions")
    return model_reports.run(
        spark, registry_path, folder, new_scratch_path(spark, "model-sync")
    ).importances


def alert_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build each city's alert feed from stored alerts, falling back to stored predictions and then a new forecast.

    Returns up to 20 rows per configured city, all from a single ``alert_source``. A city with no alerts has one row
    with ``alert_no`` 0. See ``jobs.alert_feed``.
    """
    return alert_feed.run(spark, folder)


def model_info_job(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Build each city's model card with its serving version, data freshness and top features.

    Returns one row per configured city with a valid model. Features use the ranking stored in the registry if there is
    one, and are otherwise ranked by their contribution over the city's latest 200 rows.
    """
    inputs = Inputs(spark, folder)
    return build_model_cards(
        inputs["model_versions"], inputs["cities"], inputs["stored_features"], as_of
    )


def backfill_train_forecast_job(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run a cold start from API responses only: backfill, train, register and return the first forecast.

    The result has one row per city and horizon, all from the single best model. An interrupted run resumes at its first
    incomplete stage. See ``jobs.cold_start``.
    """
    result = cold_start.run(
        spark,
        folder,
        new_scratch_path(spark, "cold-start"),
        as_of,
        ignore_delivered=True,
    )
    return result.predictions.selectExpr(
        "city_id",
        "forecast_horizon",
        "event_time",
        f"{result.training_rows}L AS training_rows",
        f"'{result.model_name}' AS model_name",
        "predicted_aqi_score",
        "aqi_category",
        "alert_level",
    )
