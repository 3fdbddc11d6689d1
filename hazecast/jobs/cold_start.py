"""Cold start from raw responses: backfill features, train and register a model, then forecast with it."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.clock import timestamp_literal
from hazecast.jobs import backfill, forecast, training
from hazecast.settings import BACKFILL_DAYS, as_utc
from hazecast.sinks.files import Folder
from hazecast.sources.inputs import Inputs

_RUN_NAME_FORMAT = "%Y%m%dT%H%M%S%f"


@dataclass(frozen=True)
class ColdStartRun:
    """Cold start result: the registered model and its ``predictions`` read back from the prediction history."""

    model_version: int
    model_name: str
    training_rows: int
    predictions: DataFrame


def _run_stage_once(
    checkpoint_folder: Folder, stage: Callable[[], dict[str, Any]]
) -> dict[str, Any]:
    """Run a stage and checkpoint its result, or return the result checkpointed by an earlier attempt."""
    checkpoint_file = f"{stage.__name__}.json"
    if not checkpoint_folder.has(checkpoint_file):
        checkpoint_folder.create_text(checkpoint_file, json.dumps(stage()))
    return json.loads(checkpoint_folder.read_text(checkpoint_file))


def _resolve_run_time(runs_folder: Folder) -> datetime:
    latest_run = max(runs_folder.names(), default=None)
    if latest_run is None or runs_folder.has(f"{latest_run}/store_forecast.json"):
        return datetime.now(UTC)
    return datetime.strptime(latest_run, _RUN_NAME_FORMAT).replace(tzinfo=UTC)


def run(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None,
    as_of: datetime | None = None,
    days: int = BACKFILL_DAYS,
    horizon: int | None = None,
    candidates: Sequence[str] = training.DEFAULT_CANDIDATES,
    ignore_delivered: bool = False,
) -> ColdStartRun:
    """Run the backfill, training and forecast stages, each reading the previous stage's output.

    An interrupted run resumes from its checkpoints when rerun with the same ``as_of`` or without one.

    The new feature table starts empty and shadows the input feature table in all later jobs, so the run fails if it
    would hide existing input features, unless ``ignore_delivered`` is true.
    """
    inputs = Inputs(spark, input_folder, output_folder)
    warehouse = inputs.warehouse
    if not (
        ignore_delivered
        or warehouse.features.exists()
        or inputs["stored_features"].isEmpty()
    ):
        raise FileExistsError(
            f"A cold start would hide {inputs.path('stored_features')}; the backfill imports it."
        )
    model_folder = warehouse.path("models")
    runs_folder = Folder(spark, warehouse.path("cold_starts"))
    as_of = as_of or _resolve_run_time(runs_folder)
    checkpoint_folder = Folder(
        spark, runs_folder.child(as_utc(as_of).strftime(_RUN_NAME_FORMAT))
    )

    def fill_features() -> dict[str, Any]:
        result = backfill.run(
            spark, input_folder, output_folder, as_of, days, import_stored=False
        )
        return {"rows_inserted": result.rows_inserted}

    def train_model() -> dict[str, Any]:
        result = training.run(
            spark,
            warehouse.path("features"),
            inputs.path("cities"),
            model_folder,
            as_of,
            candidates,
        )
        return {
            "model_version": result.version,
            "model_name": result.model_name,
            "training_rows": result.training_rows,
        }

    def store_forecast() -> dict[str, Any]:
        model_options = {
            "model_folder": model_folder,
            "model_version": model_metadata["model_version"],
        }
        result = forecast.run(
            spark,
            input_folder,
            output_folder,
            as_of,
            horizon,
            import_stored=False,
            **model_options,
        )
        return {"prediction_rows": result.prediction_rows}

    _run_stage_once(checkpoint_folder, fill_features)
    model_metadata = _run_stage_once(checkpoint_folder, train_model)
    _run_stage_once(checkpoint_folder, store_forecast)
    predictions = warehouse.prediction_history.read().filter(
        f"created_at = {timestamp_literal(as_of)}"
    )
    return ColdStartRun(**model_metadata, predictions=predictions)
