"""Daily training job: fit, evaluate, explain and register one ridge model per city."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.clock import timestamp_literal
from hazecast.functions.numbers import string_literals
from hazecast.models.city_dataset import CityTrainingSets
from hazecast.models.city_ridge import fit_city_ridges
from hazecast.models.linear import ranked_importances
from hazecast.models.registry import LINEAR_MODEL_TYPES, MODEL_VERSION
from hazecast.models.ridge import Ridge
from hazecast.models.shapley import TOP_FEATURES
from hazecast.operators.frames import summarize
from hazecast.session import run_concurrently, materialize
from hazecast.settings import as_utc
from hazecast.sources.inputs import Inputs


@dataclass(frozen=True)
class CityTrainingRun:
    """Training result: the number of cities trained and their new ``entries`` read back from the registry."""

    cities_trained: int
    entries: DataFrame


def _train_city_models(inputs: Inputs) -> DataFrame:
    """Train all city models together, using the same aggregations regardless of each city's row count."""
    datasets = CityTrainingSets.prepare(
        inputs["stored_features"], inputs["cities"]
    ).materialized()
    return materialize(
        fit_city_ridges(datasets)
        .join(datasets.baselines(), "city_id")
        .join(datasets.holdout_spreads(), "city_id")
    )


def _build_registry_entries(
    models: DataFrame, registry: DataFrame, as_of: datetime, approval: str | None
) -> DataFrame:
    """Build registry entries with IDs derived from the city and run time, so a rerun overwrites its own entries."""
    entry_id = f"xxhash64(city_id, {timestamp_literal(as_of)}) & 9223372036854775807"
    latest_versions = summarize(
        registry.filter(f"entry_id <> ({entry_id})"),
        ["city_id"],
        last_version=f"max({MODEL_VERSION})",
    )
    return models.join(latest_versions, "city_id", "left").selectExpr(
        f"{entry_id} AS entry_id",
        "city_id",
        "string(coalesce(last_version, 0) + 1) AS version_text",
        f"string({string_literals([approval]) if approval else 'NULL'}) AS approval",
        f"array(named_struct('tag_name', 'candidate', 'tag_value', '{Ridge.name}')) AS model_tags",
        f"'{LINEAR_MODEL_TYPES[0]}' AS model_type",
        "training_rows",
        "test_rows",
        "feature_columns",
        "weights",
        "intercept",
        f"concat(baselines, array(struct('{Ridge.name}' AS candidate, rmse, mae, r2))) AS candidate_metrics",
        "weather_missing",
        f"{ranked_importances(TOP_FEATURES)} AS top_features",
        f"{timestamp_literal(as_of)} AS trained_at",
    )


def run(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None,
    as_of: datetime,
    approval: str | None = None,
) -> CityTrainingRun:
    """Train a model for each city with at least 24 scored rows, using only that city's data.

    Older versions remain in the registry. An approved version continues to be served unless the new entry is also
    approved via ``approval``.
    """
    inputs = Inputs(spark, input_folder, output_folder)
    registry = inputs.warehouse.registry
    models, _ = run_concurrently(
        spark,
        lambda: _train_city_models(inputs),
        lambda: inputs.take_over("model_versions"),
    )
    entries = _build_registry_entries(models, inputs["model_versions"], as_of, approval)
    partition_dates = [as_utc(as_of).date()]
    registry.upsert(entries, within=partition_dates)
    return CityTrainingRun(
        models.count(), registry.read_keys(entries, within=partition_dates)
    )
