"""Daily training: compare regressors on a time-ordered holdout, then explain and register the best model."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.numbers import double_literal
from hazecast.models.base import PREDICTION, Regressor
from hazecast.models.dataset import LABEL, TooFewRowsError, TrainingSet
from hazecast.models.holdout import baseline_predictions, regression_metrics
from hazecast.models.network import DenseNetwork
from hazecast.models.shapley import SKIPPED, explain
from hazecast.models.store import MODEL_CLASSES, ModelStore, StoredModel
from hazecast.operators.frames import create_local_df
from hazecast.operators.quality import MAX_WEATHER_MISSING
from hazecast.reports.training import build_training_documents
from hazecast.schemas import FEATURES
from hazecast.session import run_concurrently
from hazecast.settings import as_utc
from hazecast.sources.inputs import read_table

DEFAULT_CANDIDATES = ("ridge", "random_forest", "hist_gradient_boosting")

_COMPARISON_SCHEMA = """
    candidate string, rmse double, mae double, r2 double, selected boolean,
    training_rows bigint, test_rows bigint, feature_count int"""

logger = logging.getLogger(__name__)

Metrics = dict[str, Any]


@dataclass(frozen=True)
class TrainingRun:
    """Result of a training run: the registered model version and a ``comparison`` of all baselines and candidates."""

    version: int
    model_name: str
    training_rows: int
    folder: str
    comparison: DataFrame


def _evaluate_predictions(
    test: DataFrame, predictions: dict[str, str]
) -> list[Metrics]:
    rows = regression_metrics(test, predictions).drop("test_rows").collect()
    metrics_by_candidate = {row["candidate"]: row.asDict() for row in rows}
    return [metrics_by_candidate[name] for name in predictions]


def _try_train_candidate(
    name: str, data: TrainingSet
) -> tuple[Regressor, Metrics] | None:
    try:
        model = MODEL_CLASSES[name].fit(data)
    except TooFewRowsError as exc:
        logger.info("Skipping %s: %s", name, exc)
        return None
    return model, _evaluate_predictions(model.predict(data.test), {name: PREDICTION})[0]


def train_and_select(
    data: TrainingSet, candidates: Sequence[str]
) -> tuple[Regressor, list[Metrics]]:
    """Train the candidates and return the one with the lowest holdout RMSE, plus all baseline and candidate metrics.

    Ties are broken by the order of ``candidates``.
    """
    baselines = baseline_predictions(double_literal(data.scaling[LABEL].mean))
    baseline_metrics, *results = run_concurrently(
        data.rows.sparkSession,
        partial(_evaluate_predictions, data.test, baselines),
        *(partial(_try_train_candidate, name, data) for name in candidates),
    )
    fitted = [result for result in results if result]
    if not fitted:
        raise TooFewRowsError(
            f"None of {list(candidates)} can be fitted on {data.holdout.train_rows} rows."
        )
    best_model, _ = min(fitted, key=lambda result: result[1]["rmse"])
    return best_model, [*baseline_metrics, *(metrics for _, metrics in fitted)]


def train_and_register(
    data: TrainingSet,
    store: ModelStore,
    as_of: datetime,
    candidates: Sequence[str] = DEFAULT_CANDIDATES,
    approval: str | None = None,
) -> StoredModel:
    """Register the best of ``candidates`` with its metadata, report and explanation (skipped for ``DenseNetwork``)."""
    best_model, metrics = train_and_select(data, candidates)
    metadata = {
        "model_name": best_model.name,
        "model_version": store.next_version(),
        "approval": approval,
        "trained_at": f"{as_utc(as_of):%Y-%m-%dT%H:%M:%SZ}",
        "label": LABEL,
        "feature_columns": list(data.features),
        "excluded_feature_columns": [
            name for name in FEATURES if name not in data.features
        ],
        "weather_missing": data.weather_missing,
        "training_rows": data.holdout.rows,
        "test_rows": data.holdout.test_rows,
        "candidate_metrics": metrics,
        "explanation": (
            SKIPPED
            if isinstance(best_model, DenseNetwork)
            else explain(best_model, data.test).summary
        ),
    }
    return store.register(best_model, metadata, build_training_documents(metadata))


def run(
    spark: SparkSession,
    feature_table: str,
    cities_table: str,
    model_folder: str,
    as_of: datetime,
    candidates: Sequence[str] = DEFAULT_CANDIDATES,
    approval: str | None = None,
    leak_free: bool = False,
    max_weather_missing: float = MAX_WEATHER_MISSING,
) -> TrainingRun:
    """Train one model for all cities. Raises ``TooFewRowsError`` if there are fewer than 24 scored rows.

    Args:
        approval: Approval status for the registered model. An approved version takes precedence over newer ones.
        leak_free: Whether to avoid target leakage by using forecast-time lags, which exclude the row's own score.
        max_weather_missing: Maximum fraction of missing values for a weather column to be used as a feature.
    """
    cities = read_table(spark, "cities", cities_table)
    features = read_table(spark, "stored_features", feature_table)
    data = TrainingSet.prepare(features, cities, leak_free, max_weather_missing)
    stored = train_and_register(
        data, ModelStore(spark, model_folder), as_of, candidates, approval
    )
    dataset_counts = (data.holdout.rows, data.holdout.test_rows, len(data.features))
    rows = [
        (
            row["candidate"],
            row["rmse"],
            row["mae"],
            row["r2"],
            row["candidate"] == stored.model.name,
            *dataset_counts,
        )
        for row in stored.metadata["candidate_metrics"]
    ]
    comparison = create_local_df(spark, rows, _COMPARISON_SCHEMA)
    return TrainingRun(
        stored.version, stored.model.name, data.holdout.rows, stored.folder, comparison
    )
