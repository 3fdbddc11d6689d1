"""Shared interface and persistence for global regressors, which are trained across all cities."""

import json
from dataclasses import asdict
from typing import ClassVar, Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from hazecast.models.dataset import Scaling, TrainingSet
from hazecast.sinks.files import Folder

PREDICTION = "predicted_aqi_score"
SEED = 42


class Regressor(Protocol):
    """A fitted model that predicts the AQI score."""

    name: ClassVar[str]
    features: tuple[str, ...]

    @classmethod
    def fit(cls, data: TrainingSet) -> Self:
        """Fit the model on the training split."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an unclamped ``predicted_aqi_score`` column. Expects all features to be non-null."""

    def importances(self) -> dict[str, float]:
        """Return the model's built-in feature importances, or an empty dict if it has none."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder."""

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by ``save``."""


class JsonPersistenceMixin:
    """JSON persistence for dataclass models with ``features``, ``scaling`` and up to a few thousand parameters."""

    def save(self, spark: SparkSession, folder: str) -> None:
        Folder(spark, folder).create_text("model.json", json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        fields = json.loads(Folder(spark, folder).read_text("model.json"))
        scaling = {
            name: Scaling(**values) for name, values in fields["scaling"].items()
        }
        return cls(
            **fields | {"features": tuple(fields["features"]), "scaling": scaling}
        )
