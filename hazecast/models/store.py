"""Versioned storage for models shared by all cities."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from hazecast.models.base import Regressor
from hazecast.models.network import DenseNetwork
from hazecast.models.registry import APPROVED_STATUSES
from hazecast.models.ridge import Ridge
from hazecast.models.trees import GradientBoosting, RandomForest
from hazecast.schemas import FEATURES
from hazecast.sinks.versions import VersionLog

MODEL_CLASSES = {
    model.name: model for model in (Ridge, RandomForest, GradientBoosting, DenseNetwork)
}


class UnusableModelError(RuntimeError):
    """Raised when no model can be served. ``verdict`` is a reason code, as in ``registry.validate_model_schemas``."""

    def __init__(self, verdict: str, folder: str):
        super().__init__(f"No usable model in {folder}: {verdict}.")
        self.verdict = verdict


@dataclass(frozen=True)
class StoredModel:
    """A stored model version with its training metadata and artifact folder."""

    version: int
    model: Regressor
    metadata: dict[str, Any]
    folder: str


class ModelStore:
    """Stores each registered model as a new version, which becomes visible only after all its files are written."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.log = VersionLog(spark, folder)

    def next_version(self) -> int:
        return self.log.latest_version() + 1

    def register(
        self,
        model: Regressor,
        metadata: Mapping[str, Any],
        artifacts: Mapping[str, str],
    ) -> StoredModel:
        """Save ``model`` as the next version along with ``artifacts``, a mapping of file names to text content."""
        version = self.next_version()
        folder = self.log.new_data_folder()
        model.save(self.spark, self.log.folder.child(f"{folder}/model"))
        for name, text in artifacts.items():
            self.log.folder.create_text(f"{folder}/{name}", text)
        manifest = {
            **metadata,
            "model_name": model.name,
            "feature_columns": list(model.features),
            "folder": folder,
        }
        self.log.publish(version, manifest)
        return StoredModel(version, model, manifest, self.log.folder.child(folder))

    def serving_version(self, pinned: int | None = None) -> int | None:
        """Return the pinned version, else the latest approved, else the latest; ``None`` if no such version exists."""
        versions = range(1, self.log.latest_version() + 1)
        if pinned is not None:
            return pinned if pinned in versions else None
        for version in reversed(versions):
            if (
                self.log.read(version).get("approval") or ""
            ).lower() in APPROVED_STATUSES:
                return version
        return max(versions, default=None)

    def load(self, pinned: int | None = None) -> StoredModel:
        """Validate and load the serving version. An invalid version never falls back to an older one."""
        version = self.serving_version(pinned)
        self._require(version is not None, "model_registry_unavailable")
        metadata = self.log.read(version)
        features = metadata.get("feature_columns")
        self._require(
            metadata.get("model_name") in MODEL_CLASSES, "unsupported_model_type"
        )
        self._require(bool(features), "missing_feature_schema")
        self._require(set(features) <= set(FEATURES), "unknown_feature_schema")
        self._require(
            self.log.folder.has(f"{metadata['folder']}/model"), "missing_model_artifact"
        )
        folder = self.log.folder.child(metadata["folder"])
        model = MODEL_CLASSES[metadata["model_name"]].load(
            self.spark, f"{folder}/model"
        )
        self._require(list(model.features) == features, "feature_count_mismatch")
        return StoredModel(version, model, metadata, folder)

    def _require(self, condition: bool, verdict: str) -> None:
        if not condition:
            raise UnusableModelError(verdict, self.log.folder.path)
