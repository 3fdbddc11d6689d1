"""Random forest and gradient-boosted tree models, trained on all cities together."""

import json
from dataclasses import dataclass
from typing import Any, ClassVar, Self

from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from hazecast.models.base import PREDICTION, SEED
from hazecast.models.binning import (
    compute_feature_levels,
    split_thresholds,
    build_train_blocks,
)
from hazecast.models.boosting import BoostingConfig, to_spark_model, grow_boosted_trees
from hazecast.models.dataset import LABEL, TrainingSet, as_vector
from hazecast.models.forest import ForestConfig, grow_forest
from hazecast.models.packed_forest import PackedForest
from hazecast.sinks.files import Folder

FOREST_TREES = 250
FOREST_DEPTH = 14
FOREST_LEAF_ROWS = 2
# Kept low because each node needs a histogram over every bin of every feature, and the forest can have millions of nodes.
FOREST_LEVELS = 32
FOREST_TASK_ROWS = 250_000

BOOSTING_ROUNDS = 250
BOOSTING_RATE = 0.06
BOOSTING_DEPTH = 3
BOOSTING_LEAF_ROWS = 5
BOOSTING_LEVELS = 128

BLOCK_ROWS = 125_000

_VECTOR = "_features"
_COMMON_SETTINGS = {
    "featuresCol": _VECTOR,
    "labelCol": LABEL,
    "predictionCol": PREDICTION,
    "seed": SEED,
}


@dataclass(frozen=True)
class _TreeEnsemble:
    """A Spark ML tree ensemble and its input feature names."""

    ensemble_class: ClassVar[type]

    features: tuple[str, ...]
    ensemble: Any

    def predict(self, df: DataFrame) -> DataFrame:
        return self.ensemble.transform(
            df.withColumn(_VECTOR, as_vector(self.features))
        ).drop(_VECTOR)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the reduction in squared error; all 0 if no tree splits."""
        return dict(
            zip(self.features, self.ensemble.featureImportances.toArray().tolist())
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.ensemble.save(f"{folder}/trees")
        Folder(spark, folder).create_text(
            "model.json", json.dumps({"features": self.features})
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        metadata = json.loads(Folder(spark, folder).read_text("model.json"))
        return cls(
            tuple(metadata["features"]), cls.ensemble_class.load(f"{folder}/trees")
        )


class RandomForest(_TreeEnsemble):
    """250 trees of maximum depth 14, trained on bootstrap samples with every feature considered at every split."""

    name: ClassVar[str] = "random_forest"
    ensemble_class = RandomForestRegressionModel

    @classmethod
    def fit(cls, data: TrainingSet) -> "RandomForest":
        levels = compute_feature_levels(
            data.train, data.features, FOREST_LEVELS, data.cells
        )
        config = ForestConfig(
            trees=FOREST_TREES,
            depth=FOREST_DEPTH,
            leaf_rows=FOREST_LEAF_ROWS,
            features=len(data.features),
            levels=FOREST_LEVELS,
            seed=SEED,
            task_rows=FOREST_TASK_ROWS,
        )
        trees = grow_forest(
            build_train_blocks(data, levels, BLOCK_ROWS),
            data.holdout.train_rows,
            config,
        )
        return cls(
            data.features,
            PackedForest(trees, split_thresholds(levels), **_COMMON_SETTINGS),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        if not isinstance(self.ensemble, PackedForest):
            return super().save(spark, folder)
        self.ensemble.write_trees(spark, f"{folder}/trees")
        metadata = {"features": self.features, "thresholds": self.ensemble.thresholds}
        Folder(spark, folder).create_text("model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved forest. Versions in Spark ML format have no thresholds in their metadata and are served as is."""
        metadata = json.loads(Folder(spark, folder).read_text("model.json"))
        if "thresholds" not in metadata:
            return super().load(spark, folder)
        trees = PackedForest.read_trees(spark, f"{folder}/trees")
        return cls(
            tuple(metadata["features"]),
            PackedForest(trees, metadata["thresholds"], **_COMMON_SETTINGS),
        )


class GradientBoosting(_TreeEnsemble):
    """250 shallow trees. The first gives the initial estimate, and the rest fit residuals at a learning rate of 0.06."""

    name: ClassVar[str] = "hist_gradient_boosting"
    ensemble_class = GBTRegressionModel

    @classmethod
    def fit(cls, data: TrainingSet) -> "GradientBoosting":
        levels = compute_feature_levels(
            data.train, data.features, BOOSTING_LEVELS, data.cells
        )
        config = BoostingConfig(
            BOOSTING_ROUNDS,
            BOOSTING_RATE,
            BOOSTING_DEPTH,
            BOOSTING_LEAF_ROWS,
            BOOSTING_LEVELS,
        )
        trees = grow_boosted_trees(build_train_blocks(data, levels, BLOCK_ROWS), config)
        spark = data.rows.sparkSession
        return cls(
            data.features,
            to_spark_model(
                spark, trees, config, split_thresholds(levels), _COMMON_SETTINGS
            ),
        )
