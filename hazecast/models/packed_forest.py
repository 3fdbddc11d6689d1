"""A Spark ML model for a fitted forest. Trees are compressed arrays, decompressed only in tasks and one at a time."""

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasSeed,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.models.binning import assign_bins
from hazecast.models.forest import PackedTree, unpack_tree

_TREE_SCHEMA = "tree int, nodes binary, gains array<double>"


class PackedForest(Model, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed):
    """Averages its trees' predictions. Mirrors the ``RandomForestRegressionModel`` API, so either can be served."""

    def __init__(
        self,
        packed_trees: list[PackedTree],
        thresholds: list[list[float]],
        **params: str | int,
    ):
        super().__init__()
        self._set(**params)
        self.packed = packed_trees
        self.thresholds = thresholds
        self._shared: Broadcast | None = None

    @property
    def getNumTrees(self) -> int:
        return len(self.packed)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of a tree's total gain, averaged over the trees with at least one split."""
        gains = np.array([tree_gains for _, tree_gains in self.packed])
        gains = gains[gains.any(axis=1)]
        return DenseVector(
            (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(len(gains), 1)
        )

    def write_trees(self, spark: SparkSession, path: str) -> None:
        """Write the trees to Parquet, one row per tree."""
        rows = [
            (tree_id, *packed_tree) for tree_id, packed_tree in enumerate(self.packed)
        ]
        spark.createDataFrame(rows, _TREE_SCHEMA).write.parquet(path)

    @staticmethod
    def read_trees(spark: SparkSession, path: str) -> list[PackedTree]:
        return [
            (nodes, gains)
            for _, nodes, gains in sorted(
                spark.read.schema(_TREE_SCHEMA).parquet(path).collect()
            )
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self._shared is None:
            self._shared = dataset.sparkSession.sparkContext.broadcast(
                [nodes for nodes, _ in self.packed]
            )
        broadcast_trees = self._shared
        thresholds = self.thresholds

        @F.pandas_udf("double")
        def predict_batch(rows: pd.Series) -> pd.Series:
            return pd.Series(
                mean_predictions(
                    broadcast_trees.value, assign_bins(np.stack(rows).T, thresholds)
                )
            )

        return dataset.withColumn(
            self.getPredictionCol(),
            predict_batch(vector_to_array(F.col(self.getFeaturesCol()))),
        )


def mean_predictions(trees: list[bytes], bins: np.ndarray) -> np.ndarray:
    """Return the mean tree prediction for each input row, given as a column of ``bins``.

    Rows are deduplicated before scoring because duplicates are common when computing explanations.
    """
    row_keys = np.ascontiguousarray(bins.T).view(f"V{len(bins)}").ravel()
    unique_keys, inverse_indices = np.unique(row_keys, return_inverse=True)
    unique_rows = unique_keys.view(np.uint8).reshape(-1, len(bins))
    return (sum(_tree_predictions(tree, unique_rows) for tree in trees) / len(trees))[
        inverse_indices
    ]


def _tree_predictions(tree: bytes, rows: np.ndarray) -> np.ndarray:
    split_features, split_bins, leaf_values = unpack_tree(tree)
    row_offsets = np.arange(0, rows.size, rows.shape[1])
    node_ids = np.ones(len(rows), int)
    for _ in range(len(leaf_values).bit_length() - 1):
        node_ids += node_ids + (
            rows.take(row_offsets + split_features.take(node_ids))
            > split_bins.take(node_ids)
        )
    return leaf_values.take(node_ids - len(leaf_values))
