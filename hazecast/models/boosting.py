"""Histogram-based gradient-boosted tree training on blocks of uint8-binned features.

Each tree level takes one pass over the data. Only the smaller child of a split is scanned; its sibling's histogram is
obtained by subtraction from the parent. A tree subtracts the same value from every residual in a leaf, so the next root
histogram can be derived from the leaves' row counts. The pass that computes those also prefetches the histogram for the
next tree's estimated root split, which saves a pass whenever the exact histogram confirms the estimate. The trained
trees are converted to a Spark ML model, so inference runs in the JVM.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from hazecast.models.binning import Block
from hazecast.models.splits import (
    NO_CUT,
    Region,
    find_best_splits,
    split_region,
    find_rows_in_region,
    tallies,
)
from hazecast.session import new_scratch_path
from hazecast.sinks.files import Folder

# Refresh all residuals and recompute the root histogram at this interval, so rounding errors do not accumulate.
ROUNDS_PER_CACHE = 10
# Above this many partitions, use treeReduce to pre-aggregate histograms on the executors.
_DIRECT_SUMS = 64

_NODE_SCHEMA = """
    treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,
    rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""

# A leaf has ``rows`` (count) and ``mean``. Internal nodes add ``feature``, ``cut``, ``gain`` and ``sides`` (children).
Tree = dict
# Returns row counts and residual sums for the given trees, indexed by (region, feature, statistic, bin).
HistogramFn = Callable[[list[Tree], list[Region]], np.ndarray]
# Like ``HistogramFn``, but uses the trees trained so far at call time.
RegionHistogramFn = Callable[[list[Region]], Iterable[np.ndarray]]
# (node, region, histogram)
NodeHistogram = tuple[Tree, Region, np.ndarray]


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient-boosted trees."""

    rounds: int
    rate: float
    depth: int
    leaf_rows: int
    levels: int

    def weight(self, tree_index: int) -> float:
        """Return the tree's weight: 1 for the first tree (the initial estimate), otherwise the learning rate."""
        return self.rate if tree_index else 1.0


def grow_boosted_trees(blocks: RDD[Block], shape: BoostingConfig) -> list[Tree]:
    """Train the trees and return them in boosting order. A single block needs no aggregation, so it runs in one task."""
    if blocks.getNumPartitions() == 1:
        return blocks.flatMap(partial(_boost_block, shape)).collect()
    residual_cache = _ResidualCache(blocks, shape)
    try:
        return _boost(residual_cache.histograms, shape)
    finally:
        residual_cache.release()


class _ResidualCache:
    """Cached blocks holding the residuals after the first ``applied`` trees.

    Each pass applies newer trees only to the rows it aggregates. A pass over all rows persists the updated residuals as
    the new cache. A lost block is recomputed from the stored block through the lineage of earlier caches.
    """

    def __init__(self, blocks: RDD[Block], shape: BoostingConfig):
        self.shape, self.applied = shape, 0
        self.cached = blocks.coalesce(blocks.context.defaultParallelism)

    def histograms(self, trees: list[Tree], regions: list[Region]) -> np.ndarray:
        if () not in regions:
            return self._counted(trees, regions)
        previous_rdd = self.cached
        updated_rdd = previous_rdd.map(
            partial(_compute_residuals, self.shape, trees[self.applied :], self.applied)
        )
        self.cached, self.applied = updated_rdd.persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        ), len(trees)
        try:
            return self._counted(trees, regions)
        finally:
            previous_rdd.unpersist()

    def release(self) -> None:
        self.cached.unpersist()

    def _counted(self, trees: list[Tree], regions: list[Region]) -> np.ndarray:
        partials = self.cached.map(
            partial(
                _block_histograms,
                self.shape,
                trees[self.applied :],
                self.applied,
                regions,
            )
        )
        return (
            partials.treeReduce(add)
            if partials.getNumPartitions() > _DIRECT_SUMS
            else partials.reduce(add)
        )


def _boost_block(shape: BoostingConfig, block: Block) -> list[Tree]:
    num_applied = 0

    def compute_histograms(trees: list[Tree], regions: list[Region]) -> np.ndarray:
        nonlocal block, num_applied
        if len(trees) > num_applied:
            block, num_applied = _compute_residuals(
                shape, trees[num_applied:], num_applied, block
            ), len(trees)
        return _block_histograms(shape, [], num_applied, regions, block)

    return _boost(compute_histograms, shape)


def _boost(compute_histograms: HistogramFn, shape: BoostingConfig) -> list[Tree]:
    trees, prefetch_regions, cache = [], [], {}

    def get_histograms(regions: list[Region]) -> list[np.ndarray]:
        if any(region not in cache for region in regions):
            uncached = [
                region
                for region in dict.fromkeys(regions + prefetch_regions)
                if region not in cache
            ]
            cache.update(zip(uncached, compute_histograms(trees, uncached)))
        return [cache[region] for region in regions]

    (root,) = get_histograms([()])
    for round_index in range(shape.rounds):
        tree, frontier = _grow_tree(root, get_histograms, shape)
        trees.append(tree)
        prefetch_regions, cache = (
            _likely_regions(root, frontier, shape.weight(round_index), shape),
            {},
        )
        if round_index % ROUNDS_PER_CACHE == 0:
            (root,) = get_histograms([()])
        else:
            root = _update_residual_histogram(
                root,
                _expand_frontier(frontier, get_histograms),
                shape.weight(round_index),
            )
    return trees


def _likely_regions(
    root: np.ndarray, lowest: list[NodeHistogram], weight: float, shape: BoostingConfig
) -> list[Region]:
    """Estimate the next root's smaller child region, assuming each final split is independent of the other features."""
    leaves = [entry for entry in lowest if "sides" not in entry[0]]
    for node, region, histogram in lowest:
        for is_right, child in enumerate(node.get("sides", [])):
            child_histogram = histogram * (child["rows"] / node["rows"])
            feature = node["feature"]
            child_histogram[feature] = histogram[feature] * (
                (np.arange(shape.levels) > node["cut"]) == is_right
            )
            leaves.append((child, region, child_histogram))
    split = find_best_splits(
        _update_residual_histogram(root, leaves, weight)[:, :, None], shape.leaf_rows
    )
    if split.cut.item() == NO_CUT:
        return []
    return [
        split_region((), split.feature.item(), split.cut.item())[split.rows.argmin()]
    ]


def _grow_tree(
    root: np.ndarray, count: RegionHistogramFn, shape: BoostingConfig
) -> tuple[Tree, list[NodeHistogram]]:
    """Grow one tree and return it with its frontier: the deepest nodes with a histogram, which partition the rows."""
    row_count, residual_sum = root[0].sum(axis=1).tolist()
    tree = {"rows": row_count, "mean": residual_sum / row_count}
    frontier = [(tree, (), root)]
    for level in range(shape.depth):
        if level:
            frontier = _expand_frontier(frontier, count)
        splits = find_best_splits(
            np.stack([histogram for *_, histogram in frontier], axis=2), shape.leaf_rows
        )
        for (node, *_), feature, cut, gain, sizes, means in zip(
            frontier, *(field.tolist() for field in splits)
        ):
            if cut != NO_CUT:
                children = [
                    {"rows": size, "mean": mean} for size, mean in zip(sizes, means)
                ]
                node.update(feature=feature, cut=cut, gain=gain, sides=children)
    return tree, frontier


def _expand_frontier(
    frontier: list[NodeHistogram], count: RegionHistogramFn
) -> list[NodeHistogram]:
    """Replace each split node with its two children, keeping leaves unchanged."""
    next_frontier = [entry for entry in frontier if "sides" not in entry[0]]
    splits = [
        (*_sort_children_by_size(node, region), histogram)
        for node, region, histogram in frontier
        if "sides" in node
    ]
    if splits:
        for (smaller, larger, parent_hist), smaller_hist in zip(
            splits, count([region for (_, region), *_ in splits])
        ):
            larger_hist = parent_hist - smaller_hist
            # Zero out empty bins to discard rounding error from the subtraction.
            next_frontier += [
                (*smaller, smaller_hist),
                (*larger, larger_hist * (larger_hist[:, :1] > 0)),
            ]
    return next_frontier


def _sort_children_by_size(node: Tree, region: Region) -> list[tuple[Tree, Region]]:
    return sorted(
        zip(node["sides"], split_region(region, node["feature"], node["cut"])),
        key=lambda child: child[0]["rows"],
    )


def _update_residual_histogram(
    root: np.ndarray, leaves: list[NodeHistogram], weight: float
) -> np.ndarray:
    """Return the root histogram after applying a tree with these leaves. Only the leaf histograms' counts are used."""
    updated = root.copy()
    updated[:, 1] -= weight * sum(
        leaf["mean"] * histogram[:, 0] for leaf, _, histogram in leaves
    )
    return updated


def _block_histograms(
    shape: BoostingConfig,
    trees: list[Tree],
    first_round: int,
    regions: list[Region],
    block: Block,
) -> np.ndarray:
    """Compute a block's histograms for ``regions``, applying the pending ``trees`` only to rows in those regions."""
    row_offset, bins, residuals = block
    region_rows = [find_rows_in_region(region, bins) for region in regions]
    indices = np.concatenate(region_rows)
    bin_offsets = np.repeat(
        np.arange(len(regions)) * shape.levels, list(map(len, region_rows))
    )
    _, bins, residuals = _compute_residuals(
        shape,
        trees,
        first_round,
        (row_offset, bins.take(indices, axis=1), residuals.take(indices)),
    )
    histograms = np.zeros((len(bins), len(regions) * shape.levels), complex)
    packed_stats = tallies(residuals)
    for feature_bins, feature_histogram in zip(bins, histograms):
        np.add.at(feature_histogram, bin_offsets + feature_bins, packed_stats)
    by_region = histograms.reshape(len(bins), len(regions), shape.levels).swapaxes(0, 1)
    return np.stack([by_region.real, by_region.imag], axis=2)


def _compute_residuals(
    shape: BoostingConfig, trees: Iterable[Tree], first_round: int, block: Block
) -> Block:
    row_offset, bins, residuals = block
    residuals = residuals.copy()
    for round_index, tree in enumerate(trees, start=first_round):
        leaf_indices, leaf_means = _assign_leaves(
            tree, bins, np.min_scalar_type(1 << shape.depth).type
        )
        residuals -= (shape.weight(round_index) * np.array(leaf_means)).take(
            leaf_indices
        )
    return row_offset, bins, residuals


def _assign_leaves(
    tree: Tree, bins: np.ndarray, index_type: type
) -> tuple[np.ndarray, list[float]]:
    """Return each row's leaf index (numbered left to right) and the mean of every leaf."""
    if "sides" not in tree:
        return index_type(0), [tree["mean"]]
    (left, left_means), (right, right_means) = (
        _assign_leaves(child, bins, index_type) for child in tree["sides"]
    )
    goes_right = (bins[tree["feature"]] > tree["cut"]).view(np.uint8)
    return (
        left + goes_right * (right + index_type(len(left_means)) - left),
        left_means + right_means,
    )


def to_spark_model(
    spark: SparkSession,
    trees: list[Tree],
    shape: BoostingConfig,
    thresholds: list[list[float]],
    params: dict,
) -> GBTRegressionModel:
    """Write the trees in Spark ML's persistence format and load them, as that is the only way to import trained trees."""
    model_dir = Folder(spark, new_scratch_path(spark, "boosted-trees"))
    tree_params = {
        "maxDepth": shape.depth,
        "maxBins": shape.levels,
        "minInstancesPerNode": shape.leaf_rows,
    }
    params = params | tree_params | {"impurity": "variance"}

    def build_metadata(class_name: str, extra_params: dict, **fields: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": class_name,
            "sparkVersion": "4.1.0",
        }
        return json.dumps(
            header
            | {"timestamp": 0, "paramMap": params | extra_params, "defaultParamMap": {}}
            | fields
        )

    sizes = {"numFeatures": len(thresholds), "numTrees": len(trees)}
    boosting_params = {"maxIter": shape.rounds, "stepSize": shape.rate}
    model_dir.create_text(
        "metadata/part-00000",
        build_metadata("GBTRegressionModel", boosting_params, **sizes),
    )
    tree_metadata = [
        (
            tree_id,
            build_metadata("DecisionTreeRegressionModel", {}),
            shape.weight(tree_id),
        )
        for tree_id in range(len(trees))
    ]
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _flatten_tree(tree, 0, thresholds)
    ]
    tables = {
        "treesMetadata": (tree_metadata, "treeID int, metadata string, weights double"),
        "data": (nodes, _NODE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 1), schema
        ).write.parquet(model_dir.child(name))
    return GBTRegressionModel.load(model_dir.path)


def _flatten_tree(
    node: Tree, node_id: int, thresholds: list[list[float]]
) -> list[tuple]:
    """Return node records numbered in preorder. Variances are not tracked; predictions and importances don't use them."""
    row_count, mean = node["rows"], node["mean"]
    node_fields = (
        node_id,
        mean,
        0.0,
        [row_count, row_count * mean, row_count * mean * mean],
        int(row_count),
    )
    if "sides" not in node:
        return [(*node_fields, -1.0, -1, -1, (-1, [], -1))]
    left = _flatten_tree(node["sides"][0], node_id + 1, thresholds)
    right = _flatten_tree(node["sides"][1], node_id + 1 + len(left), thresholds)
    split = (node["feature"], [thresholds[node["feature"]][node["cut"]]], -1)
    return [
        (
            *node_fields,
            node["gain"] / row_count,
            node_id + 1,
            node_id + 1 + len(left),
            split,
        ),
        *left,
        *right,
    ]
