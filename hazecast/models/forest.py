"""Distributed training of a deep random forest, with each tree fit on a bootstrap sample of the full training set.

A forest has millions of nodes, most with too few rows to justify shuffling a histogram. Only large nodes are therefore
split using histograms that Spark aggregates across all blocks. The rows of every other node are shuffled to a single
task, which grows the entire subtree locally (Panda et al., "PLANET", 2009).

Trees mostly agree on their first splits, so nodes covering the same region share one copy of its rows. Each tree's
bootstrap weights are computed on demand from the row IDs.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import add, itemgetter

import numpy as np
from pyspark import RDD

from hazecast.models.binning import Block
from hazecast.models.splits import (
    NO_CUT,
    Region,
    Splits,
    find_best_splits,
    split_region,
    find_rows_in_region,
)
from hazecast.models.subtrees import RegionRows, Tree, create_empty_tree

# Number of node histograms to compute per pass over the data. Each takes about 13 kB.
NODES_PER_PASS = 8_000
TASKS_PER_CORE = 3

_DRAW_BITS = 16
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])

# (tree ID, node ID). The root is node 1, and the children of n are 2n and 2n + 1.
Node = tuple[int, int]
NodesByRegion = list[tuple[Region, list[Node]]]
# A ``Tree``'s features, cuts and values as compressed bytes (at most about 160 kB at depth 14), and its gains as a list.
PackedTree = tuple[bytes, list[float]]


@dataclass(frozen=True)
class ForestConfig:
    """Forest settings. ``task_rows`` is the maximum node size grown in a single task and does not affect the model."""

    trees: int
    depth: int
    leaf_rows: int
    features: int
    levels: int
    seed: int
    task_rows: int


def grow_forest(blocks: RDD[Block], rows: int, shape: ForestConfig) -> list[PackedTree]:
    """Train all trees, assembling and serializing them on the executors. Their size is bounded by ``shape`` alone."""
    top_splits = {tree: [] for tree in range(shape.trees)}
    region_sizes = {(): rows}
    small = defaultdict(list)
    frontier = {(): [(tree, 1) for tree in range(shape.trees)]}
    while frontier:
        large = []
        for region, nodes in frontier.items():
            if region_sizes[region] > shape.task_rows:
                large.append((region, nodes))
            else:
                small[region] += nodes
        frontier = defaultdict(list)
        for region, (tree, node), split in _split_large_nodes(blocks, large, shape):
            top_splits[tree].append(
                (node, split.feature, split.cut, split.gain, split.means)
            )
            if split.cut != NO_CUT and node.bit_length() < shape.depth:
                for side, child_region in enumerate(
                    split_region(region, split.feature, split.cut)
                ):
                    frontier[child_region].append((tree, 2 * node + side))
                    region_sizes.setdefault(child_region, split.rows[side])

    num_cores = blocks.context.defaultParallelism
    tasks = _plan_subtree_tasks(small, region_sizes, TASKS_PER_CORE * num_cores)
    rows_by_task = blocks.flatMap(partial(_split_block_by_task, tasks)).groupByKey(
        max(len(tasks), 1), partitionFunc=int
    )
    subtrees = rows_by_task.flatMap(partial(_grow_subtrees, tasks, shape))
    tree_parts = subtrees.cogroup(
        blocks.context.parallelize(top_splits.items(), 1), TASKS_PER_CORE * num_cores
    )
    return [
        tree
        for _, tree in sorted(
            tree_parts.mapValues(partial(_assemble_tree, shape)).collect()
        )
    ]


def unpack_tree(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize a tree into per-node features, per-node cuts and last-level predictions."""
    buffer = np.frombuffer(zlib.decompress(packed), np.uint8)
    num_leaves = len(buffer) // 10
    return (
        buffer[:num_leaves],
        buffer[num_leaves : 2 * num_leaves],
        buffer[2 * num_leaves :].view("<f8"),
    )


def bootstrap_draws(
    row_ids: np.ndarray, trees: Iterable[int], seed: int
) -> Iterator[np.ndarray]:
    """Yield each tree's Poisson(1) bootstrap weights for the given rows, derived from a SplitMix64 hash."""
    poisson_table = np.searchsorted(
        _POISSON_CDF, (np.arange(1 << _DRAW_BITS) + 0.5) / (1 << _DRAW_BITS)
    ).astype(np.uint8)
    state_offsets = row_ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for tree in trees:
        hashes = state_offsets + np.random.SeedSequence([seed, tree]).generate_state(
            1, np.uint64
        )
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes ^= hashes >> np.uint64(shift)
            hashes *= np.uint64(multiplier)
        yield poisson_table.take((hashes >> np.uint64(64 - _DRAW_BITS)).view(np.int64))


def _leftmost_leaf_index(node: int, depth: int) -> int:
    """Return the index, within the last level, of the leftmost leaf under ``node``."""
    return (node << (depth + 1 - node.bit_length())) - (1 << depth)


def _split_large_nodes(
    blocks: RDD[Block], large: NodesByRegion, shape: ForestConfig
) -> Iterator[tuple[Region, Node, Splits]]:
    """Yield each large node's best split. Executors aggregate and search the histograms; only splits are collected."""
    num_cores = blocks.context.defaultParallelism
    batches, node_count = defaultdict(list), 0
    for region, nodes in large:
        batches[node_count // NODES_PER_PASS].append((region, nodes))
        node_count += len(nodes)
    for batch in batches.values():
        partial_hists = blocks.coalesce(TASKS_PER_CORE * num_cores).mapPartitions(
            partial(_region_histograms, batch, shape)
        )
        merged_hists = partial_hists.reduceByKey(
            add, min(num_cores, len(batch)), partitionFunc=int
        )
        best_splits = merged_hists.mapValues(
            lambda hists: tuple(find_best_splits(hists, shape.leaf_rows))
        ).collectAsMap()
        for region_index, (region, nodes) in enumerate(batch):
            for node, *split in zip(
                nodes, *(field.tolist() for field in best_splits[region_index])
            ):
                yield region, node, Splits(*split)


def _region_histograms(
    wanted: NodesByRegion, shape: ForestConfig, blocks: Iterable[Block]
) -> Iterator[tuple[int, np.ndarray]]:
    """Compute the node histograms for each region. One matrix product aggregates a bin for all trees at once."""
    hists = [
        np.zeros((shape.features, shape.levels, 2, len(nodes))) for _, nodes in wanted
    ]
    for row_offset, bins, labels in blocks:
        weights_by_tree = bootstrap_draws(
            row_offset + np.arange(len(labels)), range(shape.trees), shape.seed
        )
        block_weights = np.ascontiguousarray(np.array(list(weights_by_tree)).T)
        for (region, nodes), hist in zip(wanted, hists):
            row_indices = find_rows_in_region(region, bins)
            weights = block_weights.take(row_indices, axis=0).take(
                [tree for tree, _ in nodes], axis=1
            )
            row_stats = np.stack([np.ones(len(row_indices)), labels[row_indices]])
            for feature, feature_bins in enumerate(bins.take(row_indices, axis=1)):
                order = np.argsort(feature_bins, kind="stable")
                bin_counts = np.bincount(feature_bins)
                bin_ends = bin_counts.cumsum()
                for bin_index in np.flatnonzero(bin_counts):
                    bin_rows = order[
                        bin_ends[bin_index]
                        - bin_counts[bin_index] : bin_ends[bin_index]
                    ]
                    hist[feature, bin_index] += _weighted_sums(
                        row_stats, weights, bin_rows
                    )
    return enumerate(hist.transpose(0, 2, 3, 1) for hist in hists)


def _weighted_sums(
    row_stats: np.ndarray,
    weights: np.ndarray,
    row_indices: np.ndarray,
    chunk_size: int = 512,
) -> np.ndarray:
    """Compute weighted sums over the given rows. Weights are cast to float64 in chunks to stay in the CPU cache."""
    chunks = (
        row_indices[start : start + chunk_size]
        for start in range(0, len(row_indices), chunk_size)
    )
    return sum(
        row_stats.take(rows, axis=1) @ weights.take(rows, axis=0).astype(float)
        for rows in chunks
    )


def _plan_subtree_tasks(
    small: dict[Region, list[Node]], region_sizes: dict[Region, float], parallelism: int
) -> NodesByRegion:
    """Plan one task per region, or several if it exceeds the target cost per task. Return the costliest tasks first."""
    target_cost = (
        sum(region_sizes[region] * len(nodes) for region, nodes in small.items())
        / parallelism
    )
    tasks = []
    for region, nodes in small.items():
        num_tasks = min(
            len(nodes), math.ceil(region_sizes[region] * len(nodes) / target_cost)
        )
        tasks += [(region, nodes[i::num_tasks]) for i in range(num_tasks)]
    return sorted(tasks, key=lambda task: -region_sizes[task[0]] * len(task[1]))


def _split_block_by_task(
    tasks: NodesByRegion, block: Block
) -> Iterator[tuple[int, tuple]]:
    row_offset, bins, labels = block
    for task_id, (region, _) in enumerate(tasks):
        row_indices = find_rows_in_region(region, bins)
        if len(row_indices):
            yield task_id, (
                row_offset,
                row_indices.astype(np.uint32),
                bins.take(row_indices, axis=1),
                labels[row_indices],
            )


def _grow_subtrees(
    tasks: NodesByRegion, shape: ForestConfig, group: tuple[int, Iterable[tuple]]
) -> Iterator[tuple[int, tuple]]:
    task_id, block_slices = group
    row_offsets, row_indices, bins, labels = zip(
        *sorted(block_slices, key=itemgetter(0))
    )
    row_ids = np.concatenate(
        [
            offset + indices.astype(np.int64)
            for offset, indices in zip(row_offsets, row_indices)
        ]
    )
    rows = RegionRows(np.hstack(bins), np.concatenate(labels))
    nodes = tasks[task_id][1]
    for (tree, node), weights in zip(
        nodes, bootstrap_draws(row_ids, (tree for tree, _ in nodes), shape.seed)
    ):
        yield tree, (
            node,
            rows.subtree(weights, shape.depth + 1 - node.bit_length(), shape.leaf_rows),
        )


def _assemble_tree(
    shape: ForestConfig, parts: tuple[Iterable[tuple[int, Tree]], Iterable[list[tuple]]]
) -> PackedTree:
    subtrees, (top_splits,) = parts
    features, cuts, values, gains = tree = create_empty_tree(
        shape.depth, shape.features
    )
    for node, feature, cut, gain, means in top_splits:
        features[node], cuts[node] = feature, cut
        gains[feature] += gain
        values[
            [
                _leftmost_leaf_index(child, shape.depth)
                for child in (2 * node, 2 * node + 1)
            ]
        ] = means
    for node, subtree in sorted(subtrees, key=itemgetter(0)):
        _attach_subtree(tree, node, subtree, shape.depth)
    return (
        zlib.compress(
            features.tobytes() + cuts.tobytes() + values.astype("<f8").tobytes(), 1
        ),
        gains.tolist(),
    )


def _attach_subtree(tree: Tree, node: int, subtree: Tree, depth: int) -> None:
    features, cuts, values, gains = tree
    subtree_features, subtree_cuts, subtree_values, subtree_gains = subtree
    for level in range(depth + 1 - node.bit_length()):
        target = slice(node << level, (node + 1) << level)
        source = slice(1 << level, 2 << level)
        features[target], cuts[target] = subtree_features[source], subtree_cuts[source]
    start = _leftmost_leaf_index(node, depth)
    values[start : start + len(subtree_values)] = subtree_values
    gains += subtree_gains
