"""Self-join 64-bit fingerprints by Hamming distance by traversing node pairs in a binary trie.

Both nodes of a pair descend in lockstep. Taking different branches adds one bit error, and a pair is pruned as soon as
it exceeds the distance budget or either node is empty. Two fingerprints within ``k`` bits differ by at most ``k // 2``
in one of their halves, so two tries are used, each starting with a different half and applying the smaller budget to
it. No edges are missed, and the number of pairs per node grows linearly rather than cubically with depth.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.staging import skew_safe_join, stage
from hazecast.llm.text import map_batches

_LEVELS_PER_ROUND = 4
_PAIRS_PER_STEP = 1 << 16


def find_hamming_edges(
    fingerprints: DataFrame, max_bits: int, node_size: int = 1 << 16
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connected components as all pairs within ``max_bits``.

    Vertices are the distinct ``fingerprint`` values. Spark traverses the upper trie levels with one row per node pair,
    descending wherever a node has more than ``node_size`` fingerprints. Tasks traverse the remaining subtrees and emit
    spanning forests, so even a dense cluster is neither collected into one task nor expanded into all its pairs.
    """
    swapped = F.shiftleft("fingerprint", 32).bitwiseOR(
        F.shiftrightunsigned("fingerprint", 32)
    )
    keys = fingerprints.select(
        F.posexplode(F.array("fingerprint", swapped)).alias("trie", "key")
    )
    root = _node_struct(F.col("id").cast("int"), F.lit(0).cast("long"))
    tries = fingerprints.sparkSession.range(2, numPartitions=1)
    pairs = tries.select(root.alias("a"), root.alias("b"), F.lit(0).alias("errors"))

    leaf_pairs = []
    for depth in range(_LEVELS_PER_ROUND, 65, _LEVELS_PER_ROUND):
        members = keys.select(
            _node_struct(F.col("trie"), F.shiftrightunsigned("key", 64 - depth)).alias(
                "node"
            ),
            "key",
        )
        nodes = stage(
            members.groupBy("node").agg((F.count("*") > node_size).alias("large")),
            "trie-nodes",
        )
        pairs = _expand_node_pairs(pairs, _distance_budget(depth, max_bits))
        pairs = pairs.join(nodes.renamed(node="a", large="a_large").join_side(), "a")
        pairs = pairs.join(nodes.renamed(node="b", large="b_large").join_side(), "b")
        pairs = stage(pairs, "trie-pairs").frame
        too_large = F.col("a_large") | F.col("b_large")
        leaf_pairs.append(
            _with_keys(pairs.filter(~too_large), members).withColumn(
                "depth", F.lit(depth)
            )
        )
        pairs = pairs.filter(too_large)
        if pairs.isEmpty():
            break

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            edges = [
                _find_subtree_edges(*pair, max_bits)
                for pair in zip(*batch.columns, strict=True)
            ]
            values, endpoints = np.unique(np.hstack(edges), return_inverse=True)
            roots = _union_components(np.arange(len(values)), *endpoints.reshape(2, -1))
            yield pa.record_batch(
                list(_edges_to_roots(values, roots)), ["left", "right"]
            )

    return map_batches(
        reduce(DataFrame.unionByName, leaf_pairs),
        find_partition_edges,
        "left long, right long",
    )


def _find_subtree_edges(
    trie: pa.Scalar, errors: pa.Scalar, keys: pa.Scalar, depth: pa.Scalar, max_bits: int
) -> np.ndarray:
    unique_keys = np.unique(keys.values.to_numpy().view(np.uint64))
    roots = _find_subtree_components(
        unique_keys, depth.as_py(), errors.as_py(), max_bits
    )
    if trie.as_py():
        unique_keys = unique_keys << np.uint64(32) | unique_keys >> np.uint64(32)
    return _edges_to_roots(unique_keys.view(np.int64), roots)


def _edges_to_roots(values: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return a (2, n) array of edges from each non-root value to its component root."""
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return np.stack((values[non_roots], values[roots[non_roots]]))


def _find_subtree_components(
    keys: np.ndarray, depth: int, errors: int, max_bits: int
) -> np.ndarray:
    """Map each of the sorted ``keys`` under a node pair at ``depth`` to the lowest index in its connected component."""
    prefixes = keys >> np.uint64(64 - depth)
    roots = np.arange(len(keys))
    a_end = np.searchsorted(prefixes, prefixes[0], "right")
    b_start = np.searchsorted(prefixes, prefixes[-1])
    # Each node is a range of keys. Depth-first traversal of the batches bounds the number of pairs in memory.
    stack = [(depth, np.array([[0], [a_end], [b_start], [len(keys)], [errors]]))]
    while stack:
        depth, pairs = stack.pop()
        is_leaf = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, is_leaf], pairs[2, is_leaf]
        is_match = np.bitwise_count(keys[a] ^ keys[b]) <= max_bits
        roots = _union_components(roots, a[is_match], b[is_match])
        if not is_leaf.all():
            children = _get_child_pairs(
                keys, pairs[:, ~is_leaf], depth, _distance_budget(depth + 1, max_bits)
            )
            batch_starts = range(0, children.shape[1], _PAIRS_PER_STEP)
            stack.extend(
                (depth + 1, children[:, start : start + _PAIRS_PER_STEP])
                for start in batch_starts
            )
    return roots


def _distance_budget(depth: int, max_bits: int) -> int:
    return max_bits // 2 if depth <= 32 else max_bits


def _node_struct(trie: Column, prefix: Column) -> Column:
    return F.struct(trie.alias("trie"), prefix.alias("prefix"))


def _expand_node_pairs(pairs: DataFrame, budget: int) -> DataFrame:
    """Expand node pairs by one round of levels, dropping symmetric duplicates and pairs that exceed ``budget``."""
    branches = F.explode(F.sequence(F.lit(0), F.lit((1 << _LEVELS_PER_ROUND) - 1)))
    expanded = pairs.withColumn("a_branch", branches).withColumn("b_branch", branches)
    a, b = (
        F.shiftleft(f"{side}.prefix", _LEVELS_PER_ROUND).bitwiseOR(
            F.col(f"{side}_branch")
        )
        for side in "ab"
    )
    errors = F.col("errors") + F.bit_count(
        F.col("a_branch").bitwiseXOR(F.col("b_branch"))
    )
    is_ordered = (F.col("errors") > 0) | (F.col("a_branch") <= F.col("b_branch"))
    return expanded.filter((errors <= budget) & is_ordered).select(
        _node_struct(F.col("a.trie"), a).alias("a"),
        _node_struct(F.col("a.trie"), b).alias("b"),
        errors.alias("errors"),
    )


def _with_keys(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Join each pair of small nodes to the keys in both subtrees."""
    leaves = stage(
        pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(),
        "trie-leaves",
    )
    node_keys = (
        skew_safe_join(members, leaves, "node", spread_by="key")
        .groupBy("node")
        .agg(F.collect_list("key"))
    )
    joined = pairs.join(node_keys.toDF("a", "a_keys"), "a").join(
        node_keys.toDF("b", "b_keys"), "b"
    )
    return joined.select("a.trie", "errors", F.concat("a_keys", "b_keys").alias("keys"))


def _get_child_pairs(
    keys: np.ndarray, pairs: np.ndarray, depth: int, budget: int
) -> np.ndarray:
    a_start, a_end, b_start, b_end, errors = pairs
    bit = np.uint64(63 - depth)
    a_split, b_split = np.searchsorted(
        keys, (keys[[a_start, b_start]] >> bit | np.uint64(1)) << bit
    )
    children = np.hstack(
        [
            (a_start, a_split, b_start, b_split, errors),
            (a_split, a_end, b_split, b_end, errors),
            (a_start, a_split, b_split, b_end, errors + 1),
            (a_split, a_end, b_start, b_split, errors + 1),
        ]
    )
    a_start, a_end, b_start, b_end, errors = children
    return children[
        :,
        (a_start < a_end)
        & (b_start < b_end)
        & (a_start <= b_start)
        & (errors <= budget),
    ]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while ((a := roots[a]) != (b := roots[b])).any():
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
