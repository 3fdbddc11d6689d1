"""Split finding for regression trees, using histograms that tasks can build independently and Spark can sum."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Sentinel threshold for a node that doesn't split. No bin is higher, so all rows go left.
NO_CUT = 255
# Relative differences below this are rounding error. They neither cause a split nor break a tie.
GAIN_TOLERANCE = 1e-9

# Bounds on the rows that reach a node: (feature, min bin, max bin) for each feature its ancestors split on.
Region = tuple[tuple[int, int, int], ...]
# Row counts and label sums.
Totals = tuple[np.ndarray, np.ndarray]


class Splits(NamedTuple):
    """One split per node. Bins up to and including ``cut`` go left; ``rows`` and ``means`` have a column per child."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    rows: np.ndarray
    means: np.ndarray


def tallies(labels: np.ndarray) -> np.ndarray:
    """Encode rows as complex numbers, so one sum gives the row count (real part) and label sum (imaginary part)."""
    encoded = np.empty(len(labels), complex)
    encoded.real, encoded.imag = 1, labels
    return encoded


def find_rows_in_region(region: Region, bins: np.ndarray) -> np.ndarray:
    """Return the indices of a block's rows that fall within ``region``."""
    mask = np.ones(bins.shape[1], bool)
    for feature, min_bin, max_bin in region:
        mask &= (bins[feature] >= min_bin) & (bins[feature] <= max_bin)
    return np.flatnonzero(mask)


def split_region(region: Region, feature: int, split_bin: int) -> list[Region]:
    """Return the left and right child regions. Bounds are sorted, so equality doesn't depend on split order."""
    other_bounds = [bounds for bounds in region if bounds[0] != feature]
    _, min_bin, max_bin = next(
        (bounds for bounds in region if bounds[0] == feature), (feature, 0, NO_CUT)
    )
    return [
        tuple(sorted([*other_bounds, bounds]))
        for bounds in ((feature, min_bin, split_bin), (feature, split_bin + 1, max_bin))
    ]


def find_best_splits(histograms: Iterable[Totals], min_leaf_rows: int) -> Splits:
    """Find the split that most reduces squared error at each node. Ties go to the first feature and its lowest bin.

    ``histograms`` holds the row counts and label sums for each feature, both indexed by node and bin.
    """
    candidates = []
    for counts, sums in histograms:
        nodes = np.arange(len(counts))
        left_count = counts.cumsum(axis=1)
        left_sum = sums.cumsum(axis=1)
        total_count = left_count[:, -1]
        total_sum = left_sum[:, -1]
        mean = total_sum / np.maximum(total_count, 1)
        right_count = total_count[:, None] - left_count
        gains = np.square(left_sum - left_count * mean[:, None])
        gains /= np.maximum(left_count * right_count, 1)
        gains *= np.minimum(left_count, right_count) >= min_leaf_rows
        split_bin = gains.argmax(axis=1)
        candidates.append(
            (
                gains[nodes, split_bin] * total_count,
                split_bin,
                left_count[nodes, split_bin],
                left_sum[nodes, split_bin],
            )
        )

    stats_by_feature = np.stack(candidates, axis=1)
    feature = (
        stats_by_feature[0] >= (1 - GAIN_TOLERANCE) * stats_by_feature[0].max(axis=0)
    ).argmax(axis=0)
    gain, split_bin, left_count, left_sum = stats_by_feature[:, feature, nodes]
    return discard_negligible_splits(
        feature, split_bin, gain, (left_count, left_sum), (total_count, total_sum)
    )


def discard_negligible_splits(
    feature: np.ndarray,
    split_bin: np.ndarray,
    gain: np.ndarray,
    left_totals: Totals,
    node_totals: Totals,
) -> Splits:
    """Return each node's best split, leaving the node unsplit if the gain is within rounding error."""
    (left_count, left_sum), (total_count, total_sum) = left_totals, node_totals
    mean = total_sum / np.maximum(total_count, 1)
    should_split = gain > total_count * np.square(GAIN_TOLERANCE * mean)
    left_count = np.where(should_split, left_count, total_count)
    left_sum = np.where(should_split, left_sum, total_sum)
    child_counts = np.column_stack([left_count, total_count - left_count])
    child_means = np.column_stack([left_sum, total_sum - left_sum]) / np.maximum(
        child_counts, 1
    )
    return Splits(
        feature,
        np.where(should_split, split_bin, NO_CUT).astype(np.uint8),
        np.where(should_split, gain, 0),
        child_counts,
        child_means,
    )
