"""Tests for building subtrees with histogram subtraction, using synthetic data."""

from unittest import mock

import numpy as np
import pytest

from hazecast.models import subtrees
from hazecast.models.splits import NO_CUT, find_best_splits
from hazecast.models.subtrees import RegionRows, create_empty_tree

LEVELS = 16


def sample(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate binned features (one constant, one with empty bins), labels with many ties and zeros, and bootstrap weights."""
    rng = np.random.default_rng(size)
    bins = rng.integers(0, LEVELS, (5, size), np.uint8)
    bins[0], bins[3] = 7, bins[3] // 4 * 4
    labels = (
        np.maximum(bins[1] - 5.0, 0)
        * (10.1 + rng.integers(0, 3, size) / 3)
        * (1 + (bins[3] > 4))
    )
    return bins, labels, rng.poisson(1, size).astype(np.uint8)


def build_reference_tree(
    bins: np.ndarray, labels: np.ndarray, weights: np.ndarray, depth: int
) -> subtrees.Tree:
    features, thresholds, leaf_values, gains = tree = create_empty_tree(
        depth, len(bins)
    )
    node_queue = [(1, np.flatnonzero(weights))]
    for node, row_indices in node_queue:
        row_stats = (weights[row_indices], weights[row_indices] * labels[row_indices])
        split = find_best_splits(
            (
                [
                    np.bincount(feature_bins[row_indices], stat, LEVELS)[None]
                    for stat in row_stats
                ]
                for feature_bins in bins
            ),
            2,
        )
        features[node], thresholds[node] = split.feature.item(), split.cut.item()
        gains[features[node]] += split.gain.item()
        for side in np.flatnonzero(split.rows[0]).tolist():
            if node.bit_length() == depth:
                leaf_values[2 * node + side - len(leaf_values)] = split.means[0, side]
            else:
                node_queue.append(
                    (
                        2 * node + side,
                        row_indices[
                            (bins[features[node], row_indices] > thresholds[node])
                            == side
                        ],
                    )
                )
    return tree


@pytest.mark.parametrize(("size", "depth"), [(3, 4), (60, 1), (500, 14), (5000, 12)])
def test_histogram_subtraction_matches_reference_tree(monkeypatch, size, depth):
    monkeypatch.setattr(subtrees, "ROWS_PER_COUNT", 700)
    bins, labels, weights = sample(size)
    features, thresholds, leaf_values, gains = RegionRows(bins, labels).subtree(
        weights, depth, 2
    )
    expected = build_reference_tree(bins, labels, weights, depth)
    np.testing.assert_array_equal(thresholds, expected[1])
    np.testing.assert_array_equal(
        features[thresholds != NO_CUT], expected[0][thresholds != NO_CUT]
    )
    np.testing.assert_allclose(leaf_values, expected[2], rtol=0, atol=1e-9)
    np.testing.assert_allclose(gains, expected[3])
    assert 0 <= leaf_values.min() and leaf_values.max() <= labels.max()


def test_histogram_subtraction_counts_at_most_half_the_rows_per_level():
    bins, labels, weights = sample(5000)
    region = RegionRows(bins, labels)
    with mock.patch.object(region, "_count", wraps=region._count) as count_spy:
        region.subtree(weights, 10, 2)
    root_count, *level_counts = (
        weights[call.args[0]].sum() for call in count_spy.call_args_list
    )
    assert (
        root_count == weights.sum()
        and len(level_counts) == 9
        and max(level_counts) <= root_count / 2
    )
