"""Tests for inference with serialized trees."""

import zlib
from unittest import mock

import numpy as np

from hazecast.models import packed_forest


def make_serialized_stump(
    feature: int, threshold: int, left: float, right: float
) -> bytes:
    return zlib.compress(
        bytes([0, feature, 0, threshold]) + np.array([left, right], "<f8").tobytes()
    )


def test_duplicate_rows_are_scored_once_per_tree():
    bins = np.random.default_rng(0).integers(0, 3, (2, 1000), np.uint8)
    with mock.patch.object(
        packed_forest, "_tree_predictions", wraps=packed_forest._tree_predictions
    ) as predict_spy:
        actual = packed_forest.mean_predictions(
            [make_serialized_stump(0, 0, 10, 20), make_serialized_stump(1, 1, 2, 4)],
            bins,
        )
    np.testing.assert_array_equal(
        actual, (np.where(bins[0] > 0, 20, 10) + np.where(bins[1] > 1, 4, 2)) / 2
    )
    assert [len(call.args[1]) for call in predict_spy.call_args_list] == [9, 9]
