"""Tests for the network's buffered optimizer against a reference Adam implementation."""

import math
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from hazecast.models import network


@pytest.mark.parametrize("size", [1, 32, 2101])
def test_epoch_over_serialized_rows_matches_reference_adam(size):
    train_pdf = pd.DataFrame(np.random.default_rng(0).normal(size=(size, 5)))
    initial_parameters = network._initial_parameters(4)
    with mock.patch.object(network, "TaskContext") as mock_context:
        mock_context.get().partitionId.return_value = 3
        (actual,) = network._train_epoch(
            initial_parameters,
            4,
            5,
            network._serialize_matrices([train_pdf[:20], train_pdf[20:]]),
        )

    rng = np.random.default_rng([42, 5, 3])
    learning_rate = 0.003 * (1 - 5 / 25)
    parameters = initial_parameters.copy()
    first_moment = 0
    second_moment = 0
    layers = network._get_layer_views(parameters, 4)
    rows = rng.permutation(train_pdf.to_numpy())
    for step, batch in enumerate(np.array_split(rows, math.ceil(size / 16)), start=1):
        dropout_mask = (rng.random((len(batch), 48)) >= 0.1) / 0.9
        gradient = network._gradient(layers, batch[:, :-1], batch[:, -1], dropout_mask)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        parameters -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-7)
        )
        layers[0][:-1] *= 1 - learning_rate
    assert actual["rows"][0] == size
    np.testing.assert_allclose(actual["parameters"][0], parameters, atol=1e-10)


def test_stacked_partitions_give_identical_results_with_fewer_gradient_calls():
    rng = np.random.default_rng(0)
    initial_parameters = network._initial_parameters(4)
    chunks = [
        pd.DataFrame(
            {"part": [partition_id], "matrix": [rng.normal(size=(size, 5)).tobytes()]}
        )
        for partition_id, size in enumerate([2101, 2080, 2150, 2099, 2111, 2200, 7, 40])
    ]
    per_partition_pdf = pd.concat(
        result
        for chunk in chunks
        for result in network._train_epoch(initial_parameters, 4, 5, [chunk])
    )
    with mock.patch.object(
        network, "_gradient", wraps=network._gradient
    ) as gradient_spy:
        stacked_pdf = pd.concat(network._train_epoch(initial_parameters, 4, 5, chunks))
    assert gradient_spy.call_count < 250
    for name in ("part", "rows", "parameters"):
        np.testing.assert_array_equal(
            stacked_pdf[name].tolist(), per_partition_pdf[name].tolist()
        )
