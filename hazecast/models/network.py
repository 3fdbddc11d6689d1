"""A small dense network shared by all cities, trained with local gradient descent and parameter averaging.

In each epoch, every partition starts from the same parameters and runs Adam over its own rows; Spark then averages the
results (McDonald, Hall and Mann, "Distributed Training Strategies for the Structured Perceptron", 2010). Only the few
thousand parameters leave the executors.

Call overhead dominates a step on a single mini-batch, so each task stacks several partitions and vectorises their
steps. This does not change the arithmetic for any partition.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import ClassVar

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.models.base import PREDICTION, SEED, JsonPersistenceMixin
from hazecast.models.dataset import LABEL, Scaling, TooFewRowsError, TrainingSet
from hazecast.session import materialize

HIDDEN_UNITS = (48, 24)
DROPOUT = 0.1
EPOCHS = 25
BATCH_SIZE = 16
LEARNING_RATE = 0.003
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
# Weight decay on the input layer, which keeps spikes in uninformative features from affecting the prediction.
INPUT_DECAY = 1.0
MIN_TRAIN_ROWS = 96
PARTITION_ROWS = 50_000
STACKED_PARTITIONS = 6

_EPOCH_RESULT_SCHEMA = "part int, rows double, parameters array<double>"
_MASKS_PER_DRAW = 32
# The weights and momentum of inactive units decay towards subnormal floats, which are many times slower to process.
_FLUSH_TO_ZERO_THRESHOLD = 1e-60
_STEPS_PER_FLUSH = 128

# Features, labels and the dropout mask.
Batch = tuple[np.ndarray, np.ndarray, np.ndarray]


def _get_layer_views(parameters: np.ndarray, inputs: int) -> list[np.ndarray]:
    """Return views of the flat parameters as one matrix per layer, with the bias in the last row."""
    shapes = [
        (fan_in + 1, fan_out)
        for fan_in, fan_out in pairwise((inputs, *HIDDEN_UNITS, 1))
    ]
    flat_layers = np.split(
        parameters, np.cumsum([math.prod(shape) for shape in shapes])[:-1], axis=-1
    )
    return [
        layer.reshape(parameters.shape[:-1] + shape)
        for layer, shape in zip(flat_layers, shapes)
    ]


def _initial_parameters(inputs: int) -> np.ndarray:
    rng = np.random.default_rng(SEED)
    layers = [
        np.vstack(
            [rng.normal(0, math.sqrt(1 / fan_in), (fan_in, fan_out)), np.zeros(fan_out)]
        )
        for fan_in, fan_out in pairwise((inputs, *HIDDEN_UNITS, 1))
    ]
    return np.concatenate([layer.ravel() for layer in layers])


def _forward(
    layers: list[np.ndarray], x: np.ndarray, kept: np.ndarray | float = 1.0
) -> list[np.ndarray]:
    """Return each layer's input, then the network output. ``kept`` is the first hidden layer's dropout mask."""
    hidden1 = np.maximum(x @ layers[0][:-1] + layers[0][-1], 0) * kept
    hidden2 = np.maximum(hidden1 @ layers[1][:-1] + layers[1][-1], 0)
    return [x, hidden1, hidden2, hidden2 @ layers[2][:-1] + layers[2][-1]]


class _GradientWorkspace:
    """A reusable gradient buffer, with per-layer views of the weights, the biases and their gradients."""

    def __init__(self, layers: list[np.ndarray]):
        *stack_shape, fan_in, _ = layers[0].shape
        self.gradient = np.zeros(
            (*stack_shape, sum(math.prod(layer.shape[-2:]) for layer in layers))
        )
        self.slopes = [
            (layer[..., :-1, :], layer[..., -1, :])
            for layer in _get_layer_views(self.gradient, fan_in - 1)
        ]
        self.weights = [layer[..., :-1, :] for layer in layers]
        self.biases = [layer[..., -1:, :] for layer in layers]


def _gradient(
    layers: list[np.ndarray],
    x: np.ndarray,
    y: np.ndarray,
    kept: np.ndarray,
    space: _GradientWorkspace | None = None,
) -> np.ndarray:
    """Return the flat gradient of the mean squared error. The next call with the same ``space`` overwrites it.

    All arrays may have a leading axis of stacked networks.
    """
    space = space or _GradientWorkspace(layers)
    weights, biases = space.weights, space.biases
    hidden1 = x @ weights[0]
    hidden1 += biases[0]
    activation_mask = kept * (hidden1 > 0.0)
    hidden1 *= activation_mask
    hidden2 = hidden1 @ weights[1]
    hidden2 += biases[1]
    np.maximum(hidden2, 0.0, out=hidden2)
    output_delta = (hidden2 @ weights[2] + biases[2] - y[..., None]) / (y.shape[-1] / 2)
    hidden2_delta = output_delta * weights[2].swapaxes(-1, -2)
    hidden2_delta *= hidden2 > 0.0
    hidden1_delta = hidden2_delta @ weights[1].swapaxes(-1, -2)
    hidden1_delta *= activation_mask
    for layer_input, delta, (weight_grad, bias_grad) in zip(
        (x, hidden1, hidden2),
        (hidden1_delta, hidden2_delta, output_delta),
        space.slopes,
    ):
        np.matmul(layer_input.swapaxes(-1, -2), delta, weight_grad)
        np.add.reduce(delta, -2, None, bias_grad)
    return space.gradient


def _serialize_matrices(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Serialise each chunk as matrix bytes, so epochs can pass it to Python without converting every value again."""
    for chunk in chunks:
        yield pd.DataFrame(
            {
                "part": [TaskContext.get().partitionId()],
                "matrix": [chunk.to_numpy(float).tobytes()],
            }
        )


class _Partition:
    """A partition's shuffled mini-batches for epoch ``number``. Sizes differ by at most 1, larger batches first."""

    def __init__(self, part: int, rows: np.ndarray, number: int):
        self.part = part
        self.rows = len(rows)
        self.random = np.random.default_rng([SEED, number, part])
        num_batches = math.ceil(len(rows) / BATCH_SIZE)
        size, remainder = divmod(len(rows), num_batches)
        self.unseen = self.random.permutation(rows)
        self.sizes = [size + 1] * remainder + [size] * (num_batches - remainder)

    def take(self, count: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Consume the next ``count`` batches and return them with their dropout keep masks."""
        batch_rows, self.unseen = np.split(self.unseen, [count * size])
        return (
            batch_rows.reshape(count, size, -1),
            self.random.random((count, size, HIDDEN_UNITS[0])) >= DROPOUT,
        )


def _iter_partitions(
    inputs: int, number: int, chunks: Iterator[pd.DataFrame]
) -> Iterator[_Partition]:
    matrices = (
        pair
        for chunk in chunks
        for pair in zip(chunk["part"], chunk["matrix"])
        if pair[1]
    )
    for partition_id, group in groupby(matrices, itemgetter(0)):
        yield _Partition(
            partition_id,
            np.frombuffer(b"".join(matrix for _, matrix in group)).reshape(
                -1, inputs + 1
            ),
            number,
        )


def _iter_stacked_batches(
    partitions: Iterable[_Partition], batch_sizes: list[int]
) -> Iterator[Batch]:
    """Yield the next batch for each size in ``batch_sizes``, stacked across ``partitions``."""
    for size, group in groupby(batch_sizes):
        for chunk in batched(group, _MASKS_PER_DRAW):
            partition_batches = (
                partition.take(len(chunk), size) for partition in partitions
            )
            rows, masks = (
                np.stack(arrays, axis=1) for arrays in zip(*partition_batches)
            )
            yield from zip(
                rows[..., :-1].copy(), rows[..., -1], masks * (1 / (1 - DROPOUT))
            )


def _train_epoch(
    start: np.ndarray, inputs: int, number: int, chunks: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Run epoch ``number`` of Adam on each partition, using the last column as the label.

    The learning rate decays linearly across epochs. Stacked partitions train in lockstep while all have full batches,
    then each processes its remaining batches separately.
    """
    learning_rate = LEARNING_RATE * (1 - number / EPOCHS)
    for stack in batched(_iter_partitions(inputs, number, chunks), STACKED_PARTITIONS):
        state = np.zeros((3, len(stack), len(start)))
        shared_steps = min(partition.sizes.count(BATCH_SIZE) for partition in stack)
        state[0] = start
        _run_adam_steps(
            state,
            inputs,
            learning_rate,
            enumerate(
                _iter_stacked_batches(stack, [BATCH_SIZE] * shared_steps), start=1
            ),
        )
        for index, partition in enumerate(stack):
            remaining_steps = enumerate(
                _iter_stacked_batches([partition], partition.sizes[shared_steps:]),
                start=shared_steps + 1,
            )
            _run_adam_steps(
                state[:, index : index + 1], inputs, learning_rate, remaining_steps
            )
            yield pd.DataFrame(
                {
                    "part": [partition.part],
                    "rows": [float(partition.rows)],
                    "parameters": [state[0, index]],
                }
            )


def _run_adam_steps(
    state: np.ndarray, inputs: int, rate: float, steps: Iterable[tuple[int, Batch]]
) -> None:
    """Run one Adam step per numbered batch, updating the stacked parameters and moments in ``state`` in place."""
    parameters, first_moment, second_moment = state
    layers = _get_layer_views(parameters, inputs)
    update = np.zeros_like(parameters)
    workspace = _GradientWorkspace(layers)
    input_weights = layers[0][:, :-1]
    for step, (x, y, dropout_mask) in steps:
        gradient = _gradient(layers, x, y, dropout_mask, workspace)
        np.subtract(gradient, first_moment, update)
        first_moment += np.multiply(update, 1 - ADAM_BETA1, update)
        np.subtract(np.square(gradient, update), second_moment, update)
        second_moment += np.multiply(update, 1 - ADAM_BETA2, update)
        denominator = np.sqrt(
            np.divide(second_moment, 1 - ADAM_BETA2**step, gradient), gradient
        )
        denominator += 1e-7
        np.multiply(first_moment, rate, update)
        if (bias_correction := 1 - ADAM_BETA1**step) < 1:
            update /= bias_correction
        parameters -= np.divide(update, denominator, update)
        input_weights *= 1 - rate * INPUT_DECAY
        if step % _STEPS_PER_FLUSH == 0:
            for values in (parameters, first_moment, second_moment):
                values[np.abs(values) < _FLUSH_TO_ZERO_THRESHOLD] = 0


@dataclass(frozen=True)
class DenseNetwork(JsonPersistenceMixin):
    """An MLP with 48 ReLU units, dropout, 24 ReLU units and a linear output, on standardised features and label."""

    name: ClassVar[str] = "dense_network"

    features: tuple[str, ...]
    scaling: dict[str, Scaling]
    parameters: list[float]

    @classmethod
    def fit(cls, data: TrainingSet) -> "DenseNetwork":
        num_rows = data.holdout.train_rows
        if num_rows < MIN_TRAIN_ROWS:
            raise TooFewRowsError(
                f"The network needs {MIN_TRAIN_ROWS} train rows, but there are {num_rows}."
            )
        columns = (
            f"{data.scaling[name].standardized(name)} AS {name}"
            for name in (*data.features, LABEL)
        )
        weighted_mean = Summarizer.mean(
            array_to_vector(F.col("parameters")), F.col("rows")
        )
        parameters = _initial_parameters(len(data.features))
        shuffled_df = data.shuffled_train(PARTITION_ROWS).selectExpr(*columns)
        serialized_df = materialize(
            shuffled_df.mapInPandas(_serialize_matrices, "part int, matrix binary")
        )
        num_partitions = serialized_df.rdd.getNumPartitions()
        matrices_df = serialized_df.coalesce(
            serialized_df.rdd.context.defaultParallelism
        )
        for epoch in range(EPOCHS):
            results_df = matrices_df.mapInPandas(
                partial(_train_epoch, parameters, len(data.features), epoch),
                _EPOCH_RESULT_SCHEMA,
            )
            # Restore the original partitioning so the averaging order doesn't depend on the number of cores.
            repartitioned_df = (
                results_df.repartitionById(num_partitions, "part")
                if num_partitions > 1
                else results_df
            )
            parameters = repartitioned_df.select(weighted_mean).first()[0].toArray()
        return cls(data.features, data.scaling, parameters.tolist())

    def predict(self, df: DataFrame) -> DataFrame:
        layers = _get_layer_views(np.array(self.parameters), len(self.features))
        mean = self.scaling[LABEL].mean
        std = self.scaling[LABEL].std

        @F.pandas_udf("double")
        def predict_batch(rows: pd.DataFrame) -> pd.Series:
            # Multiply each row as its own matrix, so identical rows give bitwise-identical results in any batch.
            output = _forward(
                layers, np.ascontiguousarray(rows.to_numpy())[:, None, :]
            )[-1]
            return pd.Series(mean + std * output.ravel())

        columns = ", ".join(
            f"{self.scaling[name].standardized(name)} AS {name}"
            for name in self.features
        )
        return df.withColumn(PREDICTION, predict_batch(F.expr(f"struct({columns})")))

    def importances(self) -> dict[str, float]:
        return {}
