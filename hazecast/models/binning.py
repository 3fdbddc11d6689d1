"""Feature binning for tree models: compute candidate splits and pack training rows into one byte per feature.

Equal-frequency binning would put the rare high-pollution hours in a single bin. Instead, training rows are quantized to
levels that are denser in both tails of each feature's distribution. Split thresholds are the midpoints between levels,
so the trees can be applied directly to unquantized rows.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import RDD, TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row

from hazecast.functions.numbers import double_array_literal
from hazecast.models.dataset import LABEL, TrainingSet, compute_feature_histograms
from hazecast.operators.frames import melted_name, with_columns
from hazecast.session import materialize

# Quantization levels per feature, in ascending order. Frequent values may appear more than once.
Levels = dict[str, list[float]]
# Training rows with consecutive IDs: (first row ID, bins indexed by feature and row, labels).
Block = tuple[int, np.ndarray, np.ndarray]


def compute_feature_levels(
    train_df: DataFrame,
    features: Sequence[str],
    n_levels: int,
    histograms: DataFrame | None = None,
) -> Levels:
    """Compute ``n_levels`` quantization levels per feature at cosine-spaced quantiles.

    Pass ``histograms`` to reuse an existing ``compute_feature_histograms`` result for ``train_df``.
    """

    def cumulative_levels_expr(rank_expr: str) -> str:
        return f"int(rint(acos(1 - 2 * {rank_expr} / total) / pi() * {n_levels}))"

    histograms = (
        compute_feature_histograms(train_df, features)
        if histograms is None
        else histograms
    )
    repeats = f"{cumulative_levels_expr('(below + tally)')} - {cumulative_levels_expr('below')}"
    rows = sorted(
        histograms.selectExpr(
            melted_name(features), f"explode(array_repeat(lowest, {repeats}))"
        ).collect()
    )
    return {
        name: [value for feature, value in rows if feature == name] for name in features
    }


def quantize_features(train_df: DataFrame, levels: Levels) -> DataFrame:
    """Round each feature to its nearest level. Features with only one distinct level are left unchanged."""
    bins = {
        name: _levels_by_lower_edge(values)
        for name, values in levels.items()
        if values[0] < values[-1]
    }
    if not bins:
        return train_df
    bucketizer = Bucketizer(
        inputCols=list(bins),
        outputCols=[f"{name}_bin" for name in bins],
        splitsArray=[[*level_map.keys(), math.inf] for level_map in bins.values()],
    )
    exprs = {
        name: f"{double_array_literal(level_map.values())}[int({name}_bin)]"
        for name, level_map in bins.items()
    }
    return with_columns(bucketizer.transform(train_df), exprs).selectExpr(
        *train_df.columns
    )


def split_thresholds(levels: Levels) -> list[list[float]]:
    """Return the midpoints between consecutive distinct levels of each feature."""
    return [
        [(lower + upper) / 2 for lower, upper in pairwise(sorted(set(values)))]
        for values in levels.values()
    ]


def assign_bins(
    columns: Iterable[np.ndarray], thresholds: list[list[float]]
) -> np.ndarray:
    """Map each value to its bin index, which is the number of that feature's thresholds below the value."""
    return np.array(
        [
            np.searchsorted(edges, column).astype(np.uint8)
            for edges, column in zip(thresholds, columns)
        ]
    )


def build_train_blocks(
    data: TrainingSet, levels: Levels, rows_per_block: int
) -> RDD[Block]:
    """Materialize all training rows to shared storage, one block per partition. Blocks depend only on the row data."""
    quantized_df = quantize_features(data.shuffled_train(rows_per_block), levels)
    values_df = quantized_df.selectExpr(
        *(f"double({name}) AS {name}" for name in (*levels, LABEL))
    )
    packed_df = values_df.mapInPandas(
        partial(_serialize_block, split_thresholds(levels)),
        "first long, bins binary, labels binary",
    )
    return materialize(packed_df).rdd.map(_deserialize_block)


def _serialize_block(
    thresholds: list[list[float]], chunks: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    parts = [
        (assign_bins(chunk.to_numpy().T, thresholds), chunk[LABEL].to_numpy(copy=True))
        for chunk in chunks
    ]
    if parts:
        bins, labels = (np.hstack(arrays).tobytes() for arrays in zip(*parts))
        yield pd.DataFrame(
            {
                "first": [TaskContext.get().partitionId() << 32],
                "bins": [bins],
                "labels": [labels],
            }
        )


def _deserialize_block(row: Row) -> Block:
    labels = np.frombuffer(row["labels"])
    return (
        row["first"],
        np.frombuffer(row["bins"], np.uint8).reshape(-1, len(labels)),
        labels,
    )


def _levels_by_lower_edge(levels: Sequence[float]) -> dict[float, float]:
    """Map each bin's inclusive lower edge to its level. Midpoints round down, consistent with tree splits."""
    distinct_levels = sorted(set(levels))
    edges = (
        math.nextafter((lower + upper) / 2, math.inf)
        for lower, upper in pairwise(distinct_levels)
    )
    return dict(zip([-math.inf, *edges], distinct_levels))
