"""Per-city ridge regression.

Ridge needs only the means and co-moments of the training rows, which are mergeable. Each task pre-aggregates its rows
into one small summary per city, and only those are shuffled and solved. Memory use is constant regardless of city size.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hazecast.models.city_dataset import CityTrainingSets
from hazecast.models.dataset import LABEL
from hazecast.models.holdout import regression_metrics
from hazecast.models.linear import linear_score
from hazecast.models.registry import reorder_by_feature_columns
from hazecast.models.ridge import PENALTY, Ridge
from hazecast.schemas import FEATURES
from hazecast.session import materialize_lookup

_MOMENTS_SCHEMA = (
    "city_id bigint, rows bigint, mean array<double>, scatter array<double>"
)
_MODEL_SCHEMA = "city_id bigint, coefficients array<double>, intercept double"
_CITIES_PER_BATCH = 500


class Moments(NamedTuple):
    """Row count, column means and flattened scatter matrix of a data matrix whose last column is the label."""

    rows: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        """Compute the moments of ``matrix``. Shifting by the first row keeps a constant column's scatter exactly 0."""
        shifted = matrix - matrix[0]
        shifted_mean = shifted.mean(axis=0)
        centred = shifted - shifted_mean
        return cls(len(matrix), matrix[0] + shifted_mean, (centred.T @ centred).ravel())

    def merge(self, other: "Moments") -> "Moments":
        """Merge with ``other`` using the pairwise update of Chan, Golub and LeVeque (1979)."""
        row_count = self.rows + other.rows
        delta = other.mean - self.mean
        correction = np.outer(delta, delta).ravel() * (
            self.rows * (other.rows / row_count)
        )
        return Moments(
            row_count,
            self.mean + delta * (other.rows / row_count),
            self.scatter + other.scatter + correction,
        )

    def ridge(self) -> tuple[np.ndarray, float]:
        """Solve ridge on standardised features and return the weights and intercept on the original scale."""
        num_features = len(self.mean) - 1
        scatter = self.scatter.reshape(num_features + 1, num_features + 1)
        std = np.sqrt(np.diag(scatter)[:num_features] / self.rows)
        scale = np.divide(1, std, out=np.zeros(num_features), where=std > 0)
        normal_matrix = scatter[:num_features, :num_features] * np.outer(
            scale, scale
        ) + PENALTY * np.eye(num_features)
        weights = scale * np.linalg.solve(
            normal_matrix, scale * scatter[:num_features, num_features]
        )
        return weights, float(
            self.mean[num_features] - weights @ self.mean[:num_features]
        )


def _merge_consecutive_moments(
    partials: Iterable[tuple[int, Moments]],
) -> Iterator[tuple[int, Moments]]:
    for city_id, group in groupby(partials, key=itemgetter(0)):
        yield city_id, reduce(Moments.merge, map(itemgetter(1), group))


def _compute_partial_moments(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def iter_city_moments() -> Iterator[tuple[int, Moments]]:
        for chunk in chunks:
            city_ids = chunk.pop("city_id").to_numpy()
            boundaries = np.flatnonzero(city_ids[1:] != city_ids[:-1]) + 1
            yield from zip(
                city_ids[np.r_[0, boundaries]],
                map(Moments.of, np.split(chunk.to_numpy(float), boundaries)),
            )

    for batch in batched(
        _merge_consecutive_moments(iter_city_moments()), _CITIES_PER_BATCH
    ):
        yield pd.DataFrame(
            [(city_id, *moments) for city_id, moments in batch],
            columns=["city_id", *Moments._fields],
        )


def _solve_ridge_models(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    partials = (
        (city_id, Moments(*fields))
        for chunk in chunks
        for city_id, *fields in chunk.itertuples(index=False)
    )
    for batch in batched(_merge_consecutive_moments(partials), _CITIES_PER_BATCH):
        models = [(city_id, *moments.ridge()) for city_id, moments in batch]
        yield pd.DataFrame(models, columns=["city_id", "coefficients", "intercept"])


def fit_city_ridges(datasets: CityTrainingSets) -> DataFrame:
    """Fit one ridge model per city and return it with the city's profile and holdout metrics.

    A model consists of ``weights`` (in ``feature_columns`` order) and an ``intercept``. ``datasets`` is read twice, so
    it should be materialized.
    """
    rows = datasets.rows
    train_df = (
        rows.where("is_train")
        .selectExpr("city_id", *FEATURES, LABEL)
        .sortWithinPartitions("city_id")
    )
    partials = (
        train_df.mapInPandas(_compute_partial_moments, _MOMENTS_SCHEMA)
        .repartition("city_id")
        .sortWithinPartitions("city_id")
    )
    models = materialize_lookup(
        partials.mapInPandas(_solve_ridge_models, _MODEL_SCHEMA)
    )
    test_df = rows.where("NOT is_train").join(models, "city_id")
    metrics = regression_metrics(
        test_df, {Ridge.name: linear_score()}, ["city_id"]
    ).drop("test_rows")
    return (
        datasets.profiles.join(models, "city_id")
        .join(metrics, "city_id")
        .selectExpr(
            *datasets.profiles.columns,
            f"{reorder_by_feature_columns('coefficients')} AS weights",
            "intercept",
            "rmse",
            "mae",
            "r2",
        )
    )
