"""The training dataset pooled across all cities."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.numbers import double_literal
from hazecast.models.holdout import Holdout, baseline_predictions, regression_metrics
from hazecast.operators.calendar import with_calendar
from hazecast.operators.frames import melt, with_columns
from hazecast.operators.lags import with_lags, with_serving_lags
from hazecast.operators.quality import MAX_WEATHER_MISSING, assess_weather_features
from hazecast.operators.quantiles import column_medians, value_cells
from hazecast.schemas import FEATURES, KEY_COLUMNS, MEASUREMENTS
from hazecast.session import run_concurrently, materialize

LABEL = "aqi_score"
IS_LABELLED = f"{LABEL} IS NOT NULL"
MIN_TRAINING_ROWS = 24


class TooFewRowsError(ValueError):
    """Raised when there are not enough labelled rows to train on."""


@dataclass(frozen=True)
class Scaling:
    """A column's mean and population standard deviation over the training rows. ``std`` is 0 for a constant column."""

    mean: float
    std: float

    def standardized(self, column: str) -> str:
        return (
            f"(({column} - {double_literal(self.mean)}) / {double_literal(self.std)})"
            if self.std
            else "0D"
        )


def as_vector(values: Iterable[str]) -> Column:
    """Assemble numeric SQL expressions into a Spark ML vector. The values must not be null."""
    return array_to_vector(
        F.expr(f"array({', '.join(f'double({value})' for value in values)})")
    )


def compute_feature_histograms(
    train_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute a fine-grained histogram of each feature, used to choose candidate split thresholds for trees."""
    return value_cells(melt(train_df, [], features), ["column_no"])


def _select_observations(features: DataFrame) -> DataFrame:
    return features.selectExpr(*KEY_COLUMNS, LABEL, *MEASUREMENTS)


def _build_model_rows(
    lagged: DataFrame, cities: DataFrame, medians: Mapping[str, float]
) -> DataFrame:
    """Build the feature matrix. Only measurements need imputing, as a labelled row's lags default to its own score."""
    impute_exprs = {
        name: f"coalesce({name}, {double_literal(medians.get(name, 0))})"
        for name in MEASUREMENTS
    }
    rows = with_columns(
        with_calendar(lagged.filter(IS_LABELLED), cities),
        impute_exprs | {"forecast_horizon": "0"},
    )
    return rows.selectExpr(*KEY_COLUMNS, LABEL, *FEATURES)


def training_frame(features: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the labelled rows with recomputed calendar and lag features, and nulls imputed with exact medians."""
    observations = _select_observations(features)
    lagged, medians = run_concurrently(
        features.sparkSession,
        lambda: with_lags(observations),
        lambda: column_medians(observations.filter(IS_LABELLED), MEASUREMENTS),
    )
    return _build_model_rows(lagged, cities, medians)


def baseline_metrics(features: DataFrame) -> DataFrame:
    """Compute holdout metrics for the naive forecasts. The result is empty with fewer than two labelled rows."""
    scores = features.selectExpr(*KEY_COLUMNS, LABEL)
    labelled = scores.filter(IS_LABELLED)
    lagged, holdout = run_concurrently(
        features.sparkSession, lambda: with_lags(scores), lambda: Holdout.of(labelled)
    )
    train_mean = labelled.filter(holdout.is_train).selectExpr(f"avg({LABEL})").scalar()
    test_df = lagged.filter(
        f"{IS_LABELLED} AND NOT {holdout.is_train} AND {holdout.train_rows} > 0"
    )
    return regression_metrics(
        test_df.withColumn("train_mean", train_mean), baseline_predictions("train_mean")
    )


@dataclass(frozen=True)
class TrainingSet:
    """A feature matrix in shared storage, with its holdout split and the features complete enough to train on."""

    rows: DataFrame
    holdout: Holdout
    features: tuple[str, ...]
    weather_missing: dict[str, float]
    _counting: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def prepare(
        cls,
        features: DataFrame,
        cities: DataFrame,
        leak_free: bool = False,
        max_missing: float = MAX_WEATHER_MISSING,
    ) -> "TrainingSet":
        """Build the training set from a feature table, or raise ``TooFewRowsError``.

        By default ``aqi_change_rate`` leaks the row's own label, which makes every metric optimistic. With
        ``leak_free``, lags use only values available at forecast time, and medians use only the training rows.
        """
        observations = _select_observations(features)
        labelled = observations.filter(IS_LABELLED)
        holdout, weather_quality, lagged, medians = run_concurrently(
            features.sparkSession,
            lambda: Holdout.of(labelled),
            lambda: assess_weather_features(observations, max_missing).collect(),
            lambda: (
                with_serving_lags(observations)
                if leak_free
                else with_lags(observations)
            ),
            lambda: None if leak_free else column_medians(labelled, MEASUREMENTS),
        )
        if holdout.rows < MIN_TRAINING_ROWS:
            raise TooFewRowsError(
                f"Training needs {MIN_TRAINING_ROWS} scored rows, but there are {holdout.rows}."
            )
        if leak_free:
            medians = column_medians(labelled.filter(holdout.is_train), MEASUREMENTS)
        excluded = {row["feature"] for row in weather_quality if row["excluded"]}
        return cls(
            rows=materialize(_build_model_rows(lagged, cities, medians)),
            holdout=holdout,
            features=tuple(name for name in FEATURES if name not in excluded),
            weather_missing={
                row["feature"]: row["missing_fraction"] for row in weather_quality
            },
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(self.holdout.is_train)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(f"NOT {self.holdout.is_train}")

    @cached_property
    def scaling(self) -> dict[str, Scaling]:
        """Scaling statistics for every feature and the label."""
        columns = (*self.features, LABEL)
        summary = Summarizer.metrics("mean", "variance", "min", "max").summary(
            as_vector(columns)
        )
        stats = [
            vector.toArray().tolist()
            for vector in self.train.select(summary).first()[0]
        ]
        population_factor = 1 - 1 / self.holdout.train_rows
        return {
            name: (
                Scaling(mean, math.sqrt(variance * population_factor))
                if minimum < maximum
                else Scaling(minimum, 0.0)
            )
            for name, mean, variance, minimum, maximum in zip(columns, *stats)
        }

    @property
    def cells(self) -> DataFrame:
        """Feature histograms of the training rows, computed once even when several models are fitted concurrently."""
        with self._counting:
            return self._cells

    @cached_property
    def _cells(self) -> DataFrame:
        return materialize(compute_feature_histograms(self.train, self.features))

    def shuffled_train(self, rows_per_partition: int) -> DataFrame:
        """Return the training rows in a deterministic pseudo-random order, partitioned and sorted by key hash.

        This keeps fitted models reproducible regardless of cluster size or recomputation of lost partitions.
        """
        num_partitions = math.ceil(self.holdout.train_rows / rows_per_partition)
        hashed = self.train.selectExpr(
            "*", f"xxhash64({', '.join(KEY_COLUMNS)}) AS _shuffle"
        )
        return (
            hashed.repartition(num_partitions, "_shuffle")
            .sortWithinPartitions("_shuffle", *KEY_COLUMNS)
            .drop("_shuffle")
        )
