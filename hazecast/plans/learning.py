"""Queries that prepare training data, and fit, evaluate and explain models.

Queries that fit a model return an empty DataFrame if there are fewer than 24 labelled rows.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from hazecast.models import dataset
from hazecast.models.base import PREDICTION, Regressor
from hazecast.models.city_dataset import CityTrainingSets
from hazecast.models.city_ridge import fit_city_ridges
from hazecast.models.dataset import IS_LABELLED, LABEL, TooFewRowsError, TrainingSet
from hazecast.models.holdout import Holdout
from hazecast.models.network import DenseNetwork
from hazecast.models.ridge import Ridge
from hazecast.models.shapley import ATTRIBUTION_SCHEMA, explain
from hazecast.models.trees import GradientBoosting, RandomForest
from hazecast.operators.frames import create_local_df, create_empty_df
from hazecast.reports.training import build_explanation_documents
from hazecast.schemas import KEY_COLUMNS
from hazecast.session import new_scratch_path
from hazecast.sinks.files import Folder
from hazecast.sinks.tables import KeyedTable
from hazecast.sources.inputs import Inputs

Query = Callable[[SparkSession, str], DataFrame]

_HOLDOUT_SCHEMA = (
    f"city_id bigint, event_time timestamp, {LABEL} double, {PREDICTION} double"
)
_WEIGHT_SCHEMA = """
    feature string, train_mean double, train_std double, weight double, importance double, intercept double"""
_IMPORTANCE_SCHEMA = "feature string, importance double, importance_rank int"


def empty_if_too_few_rows(schema: str) -> Callable[[Query], Query]:
    """Decorate a query to return an empty DataFrame with ``schema`` instead of raising ``TooFewRowsError``."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, folder: str) -> DataFrame:
            try:
                return query(spark, folder)
            except TooFewRowsError:
                return create_empty_df(spark, schema)

        return wrapper

    return decorator


def load_training_set(
    spark: SparkSession, folder: str, leak_free: bool = False
) -> TrainingSet:
    """Build a training set from the stored features in ``folder``."""
    inputs = Inputs(spark, folder)
    return TrainingSet.prepare(inputs["stored_features"], inputs["cities"], leak_free)


def _predict_holdout(model_class: type[Regressor], data: TrainingSet) -> DataFrame:
    return (
        model_class.fit(data)
        .predict(data.test)
        .selectExpr(*KEY_COLUMNS, LABEL, PREDICTION)
    )


def _compute_attributions(
    model_class: type[Regressor], spark: SparkSession, folder: str
) -> DataFrame:
    data = load_training_set(spark, folder)
    explanation = explain(model_class.fit(data), data.test)
    output_dir = Folder(spark, new_scratch_path(spark, "explanation"))
    for name, text in build_explanation_documents(
        model_class.name, explanation.summary
    ).items():
        output_dir.create_text(name, text)
    return explanation.attributions


def training_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labelled rows with all 25 features, imputing missing values with medians.

    Calendar and lag features are recomputed before filtering, so unlabelled rows still count toward the row windows.
    Medians are exact and computed across all cities.
    """
    inputs = Inputs(spark, folder)
    return dataset.training_frame(inputs["stored_features"], inputs["cities"])


def temporal_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the labelled rows chronologically: the first 80% for training and the rest for testing.

    A random split would leak data from the hours around each test row. Split sizes are exact because ties at the cutoff
    timestamp are broken by city.
    """
    labelled_df = Inputs(spark, folder)["stored_features"].filter(IS_LABELLED)
    return labelled_df.selectExpr(
        *KEY_COLUMNS,
        LABEL,
        f"if({Holdout.of(labelled_df).is_train}, 'train', 'test') AS split",
    )


def baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute holdout metrics for three naive baselines, to benchmark fitted models against.

    The baselines predict the previous score, the mean of the last 24 rows, and the mean training score.
    """
    return dataset.baseline_metrics(Inputs(spark, folder)["stored_features"])


@empty_if_too_few_rows(_WEIGHT_SCHEMA)
def ridge_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one ridge regression on all cities and return each feature's scaling statistics and weight.

    Weights are rounded to 4 decimals and apply to standardised features, so their magnitudes are comparable. The
    previous score and the score change dominate because together they leak the label.
    """
    model = Ridge.fit(load_training_set(spark, folder))
    weights = {name: round(weight, 4) + 0.0 for name, weight in model.weights.items()}
    rows = [
        (
            name,
            model.scaling[name].mean,
            model.scaling[name].std,
            weight,
            abs(weight),
            model.intercept,
        )
        for name, weight in weights.items()
    ]
    return create_local_df(spark, rows, _WEIGHT_SCHEMA)


def ridge_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a ridge model per city, upsert the models into a table, and return their holdout metrics.

    Feature selection, medians and the holdout split are computed independently for each city. Cities with fewer than 24
    labelled rows are skipped.
    """
    inputs = Inputs(spark, folder)
    table = KeyedTable(
        spark, new_scratch_path(spark, "city-ridges"), keys=["city_id"], day_of=None
    )
    table.upsert(
        fit_city_ridges(
            CityTrainingSets.prepare(
                inputs["stored_features"], inputs["cities"]
            ).materialized()
        )
    )
    count_exprs = (
        "training_rows",
        "test_rows",
        "size(feature_columns) AS feature_count",
    )
    metric_exprs = (f"round({name}, 6) AS {name}" for name in ("rmse", "mae", "r2"))
    return table.read().selectExpr("city_id", *count_exprs, *metric_exprs)


@empty_if_too_few_rows(_HOLDOUT_SCHEMA)
def leak_free_ridge_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a ridge model without target leakage and return its holdout predictions.

    Lags use only values available at forecast time, and medians are computed on the training split only. The results
    reflect the expected one-hour-ahead error.
    """
    return _predict_holdout(Ridge, load_training_set(spark, folder, leak_free=True))


@empty_if_too_few_rows(_HOLDOUT_SCHEMA)
def random_forest_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a random forest and return its holdout predictions.

    Each holdout row has its label and the unclamped mean prediction of 250 trees fitted on the training rows of all
    cities.
    """
    return _predict_holdout(RandomForest, load_training_set(spark, folder))


@empty_if_too_few_rows(_HOLDOUT_SCHEMA)
def gradient_boosting_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a gradient-boosted tree model and return its holdout predictions.

    Each holdout row has its label and the unclamped prediction of 250 trees fitted on the training rows of all
    cities.
    """
    return _predict_holdout(GradientBoosting, load_training_set(spark, folder))


@empty_if_too_few_rows(_HOLDOUT_SCHEMA)
def dense_network_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a dense neural network and return its holdout predictions.

    Each holdout row has its label and the unclamped prediction after 25 epochs. The network requires at least 96
    training rows.
    """
    return _predict_holdout(DenseNetwork, load_training_set(spark, folder))


@empty_if_too_few_rows(_IMPORTANCE_SCHEMA)
def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by their impurity-based importance in the random forest.

    Importances sum to 1. They are a by-product of fitting and serve as a fallback when Shapley values are unavailable.
    """
    importances = RandomForest.fit(load_training_set(spark, folder)).importances()
    ranked = sorted(importances.items(), key=lambda item: -item[1])
    return create_local_df(
        spark,
        [(*item, rank) for rank, item in enumerate(ranked, start=1)],
        _IMPORTANCE_SCHEMA,
    )


@empty_if_too_few_rows(ATTRIBUTION_SCHEMA)
def forest_shapley_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Shapley values for the random forest's latest holdout predictions and write a JSON summary.

    Returns one row per feature for each of the last 100 holdout rows. A row's attributions sum to its prediction minus
    ``base_value``, the mean prediction over the last 50 rows.
    """
    return _compute_attributions(RandomForest, spark, folder)


@empty_if_too_few_rows(ATTRIBUTION_SCHEMA)
def ridge_shapley_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Shapley values for the ridge model's latest holdout predictions and write a JSON summary."""
    return _compute_attributions(Ridge, spark, folder)
