"""Inference and feature importance for the per-city linear serving models."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from hazecast.functions.series import SERIES_LENGTH
from hazecast.models.registry import FEATURE_NAMES, get_serving_entries
from hazecast.operators.calendar import with_calendar
from hazecast.operators.city_sets import NO_CITIES, CitySet
from hazecast.operators.frames import summarize, with_columns
from hazecast.operators.lags import with_lags
from hazecast.operators.quality import check_freshness
from hazecast.operators.ranking import get_latest_rows
from hazecast.schemas import FEATURES, KEY_COLUMNS, MEASUREMENTS
from hazecast.session import materialize_lookup, run_concurrently

MODEL_CARD_ROWS = 200
MODEL_CARD_FEATURES = 12
IMPORTANCE_DECIMALS = 9


def coefficient(feature: str) -> str:
    """Return SQL that looks up a feature's weight in the ``coefficients`` array."""
    return f"coefficients[{FEATURES.index(feature)}]"


def linear_score(features: Sequence[str] = FEATURES) -> str:
    """Return SQL for the intercept plus the weighted sum of ``features``. Nulls are treated as 0 at serving time."""
    return " + ".join(
        [
            "intercept",
            *(f"{coefficient(name)} * coalesce({name}, 0)" for name in features),
        ]
    )


def _build_serving_rows(
    features: DataFrame, cities: DataFrame, skewed_cities: CitySet | None = None
) -> DataFrame:
    lagged_df = with_lags(
        features.selectExpr(*KEY_COLUMNS, "aqi_score", *MEASUREMENTS), skewed_cities
    )
    return with_calendar(lagged_df, cities).selectExpr("*", "0 AS forecast_horizon")


def predict_stored_rows(
    features: DataFrame, cities: DataFrame, models: DataFrame
) -> DataFrame:
    """Score every feature row with its city's model and return the unclamped prediction and residual."""
    serving_df, weights_df = run_concurrently(
        features.sparkSession,
        lambda: _build_serving_rows(features, cities),
        lambda: materialize_lookup(
            models.selectExpr("city_id", "entry_id", "intercept", "coefficients")
        ),
    )
    predictions_df = serving_df.join(weights_df, "city_id").selectExpr(
        *KEY_COLUMNS,
        "entry_id",
        "aqi_score",
        f"{linear_score()} AS predicted_aqi_score",
    )
    return predictions_df.selectExpr(
        *KEY_COLUMNS,
        "entry_id",
        "predicted_aqi_score",
        "aqi_score - predicted_aqi_score AS residual",
    )


def compute_mean_abs_deviations(
    sample_df: DataFrame, is_background: str = "true"
) -> DataFrame:
    """Compute each feature's mean absolute deviation from its background mean, per city.

    Returns the deviations as ``spreads`` and the row count as ``explained_rows``. For a linear model, the deviation
    times the absolute weight is the mean absolute Shapley value. ``sample_df`` must have a bounded number of rows
    per city.
    """
    deviation_exprs = {
        name: f"abs({name} - avg(if({is_background}, {name}, NULL)) OVER (PARTITION BY city_id))"
        for name in FEATURES
    }
    mean_deviations_expr = f"array({', '.join(f'avg({name})' for name in FEATURES)})"
    return summarize(
        with_columns(sample_df, deviation_exprs),
        ["city_id"],
        spreads=mean_deviations_expr,
        explained_rows="int(count(*))",
    )


def ranked_importances(limit: int) -> str:
    """Return SQL for a model's top ``limit`` features as an array of (feature, importance), given its ``spreads``.

    Differences beyond the ninth decimal are floating-point noise, so they neither count as importance nor break ties.
    """
    importances_expr = f"""zip_with(feature_columns, weights, (feature, weight) ->
        struct(feature, abs(weight) * spreads[int(array_position({FEATURE_NAMES}, feature)) - 1] AS size))"""
    ranked_expr = f"""array_sort(transform({importances_expr}, (term, place) ->
        struct(-round(term.size, {IMPORTANCE_DECIMALS}) AS smallness, place, term.feature, term.size)))"""
    return f"""transform(slice({ranked_expr}, 1, {limit}), term ->
        struct(term.feature, if(term.size < 1e-{IMPORTANCE_DECIMALS}, 0D, term.size) AS importance))"""


def build_model_cards(
    registry: DataFrame, cities: DataFrame, features: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the serving version, data freshness and top features for each listed city that has a valid model.

    Importances are computed from the city's latest 200 rows, and only if the registry has none precomputed.
    """
    models_df = get_serving_entries(registry, cities, "trained_at", "top_features")
    is_precomputed = "coalesce(array_size(top_features), 0) > 0"
    cities_to_explain = CitySet.of(models_df.filter(f"NOT {is_precomputed}"))
    history_df = get_latest_rows(
        cities_to_explain.inside(features), MODEL_CARD_ROWS + SERIES_LENGTH
    )
    recent_df = get_latest_rows(
        _build_serving_rows(history_df, cities, NO_CITIES), MODEL_CARD_ROWS
    )
    deviations_df = compute_mean_abs_deviations(
        with_columns(recent_df, {name: f"coalesce({name}, 0)" for name in FEATURES})
    )
    return (
        models_df.join(check_freshness(features, cities, as_of), "city_id")
        .join(deviations_df, "city_id", "left")
        .selectExpr(
            "city_id",
            "entry_id",
            "model_version",
            "trained_at",
            "size(feature_columns) AS feature_count",
            "latest_event_time",
            "age_minutes",
            "freshness",
            f"""CASE WHEN {is_precomputed} THEN 'precomputed'
                 WHEN spreads IS NULL THEN 'none'
                 ELSE 'computed'
            END AS importance_source""",
            f"""CASE WHEN {is_precomputed} THEN top_features.feature
                 WHEN spreads IS NULL THEN array()
                 ELSE {ranked_importances(MODEL_CARD_FEATURES)}.feature
            END AS leading_features""",
        )
    )
