"""Recursive multi-step forecasting, where each prediction becomes a lag feature for the next hour.

The steps of a forecast are sequential, but there are at most 72, so each forecast is collected into a single row and
all rows advance together. The output has one row per input row: its city and horizon, the non-feature input columns,
the four lag values used at that step, and the clamped ``predicted_aqi_score``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazecast.functions.numbers import double_literal, double_array_literal
from hazecast.functions.scale import MAX_SCORE
from hazecast.functions.series import series_lags, initial_series
from hazecast.models.base import PREDICTION, Regressor
from hazecast.models.linear import coefficient, linear_score
from hazecast.models.ridge import Ridge
from hazecast.models.trees import RandomForest
from hazecast.operators.frames import summarize, with_columns
from hazecast.operators.lags import recent_scores
from hazecast.schemas import CALENDAR, LAGS, MEASUREMENTS
from hazecast.session import materialize

EXOGENOUS_FEATURES = (*MEASUREMENTS, *CALENDAR)
FUTURE_COVARIATES = (*EXOGENOUS_FEATURES, "forecast_horizon")
MODEL_IDENTITY = ("entry_id", "model_version")
LAG_WEIGHTS = {f"{name}_weight": coefficient(name) for name in LAGS}
STEPS_PER_CHECKPOINT = 12
# Each step between two checkpoints holds a Python worker with its own copy of the forest.
FOREST_STEPS_PER_CHECKPOINT = 3


def forecast_with_linear_models(
    inputs: DataFrame, history: DataFrame, models: DataFrame
) -> DataFrame:
    """Forecast every city that has a linear model in ``models``, and add that model's id and version."""
    weights_df = models.selectExpr(
        "city_id", *MODEL_IDENTITY, "intercept", "coefficients"
    )
    return _forecast_by_fold(
        inputs.join(weights_df, "city_id"), history, MODEL_IDENTITY
    )


def forecast_with_model(
    inputs: DataFrame, history: DataFrame, model: Regressor
) -> DataFrame:
    """Forecast every city with a single model of any type."""
    if not isinstance(model, Ridge):
        return _forecast_by_chaining(inputs, history, model)
    coefficients, intercept = model.unscaled()
    weight_exprs = {
        "coefficients": double_array_literal(coefficients),
        "intercept": double_literal(intercept),
    }
    return _forecast_by_fold(with_columns(inputs, weight_exprs), history)


def _forecast_by_fold(
    inputs: DataFrame, history: DataFrame, city_columns: Sequence[str] = ()
) -> DataFrame:
    """Forecast rows that include the ``intercept`` and ``coefficients`` of their city's linear model.

    The non-lag terms are summed for all hours up front. Only the four lag terms are evaluated recursively, in a
    single expression inside the JVM.
    """
    partial_scores_df = with_columns(
        inputs, LAG_WEIGHTS | {"known_part": linear_score(FUTURE_COVARIATES)}
    )
    city_inputs_df = _collect_city_inputs(
        partial_scores_df.drop("intercept", "coefficients", *EXOGENOUS_FEATURES),
        history,
        (*city_columns, *LAG_WEIGHTS),
    )
    series_df = city_inputs_df.selectExpr(
        "*", f"{linear_series('step.known_part')} AS series"
    )
    return _explode_forecast_steps(series_df, city_columns).drop("known_part")


def _forecast_by_chaining(
    inputs: DataFrame, history: DataFrame, model: Regressor
) -> DataFrame:
    """Forecast all cities by chaining one prediction per hour, with no shuffle between steps."""
    filled_df = with_columns(
        inputs, {name: f"coalesce({name}, 0)" for name in EXOGENOUS_FEATURES}
    )
    series_df = materialize(
        _collect_city_inputs(filled_df, history).selectExpr("*", "start AS series")
    )
    max_steps = series_df.selectExpr("coalesce(max(size(steps)), 0)").first()[0]
    checkpoint_interval = (
        FOREST_STEPS_PER_CHECKPOINT
        if isinstance(model, RandomForest)
        else STEPS_PER_CHECKPOINT
    )
    for horizon in range(1, max_steps + 1):
        series_df = _append_next_prediction(series_df, model)
        if horizon % checkpoint_interval == 0:
            series_df = materialize(series_df)
    return _explode_forecast_steps(series_df)


def _append_next_prediction(series_df: DataFrame, model: Regressor) -> DataFrame:
    """Append the next prediction to every ``series``. A finished forecast repeats its last step, which is ignored."""
    step_expr = "get(steps, least(size(series) - size(start), size(steps) - 1))"
    lag_exprs = (f"{value} AS {name}" for name, value in series_lags("series").items())
    predictions_df = model.predict(
        series_df.selectExpr("*", f"inline(array({step_expr}))", *lag_exprs)
    )
    return predictions_df.selectExpr(
        "city_id",
        "steps",
        "start",
        f"concat(series, array({_clamp_score(PREDICTION)})) AS series",
    )


def _collect_city_inputs(
    inputs: DataFrame, history: DataFrame, city_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per city: ``city_columns``, other inputs as ``steps`` and the initial series as ``start``."""
    keys = ("city_id", *city_columns)
    step_columns = [
        name
        for name in inputs.columns
        if name not in (*keys, "forecast_horizon", *LAGS)
    ]
    city_inputs_df = summarize(inputs, keys, steps=collect_steps(*step_columns)).join(
        recent_scores(history), "city_id", "left"
    )
    return city_inputs_df.selectExpr(
        *keys, "steps", f"{initial_series('scores')} AS start"
    )


def _explode_forecast_steps(
    series_df: DataFrame, city_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode to one row per step with its lags and prediction. ``series`` is ``start`` followed by the predictions."""
    keys = ("city_id", *city_columns)
    steps_df = series_df.selectExpr(
        *keys,
        "series",
        "size(start) AS known",
        "posexplode_outer(steps) AS (done, step)",
    )
    predictions_df = steps_df.selectExpr(
        *keys,
        "step.*",
        "slice(series, 1, known + done) AS past",
        f"series[known + done] AS {PREDICTION}",
    )
    return with_columns(predictions_df, series_lags("past")).drop(
        "past", *EXOGENOUS_FEATURES
    )


def collect_steps(*columns: str, where: str = "true") -> str:
    """Return a SQL aggregate that collects a forecast's rows (at most 72) in horizon order."""
    return f"sort_array(collect_list(struct(forecast_horizon, {', '.join(columns)})) FILTER (WHERE {where}))"


def linear_series(known_part: str) -> str:
    """Return SQL that folds ``steps`` onto ``start`` using the row's ``LAG_WEIGHTS``.

    ``known_part`` is the expression for the sum of a ``step``'s non-lag terms.
    """
    lag_terms_expr = " + ".join(
        f"{name}_weight * {value}" for name, value in series_lags("past").items()
    )
    prediction_expr = _clamp_score(f"{known_part} + {lag_terms_expr}")
    return f"aggregate(steps, cast(start AS array<double>), (past, step) -> concat(past, array({prediction_expr})))"


def _clamp_score(score: str) -> str:
    """Clamp like ``scale.clamp``, but evaluate ``score`` only once. The score must not be null."""
    return f"least(greatest({score}, 0D), {MAX_SCORE}D)"
