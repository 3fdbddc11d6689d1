"""Out-of-sample evaluation of each city's registered model versions."""

from pyspark.sql import DataFrame

from hazecast.functions.scale import clamp
from hazecast.models.dataset import IS_LABELLED, LABEL
from hazecast.models.linear import linear_score
from hazecast.models.registry import (
    MODEL_VERSION,
    get_valid_models,
    select_model_versions,
)
from hazecast.operators.calendar import with_local_calendar, with_zone
from hazecast.operators.frames import summarize
from hazecast.operators.lags import with_serving_lags
from hazecast.schemas import KEY_COLUMNS, MEASUREMENTS
from hazecast.session import materialize_lookup, run_concurrently

RANK_DECIMALS = 6


def evaluate_versions(
    registry: DataFrame, features: DataFrame, cities: DataFrame
) -> DataFrame:
    """Compute each valid entry's next-hour errors on scores observed after its city's latest valid entry was trained.

    Each row is predicted as the first step of a forecast. Cities with no such rows are omitted. Entries are ranked by
    RMSE, with ties going to the highest entry id.
    """
    valid_df = get_valid_models(registry)
    weights_df = valid_df.selectExpr(
        "city_id",
        "entry_id",
        f"{MODEL_VERSION} AS model_version",
        "intercept",
        "coefficients",
    )
    lagged_df, cutoffs_df, models_df = run_concurrently(
        features.sparkSession,
        lambda: with_serving_lags(
            features.selectExpr(*KEY_COLUMNS, LABEL, *MEASUREMENTS)
        ),
        lambda: materialize_lookup(
            with_zone(
                summarize(valid_df, ["city_id"], last_trained="max(trained_at)"), cities
            )
        ),
        lambda: materialize_lookup(weights_df),
    )
    test_df = lagged_df.join(cutoffs_df, "city_id").filter(
        f"{IS_LABELLED} AND (event_time > last_trained) IS NOT FALSE"
    )
    scoring_df = (
        with_local_calendar(test_df)
        .selectExpr("*", "1 AS forecast_horizon")
        .join(models_df, "city_id")
    )
    predictions_df = scoring_df.selectExpr("*", f"{linear_score()} AS predicted")
    metrics_df = summarize(
        predictions_df.selectExpr("*", f"{clamp('predicted')} - {LABEL} AS error"),
        ["entry_id", "city_id", "model_version"],
        test_rows="count(*)",
        rmse="sqrt(avg(pow(error, 2)))",
        mae="avg(abs(error))",
        persistence_rmse=f"sqrt(avg(pow(aqi_lag_1h - {LABEL}, 2)))",
    )
    serving_df = select_model_versions(registry, cities).selectExpr(
        "city_id", "entry_id AS serving_id"
    )
    rank_window = (
        f"PARTITION BY city_id ORDER BY round(rmse, {RANK_DECIMALS}), entry_id DESC"
    )
    return metrics_df.join(serving_df, "city_id", "left").selectExpr(
        "entry_id",
        "city_id",
        "model_version",
        "entry_id <=> serving_id AS is_serving",
        "test_rows",
        "rmse",
        "mae",
        "persistence_rmse",
        f"row_number() OVER ({rank_window}) AS version_rank",
    )
