"""Version selection and validation for the model registry table, which versions models per city."""

from pyspark.sql import DataFrame

from hazecast.functions.numbers import (
    array_sum,
    finite_or_null,
    string_literals,
    parse_int_or_zero,
)
from hazecast.operators.calendar import is_known_zone
from hazecast.operators.frames import with_columns
from hazecast.operators.ranking import keep_last
from hazecast.schemas import FEATURES

# Values defined by the registry. An entry of either type is served as a linear model.
LINEAR_MODEL_TYPES = ("sklearn", "tensorflow_keras")
APPROVED_STATUSES = ("approved", "production", "prod")

MODEL_VERSION = parse_int_or_zero("version_text")
FEATURE_NAMES = f"array({string_literals(FEATURES)})"

_MODEL_COLUMNS = ("model_type", "feature_columns", "weights", "intercept")
_UNKNOWN_FEATURES = f"array_except(feature_columns, {FEATURE_NAMES})"
_SELECTION_RULES = ("none", "latest", "approved", "pinned")

# Evaluates to 'ok', or the first validation failure that prevents an entry from being served.
_VALIDATION_RESULT_SQL = f"""
    CASE WHEN model_type IS NULL OR model_type NOT IN ({string_literals(LINEAR_MODEL_TYPES)})
              THEN 'unsupported_model_type'
         WHEN feature_columns IS NULL OR size(feature_columns) = 0 THEN 'missing_feature_schema'
         WHEN size({_UNKNOWN_FEATURES}) > 0 THEN 'unknown_feature_schema'
         WHEN weights IS NULL OR exists(array_append(weights, intercept), weight -> {finite_or_null("weight")} IS NULL)
              THEN 'missing_model_artifact'
         WHEN size(weights) <> size(feature_columns) THEN 'feature_count_mismatch'
         ELSE 'ok'
    END"""


def reorder_by_feature_columns(array_expr: str) -> str:
    """Return SQL that reorders an array from ``FEATURES`` order to an entry's ``feature_columns`` order."""
    return f"transform(feature_columns, listed -> element_at({array_expr}, int(array_position({FEATURE_NAMES}, listed))))"


def _is_approved(status: str) -> str:
    return rf"{status} RLIKE r'(?i)\A(?:{'|'.join(APPROVED_STATUSES)})\z'"


def select_model_versions(
    registry: DataFrame, cities: DataFrame, *columns: str
) -> DataFrame:
    """Select the serving entry for each known city, including the requested ``columns``.

    The pinned version takes precedence, then the highest approved version, then the highest version. ``choice`` names
    the rule that applied. If a city has no entries or is pinned to a missing version, ``choice`` is 'none' and the
    entry columns are null.
    """
    has_approved_stage = f"exists(model_tags, tag -> tag.tag_name = 'stage' AND {_is_approved('tag.tag_value')})"
    entries_df = registry.selectExpr(
        "city_id",
        "entry_id",
        f"{MODEL_VERSION} AS model_version",
        f"{_is_approved('approval')} OR {has_approved_stage} AS approved",
        *columns,
    )
    entry_columns = ("entry_id", "model_version", *columns)
    candidates_df = (
        cities.selectExpr("city_id", "pinned_version")
        .join(entries_df, "city_id", "full")
        .selectExpr(
            "city_id",
            """CASE WHEN entry_id IS NULL OR pinned_version <> model_version THEN 0
                WHEN pinned_version IS NOT NULL THEN 3 WHEN approved THEN 2 ELSE 1
           END AS preference""",
            *entry_columns,
        )
    )
    return keep_last(
        candidates_df, ["city_id"], ["preference", "model_version", "entry_id"]
    ).selectExpr(
        "city_id",
        f"array({string_literals(_SELECTION_RULES)})[preference] AS choice",
        *(f"if(preference > 0, {name}, NULL) AS {name}" for name in entry_columns),
    )


def validate_model_schemas(registry: DataFrame) -> DataFrame:
    """Validate each entry and return its ``verdict``: 'ok', or the first failure that prevents serving."""
    return registry.selectExpr(
        "entry_id",
        "city_id",
        f"{_VALIDATION_RESULT_SQL} AS verdict",
        "coalesce(array_size(feature_columns), 0) AS feature_count",
        f"coalesce(sort_array(array_compact({_UNKNOWN_FEATURES})), array()) AS unknown_features",
    )


def get_serving_entries(
    registry: DataFrame, cities: DataFrame, *columns: str
) -> DataFrame:
    """Return each city's selected entry, if valid, with its model columns and any extra ``columns``.

    An invalid entry never falls back to an older one, since that would serve a version nobody selected.
    """
    return select_model_versions(registry, cities, *_MODEL_COLUMNS, *columns).filter(
        f"{_VALIDATION_RESULT_SQL} = 'ok'"
    )


def _with_coefficients(valid_df: DataFrame) -> DataFrame:
    """Add ``coefficients``, the weights in ``FEATURES`` order, so that prediction needs no lookup by name."""
    matching_weights_expr = "zip_with(feature_columns, weights, (listed, weight) -> if(listed = feature, weight, 0D))"
    return valid_df.selectExpr(
        "*",
        f"transform({FEATURE_NAMES}, feature -> {array_sum(matching_weights_expr)}) AS coefficients",
    )


def get_valid_models(registry: DataFrame) -> DataFrame:
    """Return all entries that pass validation, with their ``coefficients`` for the 25 features."""
    return _with_coefficients(registry.filter(f"{_VALIDATION_RESULT_SQL} = 'ok'"))


def get_serving_models(
    registry: DataFrame, cities: DataFrame, *columns: str
) -> DataFrame:
    """Return the entries from ``get_serving_entries`` with their ``coefficients`` for the 25 features."""
    return _with_coefficients(get_serving_entries(registry, cities, *columns))


def get_serving_model_details(registry: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the serving models with ``trained_at`` truncated to seconds and their best candidate's name and metrics."""
    models_df = _with_best_candidates(
        get_serving_models(registry, cities, "trained_at", "candidate_metrics")
    )
    metric_exprs = {
        f"model_{name}": finite_or_null(f"candidate_metrics[fitted.place].{name}")
        for name in ("rmse", "mae", "r2")
    }
    metadata_exprs = {
        "model_name": "fitted.candidate",
        "trained_at": "timestamp_seconds(unix_seconds(trained_at))",
        "feature_count": "size(feature_columns)",
    }
    return with_columns(models_df, metric_exprs | metadata_exprs)


def check_city_readiness(registry: DataFrame, cities: DataFrame) -> DataFrame:
    """Check that each listed city has the settings and model a run needs. An unknown time zone doesn't block a run."""
    settings_df = cities.selectExpr(
        "city_id",
        "coalesce(city <> '' AND tz_name <> '' AND lat <> 0 AND lon <> 0, false) AS settings_ok",
        f"{is_known_zone(cities.sparkSession, 'tz_name')} AS zone_known",
    )
    validation_df = select_model_versions(
        with_columns(registry, {"verdict": _VALIDATION_RESULT_SQL}), cities, "verdict"
    )
    return settings_df.join(validation_df, "city_id").selectExpr(
        *settings_df.columns,
        "coalesce(verdict, 'model_registry_unavailable') AS model_status",
        "settings_ok AND verdict <=> 'ok' AS is_ready",
    )


def _with_best_candidates(registry: DataFrame) -> DataFrame:
    """Add the best trained model (``fitted``) and best baseline (``naive``) as (rmse, place, candidate) structs."""
    indexed_metrics_expr = f"""transform(candidate_metrics,
                           (tried, place) -> struct({finite_or_null("tried.rmse")} AS rmse, place, tried.candidate))"""
    ranked_df = registry.selectExpr(
        "*",
        f"sort_array(filter({indexed_metrics_expr}, tried -> tried.rmse IS NOT NULL)) AS ranking",
    )
    return ranked_df.selectExpr(
        "*",
        "get(filter(ranking, tried -> NOT startswith(tried.candidate, 'baseline_')), 0) AS fitted",
        "get(filter(ranking, tried -> startswith(tried.candidate, 'baseline_')), 0) AS naive",
    )


def select_best_candidates(registry: DataFrame) -> DataFrame:
    """Select each training run's best fitted candidate and best baseline by RMSE. Ties go to the one listed first."""
    return _with_best_candidates(registry).selectExpr(
        "entry_id",
        "city_id",
        "fitted.candidate AS best_candidate",
        "fitted.rmse AS best_rmse",
        "naive.candidate AS best_baseline",
        "naive.rmse AS baseline_rmse",
        "fitted.rmse < naive.rmse AS beats_baseline",
    )
