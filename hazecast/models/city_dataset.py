"""Per-city training datasets, each prepared independently of the other cities."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from hazecast.functions.numbers import double_literal
from hazecast.models.dataset import IS_LABELLED, LABEL, MIN_TRAINING_ROWS
from hazecast.models.holdout import baseline_predictions, regression_metrics, train_size
from hazecast.models.linear import compute_mean_abs_deviations
from hazecast.models.registry import FEATURE_NAMES
from hazecast.models.shapley import BACKGROUND_ROWS, EXPLAINED_ROWS
from hazecast.operators.calendar import with_local_calendar, with_zone
from hazecast.operators.city_sets import CitySet, find_skewed_cities
from hazecast.operators.frames import summarize, with_columns
from hazecast.operators.lags import with_lags
from hazecast.operators.quality import MAX_WEATHER_MISSING
from hazecast.operators.quantiles import city_quantiles
from hazecast.operators.timeline import with_position
from hazecast.schemas import FEATURES, KEY_COLUMNS, MEASUREMENTS, WEATHER
from hazecast.session import materialize_lookup, run_concurrently, materialize


@dataclass(frozen=True)
class CityTrainingSets:
    """Labelled ``rows`` for multiple cities, with per-city ``profiles``.

    ``rows`` has each row's ``position`` within its city, the city's ``training_rows`` count, ``is_train``, the label and
    the 25 features, imputed with per-city medians. ``profiles`` has ``training_rows``, ``test_rows``,
    ``weather_missing`` and the ``feature_columns`` with enough non-null values to train on.
    """

    rows: DataFrame
    profiles: DataFrame

    @classmethod
    def prepare(
        cls,
        features: DataFrame,
        cities: DataFrame,
        min_rows: int = MIN_TRAINING_ROWS,
        max_missing: float = MAX_WEATHER_MISSING,
        skewed_cities: CitySet | None = None,
    ) -> "CityTrainingSets":
        """Build training sets for the cities with at least ``min_rows`` labelled rows.

        If a weather column's null fraction in a city exceeds ``max_missing``, it is set to 0 for that city. A constant
        feature has no effect on a model, so all cities can share one schema.
        """
        observations = features.selectExpr(*KEY_COLUMNS, LABEL, *MEASUREMENTS)
        skewed_cities = skewed_cities or find_skewed_cities(observations)
        profiles = with_zone(
            _compute_city_profiles(observations, skewed_cities, max_missing), cities
        )
        profiles, labelled = run_concurrently(
            features.sparkSession,
            lambda: materialize_lookup(profiles.filter(f"training_rows >= {min_rows}")),
            lambda: with_position(
                with_lags(observations, skewed_cities).filter(IS_LABELLED),
                skewed_cities,
            ),
        )

        impute_exprs = {
            name: f"coalesce({name}, {name}_median)" for name in MEASUREMENTS
        }
        impute_exprs |= {
            name: f"if({name}_sparse, 0D, {impute_exprs[name]})" for name in WEATHER
        }
        rows = with_columns(
            with_local_calendar(labelled.join(profiles, "city_id")),
            impute_exprs
            | {
                "forecast_horizon": "0",
                "is_train": "position <= training_rows - test_rows",
            },
        )
        return cls(
            rows.selectExpr(
                *KEY_COLUMNS, "position", "training_rows", "is_train", LABEL, *FEATURES
            ),
            profiles.selectExpr(
                "city_id",
                "training_rows",
                "test_rows",
                "weather_missing",
                "feature_columns",
            ),
        )

    def materialized(self) -> "CityTrainingSets":
        """Return a copy with ``rows`` materialized for reuse."""
        return replace(self, rows=materialize(self.rows))

    def baselines(self) -> DataFrame:
        """Compute each city's ``baselines``: the holdout metrics of the three naive forecasts."""
        train_means = summarize(
            self.rows.filter("is_train"), ["city_id"], train_mean=f"avg({LABEL})"
        )
        test_df = self.rows.filter("NOT is_train").join(train_means, "city_id")
        metrics = regression_metrics(
            test_df, baseline_predictions("train_mean"), ["city_id"]
        )
        return summarize(
            metrics,
            ["city_id"],
            baselines="sort_array(collect_list(struct(candidate, rmse, mae, r2)))",
        )

    def holdout_spreads(self) -> DataFrame:
        """Compute feature mean absolute deviations over each city's last 100 holdout rows (background: the last 50)."""
        explained_df = self.rows.filter(
            f"NOT is_train AND position > training_rows - {EXPLAINED_ROWS}"
        )
        return compute_mean_abs_deviations(
            explained_df, is_background=f"position > training_rows - {BACKGROUND_ROWS}"
        )


def _compute_city_profiles(
    observations: DataFrame, skewed_cities: CitySet, max_missing: float
) -> DataFrame:
    """Compute per-city statistics. Null fractions use all rows; medians use only labelled rows."""
    masked = observations.selectExpr(
        "city_id",
        LABEL,
        *(f"if({IS_LABELLED}, {name}, NULL) AS {name}" for name in MEASUREMENTS),
        *(f"{name} IS NULL AS {name}_absent" for name in WEATHER),
    )
    null_fractions = {
        f"{name}_missing": f"count_if({name}_absent) / count(*)" for name in WEATHER
    }
    stats = city_quantiles(
        masked,
        MEASUREMENTS,
        [0.5],
        skewed_cities,
        training_rows=f"count({LABEL})",
        **null_fractions,
    )
    is_sparse = {
        name: f"{name}_missing > {double_literal(max_missing)}" for name in WEATHER
    }
    missing_sql = ", ".join(
        f"named_struct('feature', '{name}', 'fraction', {name}_missing)"
        for name in WEATHER
    )
    excluded_sql = ", ".join(
        f"if({is_sparse[name]}, '{name}', NULL)" for name in WEATHER
    )
    return stats.selectExpr(
        "city_id",
        "training_rows",
        f"training_rows - {train_size('training_rows')} AS test_rows",
        f"array({missing_sql}) AS weather_missing",
        f"array_except({FEATURE_NAMES}, array({excluded_sql})) AS feature_columns",
        *(f"{is_sparse[name]} AS {name}_sparse" for name in WEATHER),
        *(
            f"coalesce({name}_quantiles[0], 0D) AS {name}_median"
            for name in MEASUREMENTS
        ),
    )
