"""Descriptive statistics of each city's feature rows."""

from pyspark.sql import DataFrame

from hazecast.functions.clock import weekday_name
from hazecast.operators.calendar import with_calendar, with_zone
from hazecast.operators.city_sets import CitySet
from hazecast.operators.frames import melt, melted_name, stack_by_name, summarize
from hazecast.operators.lags import with_lags
from hazecast.operators.quality import HAS_WEATHER, PERCENTILES
from hazecast.operators.quantiles import city_quantiles
from hazecast.operators.ranking import top_n_per_group
from hazecast.schemas import KEY_COLUMNS, LAGS, SCORE_COLUMNS, WEATHER

REPORTED_POLLUTANTS = ("pm2_5", "pm10", "co", "no2", "o3", "so2", "nh3")

_SCORE_RANGE = {
    "score_count": "count(aqi_score)",
    "mean_score": "avg(aqi_score)",
    "min_score": "min(aqi_score)",
    "max_score": "max(aqi_score)",
}


def _sample_stddev(column: str) -> str:
    """Return SQL for the sample standard deviation. Constant values give exactly 0, avoiding floating-point noise."""
    return f"if(count({column}) > 1 AND min({column}) = max({column}), 0D, stddev_samp({column}))"


def coverage(features: DataFrame, cities: DataFrame) -> DataFrame:
    """Summarize each city's row count, time range, time zone, mean and maximum score, and weather completeness."""
    city_stats = summarize(
        features,
        ["city_id"],
        row_count="count(*)",
        first_time="min(event_time)",
        last_time="max(event_time)",
        mean_score="avg(aqi_score)",
        max_score="max(aqi_score)",
        weather_complete=f"count({', '.join(WEATHER)}) = count(*)",
    )
    coverage_cols = ("row_count", "first_time", "last_time", "event_timezone")
    return with_zone(city_stats, cities).selectExpr(
        "city_id", *coverage_cols, "mean_score", "max_score", "weather_complete"
    )


def score_distribution(
    features: DataFrame, crowded: CitySet | None = None
) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact percentiles of each city's scores."""
    fractions = [percent / 100 for percent in PERCENTILES]
    aggregates = _SCORE_RANGE | {"std_score": _sample_stddev("aqi_score")}
    percentiles = (
        f"aqi_score_quantiles[{index}] AS p{percent}"
        for index, percent in enumerate(PERCENTILES)
    )
    return city_quantiles(
        features, ["aqi_score"], fractions, crowded, **aggregates
    ).selectExpr(
        "city_id",
        "score_count",
        "mean_score",
        "std_score",
        "min_score",
        *percentiles,
        "max_score",
    )


def _value_counts(features: DataFrame, column: str) -> tuple[DataFrame, str]:
    return (
        summarize(features, ["city_id", column], row_count="count(*)"),
        f"row_count DESC, {column} NULLS LAST",
    )


def category_counts(features: DataFrame) -> DataFrame:
    """Count each city's rows by stored AQI category, ranking the most frequent first."""
    counts, order_by = _value_counts(features, "aqi_category")
    rank_expr = (
        f"row_number() OVER (PARTITION BY city_id ORDER BY {order_by}) AS category_rank"
    )
    return counts.selectExpr("city_id", rank_expr, "aqi_category", "row_count")


def primary_pollutant_counts(features: DataFrame, limit: int = 10) -> DataFrame:
    """Return each city's most frequent primary pollutants."""
    counts, order_by = _value_counts(features, "primary_pollutant")
    ranked = top_n_per_group(counts, ["city_id"], order_by, limit, "pollutant_rank")
    return ranked.selectExpr(
        "city_id", "pollutant_rank", "primary_pollutant", "row_count"
    )


def pollutant_summary(features: DataFrame, crowded: CitySet | None = None) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact median of each pollutant per city."""
    aggregates = {f"{name}_std": _sample_stddev(name) for name in REPORTED_POLLUTANTS}
    for agg_func in ("count", "avg", "min", "max"):
        aggregates |= {
            f"{name}_{agg_func}": f"{agg_func}({name})" for name in REPORTED_POLLUTANTS
        }
    return stack_by_name(
        city_quantiles(features, REPORTED_POLLUTANTS, [0.5], crowded, **aggregates),
        ["city_id"],
        "pollutant",
        REPORTED_POLLUTANTS,
        value_count="{0}_count",
        mean_value="{0}_avg",
        std_value="{0}_std",
        min_value="{0}_min",
        median_value="{0}_quantiles[0]",
        max_value="{0}_max",
    )


def weather_missingness(features: DataFrame) -> DataFrame:
    """Report each city's missing values per weather column, and the fraction of its rows with any weather data."""
    counts = summarize(
        features,
        ["city_id"],
        row_count="count(*)",
        covered=f"count_if({HAS_WEATHER})",
        **{name: f"count(*) - count({name})" for name in WEATHER},
    )
    return melt(counts, ["city_id", "row_count", "covered"], WEATHER).selectExpr(
        "city_id",
        f"{melted_name(WEATHER)} AS feature",
        "bigint(value) AS missing_rows",
        "100 * value / row_count AS missing_pct",
        "row_number() OVER (PARTITION BY city_id ORDER BY value DESC, column_no) AS missing_rank",
        "covered / row_count AS weather_coverage_fraction",
    )


def hour_pattern(features: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate each city's scores by local hour of the day."""
    localized = with_calendar(features.selectExpr(*KEY_COLUMNS, "aqi_score"), cities)
    return summarize(localized, ["city_id", "hour"], **_SCORE_RANGE).withColumnRenamed(
        "hour", "local_hour"
    )


def weekday_pattern(features: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate each city's scores by local day of the week."""
    localized = with_calendar(features.selectExpr(*KEY_COLUMNS, "aqi_score"), cities)
    by_day = summarize(localized, ["city_id", "weekday"], **_SCORE_RANGE)
    return by_day.selectExpr(
        "city_id",
        "weekday",
        f"{weekday_name('weekday')} AS weekday_name",
        *_SCORE_RANGE,
    )


def score_correlations(
    features: DataFrame,
    cities: DataFrame,
    limit: int = 12,
    crowded: CitySet | None = None,
) -> DataFrame:
    """Return the columns most strongly correlated with the score in each city.

    Excludes constant columns and measurements that are missing in over half of a city's rows.
    """
    measurement_cols = (*REPORTED_POLLUTANTS, *WEATHER)
    candidate_cols = (*measurement_cols, "hour", "weekday", *LAGS)
    enriched = with_calendar(
        with_lags(
            features.selectExpr(*KEY_COLUMNS, "aqi_score", *measurement_cols), crowded
        ),
        cities,
    )
    pairs = melt(enriched, ["city_id", "aqi_score"], candidate_cols).selectExpr(
        "*",
        "if(aqi_score IS NULL, NULL, value) AS x",
        "if(value IS NULL, NULL, aqi_score) AS y",
    )
    # In ANSI mode ``corr`` fails on a constant column, so the division is done after the aggregation.
    pair_stats = summarize(
        pairs,
        ["city_id", "column_no"],
        dense="2 * count(value) >= count(*)",
        varies="min(x) < max(x) AND min(y) < max(y)",
        pair_count="count(x)",
        covariance="covar_pop(x, y)",
        deviations="stddev_pop(x) * stddev_pop(y)",
    )
    correlations = pair_stats.filter(
        f"varies AND (dense OR column_no >= {len(measurement_cols)})"
    ).selectExpr(
        "city_id",
        f"{melted_name(candidate_cols)} AS feature",
        "round(try_divide(covariance, deviations), 9) AS correlation",
        "pair_count",
    )
    ranked = top_n_per_group(
        correlations,
        ["city_id"],
        "abs(correlation) DESC, feature",
        limit,
        "correlation_rank",
    )
    return ranked.selectExpr(
        "city_id", "correlation_rank", "feature", "correlation", "pair_count"
    )


def worst_hours(features: DataFrame, limit: int = 10) -> DataFrame:
    """Return each city's highest-scoring rows, breaking ties by earliest ``event_time``."""
    output_cols = ("event_time", *SCORE_COLUMNS, "pm2_5", "pm10")
    scored = features.filter("aqi_score IS NOT NULL").selectExpr(
        "city_id", *output_cols
    )
    ranked = top_n_per_group(
        scored, ["city_id"], "aqi_score DESC, event_time", limit, "score_rank"
    )
    return ranked.selectExpr("city_id", "score_rank", *output_cols)
