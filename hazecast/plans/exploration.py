"""Exploratory queries that profile each city's stored features."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators import exploration
from hazecast.sources.inputs import Inputs


def dataset_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's row count, time range, time zone and score range."""
    inputs = Inputs(spark, folder)
    return exploration.coverage(inputs["stored_features"], inputs["cities"])


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean, spread and exact percentiles of each city's scores.

    Percentiles are interpolated between adjacent scores. A city without scores is included with a count of 0.
    """
    return exploration.score_distribution(Inputs(spark, folder)["stored_features"])


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each city's rows by stored category.

    Categories are compared exactly as stored, including null, so inconsistent spellings show up. The most frequent
    category has rank 1.
    """
    return exploration.category_counts(Inputs(spark, folder)["stored_features"])


def primary_pollutant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent primary pollutants for each city.

    Names are compared exactly as stored, and ties are broken by name.
    """
    return exploration.primary_pollutant_counts(
        Inputs(spark, folder)["stored_features"]
    )


def pollutant_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each pollutant's concentrations by city.

    Reports the count, mean, sample standard deviation, range and exact median. Sentinels such as -9999 are deliberately
    retained so that they can be detected.
    """
    return exploration.pollutant_summary(Inputs(spark, folder)["stored_features"])


def weather_missingness(spark: SparkSession, folder: str) -> DataFrame:
    """Report the missingness of each weather column by city.

    Returns seven rows per city, ranked by descending missingness. Each also includes the fraction of the city's rows
    that have any weather data.
    """
    return exploration.weather_missingness(Inputs(spark, folder)["stored_features"])


def hour_of_day_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each city's scores by local hour of the day.

    Reports the count, mean and range for each hour that has rows, which shows rush hours and night-time inversions.
    """
    inputs = Inputs(spark, folder)
    return exploration.hour_pattern(inputs["stored_features"], inputs["cities"])


def weekday_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each city's scores by local day of the week.

    Reports the count, mean and range for each weekday that has rows. Monday is 0.
    """
    inputs = Inputs(spark, folder)
    return exploration.weekday_pattern(inputs["stored_features"], inputs["cities"])


def score_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twelve columns most strongly correlated with the score in each city.

    Measurements, local hour, weekday and recomputed lags are ranked by absolute Pearson correlation. Constant columns
    and mostly missing measurements are excluded.
    """
    inputs = Inputs(spark, folder)
    return exploration.score_correlations(inputs["stored_features"], inputs["cities"])


def worst_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-scoring rows for each city.

    Ties go to the earlier row. Particulate concentrations are included, as they are the usual cause of high scores.
    """
    return exploration.worst_hours(Inputs(spark, folder)["stored_features"])
