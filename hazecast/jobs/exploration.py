"""Generate one exploratory data analysis report per city as a Markdown file."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hazecast.reports.exploration import build_city_reports
from hazecast.session import materialize
from hazecast.sinks.documents import DocumentFolder, markdown_writer
from hazecast.sources.inputs import read_table


@dataclass(frozen=True)
class ExplorationRun:
    """Exploration result: the output ``folder``, and one row per city with its coverage metrics and report text."""

    folder: str
    reports: DataFrame


def run(
    spark: SparkSession, feature_table: str, cities_table: str, report_folder: str
) -> ExplorationRun:
    """Publish a report for each city in the feature table, atomically replacing all previous reports."""
    features = read_table(spark, "stored_features", feature_table)
    reports = materialize(
        build_city_reports(features, read_table(spark, "cities", cities_table))
    )
    documents = DocumentFolder(spark, report_folder)
    documents.publish(reports=markdown_writer(reports, "city_id"))
    return ExplorationRun(documents.location("reports"), reports)
