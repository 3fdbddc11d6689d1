"""Report refresh: recompute the explanation of each city's serving model on its recent holdout rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hazecast.models.city_dataset import CityTrainingSets
from hazecast.models.linear import ranked_importances
from hazecast.models.registry import get_serving_models
from hazecast.models.shapley import TOP_FEATURES
from hazecast.operators.frames import summarize
from hazecast.reports.registry import build_entry_reports
from hazecast.schemas import KEY_COLUMNS, MEASUREMENTS
from hazecast.session import materialize
from hazecast.sinks.documents import DocumentFolder, json_lines_writer, markdown_writer
from hazecast.sources.feature_csv import load_feature_csv
from hazecast.sources.inputs import Inputs, read_table

MIN_CSV_ROWS = 48


@dataclass(frozen=True)
class ModelReportRun:
    """Result of a report run: the Markdown report ``folder`` and ``importances``, one row per city and top feature."""

    folder: str
    importances: DataFrame


def _build_explanations(inputs: Inputs, models: DataFrame) -> DataFrame:
    """Explain each city's model using its CSV cache if it has enough rows, otherwise the feature store."""
    columns = (*KEY_COLUMNS, "aqi_score", *MEASUREMENTS)
    csv_df = materialize(
        load_feature_csv(inputs["feature_csv_lines"]).selectExpr(*columns)
    )
    cached_cities = summarize(csv_df, ["city_id"], csv_rows="count(*)").filter(
        f"csv_rows >= {MIN_CSV_ROWS}"
    )
    stored_df = (
        inputs["stored_features"]
        .selectExpr(*columns)
        .join(cached_cities, "city_id", "left_anti")
    )
    features = stored_df.unionByName(csv_df.join(cached_cities, "city_id", "left_semi"))

    holdout_stats = CityTrainingSets.prepare(
        features, inputs["cities"], min_rows=2, max_missing=1
    ).holdout_spreads()
    return (
        models.join(holdout_stats, "city_id")
        .join(cached_cities, "city_id", "left")
        .selectExpr(
            "city_id",
            "entry_id",
            "model_version",
            "'linear_shapley' AS method",
            "'ok' AS status",
            "if(csv_rows IS NULL, 'store', 'csv_cache') AS data_source",
            "explained_rows",
            f"{ranked_importances(TOP_FEATURES)} AS top_features",
        )
    )


def run(
    spark: SparkSession,
    registry_table: str,
    input_folder: str,
    report_folder: str,
    output_folder: str | None = None,
) -> ModelReportRun:
    """Publish the explanation, metadata and Markdown report of every city that has a valid model and data."""
    inputs = Inputs(spark, input_folder, output_folder)
    registry = read_table(spark, "model_versions", registry_table)
    summaries = materialize(
        _build_explanations(inputs, get_serving_models(registry, inputs["cities"]))
    )
    rankings = summaries.select("city_id", "entry_id", "top_features")
    entries = registry.drop("top_features").join(rankings, ["entry_id", "city_id"])
    documents = DocumentFolder(spark, report_folder)
    documents.publish(
        explanation_summary=json_lines_writer(summaries),
        feature_importance=json_lines_writer(rankings),
        metadata=json_lines_writer(entries),
        reports=markdown_writer(build_entry_reports(entries), "city_id"),
    )
    importances = summaries.selectExpr(
        "*", "posexplode(top_features) AS (place, term)"
    ).selectExpr(
        "city_id",
        "place + 1 AS importance_rank",
        "entry_id",
        "term.*",
        "data_source",
        "explained_rows",
    )
    return ModelReportRun(documents.location("reports"), importances)
