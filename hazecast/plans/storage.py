"""Queries that write tables and documents, and return what they wrote."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions import scale
from hazecast.functions.clock import timestamp_literal
from hazecast.models.registry import select_model_versions
from hazecast.operators import outlook
from hazecast.operators.batching import split_into_batches
from hazecast.operators.features import export_records
from hazecast.operators.frames import summarize, union_all, add_missing_columns
from hazecast.operators.merging import with_row_change
from hazecast.operators.ranking import keep_last
from hazecast.plans import SNAPSHOT_TIME
from hazecast.reports.registry import build_entry_reports, build_report_lines
from hazecast.schemas import KEY_COLUMNS, POLLUTANTS
from hazecast.session import (
    run_concurrently,
    materialize,
    new_scratch_path,
    ensure_min_partitions,
)
from hazecast.sinks.documents import (
    DocumentFolder,
    csv_writer,
    json_lines_writer,
    markdown_writer,
)
from hazecast.sinks.tables import AppendTable, KeyedTable
from hazecast.sinks.warehouse import Warehouse
from hazecast.sources.feature_csv import load_feature_csv
from hazecast.sources.inputs import Inputs


def air_readings_upsert(
    spark: SparkSession, folder: str, batches: int = 2
) -> DataFrame:
    """Upsert readings in batches into a table keyed by city and time. Rows with a null event time are quarantined.

    The reading with the highest id replaces the whole row regardless of arrival order, so the load is idempotent and
    independent of batch boundaries.
    """
    output_path = new_scratch_path(spark, "readings")
    table = KeyedTable(spark, f"{output_path}/readings", order=["reading_id"])
    quarantine_table = AppendTable(spark, f"{output_path}/untimed_readings")
    for batch_index, batch_df in enumerate(
        split_into_batches(Inputs(spark, folder)["air_readings"], "reading_id", batches)
    ):
        table.load(batch_df, quarantine_table, f"batch-{batch_index}")
    return table.read().selectExpr(
        *KEY_COLUMNS, "reading_id", "received_at", "ow_aqi", *POLLUTANTS
    )


def prediction_table_upsert(
    spark: SparkSession, folder: str, batches: int = 2
) -> DataFrame:
    """Upsert overlapping forecast runs into a table, keeping the latest prediction for each city and time.

    The log is loaded in successive batches. Hours covered only by an older run are retained, and predicted scores are
    stored unchanged.
    """
    table = KeyedTable(
        spark, new_scratch_path(spark, "predictions"), order=["prediction_id"]
    )
    for batch_df in split_into_batches(
        Inputs(spark, folder)["prediction_log"], "prediction_id", batches
    ):
        table.upsert(batch_df)
    return table.read().selectExpr(*KEY_COLUMNS, f"* EXCEPT ({', '.join(KEY_COLUMNS)})")


def feature_cache_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the CSV copies into the feature table, adding ``city`` to its schema, and export the result as CSV.

    A CSV row replaces the whole stored row, so columns missing from the files are set to null. ``row_change`` indicates
    whether a row was 'inserted', 'updated' or 'kept'.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark, new_scratch_path(spark, "feature-cache"))
    stored_df = inputs["stored_features"]
    incoming_df, _ = run_concurrently(
        spark,
        lambda: materialize(
            load_feature_csv(inputs["feature_csv_lines"]).drop("line_no")
        ),
        lambda: warehouse.features.start_from(stored_df),
    )
    warehouse.features.upsert(incoming_df)
    merged_df = add_missing_columns(warehouse.features.read(), like=incoming_df)
    DocumentFolder(spark, warehouse.path("feature_csv")).publish(
        features=csv_writer(merged_df.orderBy(*KEY_COLUMNS))
    )
    return with_row_change(merged_df, stored_df, incoming_df, KEY_COLUMNS).selectExpr(
        *KEY_COLUMNS, "row_change", "city", *stored_df.drop(*KEY_COLUMNS).columns
    )


def latest_record_merge(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Refresh the serving cache with each city's latest reading, preserving the cached weather.

    Unlike a full-row upsert, this updates only the reading's fields and ``updated_at``. ``row_change`` holds the change
    type of each city's record.
    """
    inputs = Inputs(spark, folder)
    table = Warehouse(spark, new_scratch_path(spark, "latest")).latest
    stored_df = inputs["latest_records"]
    valid_readings = inputs["air_readings"].filter("event_time IS NOT NULL")
    latest_readings = keep_last(
        valid_readings, ["city_id"], ["event_time", "reading_id"]
    )
    updates_df, _ = run_concurrently(
        spark,
        lambda: materialize(
            latest_readings.selectExpr(
                *KEY_COLUMNS,
                "ow_aqi",
                *POLLUTANTS,
                f"{timestamp_literal(as_of)} AS updated_at",
            )
        ),
        lambda: table.start_from(stored_df),
    )
    table.upsert_fields(updates_df)
    return with_row_change(table.read(), stored_df, updates_df, ["city_id"])


def prediction_alert_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append all logged predictions to the history table and their alerts to the alerts table, and count both by run.

    Returns one row per city and run time. Counts are read from the two written tables to reconcile them: the four
    alert level counts sum to ``alert_rows``.
    """
    prediction_log = Inputs(spark, folder)["prediction_log"]
    warehouse = Warehouse(spark, new_scratch_path(spark, "alerts"))
    score_column = "predicted_aqi_score"
    alerts = prediction_log.filter(scale.is_alert(score_column)).selectExpr(
        "*", f"{scale.alert_level(score_column)} AS alert_level"
    )
    run_concurrently(
        spark,
        lambda: warehouse.prediction_history.append(prediction_log, "log"),
        lambda: warehouse.alerts.append(alerts, "log"),
    )
    return summarize(
        union_all([warehouse.prediction_history.read(), warehouse.alerts.read()]),
        ["city_id", "created_at"],
        prediction_rows="count_if(alert_level IS NULL)",
        alert_rows="count(alert_level)",
        **{
            f"{level}_rows": f"count_if(alert_level = '{level}')"
            for level in scale.ALERT_LEVELS[1:]
        },
    )


def feature_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export every feature row as a JSON record with UTC and local timestamp strings, and read the records back.

    Missing values are written as explicit nulls, so that consumers always find every field.
    """
    inputs = Inputs(spark, folder)
    output_folder = DocumentFolder(spark, new_scratch_path(spark, "feature-json"))
    records = export_records(
        ensure_min_partitions(inputs["stored_features"]), inputs["cities"]
    )
    output_folder.publish(records=json_lines_writer(records))
    return output_folder.read_json("records", like=records)


def forecast_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each city's latest forecast as one nested JSON document, and read the documents back.

    A document contains everything a web page needs: the run's creation time in UTC and local time, the serving model
    version, and the labelled hourly predictions in order.
    """
    inputs = Inputs(spark, folder)
    output_folder = DocumentFolder(spark, new_scratch_path(spark, "forecast-documents"))
    versions = select_model_versions(inputs["model_versions"], inputs["cities"])
    latest_runs = outlook.get_latest_runs(inputs["prediction_log"])
    documents = outlook.forecast_documents(
        latest_runs, inputs["cities"], versions, tie_break="prediction_id"
    )
    output_folder.publish(cities=json_lines_writer(documents))
    return output_folder.read_json("cities", like=documents)


def model_report_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every registry entry as a JSON document and a Markdown report, and return the report lines.

    The sections are the 'candidate' metrics, the 'excluded' weather columns, the 'weather_missing' fractions and the
    first eight 'top_feature' lines.
    """
    registry = Inputs(spark, folder)["model_versions"]
    output_folder = DocumentFolder(spark, new_scratch_path(spark, "model-reports"))
    output_folder.publish(
        metadata=json_lines_writer(registry),
        reports=markdown_writer(build_entry_reports(registry), "entry_id"),
    )
    return build_report_lines(registry)
