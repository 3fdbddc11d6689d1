"""Input tables for jobs and queries, combining source data with the output of earlier job runs."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators.frames import (
    conform_to_schema,
    create_empty_df,
    nullify_non_finite,
    with_columns,
)
from hazecast.schemas import INPUT_SCHEMAS
from hazecast.session import apply_defaults, ensure_min_partitions
from hazecast.sinks.files import Folder
from hazecast.sinks.tables import KeyedTable
from hazecast.sinks.warehouse import Warehouse
from hazecast.sources.feature_csv import read_csv_lines
from hazecast.sources.response_files import read_response_files

_RAW_FILE_READERS = {
    "pollution_responses": read_response_files,
    "weather_responses": read_response_files,
    "feature_csv_lines": read_csv_lines,
}

# Maps each source table that is imported once to the job-maintained warehouse table that replaces it.
_REPLACED_BY = {
    "stored_features": "features",
    "latest_records": "latest",
    "model_versions": "registry",
}

# Maps each source log to the warehouse table unioned with it and expressions for that table's missing columns.
# Prediction and alert ids are ordered per city by run and horizon. Weather ids are negative so source rows win ties.
_RUN_ORDER = "unix_micros(created_at) + forecast_horizon"
_NEGATIVE_ID = "~shiftrightunsigned(xxhash64(city_id, event_time), 1)"
_APPEND_SOURCES = {
    "prediction_log": ("prediction_history", {"prediction_id": _RUN_ORDER}),
    "stored_alerts": ("alerts", {"alert_id": _RUN_ORDER}),
    "weather_readings": (
        "raw_weather",
        {"weather_id": _NEGATIVE_ID, "received_at": "event_time"},
    ),
}

# These tables don't exist yet in a new deployment.
_OPTIONAL_TABLES = (*_REPLACED_BY, *_APPEND_SOURCES, "feature_csv_lines")


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the table at ``path`` using the schema of the input table ``name``. NaN and infinities become null.

    Supports plain Parquet and job-maintained keyed tables. Keyed tables retain any extra columns.
    """
    table = KeyedTable(spark, path)
    if Folder(spark, path).is_folder() and table.exists():
        return conform_to_schema(table.read(), INPUT_SCHEMAS[name])
    return nullify_non_finite(spark.read.schema(INPUT_SCHEMAS[name]).parquet(path))


class Inputs:
    """Provides access by name to the current contents of the tables in ``schemas.INPUT_SCHEMAS``.

    Args:
        folder: Location of the source tables, each a file or folder named ``<table>.parquet``. Responses and CSV
            exports may instead be raw files under ``<table>/``.
        output_folder: Location of the warehouse tables; defaults to ``folder``. These replace or are unioned with
            the source tables, so each job sees the output of earlier runs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, output_folder: str | None = None
    ):
        self.spark = apply_defaults(spark)
        self.folder = Folder(spark, folder)
        self.warehouse = Warehouse(spark, output_folder or folder)

    def __getitem__(self, name: str) -> DataFrame:
        if name in _REPLACED_BY and self._successor(name).exists():
            return conform_to_schema(self._successor(name).read(), INPUT_SCHEMAS[name])
        df = self._delivered(name)
        if name in _APPEND_SOURCES:
            table_name, derived_columns = _APPEND_SOURCES[name]
            table = getattr(self.warehouse, table_name)
            if table.exists():
                df = df.unionByName(
                    with_columns(table.read(), derived_columns).selectExpr(*df.columns)
                )
        return df

    def path(self, name: str) -> str:
        """Return the Parquet path of a source table."""
        return self.folder.child(f"{name}.parquet")

    def is_delivered(self, name: str) -> bool:
        return self.folder.has(f"{name}.parquet")

    def responses(self, feed: str) -> DataFrame:
        """Read the 'pollution' or 'weather' responses, with enough partitions to parse them on all cores."""
        return ensure_min_partitions(self[f"{feed}_responses"])

    def take_over(self, name: str) -> None:
        """Import a source table into the warehouse table that replaces it, unless that table already exists."""
        if self.is_delivered(name):
            self._successor(name).start_from(self._delivered(name))

    def _successor(self, name: str) -> KeyedTable:
        return getattr(self.warehouse, _REPLACED_BY[name])

    def _delivered(self, name: str) -> DataFrame:
        if self.is_delivered(name):
            return read_table(self.spark, name, self.path(name))
        if name in _RAW_FILE_READERS and self.folder.has(name):
            return _RAW_FILE_READERS[name](self.spark, self.folder.child(name))
        if name in _OPTIONAL_TABLES and self.folder.has():
            return create_empty_df(self.spark, INPUT_SCHEMAS[name])
        raise FileNotFoundError(
            f"The table {name} has not been delivered as {self.path(name)}."
        )
