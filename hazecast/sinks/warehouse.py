"""Catalog of the output tables written by the jobs."""

from pyspark.sql import SparkSession

from hazecast.sinks.documents import DocumentFolder
from hazecast.sinks.tables import AppendTable, KeyedTable


class Warehouse:
    """The tables and documents under one output folder. Each is created on first write."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    @property
    def raw_air(self) -> KeyedTable:
        """Scored pollution readings, keyed by city and event time."""
        return KeyedTable(self.spark, self.path("raw_air"))

    @property
    def raw_weather(self) -> KeyedTable:
        """Weather observations, keyed by city and event time."""
        return KeyedTable(self.spark, self.path("raw_weather"))

    @property
    def features(self) -> KeyedTable:
        """Scores and model features, keyed by city and event time."""
        return KeyedTable(self.spark, self.path("features"))

    @property
    def latest(self) -> KeyedTable:
        """The serving cache, with one record per city."""
        return KeyedTable(
            self.spark, self.path("latest"), keys=["city_id"], day_of=None
        )

    @property
    def predictions(self) -> KeyedTable:
        """The latest prediction for each city and event time."""
        return KeyedTable(self.spark, self.path("predictions"))

    @property
    def prediction_history(self) -> AppendTable:
        """The full history of predictions across all runs."""
        return AppendTable(self.spark, self.path("prediction_history"))

    @property
    def alerts(self) -> AppendTable:
        """The predictions that raised an alert."""
        return AppendTable(self.spark, self.path("alerts"))

    @property
    def quarantine(self) -> KeyedTable:
        """Fully or partially invalid responses, with their validation errors and raw payload."""
        return KeyedTable(
            self.spark,
            self.path("quarantine"),
            keys=["feed", "response_id"],
            day_of="fetched_at",
        )

    @property
    def registry(self) -> KeyedTable:
        """The registry of model versions for each city."""
        return KeyedTable(
            self.spark, self.path("registry"), keys=["entry_id"], day_of="trained_at"
        )

    @property
    def backfill_summary(self) -> DocumentFolder:
        """A per-city summary of the latest backfill."""
        return DocumentFolder(self.spark, self.path("backfill_summary"))

    @property
    def forecast_documents(self) -> DocumentFolder:
        """Each city's latest forecast as a JSON document."""
        return DocumentFolder(self.spark, self.path("forecast_documents"))
