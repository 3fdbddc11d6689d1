"""Base classes that handle landing folders, checkpoints and triggers for streaming jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hazecast.operators.frames import nullify_non_finite
from hazecast.schemas import INPUT_SCHEMAS, KEY_COLUMNS
from hazecast.session import apply_defaults
from hazecast.sinks.tables import KeyedTable
from hazecast.sinks.warehouse import Warehouse
from hazecast.sources.inputs import read_table


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from ``<landing_folder>/<feed>`` into one output table.

    Spark checkpoints each micro-batch's file list before processing it and replays an unfinished batch on restart.
    Every job writes idempotently, so no rows are lost or duplicated.
    """

    table_name: ClassVar[str]

    def __init__(
        self,
        spark: SparkSession,
        landing_folder: str,
        output_folder: str,
        cities_table: str | None = None,
        files_per_batch: int | None = None,
    ):
        self.spark = apply_defaults(spark)
        self.landing_folder = str(landing_folder).rstrip("/")
        self.warehouse = Warehouse(spark, output_folder)
        self.table_path = self.warehouse.path(self.table_name)
        self.cities_table = cities_table
        self.files_per_batch = files_per_batch

    def landing(self, feed: str) -> str:
        return f"{self.landing_folder}/{feed}"

    def feed(self, name: str) -> DataFrame:
        """Read an input table as a stream using its declared schema. NaN and infinities become null."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name]).option(
            "recursiveFileLookup", "true"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return nullify_non_finite(reader.parquet(self.landing(name)))

    def cities(self) -> DataFrame:
        """Read the cities lookup table, for jobs that need city names or time zones."""
        if self.cities_table is None:
            raise ValueError(f"The {self.table_name} stream needs the cities table.")
        return read_table(self.spark, "cities", self.cities_table)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. '5 minutes'), or with ``availableNow`` if omitted."""
        checkpoint_path = self.warehouse.path(f"checkpoints/{self.table_name}")
        writer = self._with_sink(
            self.rows().writeStream.option("checkpointLocation", checkpoint_path)
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self) -> None:
        """Process all files that have arrived since the last run, blocking until done."""
        self.start().awaitTermination()

    @abstractmethod
    def rows(self) -> DataFrame:
        """Build the streaming DataFrame to write to the sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current contents of the output table."""

    @abstractmethod
    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink on ``writer``."""


class AppendingStreamJob(StreamJob):
    """An append-only job whose rows are final once emitted. Spark's file sink commits each batch exactly once."""

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.rows().schema.toDDL()).parquet(
            self.table_path
        )

    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", self.table_path)


class MergingStreamJob(StreamJob):
    """A job that upserts each micro-batch into a keyed table configured by ``keys``, ``order`` and ``day_of``.

    All state is held in the table, so no watermark is needed, late rows are never dropped, and there is no state store
    growth.
    """

    keys: ClassVar[tuple[str, ...]] = KEY_COLUMNS
    order: ClassVar[tuple[str, ...]] = ()
    day_of: ClassVar[str | None] = "event_time"

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.table_path, self.keys, self.order, self.day_of
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch from ``rows`` into the table."""
        self.table.upsert(batch)

    def result(self) -> DataFrame:
        return self.table.read()

    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self.merge)
