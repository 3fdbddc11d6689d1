"""Versioned JSON, CSV and Markdown output. A new version replaces the previous one only once it is fully written."""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hazecast.session import run_concurrently
from hazecast.sinks.files import Folder, task_file_system
from hazecast.sinks.versions import VersionLog

Writer = Callable[[str], None]

REPORT_SHARDS = 256

_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
JSON_OPTIONS = {"ignoreNullFields": "false", **_TIME_OPTIONS}
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_TIME_OPTIONS,
}


def json_lines_writer(documents: DataFrame) -> Writer:
    """Return a JSON Lines writer that outputs one document per row, with explicit nulls."""
    return lambda path: documents.write.options(**JSON_OPTIONS).json(path)


def csv_writer(df: DataFrame) -> Writer:
    """Return a writer that outputs CSV files with a header, preserving the row order of ``df``."""
    return lambda path: df.write.options(**CSV_OPTIONS).csv(path)


def report_relative_path(key: int) -> str:
    """Return a report's sharded path relative to its dataset directory, such as ``007/263.md``."""
    return f"{key % REPORT_SHARDS:03d}/{key}.md"


def markdown_writer(
    documents: DataFrame, key: str, text_column: str = "report"
) -> Writer:
    """Return a writer that outputs one Markdown file per row, at the ``report_relative_path`` of its key.

    Tasks write the files directly, because Spark would sequentially commit one directory per row. A retried task
    overwrites its own files, and none is visible until the version is published.
    """

    def write_partition(
        output_uri: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        file_system, output_dir = task_file_system(output_uri)
        for row in (row for batch in batches for row in batch.to_pylist()):
            file_path = f"{output_dir}/{report_relative_path(row[key])}"
            file_system.create_dir(file_path.rpartition("/")[0])
            with file_system.open_output_stream(file_path) as sink:
                sink.write(f"{row[text_column]}\n".encode())
        return iter(())

    def write_reports(path: str) -> None:
        partition_writer = partial(
            write_partition, Folder(documents.sparkSession, path).address
        )
        documents.select(key, text_column).mapInArrow(
            partition_writer, "written int"
        ).write.format("noop").mode("append").save()

    return write_reports


class DocumentFolder:
    """A versioned directory of named datasets that are replaced together atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = VersionLog(spark, path)

    def publish(self, **writers: Writer) -> None:
        """Write each named dataset under a new data directory, then commit it as the current version."""
        version, _ = self.log.latest()
        data_dir = self.log.new_data_folder()
        dataset_paths = {name: f"{data_dir}/{name}" for name in writers}
        run_concurrently(
            self.spark,
            *(
                partial(writers[name], self.log.folder.child(dataset_paths[name]))
                for name in dataset_paths
            ),
        )
        self.log.publish(version + 1, {"parts": dataset_paths})

    def update_json(self, name: str, documents: DataFrame, key: str) -> None:
        """Upsert ``documents`` into a JSON dataset by ``key`` and publish the result as a new version."""
        if self.log.latest_version():
            unchanged_df = self.read_json(name, like=documents).join(
                documents.select(key), key, "left_anti"
            )
            documents = documents.unionByName(unchanged_df)
        self.publish(**{name: json_lines_writer(documents)})

    def location(self, name: str) -> str:
        """Return the directory that holds the current version of a dataset."""
        version, manifest = self.log.latest()
        if not version:
            raise FileNotFoundError(
                f"Nothing has been published in {self.log.folder.path}."
            )
        return self.log.folder.child(manifest["parts"][name])

    def read_json(self, name: str, like: DataFrame) -> DataFrame:
        """Read a JSON dataset using the schema of ``like``, the DataFrame it was written from."""
        return (
            self.spark.read.schema(like.schema)
            .options(**JSON_OPTIONS)
            .json(self.location(name), mode="FAILFAST")
        )
