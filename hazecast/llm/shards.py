"""Binary shard files that tasks read and write directly, for formats that Spark has no writer for.

Each task attempt writes to its own hidden temporary file, then renames it to a name derived only from the partition
id. Failed or retried attempts therefore leave no partial or duplicate shards. The manifest is written last, so a
folder without one is incomplete. Any file system that PyArrow supports can be used.
"""

import uuid
from collections.abc import Callable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.llm.text import map_batches
from hazecast.sinks.files import Folder, task_file_system

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file string, items long, items_before long"
_BUFFER_BYTES = 1 << 20


def write_shards(
    df: DataFrame,
    folder: str,
    suffix: str,
    write_fn: Callable[[Iterator[pa.RecordBatch], BinaryIO], int],
) -> None:
    """Write one shard per non-empty partition. ``write_fn`` writes the contents and returns the item count."""
    target = Folder(df.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty.")
    target_uri = target.address

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next((batch for batch in batches if batch.num_rows), None)
        if first_batch is None:
            return
        fs, path = task_file_system(target_uri)
        file_name = f"part-{TaskContext.get().partitionId():08d}{suffix}"
        temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
        fs.create_dir(path)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as sink:
            item_count = write_fn(chain([first_batch], batches), sink)
        fs.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch({"file": [file_name], "items": [item_count]})

    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = map_batches(df, write_partition, "file string, items long")
    manifest = files.withColumn(
        "items_before", F.coalesce(F.sum("items").over(preceding_files), F.lit(0))
    )
    manifest.write.json(target.child(_MANIFEST))


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's ``path``, ``items`` and ``items_before`` from the manifest of a completed folder."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).json(f"{folder}/{_MANIFEST}")
    path = F.concat_ws("/", F.lit(Folder(spark, folder).address), "file")
    return manifest.select(path.alias("path"), "items", "items_before")


def repartition_by_file(files: DataFrame) -> DataFrame:
    return files.repartitionByRange(max(1, files.count()), "path")


def open_shard(path: str) -> pa.NativeFile:
    fs, resolved_path = task_file_system(path)
    return fs.open_input_file(resolved_path)
