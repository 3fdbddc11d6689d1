"""File operations for tables, built on the Hadoop FileSystem API to support any of the cluster's file systems."""

import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def task_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``path`` to a PyArrow file system and path for Python tasks, which can't access the Hadoop API."""
    local_match = re.fullmatch(r"(?:file:(?://)?)?(/.*)", path)
    return (
        (fs.LocalFileSystem(), local_match[1])
        if local_match
        else fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
    )


class Folder:
    """A directory that may not exist yet. Its contents are never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def address(self) -> str:
        """The fully qualified path, including its scheme, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def has(self, name: str = "") -> bool:
        return self._file_system.exists(self._hadoop_path(self.child(name)))

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory. HDFS rejects lookups under a regular file."""
        return (
            self.has()
            and self._file_system.getFileStatus(
                self._hadoop_path(self.path)
            ).isDirectory()
        )

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in ``subfolder``, or an empty list if it doesn't exist."""
        if not self.has(subfolder):
            return []
        entries = self._file_system.listStatus(self._hadoop_path(self.child(subfolder)))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a staging file and renaming it."""
        staging_name = self.new_draft()
        stream = self._file_system.create(
            self._hadoop_path(self.child(staging_name)), False
        )
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.release(staging_name, name)

    @staticmethod
    def new_draft() -> str:
        """Return a unique staging name that Spark's readers ignore."""
        return f"_draft-{uuid.uuid4().hex}"

    def release(self, staging_name: str, name: str) -> None:
        """Commit staged output by renaming it to ``name``, which must not already exist."""
        target = self._hadoop_path(self.child(name))
        if not self._file_system.exists(target.getParent()):
            self._file_system.mkdirs(target.getParent())
        if self.has(name) or not self._file_system.rename(
            self._hadoop_path(self.child(staging_name)), target
        ):
            raise FileExistsError(
                f"Another writer has already created {self.child(name)}."
            )
