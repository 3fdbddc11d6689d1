"""Atomic commits. Data is written to a new folder, then made visible by publishing a small versioned manifest."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from hazecast.sinks.files import Folder

Manifest = dict[str, Any]

_MANIFEST_DIR = "_versions"


class VersionLog:
    """A log of versioned manifests for one table, document set or model. Assumes a single writer at a time.

    A run that fails before ``publish`` leaves only an orphaned folder. Earlier versions stay readable, so readers are
    isolated from concurrent writes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def latest_version(self) -> int:
        """Return the latest version, or 0 if there is none. Uses exponential search, as versions are contiguous."""
        upper_bound = 1
        while not self._is_absent(upper_bound):
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound), True, upper_bound // 2 + 1, key=self._is_absent
        )
        return first_missing - 1

    def read(self, version: int) -> Manifest:
        return json.loads(self.folder.read_text(self._name(version)))

    def latest(self) -> tuple[int, Manifest]:
        """Return the latest version and its manifest, or ``(0, {})`` if nothing has been published."""
        version = self.latest_version()
        return version, self.read(version) if version else {}

    def publish(self, version: int, manifest: Manifest) -> None:
        self.folder.create_text(
            self._name(version), json.dumps(manifest, indent=2, sort_keys=True)
        )

    @staticmethod
    def new_data_folder() -> str:
        """Generate a unique data folder path, relative to the root."""
        return f"data/{uuid.uuid4().hex}"

    def _is_absent(self, version: int) -> bool:
        return not self.folder.has(self._name(version))

    @staticmethod
    def _name(version: int) -> str:
        return f"{_MANIFEST_DIR}/{version:08d}.json"
