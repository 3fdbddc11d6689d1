"""Parquet tables with upserts and idempotent appends."""

from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazecast.functions.clock import utc_date
from hazecast.operators.frames import create_empty_df, union_all, add_missing_columns
from hazecast.operators.merging import upsert_columns
from hazecast.operators.ranking import keep_last
from hazecast.schemas import KEY_COLUMNS
from hazecast.session import apply_defaults, cached, run_concurrently, table_buckets
from hazecast.sinks.versions import Manifest, VersionLog

_PARTITION_COLUMN = "part"
_SINGLE_PARTITION = "all"
_UNDATED_PARTITION = "undated"
# Clamp partition dates to this range so that sentinel timestamps (e.g. year 1 or 9999) can't overflow date arithmetic.
_MIN_DATE = date(1900, 1, 1)
_MAX_DATE = date(2999, 12, 31)


def _get_partition_day(part: str) -> str:
    """Extract the day from a partition name of the form ``<day>`` or ``<day>_<bucket>``."""
    return part.partition("_")[0]


def _parse_partition_dates(partitions: Iterable[str]) -> list[date]:
    return sorted(
        map(
            date.fromisoformat,
            set(map(_get_partition_day, partitions))
            - {_SINGLE_PARTITION, _UNDATED_PARTITION},
        )
    )


class _PartitionedTable:
    """Base class for Parquet tables whose partition folders and schema are tracked in a manifest."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = apply_defaults(spark)
        self.log = VersionLog(spark, path)

    @property
    def version(self) -> int:
        """The current table version, equal to the number of committed writes."""
        return self.log.latest_version()

    def exists(self) -> bool:
        return self.version > 0

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes don't affect the result."""
        manifest = self._manifest()
        return self._scan(manifest, manifest["parts"])

    def live_folders(self) -> list[str]:
        """List the folders the current version references. A retention policy may expire all others under ``data``."""
        return [
            self.log.folder.child(folder)
            for folder in self._manifest()["parts"].values()
        ]

    def _manifest(self) -> Manifest:
        version, manifest = self.log.latest()
        if not version:
            raise FileNotFoundError(
                f"No table has been written to {self.log.folder.path}."
            )
        return manifest

    def _scan(self, manifest: Manifest, partitions: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        paths = [
            self.log.folder.child(manifest["parts"][part])
            for part in set(partitions)
            if part in manifest["parts"]
        ]
        return (
            self.spark.read.schema(schema).parquet(*sorted(paths))
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _publish(
        self,
        version: int,
        schema: StructType,
        partitions: dict[str, str],
        **layout: int,
    ) -> None:
        self.log.publish(
            version,
            {"schema": schema.toNullable().jsonValue(), "parts": partitions, **layout},
        )


class KeyedTable(_PartitionedTable):
    """A table with one row per key, partitioned by UTC day and by a hash of the first key column.

    A write rewrites only the affected partitions. The number of hash buckets is fixed by
    ``spark.hazecast.tableBuckets`` when the table is first written.

    Args:
        keys: The primary key columns, which must not be null.
        order: Ordering columns for deduplication. The row with the greatest values is kept for each key, regardless
            of batch arrival order. If empty, incoming rows always overwrite existing ones, and keys must be unique
            within a batch.
        day_of: The timestamp column that determines the partition day; it must be the same for all rows of a key.
            ``None`` disables date partitioning, which suits tables where nearly all rows change in every run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = KEY_COLUMNS,
        order: Sequence[str] = (),
        day_of: str | None = "event_time",
    ):
        super().__init__(spark, path)
        self.keys = tuple(keys)
        self.order = tuple(order)
        self.day_of = day_of

    def read_days(self, days: Iterable[date], margin: int = 0) -> DataFrame:
        """Read the given UTC days plus ``margin`` days on each side. Other partitions are pruned before file listing."""
        target_days = {
            (day + timedelta(offset)).isoformat()
            for day in days
            for offset in range(-margin, margin + 1)
        }
        manifest = self._manifest()
        return self._scan(
            manifest,
            (
                part
                for part in manifest["parts"]
                if _get_partition_day(part) in target_days
            ),
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` map to."""
        return self._scan(self._manifest(), self._parts_of(df))

    def days(self) -> list[date]:
        """Return the UTC days that contain data."""
        return _parse_partition_dates(self._manifest()["parts"])

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the UTC partition days that the rows of ``df`` map to."""
        return _parse_partition_dates(self._parts_of(df))

    def read_keys(
        self, keys_df: DataFrame, within: Iterable[date] | None = None
    ) -> DataFrame:
        """Read rows whose keys are in ``keys_df``, adding any of its columns they lack. For ``within``, see ``upsert``."""
        existing_df = add_missing_columns(
            self._scan(self._manifest(), self._parts_of(keys_df, within)), like=keys_df
        )
        return existing_df.join(
            keys_df.selectExpr(*self.keys), list(self.keys), "left_semi"
        )

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table from ``df``, unless it already exists."""
        if not self.exists():
            self.upsert(df)

    def upsert(self, batch: DataFrame, within: Iterable[date] | None = None) -> None:
        """Insert new keys and overwrite whole rows for existing ones. New columns are added; an empty batch is ignored.

        The batch is cached while its partitions are determined. To skip this, a caller that has already materialized
        the batch can pass the days it covers as ``within``.
        """
        incoming_df = keep_last(batch, self.keys, self.order) if self.order else batch
        if not self.exists():
            self._publish(
                1,
                incoming_df.schema,
                self._write(self._balanced(incoming_df)),
                buckets=self._buckets,
            )
            return
        with cached(batch) if within is None else nullcontext():
            self._rewrite(
                self._parts_of(batch, within),
                lambda existing_df: self._replaced(existing_df, incoming_df),
            )

    def upsert_fields(self, batch: DataFrame) -> None:
        """Upsert a batch with unique keys, preserving the stored values of columns missing from the batch."""
        if self.exists():
            self._rewrite(
                self._parts_of(batch),
                lambda df: self._balanced(upsert_columns(df, batch, self.keys)),
            )
        else:
            self.upsert(batch)

    def load(
        self, batch: DataFrame, rejected_table: "AppendTable", batch_name: str
    ) -> None:
        """Upsert a raw feed batch, routing rows with any null key column to ``rejected_table``."""
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in self.keys)
        run_concurrently(
            self.spark,
            lambda: self.upsert(batch.filter(keys_not_null)),
            lambda: rejected_table.append(
                batch.filter(f"NOT ({keys_not_null})"), batch_name
            ),
        )

    def _rewrite(
        self, partitions: Sequence[str], merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite ``partitions`` by applying ``merge_fn``, which must return rows partitioned and sorted for writing."""
        if not partitions:
            return
        version, manifest = self.log.latest()
        merged_df = merge_fn(self._scan(manifest, partitions))
        new_paths = self._write(merged_df)
        if unmerged_partitions := sorted(new_paths.keys() - partitions):
            raise ValueError(
                f"The batch has rows in days that were not merged: {unmerged_partitions}."
            )
        self._publish(
            version + 1,
            merged_df.drop(_PARTITION_COLUMN).schema,
            manifest["parts"] | new_paths,
            buckets=self._buckets,
        )

    def _replaced(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Merge by key, sharing one shuffle and sort with the write. Keys are unique on each side, so none is skewed."""
        combined_df = union_all(
            [existing_df, incoming_df.selectExpr("*", "true AS _incoming")]
        ).selectExpr("*", self._part_name())
        repartitioned_df = combined_df.repartitionByRange(_PARTITION_COLUMN, *self.keys)
        return keep_last(
            repartitioned_df,
            [_PARTITION_COLUMN, *self.keys],
            self.order or ["_incoming"],
        ).drop("_incoming")

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort rows for writing, splitting large days across tasks and coalescing small ones."""
        rebalanced_df = df.selectExpr("*", self._part_name()).hint(
            "rebalance", *([_PARTITION_COLUMN] if self.day_of else self.keys)
        )
        return rebalanced_df.sortWithinPartitions(_PARTITION_COLUMN, *self.keys)

    @cached_property
    def _buckets(self) -> int:
        version, manifest = self.log.latest()
        return manifest.get("buckets", 1) if version else table_buckets(self.spark)

    def _part_name(self) -> str:
        partition_expr = f"'{_SINGLE_PARTITION}'"
        if self.day_of:
            day_expr = f"least(greatest({utc_date(self.day_of)}, DATE '{_MIN_DATE}'), DATE '{_MAX_DATE}')"
            partition_expr = (
                f"if({self.day_of} IS NULL, '{_UNDATED_PARTITION}', string({day_expr}))"
            )
        if self._buckets > 1:
            partition_expr = f"concat({partition_expr}, '_', pmod(xxhash64(string({self.keys[0]})), {self._buckets}))"
        return f"{partition_expr} AS {_PARTITION_COLUMN}"

    def _parts_of(
        self, df: DataFrame, within: Iterable[date] | None = None
    ) -> list[str]:
        """Return the partition names for ``df``. Only one per day and bucket is collected, regardless of row count."""
        if within is not None and self._buckets == 1:
            return [day.isoformat() for day in within]
        return [
            row[_PARTITION_COLUMN]
            for row in df.selectExpr(self._part_name()).distinct().collect()
        ]

    def _write(self, partitioned_df: DataFrame) -> dict[str, str]:
        """Write to a new folder and return a mapping of partition names to relative paths."""
        folder = self.log.new_data_folder()
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            self.log.folder.child(folder)
        )
        partition_folders = (
            name
            for name in self.log.folder.names(folder)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        )
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in partition_folders
        }


class AppendTable(_PartitionedTable):
    """A table that stores each appended batch as a named partition."""

    def append(self, batch: DataFrame, batch_name: str) -> None:
        """Append ``batch`` unless ``batch_name`` already exists, so that reruns are idempotent."""
        if batch_name not in self.log.latest()[1].get("parts", {}):
            self.put(batch, batch_name)

    def put(self, batch: DataFrame, batch_name: str) -> None:
        """Write ``batch``, overwriting any existing batch with the same name."""
        version, manifest = self.log.latest()
        if version:
            batch = self._scan(manifest, []).unionByName(
                batch, allowMissingColumns=True
            )
        folder = self.log.new_data_folder()
        batch.write.parquet(self.log.folder.child(folder))
        self._publish(
            version + 1, batch.schema, manifest.get("parts", {}) | {batch_name: folder}
        )
