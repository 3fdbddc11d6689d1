"""Session defaults, shared scratch space, and DataFrame checkpointing and caching helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

GROUP_ROWS_SETTING = "spark.hazecast.maxGroupRows"
DEFAULT_GROUP_ROWS = 20_000
BROADCAST_ROWS_SETTING = "spark.hazecast.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 250_000
BROADCAST_ROW_BYTES = 128
TABLE_BUCKETS_SETTING = "spark.hazecast.tableBuckets"
CORES_PER_BUCKET = 32

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Clean up this run's unreferenced checkpoints so they don't accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams and training loops repeat the same plans. One class loader and a larger cache let them reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

RUNTIME_DEFAULTS = {
    # Split skewed partitions in joins on city_id even when the next step could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Preserve parallelism for small shuffles, which still feed expensive steps such as writing one file per day.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # The JVM never JIT-compiles longer methods, so very wide stages run faster without whole-stage code generation.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Unlike INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing a few months of daily partitions doesn't need a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def build_session(
    app_name: str = "hazecast", settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session for the CLI. The master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the ``RUNTIME_DEFAULTS`` that are not already set on the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a city is split across multiple tasks."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the row count above which a derived lookup is shuffled instead of broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def table_buckets(spark: SparkSession) -> int:
    """Return the number of buckets per day for a new keyed table. The default scales with cluster size."""
    default_buckets = 1 + spark.sparkContext.defaultParallelism // CORES_PER_BUCKET
    return int(spark.conf.get(TABLE_BUCKETS_SETTING, str(default_buckets)))


def _get_session_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. ``spark.checkpoint.dir`` is required outside local mode."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if configured_dir is None and not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hazecast-"))
    return configured_dir or context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path in shared storage."""
    return (
        f"{_get_session_folder(spark).rstrip('/')}/hazecast/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    _get_session_folder(frame.sparkSession)
    return frame.checkpoint()


def broadcast_if_small(frame: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint if ``rows``, an upper bound on the row count, is within the threshold. Assumes narrow rows."""
    return (
        frame.hint("broadcast")
        if rows <= max_broadcast_rows(frame.sparkSession)
        else frame
    )


def materialize_lookup(frame: DataFrame) -> DataFrame:
    """Checkpoint the small side of a join and add a broadcast hint if it is small enough. A wide row counts as several.

    Spark can't estimate the size of a derived DataFrame, and would shuffle the large side before runtime statistics
    became available.
    """
    checkpointed_df = materialize(frame)
    row_count, size_bytes = checkpointed_df.agg(
        F.count("*"), F.sum(estimate_row_bytes(checkpointed_df))
    ).first()
    return broadcast_if_small(
        checkpointed_df, max(row_count, (size_bytes or 0) // BROADCAST_ROW_BYTES)
    )


def estimate_row_bytes(frame: DataFrame) -> Column:
    """Estimate the in-memory size of each row of ``frame`` in bytes, including strings and arrays."""
    return sum(
        _estimate_value_bytes(
            F.col(f"`{field.name.replace('`', '``')}`"), field.dataType
        )
        for field in frame.schema
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        content_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        content_bytes = 8 * F.array_size(value)
    elif isinstance(data_type, ArrayType):
        content_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda total, item: total
            + _estimate_value_bytes(item, data_type.elementType),
        )
    else:
        return F.lit(8)
    return 16 + F.coalesce(content_bytes, F.lit(0))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the context. Lost blocks are recomputed from its lineage."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def ensure_min_partitions(scan_df: DataFrame) -> DataFrame:
    """Repartition a plain scan to the default parallelism if it has too few partitions. Larger scans are not shuffled."""
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(parallelism)
        if 2 * scan_df.rdd.getNumPartitions() <= parallelism
        else scan_df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
