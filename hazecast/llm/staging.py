"""Stage intermediate tables in shared storage and choose join strategies based on their measured size."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.sieve import SLOT_BYTES, build_bloom_filter, with_bloom_match
from hazecast.session import estimate_row_bytes, new_scratch_path

BROADCAST_BYTES_CONF_KEY = "spark.hazecast.llm.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20
DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, doc_id: long, body: long>"

# The Bloom filter's false positive rate is about 0.1% at the target load and about 17% at the maximum.
_TARGET_KEYS_PER_SLOT = 2
_MAX_KEYS_PER_SLOT = 16


@dataclass(frozen=True)
class Staged:
    """A materialized table with its row count and estimated in-memory size in bytes."""

    frame: DataFrame
    rows: int
    size: int

    @property
    def is_small(self) -> bool:
        return self.size <= self._broadcast_bytes

    @property
    def _broadcast_bytes(self) -> int:
        return int(
            self.frame.sparkSession.conf.get(
                BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES)
            )
        )

    def renamed(self, **new_names: str) -> "Staged":
        return Staged(self.frame.withColumnsRenamed(new_names), self.rows, self.size)

    def union(self, other: "Staged") -> "Staged":
        return Staged(
            self.frame.unionByName(other.frame),
            self.rows + other.rows,
            self.size + other.size,
        )

    def join_side(self) -> DataFrame:
        """Hint this table as a hash join's build side to avoid a sort. If small, broadcast it to avoid a shuffle."""
        return self.frame.hint("broadcast" if self.is_small else "shuffle_hash")

    def sift(self, df: DataFrame, key: str, among: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose ``key`` may be in this table's ``among`` column, and definite non-matches.

        Filtering only applies if the table is too large to broadcast but a selective Bloom filter of its keys is not.
        """
        num_slots = min(
            self.rows // _TARGET_KEYS_PER_SLOT + 1, self._broadcast_bytes // SLOT_BYTES
        )
        if self.is_small or self.rows > _MAX_KEYS_PER_SLOT * num_slots:
            return df, df.limit(0)
        match_col = unused_column_name(df, "passing")
        hashes = F.xxhash64(F.col(key).cast(self.frame.schema[among].dataType))
        probed = with_bloom_match(
            df,
            match_col,
            hashes,
            build_bloom_filter(self.frame, F.xxhash64(among), num_slots),
            num_slots,
        )
        return probed.filter(F.col(match_col)).drop(match_col), probed.filter(
            ~F.col(match_col)
        ).drop(match_col)


class BroadcastValue[Value]:
    """A broadcast object of bounded size. Its class is pickled by value, so executors don't need the library."""

    def __init__(self, spark: SparkSession, value: Value):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> Value:
        return cloudpickle.loads(self._pickled.value)

    def destroy(self) -> None:
        self._pickled.destroy()


def stage(df: DataFrame, label: str) -> Staged:
    """Materialize ``df`` under ``spark.checkpoint.dir`` to survive executor loss. It is deleted when Spark exits."""
    spark = df.sparkSession
    observation = Observation()
    folder = new_scratch_path(spark, label)
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    df.observe(
        observation,
        F.count("*").alias("rows"),
        F.sum(estimate_row_bytes(df)).alias("size"),
    ).write.parquet(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return Staged(
        spark.read.schema(df.schema).parquet(folder),
        observation.get["rows"],
        observation.get["size"] or 0,
    )


def skew_safe_join(
    df: DataFrame, lookup: Staged, on: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be heavily skewed on the join key, to ``lookup``, which has few rows per key.

    A small lookup table is broadcast. Otherwise ``df`` is salted by ``spread_by``, and each lookup row is replicated
    only for the salts that occur with its key. ``df`` is then read twice, so it should be cheap to compute. Inner joins
    prefilter ``df`` with a Bloom filter where possible.
    """
    if lookup.is_small:
        return df.join(lookup.join_side(), on, how)
    if how == "inner":
        df, _ = lookup.sift(df, on, among=on)
    salt_col = unused_column_name(df, "salt")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn(
        salt_col, F.pmod(F.xxhash64(spread_by), F.lit(4 * num_partitions))
    )
    replicated_lookup = salted.select(on, salt_col).distinct().join(lookup.frame, on)
    return salted.join(replicated_lookup, [on, salt_col], how).drop(salt_col)


def enrich_from_lookup(
    df: DataFrame,
    key: Column,
    lookup: Staged | DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``df`` to ``lookup`` on ``key`` and set the columns returned by ``build_columns``.

    ``build_columns`` receives the matching lookup row as a struct, or null if there is no match.

    A staged lookup is either broadcast or used to prefilter ``df``, so most unmatched rows are not shuffled. A plain
    DataFrame is joined to all rows using its own join hint.
    """
    key_col = unused_column_name(df, "key")
    lookup_col = unused_column_name(df, "facts")
    # Compute the join key up front to avoid shuffling text that is only needed to derive it.
    keyed = df.withColumn(key_col, key)
    unmatched = keyed.limit(0)
    if isinstance(lookup, Staged):
        keyed, unmatched = lookup.sift(keyed, key_col, among="key")
        lookup = lookup.join_side()
    joined = keyed.join(
        lookup.select(F.struct("*").alias(lookup_col)),
        F.col(key_col) == F.col(lookup_col)["key"],
        "left",
    )
    return (
        joined.union(unmatched.withColumn(lookup_col, F.lit(None)))
        .withColumns(build_columns(F.col(lookup_col)))
        .drop(key_col, lookup_col)
    )


def document_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. It sorts by id, nulls last."""
    return F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text")).cast(
        DOCUMENT_KEY_TYPE
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
