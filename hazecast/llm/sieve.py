"""A blocked Bloom filter stored as a table of 64-bit slots, built by aggregation and probed with a broadcast join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BYTES = 16
# Offsets of the 6-bit hash fields. Each field selects one bit in the hash's slot.
FIELD_SHIFTS = (40, 46, 52, 58)


def build_bloom_filter(df: DataFrame, hashes: Column, num_slots: int) -> DataFrame:
    """Build a Bloom filter of at most ``num_slots`` (``slot``, ``bits``) rows from well-mixed 64-bit ``hashes``."""
    return df.groupBy(F.pmod(hashes, F.lit(num_slots)).alias("slot")).agg(
        F.bit_or(_bit_mask(hashes)).alias("bits")
    )


def with_bloom_match(
    df: DataFrame,
    output_col: str,
    hashes: Column,
    bloom_filter: DataFrame,
    num_slots: int,
) -> DataFrame:
    """Add a boolean ``output_col`` that is true for every hash in ``bloom_filter``, with occasional false positives."""
    broadcast_filter = F.broadcast(
        bloom_filter.select(F.struct("slot", "bits").alias(output_col))
    )
    mask = _bit_mask(hashes)
    probed = df.join(
        broadcast_filter,
        F.pmod(hashes, F.lit(num_slots)) == F.col(output_col)["slot"],
        "left",
    )
    return probed.withColumn(
        output_col, F.col(output_col)["bits"].bitwiseAND(mask).eqNullSafe(mask)
    )


def _bit_mask(hashes: Column) -> Column:
    bit_positions = (
        F.shiftright(hashes, shift).bitwiseAND(63).cast("int") for shift in FIELD_SHIFTS
    )
    return reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ),
    )
