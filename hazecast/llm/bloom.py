"""A size-bounded Bloom filter that lets tasks discard most non-matching values before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import functions as F

from hazecast.llm.sieve import FIELD_SHIFTS, build_bloom_filter
from hazecast.llm.staging import Staged

_SLOTS_PER_VALUE = 8
_MAX_SLOTS = 1 << 22


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter capped at 32 MB. False positives rise beyond a few million values; false negatives never occur."""

    slots: np.ndarray

    @classmethod
    def of(cls, table: Staged, column: str) -> "BloomFilter":
        """Build a filter from a column of uniformly distributed 64-bit hashes."""
        n_slots = min(_MAX_SLOTS, 1 << (_SLOTS_PER_VALUE * table.rows).bit_length())
        slot_indices, bitmasks = (
            values.to_numpy()
            for values in build_bloom_filter(
                table.frame, F.col(column), n_slots
            ).toArrow()
        )
        slots = np.zeros(n_slots, np.int64)
        slots[slot_indices] = bitmasks
        return cls(slots)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        bitmasks = self.slots.take(hashes & (len(self.slots) - 1))
        indices = np.flatnonzero(bitmasks)
        for shift in FIELD_SHIFTS:
            indices = indices[
                bitmasks[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices
