"""Vectorized text processing on Arrow batches, using flat NumPy arrays to avoid per-character and per-word loops."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 18
ROW_BYTES = 128
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# The first four Unicode planes contain all letters and digits.
_ALPHABET_END = 0x40000


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB regardless of text length, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, "4m")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func``, which returns a dict of output columns, to each chunk of ``df``."""
    return map_batches(
        df,
        lambda batches: (
            pa.record_batch(func(chunk)) for chunk in iter_chunks(batches)
        ),
        schema,
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole rows with at most ``max_bytes`` of ``text``, not counting each chunk's first row."""
    for batch in batches:
        if batch.num_rows:
            row_sizes = (
                pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
                + ROW_BYTES
            )
            split_indices = (
                np.flatnonzero(np.diff(np.cumsum(row_sizes) // max_bytes)) + 1
            )
            yield from (
                batch.slice(start, end - start)
                for start, end in pairwise([0, *split_indices, batch.num_rows])
            )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive slices to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the slice that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_utf8_bytes(
    texts: pa.Array, ending: bytes = b"\n"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of all texts, each terminated by ``ending``. Nulls count as empty."""
    parts = [
        (text or b"") + ending for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return np.frombuffer(b"".join(parts), np.uint8), lengths_to_offsets(
        [len(part) for part in parts]
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of all texts, each padded with a space on both sides. Nulls count as empty."""
    parts = [
        f" {(text or b'').decode(errors='replace')} "
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return np.frombuffer("".join(parts).encode("utf-32-le"), "<u4"), lengths_to_offsets(
        [len(part) for part in parts]
    )


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def dictionary_encode_slices(
    data: np.ndarray, offsets: np.ndarray
) -> pa.DictionaryArray:
    """Dictionary-encode consecutive slices of ``data``. Slices share an index if and only if they are equal."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def folding_table(categories: str) -> np.ndarray:
    """Build a lookup table that lowercases code points in the given major Unicode ``categories``.

    All other code points map to 0. Index the table with ``mode='clip'``.
    """
    chars = map(chr, range(_ALPHABET_END))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else 0
        for char in chars
    )
    return np.fromiter(folded, np.uint32, _ALPHABET_END)
