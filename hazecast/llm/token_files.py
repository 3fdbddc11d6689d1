"""Read and write a tokenized corpus as a single stream of token IDs in Simple-8b files.

The stream is the concatenation of the files in name order. Each file is a sequence of little-endian frames, and each
frame contains complete documents:

    header          magic, body CRC-32, body size in bytes, counts of token IDs, documents, block offsets, words and
                    escapes, then bytes per escape
    words           uint64: packed token IDs
    documents       int64 document IDs, then int64 lengths
    block offsets   uint32 offsets into the words, then uint32 offsets into the escapes
    escapes         uint16 or uint32
    null flags      one byte per document: 1 if its ID is null
"""

import os
import struct
import zlib
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm import simple8b
from hazecast.llm.shards import (
    list_shards,
    repartition_by_file,
    open_shard,
    write_shards,
)
from hazecast.llm.staging import BroadcastValue
from hazecast.llm.text import list_array, map_batches, lengths_to_offsets
from hazecast.llm.tokenizing import BatchEncoder, Vocabulary

_MAGIC = b"S8B1"
_HEADER = "<4sI7Q"
_HEADER_BYTES = struct.calcsize(_HEADER)
_WINDOW_BYTES = 20 << 20
_STREAM_END = (1 << 63) - 1


class _Frame(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    packed: simple8b.PackedBlocks


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, eos_token_id: int = 0
) -> None:
    """Tokenize each document, append ``eos_token_id``, and write the IDs to a new folder in ascending ``doc_id`` order.

    Texts are not truncated, and a null or empty text produces only the EOS token. Duplicate rows are kept. Rows with
    the same ``doc_id`` are ordered by text hash, and null IDs sort last. Empty input produces a manifest with no files.
    ``tokenizer_file`` only needs to be accessible from the driver. One file is written per shuffle partition, and each
    task buffers about 20 MB of text at a time.
    """
    vocabulary = BroadcastValue(documents.sparkSession, Vocabulary.read(tokenizer_file))

    def write_partition(batches: Iterator[pa.RecordBatch], sink: BinaryIO) -> int:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = BatchEncoder(vocabulary.value)
        tokens_written = 0
        for table in _buffer_batches(batches):
            for frame in _encode_frames(table, encoder, eos_token_id):
                sink.write(_serialize_frame(frame))
                tokens_written += int(frame.lengths.sum())
            pa.default_memory_pool().release_unused()
        return tokens_written

    keyed_df = documents.select(
        F.col("doc_id").cast("long"),
        "text",
        F.xxhash64("text").alias("body"),
        F.spark_partition_id().alias("origin"),
    )
    # Include the source partition ID so that heavily duplicated rows can be split across range partitions.
    sort_keys = (F.asc_nulls_last("doc_id"), "body", "origin")
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_shards(
        sorted_df.select("doc_id", F.make_valid_utf8("text").alias("text")),
        folder,
        ".s8b",
        write_partition,
    )


def read_token_files(
    spark: SparkSession,
    folder: str,
    start: int = 0,
    end: int = _STREAM_END,
    with_ids: bool = True,
) -> DataFrame:
    """Read the documents whose starting token offset is in ``[start, end)``. Reads all documents by default.

    Returns ``doc_id``, ``start`` (token offset in the stream), ``n_tokens`` (including EOS), ``ids_crc32`` (checksum of
    the decoded IDs as little-endian uint32) and, if ``with_ids`` is set, ``ids``. Only the required files are opened,
    frames read and blocks decoded. A corrupt or truncated file raises an error.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            for position, frame in _read_frames(file, start, end):
                yield from _decode_documents(frame, position, start, end, with_ids)

    file_start = F.col("items_before")
    files_df = list_shards(spark, folder).filter(
        (file_start < end) & (file_start + F.col("items") > start)
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<long>" if with_ids else ""
    )
    return map_batches(repartition_by_file(files_df), read_partition, schema)


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _WINDOW_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _encode_frames(
    table: pa.Table, encoder: BatchEncoder, eos_token_id: int
) -> Iterator[_Frame]:
    doc_ids = table["doc_id"].combine_chunks()
    for ids, offsets in encoder.encode(table["text"]):
        lengths = np.diff(offsets) + 1
        yield _Frame(
            doc_ids[: len(lengths)],
            lengths,
            simple8b.encode(np.insert(ids, offsets[1:], eos_token_id)),
        )
        doc_ids = doc_ids[len(lengths) :]


def _serialize_frame(frame: _Frame) -> bytes:
    words, escapes, word_offsets, escape_offsets = frame.packed
    escape_bytes = 2 if escapes.max(initial=0) < 1 << 16 else 4
    sections = (
        words.astype("<u8"),
        frame.doc_ids.fill_null(0).to_numpy().astype("<i8"),
        frame.lengths.astype("<i8"),
        word_offsets.astype("<u4"),
        escape_offsets.astype("<u4"),
        escapes.astype(f"<u{escape_bytes}"),
        frame.doc_ids.is_null().to_numpy(zero_copy_only=False),
    )
    body = b"".join(section.tobytes() for section in sections)
    counts = (
        frame.lengths.sum(),
        len(frame.lengths),
        len(word_offsets),
        len(words),
        len(escapes),
        escape_bytes,
    )
    return struct.pack(_HEADER, _MAGIC, zlib.crc32(body), len(body), *counts) + body


def _read_frames(file: dict, start: int, end: int) -> Iterator[tuple[int, _Frame]]:
    """Yield ``(stream position, frame)`` for each frame in the file that overlaps ``[start, end)``."""
    position = file["items_before"]
    end = min(end, position + file["items"])
    with open_shard(file["path"]) as source:
        while position < end:
            header = source.read(_HEADER_BYTES).rjust(_HEADER_BYTES)
            magic, checksum, body_size, n_ids, *counts = struct.unpack(_HEADER, header)
            if magic != _MAGIC:
                raise ValueError(
                    f"{file['path']} is damaged: no frame begins at id {position}."
                )
            if position + n_ids <= start:
                source.seek(body_size, os.SEEK_CUR)
            elif zlib.crc32(body := source.read(body_size)) == checksum:
                yield position, _parse_body(body, *counts)
            else:
                raise ValueError(
                    f"{file['path']} is damaged: the frame at id {position} fails its checksum."
                )
            position += n_ids


def _parse_body(
    body: bytes,
    n_docs: int,
    n_offsets: int,
    n_words: int,
    n_escapes: int,
    escape_bytes: int,
) -> _Frame:
    layout = [
        ("words", "<u8", (n_words,)),
        ("doc_ids", "<i8", (n_docs,)),
        ("lengths", "<i8", (n_docs,)),
        ("word_offsets", "<u4", (n_offsets,)),
        ("escape_offsets", "<u4", (n_offsets,)),
        ("escapes", f"<u{escape_bytes}", (n_escapes,)),
        ("unnamed", "?", (n_docs,)),
    ]
    (sections,) = np.frombuffer(body, layout)
    packed = simple8b.PackedBlocks(
        *(sections[name] for name in simple8b.PackedBlocks._fields)
    )
    return _Frame(
        pa.array(sections["doc_ids"], mask=sections["unnamed"]),
        sections["lengths"],
        packed,
    )


def _decode_documents(
    frame: _Frame, position: int, start: int, end: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    offsets = lengths_to_offsets(frame.lengths)
    low, high = np.searchsorted(offsets[:-1], [start - position, end - position])
    if low < high:
        first_block = offsets[low] // simple8b.IDS_PER_BLOCK
        end_block = -(-offsets[high] // simple8b.IDS_PER_BLOCK)
        ids = simple8b.decode(frame.packed, first_block, end_block).astype(
            "<u4", copy=False
        )
        bounds = offsets[low : high + 1] - first_block * simple8b.IDS_PER_BLOCK
        columns = {
            "doc_id": frame.doc_ids[low:high],
            "start": position + offsets[low:high],
            "n_tokens": np.diff(bounds),
            "ids_crc32": [
                zlib.crc32(ids[doc_start:doc_end])
                for doc_start, doc_end in pairwise(bounds.tolist())
            ],
        }
        yield pa.record_batch(
            columns
            | ({"ids": list_array(ids.astype(np.int64), bounds)} if with_ids else {})
        )
