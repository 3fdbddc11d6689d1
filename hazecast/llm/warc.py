"""Read and write WARC archives with payload deduplication, and resolve their revisit records."""

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hazecast.llm.shards import repartition_by_file, open_shard, write_shards
from hazecast.llm.staging import skew_safe_join, stage, enrich_from_lookup
from hazecast.llm.text import map_batches
from hazecast.llm.warc_records import (
    format_record,
    format_http_headers,
    parse_records,
    extract_payload,
    escape_uri,
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:invalid"
_GZIP_LEVEL = 3
_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 1024
_RECORD = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "captured_at": pa.string(),
        "declared_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    payload: str = "html",
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    dates: str | None = None,
) -> None:
    """Write one record per page to ``.warc.gz`` files in a new folder, generating record IDs, lengths and digests.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id`` is written as a
    response and the rest as revisit records. Only headers are shuffled by digest. ``payload`` names a string or binary
    column, and ``dates`` a string column of WARC dates. Missing dates fall back to ``captured_at`` (default: now).

    Null payloads are written as empty and null URLs as 'about:invalid'. Null IDs sort last, and ties are broken by
    date, then URL. Rows with the same ID, date, URL and payload produce identical records. Empty input produces no
    archive.
    """
    default_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    page_date = F.coalesce(dates, F.lit(default_date)) if dates else F.lit(default_date)
    captures = pages.select(
        F.col("page_id").cast("long"),
        page_date.alias("date"),
        "url",
        content.alias("payload"),
    )
    captures = captures.withColumn("digest", F.sha2("payload", 256))
    page = F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "date", "url")

    dedup_candidates = captures.where(F.length("payload") >= min_revisit_bytes)
    headers = stage(
        dedup_candidates.select("digest", page.alias("page")), "warc-headers"
    ).frame
    digest_groups = headers.groupBy("digest").agg(
        F.min("page").alias("original"), F.count("*").alias("pages")
    )
    originals = stage(
        digest_groups.where(F.col("pages") > 1).drop("pages"), "warc-originals"
    )
    duplicates = skew_safe_join(headers, originals, "digest", spread_by="page").where(
        F.col("page") != F.col("original")
    )
    revisits = stage(
        duplicates.select(
            F.struct("digest", "page").alias("key"), "original"
        ).distinct(),
        "warc-revisits",
    )
    join_key = F.struct("digest", page.alias("page"))
    records = enrich_from_lookup(
        captures, join_key, revisits, lambda revisit: {"original": revisit["original"]}
    )

    def write_partition(batches: Iterator[pa.RecordBatch], sink: BinaryIO) -> int:
        sink.write(
            gzip.compress(_format_warcinfo_record(default_date), _GZIP_LEVEL, mtime=0)
        )
        records_written = 0
        for batch in batches:
            for row in batch.to_pylist():
                sink.write(
                    gzip.compress(_format_page_record(row), _GZIP_LEVEL, mtime=0)
                )
            records_written += batch.num_rows
        return records_written

    write_shards(records, folder, ".warc.gz", write_partition)


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records from all ``.warc`` and ``.warc.gz`` files under ``folder``.

    Files are streamed on the executors. ``payload_bytes`` and ``payload_digest`` (hex SHA-256) are computed from each
    response's stored payload and are null for revisits. A truncated record or a mismatch with the declared SHA-256
    raises an error. ``page_id`` is null for records written by other tools.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in _read_file(path, with_payloads):
                rows.append(row)
                buffered_bytes += _HEADER_BYTES + len(row.get("payload") or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD)

    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return map_batches(
        repartition_by_file(files.select("path")),
        read_partition,
        from_arrow_schema(_RECORD).toDDL(),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the payload, size and digest of each revisit from ``read_archives`` using its original response.

    The original is the response with the same declared payload digest and the smallest ``page_id``, which is added as
    ``refers_to``. Unmatched revisits keep their nulls and have ``resolved`` set to false. Responses pass through
    unchanged.
    """
    payload_cols = ("payload_bytes", "payload_digest", "payload")
    staged_records = stage(records.select(*_RECORD.names), "warc-records").frame
    responses = staged_records.where(F.col("record_type") == "response")
    revisits = staged_records.where(F.col("record_type") == "revisit")

    revisit_digests = stage(
        revisits.select("declared_digest").distinct(), "warc-wanted"
    )
    candidates = skew_safe_join(
        responses, revisit_digests, "declared_digest", spread_by="record_id"
    )
    first_response = F.min(
        F.struct(
            F.isnull("page_id").alias("unnamed"), "page_id", "record_id", *payload_cols
        )
    )
    originals = stage(
        candidates.groupBy("declared_digest").agg(first_response.alias("original")),
        "warc-originals",
    )
    resolved = skew_safe_join(
        revisits, originals, "declared_digest", spread_by="record_id", how="left"
    ).withColumns(
        {name: F.col(f"original.{name}") for name in payload_cols}
        | {
            "refers_to": F.col("original.page_id"),
            "resolved": F.col("original").isNotNull(),
        }
    )
    annotated_responses = responses.withColumns(
        {"refers_to": F.lit(None).cast("long"), "resolved": F.lit(True)}
    )
    return annotated_responses.unionByName(resolved.drop("original"))


def deduplicate_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the archives under ``source`` to a new folder, deduplicating payloads across all files.

    URLs, dates and payloads are preserved, and all other headers are regenerated. Unresolved revisits have no payload
    to write, so they are skipped and returned to the caller.
    """
    records = resolve_revisits(read_archives(spark, source))
    write_archives(
        records.where("resolved"), target, payload="payload", dates="captured_at"
    )
    return records.where(~F.col("resolved"))


def _format_warcinfo_record(date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        headers, b"software: hazecast\r\nformat: WARC File Format 1.1\r\n"
    )


def _format_page_record(row: dict) -> bytes:
    original = row["original"]
    block = format_http_headers(len(row["payload"])) + (
        b"" if original else row["payload"]
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(row, row["digest"]),
        "WARC-Date": row["date"],
        "WARC-Target-URI": _target_uri(row),
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, row["digest"]),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": original["date"],
        }
    return format_record(headers, block)


def _record_id(page: dict, digest: str) -> str:
    """Build a deterministic record ID, so that a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], digest, page['date']))).urn}>"


def _target_uri(page: dict) -> str:
    return _NO_URL if page["url"] is None else escape_uri(page["url"])


def _read_file(path: str, with_payloads: bool) -> Iterator[dict]:
    with open_shard(path) as raw:
        stream = pa.CompressedInputStream(raw, "gzip") if path.endswith(".gz") else raw
        for headers, block in parse_records(io.BufferedReader(stream)):
            if headers.get("warc-type") in ("response", "revisit"):
                yield _record_to_row(headers, block, with_payloads)


def _record_to_row(headers: dict[str, str], block: bytes, with_payloads: bool) -> dict:
    url = headers.get("warc-target-uri", _NO_URL).strip("<>")
    declared_digest = headers.get("warc-payload-digest")
    row = {
        "page_id": int(headers["warc-page-id"]) if "warc-page-id" in headers else None,
        "url": None if url == _NO_URL else url,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "captured_at": headers.get("warc-date"),
        "declared_digest": declared_digest,
        "refers_to_record": headers.get("warc-refers-to"),
    }
    if row["record_type"] == "revisit":
        return row
    payload = extract_payload(headers, block)
    digest = hashlib.sha256(payload).hexdigest()
    if (
        re.fullmatch("sha256:[0-9a-f]{64}", declared_digest or "")
        and declared_digest != f"sha256:{digest}"
    ):
        raise ValueError(f"The payload of {row['record_id']} contradicts its digest.")
    output_payload = payload if with_payloads else None
    return row | {
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": output_payload,
    }
