"""Tests for writing and reading WARC archives and resolving revisit records."""

import gzip
import hashlib
import io
import zlib
from pathlib import Path

import pytest

from hazecast.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from hazecast.llm.warc_records import format_record, parse_records
from tests.llm.support import (
    with_colliding_columns,
    make_pages_df,
    collect_tuples,
    sort_rows,
)
from tests.support import NOW

# Synthetic test data: a payload that mimics WARC records, and a URL that attempts header injection.
FAKE_WARC_RECORDS = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n" * 3
)
HEADER_INJECTION_URL = "http://a.example/\r\nWARC-Type: revisit"

PAGES = [
    (7, "http://a.example/7", "é" * 50),
    (3, "http://a.example/3", "é" * 50),
    (None, None, "é" * 50),
    (4, HEADER_INJECTION_URL, "x" * 99),
    (5, "", "x" * 99),
    (6, "http://a.example/6", None),
    (8, "http://a.example/8", ""),
    (9, "http://a.example/9", FAKE_WARC_RECORDS),
    *[(10, "http://a.example/10", FAKE_WARC_RECORDS)] * 2,
    (11, "http://a.example/long", "<p>long</p>" * 500_000),
    *((100 + i, f"http://b.example/{i}", "not found " * 20) for i in range(60)),
]
REFERS_TO = {7: 3, None: 3, 10: 9} | dict.fromkeys(range(101, 160), 100)


def expected_pages() -> list[tuple]:
    payloads = ((page_id, (html or "").encode()) for page_id, _, html in PAGES)
    return sort_rows(
        (
            page_id,
            REFERS_TO.get(page_id),
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            payload,
        )
        for page_id, payload in payloads
    )


def read_pages(spark, folder: Path) -> list[tuple]:
    resolved_df = resolve_revisits(read_archives(spark, str(folder)))
    return collect_tuples(
        resolved_df,
        "page_id",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("archives")
    write_archives(
        with_colliding_columns(
            make_pages_df(spark, PAGES), "payload", "digest", "original"
        ),
        str(archive_dir),
        captured_at=NOW,
    )
    return archive_dir


def test_round_trip_preserves_all_payloads(spark, folder):
    assert read_pages(spark, folder) == expected_pages()


def test_records_are_separate_gzip_members_and_revisits_reference_originals(folder):
    records = []
    for file in folder.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            [record] = parse_records(io.BytesIO(decompressor.decompress(remaining)))
            records.append(record)
            remaining = decompressor.unused_data
    headers_by_id = {headers["warc-record-id"]: headers for headers, _ in records}
    revisits = [
        (headers, block)
        for headers, block in records
        if headers["warc-type"] == "revisit"
    ]
    assert len(revisits) == len(REFERS_TO) + 1
    for headers, block in revisits:
        original = headers_by_id[headers["warc-refers-to"]]
        assert (original["warc-type"], original["warc-date"]) == (
            "response",
            "2025-04-01T00:00:00Z",
        )
        assert original["warc-payload-digest"] == headers["warc-payload-digest"]
        assert original["warc-target-uri"] == headers["warc-refers-to-target-uri"]
        assert block.index(b"\r\n\r\n") == len(block) - 4


def test_archives_can_be_rewritten_without_broadcast_joins(
    spark, folder, tmp_path, no_broadcasts
):
    write_archives(
        resolve_revisits(read_archives(spark, str(folder))),
        str(tmp_path),
        payload="payload",
    )
    assert read_pages(spark, tmp_path) == expected_pages()


def test_third_party_revisits_resolve_by_declared_digest_and_orphans_are_flagged(
    spark, tmp_path
):
    def make_record(
        record_type: str, uri: str, digest: str, block: bytes = b""
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Target-URI": f"<{uri}>",
            "WARC-Payload-Digest": f"\r\n sha1:{digest}",
        }
        return format_record(headers, block)

    records = [
        make_record("request", "a", ""),
        make_record("response", "a", "AA", b"hello"),
        make_record("revisit", "b", "AA"),
    ]
    (tmp_path / "old crawl.warc").write_bytes(
        b"".join([*records, make_record("revisit", "c", "BB")])
    )
    (tmp_path / "_draft-of-a-lost-task").write_bytes(records[1][:30])
    actual = collect_tuples(
        resolve_revisits(read_archives(spark, str(tmp_path))),
        "url",
        "payload",
        "resolved",
    )
    assert actual == [("a", b"hello", True), ("b", b"hello", True), ("c", None, False)]


def test_truncated_record_or_digest_mismatch_raises(spark, tmp_path):
    # Both records are intentionally corrupted for this test.
    record = format_record(
        {"WARC-Type": "response", "WARC-Payload-Digest": "sha256:" + "0" * 64},
        b"payload",
    )
    with pytest.raises(ValueError, match="cut short"):
        list(parse_records(io.BytesIO(record[:-6])))
    (tmp_path / "bad.warc.gz").write_bytes(gzip.compress(record))
    with pytest.raises(Exception, match="contradicts its digest"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_table_round_trips(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path))
    assert read_pages(spark, tmp_path) == []


def test_deduplication_converts_later_captures_to_revisits_and_preserves_dates(
    spark, tmp_path
):
    # Synthetic crawls of an unchanged page.
    body = b"<p>unchanged</p>" * 10
    dates = [f"2024-0{month}-01T00:00:00Z" for month in (3, 1, 2, 4)]
    (tmp_path / "crawls").mkdir()
    for i, (date, record_type) in enumerate(
        zip(dates, ["response"] * 3 + ["revisit"], strict=True)
    ):
        headers = {
            "WARC-Type": record_type,
            "WARC-Date": date,
            "WARC-Target-URI": "https://example.org/",
        }
        (tmp_path / "crawls" / f"{i}.warc").write_bytes(
            format_record(headers, b"" if record_type == "revisit" else body)
        )
    orphans_df = deduplicate_archives(spark, f"{tmp_path}/crawls", f"{tmp_path}/merged")
    merged_df = resolve_revisits(read_archives(spark, f"{tmp_path}/merged"))
    expected = [
        (dates[1], "response", body),
        (dates[2], "revisit", body),
        (dates[0], "revisit", body),
    ]
    assert (
        collect_tuples(merged_df, "captured_at", "record_type", "payload") == expected
    )
    assert collect_tuples(orphans_df, "captured_at") == [(dates[3],)]
