"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f<>]")


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None and adding ``Content-Length``."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record, with header names lowercased.

    Raises ``ValueError`` if a record is malformed or truncated.
    """
    while line := source.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}.")
        headers, name = {}, ""
        while (line := source.readline()).strip():
            if line[:1] in b" \t" and name:
                headers[name] += " " + line.strip().decode(errors="replace")
            else:
                field, _, value = line.partition(b":")
                name = field.decode(errors="replace").lower()
                headers[name] = value.strip().decode(errors="replace")
        length = int(headers.get("content-length", -1))
        if length < 0 or len(block := source.read(length)) != length:
            raise ValueError(
                f"The WARC record {headers.get('warc-record-id')} is cut short."
            )
        yield headers, block


def format_http_headers(content_length: int) -> bytes:
    fields = (
        f"Content-Type: text/html; charset=utf-8\r\nContent-Length: {content_length}"
    )
    return f"HTTP/1.1 200 OK\r\n{fields}\r\n\r\n".encode()


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return the raw HTTP body, or the entire block if it is not an HTTP message."""
    if not headers.get("content-type", "").startswith("application/http"):
        return block
    separator = _END_OF_HTTP_HEAD.search(block)
    return block[separator.end() :] if separator else b""


def escape_uri(url: str) -> str:
    """Percent-encode characters in ``url`` that could terminate a header or allow header injection."""
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)
