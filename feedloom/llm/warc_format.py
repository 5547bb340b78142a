"""Serialize and parse WARC records (ISO 28500), either uncompressed or one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

from feedloom.sources.task_files import open_file

VERSION = b"WARC/1.1\r\n"
HEADER_TERMINATOR = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 8 << 10

PLAIN_START = re.compile(rb"WARC/1\.[01]\r\n")
GZIP_START = re.compile(re.escape(GZIP_MAGIC))
# Matches the version line and the header fields after it, including folded lines.
HEADER_LINES = re.compile(
    PLAIN_START.pattern + rb"(?:(?:[!-9;-~]+:|[ \t])[^\r\n]*+\r\n)*+"
)
FIELD = re.compile(r"\r\n([!-9;-~]+):([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)")


def encode_digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _record_id(page_id: int | None, sha1: bytes) -> str:
    """Return a deterministic id, stable across retries, that a revisit can derive without reading its response."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{sha1.hex()}').urn}>"


def build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    sha1: bytes,
    size: int,
    refers_to: int | None,
    payload: bytes,
) -> bytes:
    """Build a response record with its payload or, if `refers_to` is set, a revisit record with only HTTP headers."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    is_revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, sha1),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{encode_digest(sha1)}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(refers_to, sha1) if is_revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http_headers) + len(payload),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [
            VERSION,
            header_lines.encode(),
            b"\r\n",
            http_headers,
            payload,
            HEADER_TERMINATOR,
        ]
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return {
        name.lower(): " ".join(value.split())
        for name, value in FIELD.findall(header.decode(errors="replace"))
    }


def _number(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch("-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def _parse_record_frame(
    data: bytes, start: int = 0
) -> tuple[dict[str, str], int, int] | None:
    """Return the header fields and content block bounds of the record at `start`, or None if it has no valid header."""
    header_match = HEADER_LINES.match(data, start)
    if not header_match or not data.startswith(b"\r\n", header_match.end()):
        return None
    fields = _parse_header_fields(header_match[0])
    length = _number(fields.get("content-length"))
    return (
        None
        if length is None or length < 0
        else (fields, header_match.end() + 2, header_match.end() + 2 + length)
    )


def parse_records(data: bytes) -> Iterator[dict | None]:
    """Yield each record in `data`, followed by None if unparseable bytes remain."""
    position = 0
    while position < len(data):
        frame = _parse_record_frame(data, position)
        if not frame or not data.startswith(HEADER_TERMINATOR, frame[2]):
            yield None
            return
        fields, start, end = frame
        if fields.get("content-type", "").startswith("application/http"):
            start = min(
                data.index(HEADER_TERMINATOR, start) + len(HEADER_TERMINATOR), end
            )
        yield {
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "refers_to_record": fields.get("warc-refers-to"),
            "page_id": _number(fields.get("warc-page-id")),
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "payload_bytes": end - start,
            "payload_digest": encode_digest(
                hashlib.sha1(memoryview(data)[start:end]).digest()
            ),
            "payload": data[start:end],
        }
        position = end + len(HEADER_TERMINATOR)


class Split:
    """A byte range of an archive. Records that start in the range are read in full, even if they extend past it."""

    def __init__(self, path: str, start: int, end: int) -> None:
        self.file = open_file(path)
        self.size = self.file.size()
        self.start, self.end = start, min(end, self.size)
        self.data = self.file.read_at(min(end + READ_BYTES, self.size) - start, start)
        self.is_gzip = self.read(0, len(GZIP_MAGIC)) == GZIP_MAGIC

    def read(self, offset: int, length: int) -> bytes:
        length = min(length, self.size - offset)
        if length <= 0:
            return b""
        if self.start <= offset and offset + length <= self.start + len(self.data):
            return self.data[offset - self.start : offset - self.start + length]
        return self.file.read_at(length, offset)

    def magic_offsets(self) -> Iterator[int]:
        """Return every offset in the split that matches a record's magic bytes, including matches inside payloads."""
        matches = (GZIP_START if self.is_gzip else PLAIN_START).finditer(self.data)
        return (
            offset
            for match in matches
            if (offset := self.start + match.start()) < self.end
        )

    def _inflate(self, offset: int, keep: bool) -> tuple[int, bytes] | None:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            if not (chunk := self.read(offset, READ_BYTES)):
                return None
            try:
                part = decompressor.decompress(chunk)
            except zlib.error:
                return None
            if keep:
                parts.append(part)
            offset += len(chunk)
        return offset - len(decompressor.unused_data), b"".join(parts)

    def _header(self, offset: int) -> bytes:
        """Read enough bytes from `offset` to cover the header lines and the line after them."""
        length = READ_BYTES // 8
        while True:
            data = self.read(offset, length)
            header_match = HEADER_LINES.match(data)
            if (
                not header_match
                or len(data) < length
                or data.find(b"\n", header_match.end()) >= 0
            ):
                return data
            length *= 4

    def record_at(self, offset: int, keep: bool = False) -> tuple[int, bytes] | None:
        """Return the record's end offset and, if `keep`, its uncompressed bytes; None if no record is at `offset`."""
        if self.is_gzip:
            return self._inflate(offset, keep)
        frame = _parse_record_frame(self._header(offset))
        if (
            not frame
            or self.read(offset + frame[2], len(HEADER_TERMINATOR)) != HEADER_TERMINATOR
        ):
            return None
        length = frame[2] + len(HEADER_TERMINATOR)
        return offset + length, self.read(offset, length) if keep else b""
