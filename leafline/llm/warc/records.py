"""The WARC 1.1 record format: a header of named fields, a content block of the declared length, and two CRLFs."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"
MAX_HEADER_BYTES = 16 * 1024 * 1024

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_PATTERN = re.compile(r"<urn:page:(-?\d+):")
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


class CorruptArchiveError(ValueError):
    """Raised when an archive contains a truncated or malformed record."""


class RecordHeader(NamedTuple):
    """A record's raw header bytes and its parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]

    @property
    def block_bytes(self) -> int:
        return int(self.fields["content-length"])


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    first_id: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record without the payload if page ``first_id`` already stores it."""
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header + payload if first_id is None else http_header
    fields = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": _format_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if first_id is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(first_id, digest),
        }
    return _format_header("WARC/1.1", fields) + block + RECORD_END


def parse_page_id(record_id: str | None) -> int | None:
    """Extract the page ID from a record ID written by ``build_page_record``. Return None for any other ID."""
    match = _PAGE_ID_PATTERN.match(record_id or "")
    return int(match[1]) if match else None


def read_header(stream: BinaryIO) -> RecordHeader | None:
    """Read the next record header, leaving the stream at the start of its content block. Return None at EOF."""
    while (line := stream.readline(MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record starts with {line[:20]!r}")
    raw = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        line = stream.readline(MAX_HEADER_BYTES - len(raw))
        if not line:
            raise CorruptArchiveError("a record's head has no end")
        raw += line
    header = RecordHeader(bytes(raw), parse_header_fields(raw))
    if not header.fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record states no length")
    return header


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, unfolding indented continuation lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    return {
        name.lower(): value.strip()
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    return "\r\n".join(
        [first_line, *(f"{name}: {value}" for name, value in fields.items()), "", ""]
    ).encode()


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}:{digest[:16]}>"
