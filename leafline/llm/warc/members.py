"""Rewrite a single-stream gzip archive with one gzip member per record.

A whole-file stream can only be read sequentially. After rewriting, each record can be decompressed independently
using the offset and length in the sidecar index, and the file as a whole remains valid gzip.
"""

from __future__ import annotations

import gzip
import json
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from leafline.llm.warc.records import (
    RECORD_END,
    CorruptArchiveError,
    RecordHeader,
    read_header,
)

# The sidecar index has one JSON line per record.
INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_id string, record_type string, url string"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
CHUNK_BYTES = 1024 * 1024


def rewrite_as_members(
    source: BinaryIO,
    archive: BinaryIO,
    sidecar: BinaryIO,
    archive_name: str,
    level: int = 6,
) -> int:
    """Recompress ``source`` into ``archive`` in one pass, write the index to ``sidecar``, and return the record count.

    The source may have any number of gzip members with arbitrary boundaries. Records are streamed in chunks, so they
    can be any size. A truncated or corrupt stream raises ``CorruptArchiveError``.
    """
    n_records = offset = 0
    try:
        with gzip.GzipFile(fileobj=source, mode="rb") as stream:
            while header := read_header(stream):
                compressor = zlib.compressobj(level, wbits=GZIP_FORMAT)
                length = sum(
                    archive.write(compressor.compress(chunk))
                    for chunk in _iter_record_chunks(header, stream)
                )
                length += archive.write(compressor.flush())
                sidecar.write(_format_index_line(archive_name, offset, length, header))
                n_records, offset = n_records + 1, offset + length
    except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
        raise CorruptArchiveError(
            f"{archive_name}, after {n_records} records: {exc}"
        ) from exc
    return n_records


def _iter_record_chunks(header: RecordHeader, stream: BinaryIO) -> Iterator[bytes]:
    yield header.raw
    remaining = header.block_bytes
    while remaining:
        chunk = stream.read(min(remaining, CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("a record is shorter than it states")
        remaining -= len(chunk)
        yield chunk
    yield RECORD_END


def _format_index_line(
    archive_name: str, offset: int, length: int, header: RecordHeader
) -> bytes:
    entry = {
        "archive": archive_name,
        "offset": offset,
        "length": length,
        "record_id": header.fields.get("warc-record-id"),
        "record_type": header.fields.get("warc-type"),
        "url": header.fields.get("warc-target-uri"),
    }
    return json.dumps(entry).encode() + b"\n"
