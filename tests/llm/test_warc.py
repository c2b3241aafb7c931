"""Web archives. All pages and records here, the damaged ones too, are made up for the tests."""

import gzip
import hashlib
import io
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leafline.llm.warc import normalise_archives, read_records, write_archives
from leafline.llm.warc.members import CHUNK_BYTES, rewrite_as_members
from leafline.llm.warc.records import CorruptArchiveError
from leafline.operators.reshape import create_small_dataframe


def build_warc_record(record_type, block):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI:\r\n http://a.example/\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


RECORDS = [
    build_warc_record("warcinfo", b""),
    build_warc_record("resource", build_warc_record("inner", b"x")),
    build_warc_record("resource", b"y" * 3 * CHUNK_BYTES),
]
STREAM = b"".join(RECORDS)


def rewrite_to_archive_and_sidecar(source):
    archive, sidecar = io.BytesIO(), io.BytesIO()
    rewrite_as_members(io.BytesIO(source), archive, sidecar, "a.warc.gz")
    return archive.getvalue(), list(map(json.loads, sidecar.getvalue().splitlines()))


@pytest.mark.parametrize("cut", [0, 7, 150])
def test_each_record_becomes_a_gzip_member_indexed_in_sidecar(cut):
    archive, index = rewrite_to_archive_and_sidecar(
        b"".join(gzip.compress(part) for part in (STREAM[:cut], STREAM[cut:]) if part)
    )
    assert gzip.decompress(archive) == STREAM
    assert [
        gzip.decompress(archive[entry["offset"] :][: entry["length"]])
        for entry in index
    ] == RECORDS
    assert (index[0]["record_type"], index[0]["url"]) == (
        "warcinfo",
        "http://a.example/",
    )
    assert rewrite_to_archive_and_sidecar(archive) == (archive, index)


def test_corrupt_archive_raises_error_with_file_name():
    corrupt_streams = [
        STREAM[:20],
        STREAM[:-100],
        STREAM + b"junk",
        STREAM.replace(b"Length: 0", b"Length: ?"),
    ]
    for source in [
        STREAM,
        gzip.compress(STREAM)[:-9],
        *map(gzip.compress, corrupt_streams),
    ]:
        with pytest.raises(CorruptArchiveError, match="a.warc.gz"):
            rewrite_to_archive_and_sidecar(source)


@pytest.mark.usefixtures("either_size")
def test_edge_case_pages_round_trip_through_archives(spark, tmp_path):
    duplicate_html = "é" * 50
    short_html = "s" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 30_000
    # The last field is the ID of the page that the revisit record should refer to, if any.
    pages = [
        (5, "http://a.example/5", duplicate_html, -3),
        *[(-3, "http://a.example/x y\r\nWARC-Type: none", duplicate_html, None)] * 2,
        (None, None, duplicate_html, -3),
        (6, "", short_html, None),
        (7, "http://ü.example/", short_html, None),
        (8, None, None, None),
        (9, None, "", None),
        (10, None, warc_like_html, None),
        (2**63 - 1, None, warc_like_html, 10),
        *[(None, None, "n" * 200, None)] * 2,
    ]
    pages_df = create_small_dataframe(
        spark, pages, "page_id bigint, url string, html string, first_id bigint"
    )
    archives_df = write_archives(pages_df, str(tmp_path / "whole streams"))
    manifest_df = normalise_archives(
        archives_df.union(archives_df), f"file:{tmp_path}/seekable"
    )
    assert manifest_df.agg(F.sum("n_records")).first() == (len(pages),)

    result = read_records(spark, str(tmp_path / "seekable"))
    expected = []
    for page_id, _, html, first_id in pages:
        payload = (html or "").encode()
        type_and_payload = ("revisit", None) if first_id else ("response", payload)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_payload,
                first_id,
            )
        )
    actual_df = result.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "payload",
        "refers_to",
    )
    assert sorted(map(tuple, actual_df.collect()), key=repr) == sorted(
        expected, key=repr
    )

    filtered_df = read_records(
        spark, str(tmp_path / "seekable"), col("url").contains("x%20y%0D%0A")
    )
    assert [row.page_id for row in filtered_df.collect()] == [-3, -3]
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path / "seekable"))
