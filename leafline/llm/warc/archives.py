"""Write, normalise and read directories of WARC files with Spark. All paths must be accessible from every executor."""

from __future__ import annotations

import gzip
import hashlib
import io
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    length,
    make_valid_utf8,
    nullif,
    sha2,
    xxhash64,
)

from leafline.llm.support.columns import text_or_empty
from leafline.llm.support.files import new_file, open_file
from leafline.llm.support.joins import materialize_and_cleanup, salted_join
from leafline.llm.support.tasks import (
    Columns,
    iter_bounded_batches,
    map_batches,
    map_partitions,
)
from leafline.llm.warc.members import GZIP_FORMAT, INDEX_SCHEMA, rewrite_as_members
from leafline.llm.warc.records import (
    parse_header_fields,
    parse_page_id,
    build_page_record,
    read_header,
)
from leafline.storage import make_folder, qualify_path, write_table

MIN_REVISIT_BYTES = 100
# Size of a read split. Records that start in the same split of an archive are read by the same task.
SPLIT_BYTES = 8 * 1024 * 1024

_MANIFEST_SCHEMA = "path string, n_records bigint, n_bytes bigint"
_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, page_id bigint, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


class Record(NamedTuple):
    """A parsed WARC record. Revisit records have no payload, but carry the size and digest of the original."""

    record_id: str | None
    record_type: str | None
    url: str | None
    page_id: int | None
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def write_archives(
    pages_df: DataFrame, output_dir: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory, as one gzip stream per partition.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: pages with the lowest ID become response records and
    the rest become revisit records that refer to it. Null HTML is treated as empty, a null URL becomes
    ``about:blank``, and null IDs sort last. Duplicate rows each get a record. Other columns are dropped.

    Returns the manifest, with ``path``, ``n_records`` and ``n_bytes`` for each file. Files not listed in the manifest
    are orphans left by retried tasks.
    """
    spark = pages_df.sparkSession
    output_dir, date = make_folder(spark, output_dir), datetime.now(UTC).strftime(
        "%Y-%m-%dT%H:%M:%SZ"
    )
    payloads_df = pages_df.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    digest_counts_df = (
        payloads_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("n_rows"))
    )
    duplicates_df = materialize_and_cleanup(
        spark, lambda: digest_counts_df.filter("n_rows > 1")
    )
    records_df = salted_join(
        payloads_df, duplicates_df, "digest", xxhash64("page_id", "url"), "left"
    ).select(
        "page_id",
        "url",
        "payload",
        "digest",
        nullif("first_id", "page_id").alias("first_id"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        path = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        with new_file(path) as file:
            with gzip.GzipFile(fileobj=file, mode="wb", compresslevel=1) as stream:
                for batch in chain([first_batch], batches):
                    stream.writelines(
                        build_page_record(**page, date=date)
                        for page in batch.to_pylist()
                    )
                    n_records += len(batch)
            n_bytes = file.tell()
        yield {"path": [path], "n_records": [n_records], "n_bytes": [n_bytes]}

    return write_table(
        map_partitions(records_df, write_partition, _MANIFEST_SCHEMA),
        f"{output_dir}/manifest",
    )


def normalise_archives(archives_df: DataFrame, output_dir: str) -> DataFrame:
    """Rewrite the archives in column ``path`` to a new directory with one gzip member per record; return the manifest.

    Each archive is processed by a single task because gzip streams are not splittable. Output files keep their names,
    with a hash prefix to avoid collisions, and sidecar indexes are written to ``index/``. Null paths are skipped and
    duplicate paths are read once. A corrupt archive fails the job with an error that names it.
    """
    output_dir = make_folder(archives_df.sparkSession, output_dir)

    def rewrite_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for source_path in batch["path"].to_pylist():
            name = f"{hashlib.sha256(source_path.encode()).hexdigest()[:16]}-{posixpath.basename(source_path)}"
            path = f"{output_dir}/{name}"
            index_path = f"{output_dir}/index/{name}.jsonl"
            with new_file(index_path) as sidecar, new_file(path) as archive, open_file(
                source_path
            ) as file:
                n_records, n_bytes = (
                    rewrite_as_members(file, archive, sidecar, name),
                    archive.tell(),
                )
            yield {"path": [path], "n_records": [n_records], "n_bytes": [n_bytes]}

    paths_df = archives_df.select("path").dropna().distinct()
    manifest_df = map_batches(
        paths_df.repartition(max(1, paths_df.count())), rewrite_batch, _MANIFEST_SCHEMA
    )
    make_folder(archives_df.sparkSession, f"{output_dir}/index")
    return write_table(manifest_df, f"{output_dir}/manifest")


def read_records(
    spark: SparkSession, archive_dir: str, index_filter: Column | None = None
) -> DataFrame:
    """Read ``Record`` rows from a directory of normalised archives, optionally filtering on the index.

    Archives are split across tasks by offset range, and only the selected gzip members are decompressed.
    """
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{archive_dir}/manifest")
    n_splits = (
        manifest_df.agg(F.sum(ceil(col("n_bytes") / SPLIT_BYTES))).first()[0] or 1
    )
    index_df = (
        spark.read.schema(INDEX_SCHEMA)
        .option("mode", "FAILFAST")
        .json(f"{archive_dir}/index")
    )
    locations_df = (
        index_df if index_filter is None else index_df.filter(index_filter)
    ).select("archive", "offset", "length")
    partitioned_df = locations_df.repartition(
        n_splits, "archive", expr(f"offset div {SPLIT_BYTES}")
    )
    root = qualify_path(spark, archive_dir)

    def iter_records(batch: pa.RecordBatch) -> Iterator[Record]:
        for archive, entries in groupby(batch.to_pylist(), itemgetter("archive")):
            with open_file(f"{root}/{archive}") as file:
                for entry in entries:
                    yield _parse_record(
                        zlib.decompress(
                            file.read_at(entry["length"], entry["offset"]), GZIP_FORMAT
                        )
                    )

    def read_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        return iter_bounded_batches(
            Record._fields,
            iter_records(batch),
            lambda record: len(record.payload or b""),
        )

    return map_batches(
        partitioned_df.sortWithinPartitions("archive", "offset"),
        read_batch,
        _RECORD_SCHEMA,
    )


def _parse_record(member: bytes) -> Record:
    stream = io.BytesIO(member)
    header = read_header(stream)
    get_field = header.fields.get
    payload = stream.read(header.block_bytes)
    http_header = b""
    if get_field("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    if get_field("warc-type") == "revisit":
        size = parse_header_fields(http_header).get("content-length", "")
        digest = get_field("warc-payload-digest", "")
        payload_fields = (
            int(size) if size.isdecimal() else None,
            digest.removeprefix("sha256:") or None,
            None,
        )
    else:
        payload_fields = len(payload), hashlib.sha256(payload).hexdigest(), payload
    record_id = get_field("warc-record-id")
    page_ids = parse_page_id(record_id), parse_page_id(get_field("warc-refers-to"))
    return Record(
        record_id,
        get_field("warc-type"),
        get_field("warc-target-uri"),
        *page_ids,
        *payload_fields,
    )
