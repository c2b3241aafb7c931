"""Suffix-array deduplication of a corpus too large to index on a single machine.

The corpus is sharded by content so that all occurrences of a window land in the same shard, and a suffix array is
built per shard. Chunks whose anchor occurs only once cannot contain a repeat and are skipped. Exact duplicate
documents are indexed only once.

The chunks of a hot anchor, one too frequent for a single shard, are salted across several shards. Each of those shards
also emits digests of its distinct windows, which are compared globally so that no cross-shard repeat is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    expr,
    floor,
    inline,
    log,
    min_by,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from leafline.llm.suffixes.anchors import MIN_WINDOW_BYTES, split_anchored_chunks
from leafline.llm.suffixes.external import Workspace
from leafline.llm.suffixes.shards import SEARCH_RESULT_SCHEMA, SPAN_TYPE, search_shards
from leafline.llm.support.columns import DOCUMENT_KEY, document_key
from leafline.llm.support.files import get_local_path
from leafline.llm.support.joins import (
    join_to_documents,
    inner_join_to_documents,
    materialize_and_cleanup,
    salted_shuffle_join,
    salted_join,
)
from leafline.llm.support.packets import (
    PacketStream,
    concat_entries,
    deliver,
    pack_entries,
    packet_schema,
    select,
)
from leafline.llm.support.ragged import RaggedArray, find_run_offsets
from leafline.llm.support.tasks import (
    Columns,
    rows_to_columns,
    map_batches,
    map_partitions,
    to_utf8_bytes,
    with_arrow_columns,
)
from leafline.operators.lookup import SizedTable
from leafline.parallel import get_parallelism
from leafline.storage import make_folder, scratch_path, stage, stage_and_measure

# Regions with the same anchors form a group. A shard consists of whole groups; each task sorts a few shards in turn.
GROUP_BYTES = 96 * 1024
SHARD_BYTES = 2 * 1024 * 1024
SHARDS_PER_TASK = 2
REGION_WINDOWS = 2_048
OPEN_WINDOWS_PER_TASK = 1_000_000

_REGION_SCHEMA = "group bigint, is_open boolean, doc_no bigint, text_hash bigint, start int, bytes binary"
_SPAN_SCHEMA = "doc_no bigint, text_hash bigint, start int, end int"
# Internally, a document with a null id is identified by its text hash.
_DOC_NO = "coalesce(doc_id, text_hash) AS doc_no"
_DOC_ID = "nullif(doc_no, text_hash) AS doc_id"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, spill_dir: str | None = None
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    Adds ``removed_spans`` (maximal runs, with ``start`` and exclusive ``end``), ``n_removed``, ``kept_bytes`` and
    ``kept_text``, which is ``kept_bytes`` without any character split by a span boundary.

    Repeats are detected on the original input, and all occurrences are removed, including the first. Null text is
    treated as empty. Ids do not affect the result, so they may be null, and repeated rows count as duplicates.

    Tasks spill to ``spill_dir``, which defaults to a path in the shared folder. If that folder is not on a mounted file
    system and no ``spill_dir`` is given, shards are sorted in memory.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW_BYTES}")
    spans = materialize_and_cleanup(
        docs.sparkSession, lambda: _find_repeated_spans(docs, min_bytes, spill_dir)
    )
    schema = f"removed_spans array<{SPAN_TYPE}>, n_removed bigint, kept_bytes binary, kept_text binary"
    deduplicated = with_arrow_columns(
        join_to_documents(docs, spans),
        _remove_spans_batch,
        schema,
        "text",
        "removed_spans",
    )
    return deduplicated.withColumn("kept_text", col("kept_text").cast("string"))


def _find_repeated_spans(
    docs: DataFrame, window: int, spill_dir: str | None
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(*document_key(), "text").filter(octet_length("text") >= window)
    duplicates = _find_exact_duplicates(texts)
    distinct_texts = join_to_documents(
        texts,
        SizedTable.of(duplicates.filter("NOT is_first").select(*DOCUMENT_KEY)),
        "left_anti",
    )
    shared_chunks = materialize_and_cleanup(
        spark, lambda: _find_shared_chunks(distinct_texts, window)
    )

    space = Workspace(
        spill_dir or get_local_path(make_folder(spark, scratch_path(spark)))
    )
    repeated_spans = _search_candidates(
        inner_join_to_documents(texts, shared_chunks),
        shared_chunks.rows.agg(F.sum("n_bytes")).first()[0] or 0,
        window,
        space,
    )
    full_text_spans = duplicates.selectExpr(*DOCUMENT_KEY, "0", "n_bytes")
    spans = repeated_spans.selectExpr(_DOC_ID, "text_hash", "start", "end").union(
        full_text_spans
    )
    sorted_spans = sort_array(collect_set(struct("start", "end")))
    return spans.groupBy(*DOCUMENT_KEY).agg(sorted_spans.alias("removed_spans"))


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return the documents whose full text appears in multiple rows, with ``n_bytes`` and an ``is_first`` flag."""
    digest_exprs = "octet_length(text) AS n_bytes", "unhex(sha2(text, 256)) AS digest"
    digests = stage(texts.selectExpr(*DOCUMENT_KEY, *digest_exprs))
    digest_counts = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_rows")
    )
    duplicates = salted_join(
        digests,
        SizedTable.of(digest_counts.filter("n_rows > 1")),
        "digest",
        xxhash64("doc_id"),
    )
    return stage(
        duplicates.selectExpr(
            *DOCUMENT_KEY, "n_bytes", "doc_id <=> first_id AS is_first"
        ).distinct()
    )


def _find_shared_chunks(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's chunks with a repeated anchor (``pieces``), their groups and estimated ``n_bytes``.

    An anchor's group is derived from the segment it falls in within the first document containing it. This colocates
    the chunks of a long repeat, so they need not overlap. More frequent anchors use shorter segments.
    """

    def split_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        chunks = split_anchored_chunks(RaggedArray.of_bytes(batch["text"]), window)
        yield {
            name: batch[name].take(chunks.text_no) for name in ("doc_no", "text_hash")
        } | chunks._asdict()

    schema = f"{_SPAN_SCHEMA}, anchor bigint, n_places int"
    chunks = stage(
        map_batches(texts.selectExpr(_DOC_NO, "text_hash", "text"), split_batch, schema)
    )
    anchor_stats = chunks.groupBy("anchor").agg(
        count("*").alias("n_rows"),
        F.sum("n_places").alias("n_places"),
        F.sum(col("end") - col("start") + window).alias("n_bytes"),
        F.min("doc_no").alias("first_no"),
        min_by("start", "doc_no").alias("first_start"),
    )
    n_salts = ceil(col("n_bytes") / GROUP_BYTES)
    segment_bytes = GROUP_BYTES / F.pow(8, ceil(log(8.0, col("n_rows") + 1)))
    segment_hash = xxhash64(
        "first_no", segment_bytes, floor(col("first_start") / segment_bytes)
    )
    group = when(n_salts > 1, col("anchor")).otherwise(segment_hash)
    shared_anchors = anchor_stats.filter("n_places > 1").select(
        "anchor", "n_rows", group.alias("group"), n_salts.alias("n_lanes")
    )

    shared_chunks = salted_shuffle_join(
        chunks, SizedTable.of(shared_anchors), "anchor", xxhash64("doc_no", "start")
    )
    return shared_chunks.groupBy(expr(_DOC_ID), "text_hash").agg(
        sort_array(collect_set(array("start", "end", "group", "n_lanes"))).alias(
            "pieces"
        ),
        F.sum(col("end") - col("start") + window // 4).alias("n_bytes"),
    )


def _search_candidates(
    candidates: DataFrame, n_bytes: int, window: int, space: Workspace
) -> DataFrame:
    """Return the spans covered by repeated windows in the candidate documents, which have shared ``pieces``."""
    spark = candidates.sparkSession
    chunked_docs = candidates.selectExpr(_DOC_NO, "text_hash", "text", "pieces")
    regions = (
        map_batches(
            chunked_docs, partial(_extract_regions, window=window), _REGION_SCHEMA
        )
        .repartition(
            max(get_parallelism(spark), n_bytes // (SHARDS_PER_TASK * SHARD_BYTES)),
            "group",
        )
        .dropDuplicates(["group", "doc_no", "text_hash", "start"])
        .sortWithinPartitions("group")
    )
    search_partition = partial(
        search_shards, window=window, shard_bytes=SHARD_BYTES, space=space
    )
    results = map_partitions(regions, search_partition, SEARCH_RESULT_SCHEMA)
    staged_results, metrics = stage_and_measure(
        results, n_open="sum(size(open_starts))"
    )
    spans = staged_results.select("doc_no", "text_hash", inline("spans"))
    if not metrics["n_open"]:
        return spans

    n_buckets = max(get_parallelism(spark), metrics["n_open"] // OPEN_WINDOWS_PER_TASK)
    schema = packet_schema(
        high="bigint", low="bigint", doc_no="bigint", text_hash="bigint", start="int"
    )
    packets = map_batches(
        staged_results.filter("size(open_starts) > 0"),
        partial(_pack_open_windows, n_buckets=n_buckets),
        schema,
    )
    return spans.union(
        deliver(
            packets,
            n_buckets,
            partial(_find_duplicate_windows, window=window),
            _SPAN_SCHEMA,
        )
    )


def _extract_regions(batch: pa.RecordBatch, window: int) -> Iterator[Columns]:
    def iter_regions(
        doc_no: int, text_hash: int, text: bytes, chunks: pa.ListScalar
    ) -> Iterator[tuple]:
        """Merge adjacent chunks of the same group, then split them into regions of bounded length."""
        starts, ends, groups, salt_counts = (
            chunks.values.flatten().to_numpy().reshape(-1, 4).T
        )
        run_offsets = find_run_offsets(groups, np.cumsum(starts != np.roll(ends, 1)))
        merged = (
            starts[run_offsets[:-1]],
            ends[run_offsets[1:] - 1],
            groups[run_offsets[:-1]],
            salt_counts[run_offsets[:-1]],
        )
        for run_start, run_end, group, n_salts in np.column_stack(merged).tolist():
            for start in range(run_start, run_end, REGION_WINDOWS):
                content = text[
                    start : min(start + REGION_WINDOWS, run_end) + window - 1
                ]
                yield group ^ hash(
                    (text_hash, start)
                ) % n_salts, n_salts > 1, doc_no, text_hash, start, content

    doc_columns = (
        batch["doc_no"].to_pylist(),
        batch["text_hash"].to_pylist(),
        to_utf8_bytes(batch["text"]),
        batch["pieces"],
    )
    column_names = ["group", "is_open", "doc_no", "text_hash", "start", "bytes"]
    yield rows_to_columns(
        column_names, chain.from_iterable(map(iter_regions, *doc_columns))
    )


def _pack_open_windows(batch: pa.RecordBatch, n_buckets: int) -> Iterator[Columns]:
    high, low = (
        RaggedArray.of_bytes(batch["open_digests"])
        .values.view(np.int64)
        .reshape(-1, 2)
        .T
    )
    region_indices = batch["open_starts"].value_parent_indices()
    doc_keys = {
        name: batch[name].take(region_indices).to_numpy()
        for name in ("doc_no", "text_hash")
    }
    entries = {
        "high": high,
        "low": low,
        **doc_keys,
        "start": batch["open_starts"].flatten().to_numpy(),
    }
    yield pack_entries(entries, high.view(np.uint64), n_buckets)


def _find_duplicate_windows(arrivals: PacketStream, window: int) -> Iterator[Columns]:
    if batches := [entries for _, entries in arrivals]:
        windows = concat_entries(batches)
        order = np.lexsort([windows["low"], windows["high"]])
        digest_counts = np.diff(
            find_run_offsets(windows["high"][order], windows["low"][order])
        )
        duplicates = select(windows, order[np.repeat(digest_counts > 1, digest_counts)])
        yield duplicates | {"end": duplicates["start"] + window}


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> Columns:
    column_names = ["removed_spans", "n_removed", "kept_bytes", "kept_text"]
    return rows_to_columns(
        column_names,
        map(_remove_spans_from_text, to_utf8_bytes(texts), spans.to_pylist()),
    )


def _remove_spans_from_text(
    text: bytes, spans: list[dict[str, int]] | None
) -> tuple[list[dict[str, int]], int, bytes, bytes]:
    if not spans:
        return [], 0, text, text
    merged = spans[:1]
    for span in spans[1:]:
        if span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    gaps = zip(
        [0, *(span["end"] for span in merged)],
        [*(span["start"] for span in merged), len(text)],
    )
    kept_parts = [text[start:end] for start, end in gaps]
    valid_utf8 = "".join(part.decode(errors="ignore") for part in kept_parts).encode()
    return (
        merged,
        len(text) - sum(map(len, kept_parts)),
        b"".join(kept_parts),
        valid_utf8,
    )
