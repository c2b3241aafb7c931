"""Exact passage deduplication against earlier documents, using fixed-block anchors and seed-and-extend matching.

If a source is split into blocks of n/2 words, any n-word repeat contains a full block, so only blocks are indexed.

1. Probe the index with every block-sized sliding window. Documents without a hit are excluded from later steps.
2. Match each n-word window containing a hit to one earlier indexed occurrence with the same hash. A block can occur
   in any number of documents, so this avoids pairing a hit with all of them.
3. Merge consecutive matches against the same source into a seed, and extend it word by word in both directions.

Hashes only generate candidates. Every match is verified against the text before it is removed.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, compress
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from leafline.llm.support.columns import DOCUMENT_KEY, document_key
from leafline.llm.support.hashing import mix64, hash_windows
from leafline.llm.support.joins import (
    join_to_documents,
    inner_join_to_documents,
    materialize_and_cleanup,
    salted_shuffle_join,
)
from leafline.llm.support.packets import (
    PacketStream,
    Entries,
    concat_entries,
    deliver,
    pack_entries,
    packet_schema,
    select,
)
from leafline.llm.support.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    find_true_runs,
)
from leafline.llm.support.tasks import (
    Columns,
    rows_to_columns,
    iter_bounded_batches,
    map_batches,
    to_utf8_bytes,
    with_arrow_columns,
)
from leafline.operators.lookup import SizedTable
from leafline.parallel import get_parallelism
from leafline.storage import stage, stage_and_measure

REPEAT_TYPE = "struct<start: int, end: int, source_id: bigint, source_start: int>"
# Target bytes of input text per task when shuffling expanded hits.
BUCKET_TEXT_BYTES = 6 * 1024 * 1024
BATCH_FREQUENCY_THRESHOLD = 16

_WORD_WITH_WHITESPACE_PATTERN = re.compile(rb"\S+\s*")


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller id.

    Adds ``repeats``, ``n_words``, ``n_removed`` and ``kept_text``. Each repeat holds zero-based word offsets ``start``
    and ``end`` (exclusive), and its location in the source. It ends at the first mismatch or inside the next repeat.
    Words are split on ASCII whitespace and removed together with their trailing whitespace.

    All matches are computed on the original input. Null text is treated as empty. Rows with the same id are not
    matched against each other, and rows with a null id are neither modified nor used as a source.
    """
    repeats = materialize_and_cleanup(
        docs.sparkSession,
        lambda: _RepeatSearch(min_words, get_parallelism(docs.sparkSession)).run(docs),
    )
    joined = join_to_documents(docs, repeats).withColumn(
        "repeats", coalesce("repeats", array())
    )
    schema = "n_words bigint, n_removed bigint, kept_text binary"
    cleaned = with_arrow_columns(
        joined, _remove_repeats_batch, schema, "text", "repeats"
    )
    return cleaned.withColumn("kept_text", col("kept_text").cast("string"))


@dataclass(frozen=True)
class _Windows:
    """All fixed-width windows in a batch: each one's text index, word offsets in the text and batch, and hash."""

    text_nos: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, word_hashes: RaggedArray, width: int) -> _Windows:
        counts = np.maximum(word_hashes.lengths - width + 1, 0)
        text_indices = np.repeat(np.arange(len(word_hashes)), counts)
        starts = concat_ranges(0, counts)
        batch_offsets = word_hashes.offsets[text_indices] + starts
        return cls(
            text_indices,
            starts,
            batch_offsets,
            hash_windows(word_hashes.values, width)[batch_offsets],
        )


@dataclass(frozen=True)
class _RepeatSearch:
    min_words: int
    n_buckets: int

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    def run(self, docs: DataFrame) -> DataFrame:
        spark = docs.sparkSession
        texts = docs.select(*document_key(), "text").dropna()
        anchors = materialize_and_cleanup(
            spark,
            lambda: self._with_buckets(docs.rdd.getNumPartitions())._anchors(texts),
        )
        candidates, metrics = stage_and_measure(
            inner_join_to_documents(texts, anchors), n_bytes="sum(octet_length(text))"
        )
        seeds = stage(
            self._with_buckets(metrics["n_bytes"] // BUCKET_TEXT_BYTES)._seeds(
                candidates
            )
        )
        return self._extended(candidates.drop("anchors"), seeds)

    def _with_buckets(self, n_buckets: int) -> _RepeatSearch:
        return replace(self, n_buckets=max(self.n_buckets, n_buckets))

    def _anchors(self, texts: DataFrame) -> DataFrame:
        """Collect, per ``doc_id``, the 32-bit hashes of windows matching an earlier block and of the matched blocks."""
        packets = map_batches(
            texts, self._blocks_and_probes, packet_schema(hash="int", doc_id="bigint")
        )
        hits = deliver(
            packets, self.n_buckets, _emit_matches, "doc_id bigint, hash int"
        )
        return hits.groupBy("doc_id").agg(collect_set("hash").alias("anchors"))

    def _blocks_and_probes(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        windows = _Windows.of(_hash_words(batch["text"]), self.block_words)
        entries = {
            "hash": windows.hashes.astype(np.int32),
            "doc_id": batch["doc_id"].to_numpy()[windows.text_nos],
        }
        block_indices = np.flatnonzero(windows.starts % self.block_words == 0)
        yield pack_entries(
            select(entries, block_indices),
            windows.hashes[block_indices],
            self.n_buckets,
        )
        yield pack_entries(entries, windows.hashes, self.n_buckets, is_probe=True)

    def _seeds(self, candidates: DataFrame) -> DataFrame:
        """Return each seed's ``doc_id``, source ``passage``, and ``shift`` from document to source word offsets."""
        location_fields = {"doc_id": "bigint", "version": "int", "start": "int"}
        expanded_hits = map_batches(
            candidates,
            self._grown_hits,
            packet_schema(hash="bigint", **location_fields),
        )
        matches = deliver(
            expanded_hits,
            self.n_buckets,
            self._partners,
            packet_schema(**location_fields, source_id="bigint", shift="int"),
        )
        schema = "doc_id bigint, shift int, source_id bigint, start int, end int"
        seeds = deliver(matches, self.n_buckets, self._chains, schema)
        return seeds.select(
            "doc_id", "shift", struct("source_id", "start", "end").alias("passage")
        )

    def _grown_hits(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        word_hashes = _hash_words(batch["text"])
        block_windows = _Windows.of(word_hashes, self.block_words)
        full_windows = _Windows.of(word_hashes, self.min_words)
        text_indices = batch["anchors"].value_parent_indices().to_numpy()
        anchors = batch["anchors"].flatten().to_numpy()
        is_hit = np.isin(
            (block_windows.text_nos << 32) + block_windows.hashes.astype(np.int32),
            (text_indices << 32) + anchors,
        )
        entries = {
            "hash": full_windows.hashes.view(np.int64),
            "doc_id": batch["doc_id"].to_numpy()[full_windows.text_nos],
            "version": batch["text_hash"]
            .to_numpy()
            .astype(np.int32)[full_windows.text_nos],
            "start": full_windows.starts.astype(np.int32),
        }

        def select_enclosing_windows(hit_mask: np.ndarray) -> Entries:
            cumulative_hits = lengths_to_offsets(
                np.bincount(
                    block_windows.places[hit_mask], minlength=len(word_hashes.values)
                )
            )
            last_block_offsets = full_windows.places + self.min_words - self.block_words
            return select(
                entries,
                cumulative_hits[last_block_offsets + 1]
                > cumulative_hits[full_windows.places],
            )

        index = _deduplicate_by_hash(
            select_enclosing_windows(
                is_hit & (block_windows.starts % self.block_words == 0)
            )
        )
        yield from self._salted(index, select_enclosing_windows(is_hit))

    def _salted(self, index: Entries, probes: Entries) -> Iterator[Columns]:
        """Yield packets with frequent window hashes salted to avoid partition skew.

        For each hot hash, only the earliest document in this batch probes the corpus-wide index. The others are
        matched against that document in a bucket chosen by a per-batch salt.
        """
        hashes, counts = np.unique(probes["hash"], return_counts=True)
        hot_entries = select(
            index, np.isin(index["hash"], hashes[counts > BATCH_FREQUENCY_THRESHOLD])
        )
        has_local_match = _probe_index(hot_entries, probes)[0]
        salt = np.bitwise_xor.reduce(hashes)
        for entries, is_probe in (
            (index, False),
            (select(probes, ~has_local_match), True),
        ):
            yield pack_entries(
                entries, entries["hash"].view(np.uint64), self.n_buckets, is_probe
            )
        for entries, is_probe in (
            (hot_entries, False),
            (select(probes, has_local_match), True),
        ):
            yield pack_entries(
                entries,
                mix64((entries["hash"] ^ salt).view(np.uint64)),
                self.n_buckets,
                is_probe,
            )

    def _partners(self, arrivals: PacketStream) -> Iterator[Columns]:
        for probes, index, positions in _find_earlier_matches(arrivals):
            pairs = probes | {
                "source_id": index["doc_id"][positions],
                "shift": index["start"][positions] - probes["start"],
            }
            yield pack_entries(
                pairs, mix64(probes["doc_id"].view(np.uint64)), self.n_buckets
            )

    def _chains(self, arrivals: PacketStream) -> Iterator[Columns]:
        if not (batches := [entries for _, entries in arrivals]):
            return
        pairs = concat_entries(batches)
        alignment_key = ("doc_id", "version", "source_id", "shift")
        pairs = _in_order(pairs, *alignment_key, "start")
        run_offsets = find_run_offsets(
            *map(pairs.get, alignment_key),
            pairs["start"] - np.arange(len(pairs["start"])),
        )
        seeds = select(pairs, run_offsets[:-1]) | {
            "end": pairs["start"][run_offsets[1:] - 1] + self.min_words
        }

        # Periodic text yields one seed per period. Per block, the first to start and the last to end cover the rest.
        seeds = _in_order(seeds, "doc_id", "version", "start")
        block_offsets = find_run_offsets(
            seeds["doc_id"], seeds["version"], seeds["start"] // self.block_words
        )
        end_order = np.lexsort(
            [seeds["end"], np.repeat(block_offsets[:-1], np.diff(block_offsets))]
        )
        seeds = select(
            seeds, np.union1d(block_offsets[:-1], end_order[block_offsets[1:] - 1])
        )
        start = seeds["start"] + seeds["shift"]
        end = seeds["end"] + seeds["shift"]
        yield seeds | {
            "start": np.maximum(start - self.block_words, 0),
            "end": end + self.block_words,
        }

    def _extended(self, candidates: DataFrame, seeds: DataFrame) -> DataFrame:
        """Verify and extend seeds against their source passages, extracting each distinct passage only once."""
        passage_counts = seeds.groupBy("passage").agg(count("*").alias("n_rows"))
        requests_by_source = passage_counts.groupBy(
            col("passage.source_id").alias("doc_id")
        ).agg(collect_list(struct("passage", "n_rows")).alias("requests"))
        schema = f"passage {dict(seeds.dtypes)['passage']}, n_rows bigint, words binary"
        passages = SizedTable.of(
            map_batches(
                inner_join_to_documents(candidates, SizedTable.of(requests_by_source)),
                _extract_passages,
                schema,
            )
        )
        seeds_with_text = salted_shuffle_join(
            seeds, passages, "passage", xxhash64("doc_id")
        )
        seed = struct("passage.*", "shift", "words")
        seeds_by_document = seeds_with_text.groupBy("doc_id").agg(
            collect_list(seed).alias("seeds")
        )
        joined = candidates.join(seeds_by_document.hint("merge"), "doc_id")
        extended = with_arrow_columns(
            joined, self._extend_batch, f"repeats array<{REPEAT_TYPE}>", "text", "seeds"
        )
        return extended.select(*DOCUMENT_KEY, "repeats").dropDuplicates(DOCUMENT_KEY)

    def _extend_batch(self, texts: pa.Array, seeds: pa.Array) -> Columns:
        repeats = map(
            self._extend, map(bytes.split, to_utf8_bytes(texts)), seeds.to_pylist()
        )
        return {"repeats": [sorted(set(doc_repeats)) for doc_repeats in repeats]}

    def _extend(
        self, words: list[bytes], seeds: list[dict[str, Any]]
    ) -> Iterator[tuple[int, int, int, int]]:
        for seed in seeds:
            offset = max(0, seed["start"] - seed["shift"])
            source_words = seed["words"].split()[
                offset + seed["shift"] - seed["start"] :
            ]
            starts, ends = find_true_runs(
                np.fromiter(
                    map(
                        operator.eq,
                        words[offset : offset + len(source_words)],
                        source_words,
                    ),
                    bool,
                )
            )
            for start, end in zip((offset + starts).tolist(), (offset + ends).tolist()):
                if end - start >= self.min_words:
                    yield start, end, seed["source_id"], start + seed["shift"]


def _hash_words(texts: pa.Array) -> RaggedArray:
    words = [text.split() for text in to_utf8_bytes(texts)]
    hashes = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64)
    return RaggedArray.of_lengths(hashes, np.fromiter(map(len, words), np.int64))


def _find_earlier_matches(
    arrivals: PacketStream,
) -> Iterator[tuple[Entries, Entries, np.ndarray]]:
    """Yield the probes whose hash matches an earlier document, the index, and the matching index positions."""
    index = None
    for is_probe, entries in arrivals:
        if not is_probe:
            index = _deduplicate_by_hash(
                concat_entries([index, entries]) if index else entries
            )
        elif index:
            is_hit, positions = _probe_index(index, entries)
            yield select(entries, is_hit), index, positions[is_hit]


def _probe_index(index: Entries, probes: Entries) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of probes whose hash matches an earlier document, and index positions (valid only for hits)."""
    positions = np.searchsorted(index["hash"][:-1], probes["hash"])
    if not len(index["hash"]):
        return np.zeros(len(positions), bool), positions
    return (index["hash"][positions] == probes["hash"]) & (
        index["doc_id"][positions] < probes["doc_id"]
    ), positions


def _deduplicate_by_hash(entries: Entries) -> Entries:
    """Return one entry per hash in ascending hash order, keeping the smallest by the remaining fields."""
    entries = _in_order(entries, *entries)
    return select(entries, find_run_offsets(entries["hash"])[:-1])


def _in_order(entries: Entries, *sort_keys: str) -> Entries:
    return select(entries, np.lexsort([entries[key] for key in reversed(sort_keys)]))


def _emit_matches(arrivals: PacketStream) -> Iterator[Columns]:
    emitted_positions = np.empty(0, np.int64)
    for probes, index, positions in _find_earlier_matches(arrivals):
        yield probes
        yield select(index, np.setdiff1d(positions, emitted_positions))
        emitted_positions = np.union1d(emitted_positions, positions)


def _extract_passages(batch: pa.RecordBatch) -> Iterator[Columns]:
    def iter_passages(
        text: bytes, requests: list[dict[str, Any]]
    ) -> Iterator[tuple[dict[str, int], int, bytes]]:
        words = text.split()
        for request in requests:
            passage = request["passage"]
            yield passage, request["n_rows"], b" ".join(
                words[passage["start"] : passage["end"]]
            )

    rows = chain.from_iterable(
        map(iter_passages, to_utf8_bytes(batch["text"]), batch["requests"].to_pylist())
    )
    yield from iter_bounded_batches(
        ["passage", "n_rows", "words"], rows, lambda row: len(row[-1])
    )


def _remove_repeats_batch(texts: pa.Array, repeats: pa.Array) -> Columns:
    return rows_to_columns(
        ["n_words", "n_removed", "kept_text"],
        map(_remove_repeats_from_text, to_utf8_bytes(texts), repeats.to_pylist()),
    )


def _remove_repeats_from_text(
    text: bytes, repeats: list[dict[str, int]]
) -> tuple[int, int, bytes]:
    if not repeats:
        return len(text.split()), 0, text
    words = _WORD_WITH_WHITESPACE_PATTERN.findall(text)
    keep_mask = np.ones(len(words), bool)
    for repeat in repeats:
        keep_mask[repeat["start"] : repeat["end"]] = False
    return (
        len(words),
        len(words) - int(keep_mask.sum()),
        b"".join(compress(words, keep_mask.tolist())),
    )
