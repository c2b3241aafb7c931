"""Near-duplicate document clustering and deduplication using SimHash fingerprints."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from leafline.llm.components import connected_components
from leafline.llm.pigeonhole import find_hamming_edges
from leafline.llm.support.columns import DOCUMENT_KEY, document_key
from leafline.llm.support.joins import (
    join_to_documents,
    materialize_and_cleanup,
    salted_join,
)
from leafline.llm.support.tasks import Columns, to_utf8_bytes, with_arrow_columns
from leafline.operators.lookup import SizedTable
from leafline.storage import stage

SHINGLES_PER_BATCH = 2**15


@dataclass(frozen=True)
class SimHash:
    """SimHash over shingles of ``shingle_words`` words. Fingerprints match within Hamming distance ``max_distance``."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42

    def fingerprint(self, text: bytes) -> int:
        """Return the bits set in more than half of the shingles' XXH64 hashes, as a signed 64-bit integer.

        Words are split on ASCII whitespace, and only A-Z is lowercased. Text shorter than a shingle is treated as
        one shingle, and text with no words returns 0.
        """
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        bit_counts = np.zeros(64, np.int64)
        for shingles in batched(
            map(b" ".join, zip(*(words[offset:] for offset in range(width)))),
            SHINGLES_PER_BATCH,
        ):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(self.seed)), "<u8", len(shingles)
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(words) - width + 1), "little", signed=True
        )


def with_fingerprints(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Add the 64-bit ``fingerprint`` of the full text, or 0 if the text is null."""

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return {"fingerprint": list(map(simhash.fingerprint, to_utf8_bytes(texts)))}

    return with_arrow_columns(docs, compute_fingerprints, "fingerprint bigint", "text")


def find_near_duplicate_groups(
    docs: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``group`` and ``component_id`` for every row.

    ``group`` is the smallest fingerprint in the row's connected component, or null for a singleton.
    ``component_id`` is the smallest id in the component, including the row's own. Texts with no words and rows with
    a null id are matched like any others; ``component_id`` is null only if every id in the component is null. Only
    distinct fingerprints are searched, so exact duplicates add no search cost.
    """
    fingerprints = stage(
        with_fingerprints(docs, simhash).select(*document_key(), "fingerprint")
    )
    duplicates = materialize_and_cleanup(
        docs.sparkSession,
        lambda: _find_duplicate_fingerprints(fingerprints, simhash.max_distance),
    )
    grouped = salted_join(
        fingerprints, duplicates, "fingerprint", xxhash64(*DOCUMENT_KEY), "left"
    )
    return grouped.select(
        *DOCUMENT_KEY,
        "fingerprint",
        "group",
        coalesce("least_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one unmodified row per group: the first when ordered by id (nulls last), then text hash."""
    duplicates = materialize_and_cleanup(
        docs.sparkSession,
        lambda: _find_duplicates_to_drop(find_near_duplicate_groups(docs, simhash)),
    )
    unique_docs = join_to_documents(
        docs, replace(duplicates, rows=duplicates.rows.drop("stays")), "left_anti"
    )
    keys_to_deduplicate = replace(
        duplicates, rows=duplicates.rows.filter("stays").drop("stays")
    )
    if keys_to_deduplicate.rows.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_to_documents(docs, keys_to_deduplicate, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _find_duplicate_fingerprints(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each fingerprint in a multi-row group, with its ``n_rows``, ``group`` and the group's ``least_id``."""
    counts = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n_docs")
    )
    distinct = SizedTable.of(counts)
    roots = connected_components(
        find_hamming_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = distinct.rows.join(roots, "fingerprint", "left").withColumn(
        "group", coalesce("root", "fingerprint")
    )
    groups = members.groupBy("group").agg(
        F.min("doc_id").alias("least_id"),
        count("*").alias("n_rows"),
        F.sum("n_docs").alias("size"),
    )
    duplicates = salted_join(
        members,
        SizedTable.of(groups.filter("size > 1")),
        "group",
        xxhash64("fingerprint"),
    )
    return duplicates.select(
        "fingerprint", "group", "least_id", col("n_docs").alias("n_rows")
    )


def _find_duplicates_to_drop(groups: DataFrame) -> DataFrame:
    """Return the keys of documents to drop, and of retained documents that have duplicate rows (flagged ``stays``)."""
    members = stage(
        groups.filter("group IS NOT NULL").groupBy("group", *DOCUMENT_KEY).count()
    )
    sort_key = struct(isnull("doc_id"), *DOCUMENT_KEY)
    representatives = SizedTable.of(
        members.groupBy("group").agg(
            F.min(sort_key).alias("first"), count("*").alias("n_rows")
        )
    )
    joined = salted_join(members, representatives, "group", xxhash64(*DOCUMENT_KEY))
    flagged = joined.withColumn("stays", col("first") == sort_key)
    return flagged.filter("NOT stays OR count > 1").select(*DOCUMENT_KEY, "stays")
