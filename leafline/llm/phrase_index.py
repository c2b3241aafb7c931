"""A positional inverted index for phrase and proximity search over a corpus.

The index is a Parquet table with one row per segment and term, where a segment covers a few megabytes of text. It is
written without a shuffle, and since posting lists are bounded by the segment size, frequent terms need no special
handling. A search indexes the query texts in the same way, joins the two indexes on term, and intersects the posting
lists per segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline, xxhash64

from leafline.llm.postings import (
    PostingLists,
    build_inverted_index,
    pack_gaps,
    unpack_gaps,
)
from leafline.llm.support.columns import document_key
from leafline.llm.support.joins import (
    materialize_and_cleanup,
    fits_broadcast,
    salted_join,
)
from leafline.llm.support.ragged import lengths_to_offsets, concat_ranges
from leafline.llm.support.tasks import Columns, map_groups, map_partitions

WINDOW_WORDS_PER_BATCH = 1_000_000

_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}
# Sentinel term for the row that lists a segment's texts and their word counts. No text contains the empty term.
_CONTENTS_TERM = b""


@dataclass(frozen=True)
class PhraseIndex:
    """An index table of ``segment``, ``term`` and packed ``gaps``. Empty-term rows hold each segment's ``contents``."""

    rows: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PhraseIndex:
        """Index each row's full text into a new directory. Null texts have no words; other columns are not stored."""
        segments = _build_segments(docs.select(*document_key(), "text"))
        segments.write.options(**_PARQUET_OPTIONS).parquet(path)
        return cls(docs.sparkSession.read.schema(segments.schema).parquet(path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PhraseIndex:
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and ``n_words`` for every indexed row."""
        return self.rows.filter(col("term") == _CONTENTS_TERM).select(
            inline("contents")
        )

    def search(
        self, items: DataFrame, window: int | None = None, slop: int = 0
    ) -> DataFrame:
        """Find all matches of each item's ``text``, or of any ``window`` consecutive words of it, within a document.

        An item shorter than ``window`` is matched whole, and an item with no words never matches. A match may contain
        up to ``slop`` inserted words. Each output row has ``doc_id``, ``text_hash``, ``item_id``, the window's
        ``item_start`` (the first, if it repeats within the item), and its ``start`` and exclusive ``end`` in the
        document. Positions are zero-based word offsets. Duplicate rows on either side produce duplicate matches.
        """
        item_index = _build_segments(items.select("item_id", "text").hint("rebalance"))
        item_index = item_index.toDF(
            "item_segment", "term", "item_gaps", "item_contents"
        )
        spark = items.sparkSession
        sized_item_index = materialize_and_cleanup(spark, lambda: item_index)
        if not fits_broadcast(sized_item_index):
            term_row_counts = self.rows.groupBy("term").agg(count("*").alias("n_rows"))
            sized_item_index = materialize_and_cleanup(
                spark, partial(sized_item_index.rows.join, term_row_counts, "term")
            )

        postings = salted_join(
            self.rows, sized_item_index, "term", xxhash64("segment")
        ).drop("term", "n_rows")
        id_type = items.select("item_id").dtypes[0][1]
        schema = f"doc_id bigint, text_hash bigint, item_id {id_type}, item_start bigint, start bigint, end bigint"
        return map_groups(
            postings,
            ["segment", "item_segment"],
            partial(_search_segment, window=window, slop=slop),
            schema,
        )


def _build_segments(texts: DataFrame) -> DataFrame:
    key_fields = ", ".join(
        f"{name}: {dtype}" for name, dtype in texts.drop("text").dtypes
    )
    schema = f"segment bigint, term binary, gaps binary, contents array<struct<{key_fields}, n_words: bigint>>"
    return map_partitions(texts, _invert_batches, schema)


def _invert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for segment_id, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        terms, positions, n_words = build_inverted_index(batch["text"])
        metadata = (
            batch.drop_columns("text")
            .append_column("n_words", pa.array(n_words))
            .to_struct_array()
        )
        contents = pa.ListArray.from_arrays([0, len(metadata)], metadata)
        yield {
            "segment": [segment_id],
            "term": [_CONTENTS_TERM],
            "gaps": [None],
            "contents": contents,
        }
        yield {
            "segment": np.full(len(terms), segment_id),
            "term": terms,
            "gaps": pack_gaps(positions),
            "contents": pa.nulls(len(terms), contents.type),
        }


def _search_segment(
    lists: pa.Table, window: int | None, slop: int
) -> Iterator[Columns]:
    """Match one item segment against one corpus segment, given both sides' posting lists for their shared terms."""
    docs, items = (
        pc.list_flatten(lists[column]).combine_chunks()
        for column in ("contents", "item_contents")
    )
    doc_offsets, item_offsets = (
        lengths_to_offsets(metadata.field("n_words").to_numpy())
        for metadata in (docs, items)
    )
    postings = PostingLists(unpack_gaps(lists["gaps"].combine_chunks()))
    item_positions = unpack_gaps(lists["item_gaps"].combine_chunks())
    item_term_ids = np.full(item_offsets[-1], -1)
    item_term_ids[item_positions.values] = item_positions.owners()

    for item_idx, item_start, phrases in _iter_windows(
        item_term_ids, item_offsets, window
    ):
        for phrase_idx, start, end in postings.match(phrases, slop):
            doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
            within_doc = end <= doc_offsets[doc_idx + 1]
            doc_idx = doc_idx[within_doc]
            phrase_idx = phrase_idx[within_doc]
            start = start[within_doc]
            end = end[within_doc]
            yield {
                "doc_id": docs.field("doc_id").take(doc_idx),
                "text_hash": docs.field("text_hash").take(doc_idx),
                "item_id": items.field("item_id").take(item_idx[phrase_idx]),
                "item_start": item_start[phrase_idx],
                "start": start - doc_offsets[doc_idx],
                "end": end - doc_offsets[doc_idx],
            }


def _iter_windows(
    term_ids: np.ndarray, offsets: np.ndarray, window: int | None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield item indices, starts and term ids of each item's distinct windows, skipping any with a missing term (-1)."""
    n_words = np.diff(offsets)
    widths = n_words if window is None else np.minimum(n_words, window)
    for width in np.unique(widths[widths > 0]).tolist():
        selected_items = np.flatnonzero(widths == width)
        n_windows = n_words[selected_items] - width + 1
        window_items = np.repeat(selected_items, n_windows)
        window_starts = concat_ranges(0, n_windows)
        batch_size = max(1, WINDOW_WORDS_PER_BATCH // width)
        for i in range(0, len(window_items), batch_size):
            item_idx = window_items[i : i + batch_size]
            start = window_starts[i : i + batch_size]
            phrases = term_ids[(offsets[item_idx] + start)[:, None] + np.arange(width)]
            valid = np.flatnonzero((phrases >= 0).all(axis=1))
            distinct = valid[
                np.unique(
                    np.column_stack([item_idx, phrases])[valid],
                    axis=0,
                    return_index=True,
                )[1]
            ]
            yield item_idx[distinct], start[distinct], phrases[distinct]
