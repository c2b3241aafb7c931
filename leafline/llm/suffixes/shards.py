"""Detection of repeated windows in the text regions of a single partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from leafline.llm.suffixes.external import Workspace
from leafline.llm.suffixes.induced import sort_suffixes
from leafline.llm.support.ragged import (
    RaggedArray,
    concat_ranges,
    find_run_offsets,
    find_true_runs,
)
from leafline.llm.support.tasks import Columns

SPAN_TYPE = "struct<start: int, end: int>"
SEARCH_RESULT_SCHEMA = f"doc_no bigint, text_hash bigint, spans array<{SPAN_TYPE}>, open_starts array<int>, open_digests binary"

# Separator appended to each region. Symbol 0 is the end-of-shard sentinel, and byte b is encoded as symbol b + 1.
_DIVIDER = 257


def search_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int, space: Workspace
) -> Iterator[Columns]:
    """Buffer regions into shards of whole groups and search each shard. The input must be sorted by ``group``."""
    buffered, n_bytes, last_group = [], 0, None
    for batch in batches:
        groups = batch["group"].to_numpy()
        byte_offsets = RaggedArray.of_bytes(batch["bytes"]).offsets
        n_consumed = 0
        for group_start in find_run_offsets(groups)[:-1].tolist():
            if (
                n_bytes + byte_offsets[group_start] - byte_offsets[n_consumed]
                >= shard_bytes
                and groups[group_start] != last_group
            ):
                yield search_shard(
                    pa.concat_batches([*buffered, batch[n_consumed:group_start]]),
                    window,
                    space,
                )
                buffered, n_bytes, n_consumed = [], 0, group_start
        buffered.append(batch[n_consumed:])
        n_bytes = n_bytes + byte_offsets[-1] - byte_offsets[n_consumed]
        last_group = groups[-1]
    if buffered:
        yield search_shard(pa.concat_batches(buffered), window, space)


def search_shard(regions: pa.RecordBatch, window: int, space: Workspace) -> Columns:
    """Return, per region, the document ``spans`` covered by windows that occur more than once in the shard.

    Regions flagged ``is_open`` may also have duplicates in other shards. For each distinct window in those regions,
    the start offset and 128-bit digest of one occurrence are also returned.
    """
    content = RaggedArray.of_bytes(regions["bytes"])
    region_offsets = content.offsets + np.arange(len(content) + 1)
    text = space.keep(
        np.append(
            np.insert(content.values + np.uint16(1), content.offsets[1:], _DIVIDER),
            np.uint16(0),
        )
    )
    suffixes = sort_suffixes(text, _DIVIDER + 1, window, space)

    # Equal windows are adjacent in the suffix array. A window containing a separator never matches a valid window.
    is_repeated = space.zeros(len(text), bool)
    is_duplicate = space.zeros(len(text), bool)
    for block in space.blocks(len(text)):
        duplicate_ranks = block[suffixes.common[block] == window]
        is_duplicate[suffixes.starts[duplicate_ranks]] = is_repeated[
            suffixes.starts[duplicate_ranks - 1]
        ] = True
    n_windows = content.lengths - window + 1
    is_repeated |= is_duplicate
    is_repeated[
        concat_ranges(region_offsets[:-1] + n_windows, np.full(len(content), window))
    ] = False

    def to_doc_positions(positions: np.ndarray) -> RaggedArray:
        """Convert sorted shard positions to document positions, grouped by region."""
        offsets = np.searchsorted(positions, region_offsets)
        shifts = np.repeat(
            regions["start"].to_numpy() - region_offsets[:-1], np.diff(offsets)
        )
        return RaggedArray((positions + shifts).astype(np.int32), offsets)

    run_starts, run_ends = find_true_runs(is_repeated)
    starts = to_doc_positions(run_starts)
    ends = to_doc_positions(run_ends + window - 1)
    spans = pa.StructArray.from_arrays([starts.values, ends.values], ["start", "end"])
    open_positions = concat_ranges(
        region_offsets[:-1],
        n_windows * regions["is_open"].to_numpy(zero_copy_only=False),
    )
    open_positions = open_positions[~is_duplicate[open_positions]]
    open_starts = to_doc_positions(open_positions)
    symbols = memoryview(text)
    digests = b"".join(
        xxh3_128_digest(symbols[pos : pos + window]) for pos in open_positions.tolist()
    )
    return {
        "doc_no": regions["doc_no"],
        "text_hash": regions["text_hash"],
        "spans": pa.ListArray.from_arrays(pa.array(starts.offsets, pa.int32()), spans),
        "open_starts": open_starts.to_lists(),
        "open_digests": RaggedArray(
            np.frombuffer(digests, np.uint8), 16 * open_starts.offsets
        ).to_binary(),
    }
