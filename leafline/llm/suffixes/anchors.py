"""Content-defined chunking that assigns identical windows to chunks with the same anchor, regardless of position.

A window's anchor is its minimizer: the minimum hash over its substrings of about a third of its length. It depends only
on the window's bytes, and adjacent windows usually share it. A chunk is a run of windows with the same anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from leafline.llm.support.hashing import reduce_sliding_windows, hash_windows
from leafline.llm.support.ragged import RaggedArray, concat_ranges, find_run_offsets

MIN_WINDOW_BYTES = 8
# Small enough for a batch to fit in the CPU cache.
WINDOWS_PER_BATCH = 2**15


class AnchoredChunks(NamedTuple):
    """Chunks of windows starting in ``[start, end)`` of a text. ``n_places`` counts each chunk's anchor positions."""

    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    n_places: np.ndarray


def split_anchored_chunks(texts: RaggedArray, window: int) -> AnchoredChunks:
    """Split texts into chunks so that every window of ``window`` bytes belongs to exactly one chunk."""
    segment_starts, anchors = _find_anchor_changes(texts.values, window)
    text_starts = texts.offsets[:-1]
    start_limits = texts.offsets[1:] - window + 1
    text_indices = np.flatnonzero(start_limits > text_starts)
    segment_offsets = (
        np.searchsorted(segment_starts, text_starts[text_indices], "right") - 1
    )
    counts = (
        np.searchsorted(segment_starts, start_limits[text_indices]) - segment_offsets
    )
    segment_indices = concat_ranges(segment_offsets, counts)
    text_indices = np.repeat(text_indices, counts)

    run_offsets = find_run_offsets(text_indices, anchors[segment_indices])
    text_no = text_indices[run_offsets[:-1]]
    first_segment = segment_indices[run_offsets[:-1]]
    last_segment = segment_indices[run_offsets[1:] - 1]
    start = np.maximum(segment_starts[first_segment], text_starts[text_no])
    end = np.minimum(
        np.append(segment_starts, len(texts.values))[last_segment + 1],
        start_limits[text_no],
    )
    return AnchoredChunks(
        text_no,
        start - text_starts[text_no],
        end - text_starts[text_no],
        anchors[first_segment],
        np.diff(run_offsets),
    )


def _find_anchor_changes(
    data: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets in the concatenated texts where the anchor position changes, and the new anchors."""
    anchor_bytes = max(MIN_WINDOW_BYTES, 1 << (window // 3).bit_length() - 1)
    position_mask = np.uint64((1 << (WINDOWS_PER_BATCH + window).bit_length()) - 1)
    results = [np.empty((3, 0), np.int64)]
    for batch_start in range(0, len(data) - window + 1, WINDOWS_PER_BATCH):
        batch = data[batch_start : batch_start + WINDOWS_PER_BATCH + window - 1]
        hashes = hash_windows(
            np.ndarray(len(batch) - 7, "<u8", batch, strides=1).copy(),
            anchor_bytes,
            covered=8,
        )
        # Pack each hash's position into its low bits so that the minimum also gives its position.
        packed_hashes = hashes & ~position_mask | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = reduce_sliding_windows(
            packed_hashes, window - anchor_bytes + 1, np.minimum
        )
        changes = find_run_offsets(minimizers)[:-1]
        positions = (minimizers[changes] & position_mask).view(np.int64)
        results.append(
            np.stack(
                [
                    batch_start + changes,
                    batch_start + positions,
                    hashes[positions].view(np.int64),
                ]
            )
        )
    starts, positions, anchors = np.concatenate(results, axis=1)
    changes = find_run_offsets(positions)[:-1]
    return starts[changes], anchors[changes]
