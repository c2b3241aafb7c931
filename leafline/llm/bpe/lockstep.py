"""Vectorized token counting that applies BPE merges to many sequences in lockstep.

Each iteration finds the lowest-rank pair in every sequence and merges all of its occurrences at once. The
array is then compacted, and sequences with no remaining merges are removed.
"""

from __future__ import annotations

import numpy as np

from leafline.llm.bpe.vocabulary import BLANK, NO_MERGE, Vocabulary
from leafline.llm.support.ragged import (
    RaggedArray,
    split_by_size_budget,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)

# Small enough for a block to fit in the CPU cache.
BLOCK_SYMBOLS = 2**16


def count_merged_tokens(symbols: RaggedArray, vocabulary: Vocabulary) -> np.ndarray:
    """Return the number of tokens in each sequence after all merges are applied."""
    counts = symbols.lengths
    for block in split_by_size_budget(symbols.lengths, BLOCK_SYMBOLS):
        counts[block] = _count_block(
            symbols.take(np.arange(block.start, block.stop)), vocabulary
        )
    return counts


def _count_block(block: RaggedArray, vocabulary: Vocabulary) -> np.ndarray:
    counts = block.lengths
    active = np.arange(len(block))
    # Append a BLANK separator to each sequence to prevent merges across sequence boundaries.
    symbols = np.insert(block.values, block.offsets[1:], BLANK)
    while len(active):
        padded_lengths = counts[active] + 1
        sequence_ids = np.repeat(np.arange(len(active)), padded_lengths)
        ranks = vocabulary.ranks(symbols, np.roll(symbols, -1))
        min_ranks = np.minimum.reduceat(ranks, lengths_to_offsets(padded_lengths)[:-1])
        can_merge = min_ranks < NO_MERGE
        keep_mask = can_merge[sequence_ids]
        pairs = np.flatnonzero((ranks == min_ranks[sequence_ids]) & keep_mask)
        # If a merge can create a higher-priority pair, only the leftmost occurrence is safe to merge.
        pairs = (
            _drop_overlapping_pairs(pairs)
            if vocabulary.ranks_only_rise
            else pairs[find_run_offsets(sequence_ids[pairs])[:-1]]
        )

        symbols[pairs], keep_mask[pairs + 1] = (
            vocabulary.merged_ids[ranks[pairs]],
            False,
        )
        counts[active] -= np.bincount(sequence_ids[pairs], minlength=len(active))
        symbols = symbols[keep_mask]
        active = active[can_merge]
    return counts


def _drop_overlapping_pairs(pairs: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (e.g. ``aaaa``), starting from the left."""
    run_lengths = np.diff(find_run_offsets(pairs - np.arange(len(pairs))))
    return pairs[concat_ranges(0, run_lengths) & 1 == 0]
