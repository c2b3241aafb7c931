"""Apply BPE merges in rank order using segment trees.

Each pre-token has its own tree, whose root holds the leftmost lowest-rank pair. A merge updates three leaves and
their paths to the root, so n symbols take O(n log n) steps. Trees of equal width share arrays and are updated as a
vectorized batch. Batches too small to benefit, as with very long pre-tokens, are processed one tree at a time.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from leafline.llm.bpe.vocabulary import BLANK, NO_MERGE, Vocabulary
from leafline.llm.support.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# Small enough for a forest to fit in the CPU cache.
FOREST_LEAVES = 2**16
MIN_FOREST_TREES = 12


class RankForest:
    """A batch of segment trees with ``width`` leaves each (a power of two). Leaf indices are global across trees."""

    def __init__(self, ranks: np.ndarray, width: int):
        self.levels = [_pack_nodes(ranks, np.arange(len(ranks)))]
        for _ in range(width.bit_length() - 1):
            child_level = self.levels[-1]
            self.levels.append(np.minimum(child_level[::2], child_level[1::2]))

    def next_merges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leftmost leaf index for each tree that still has a mergeable pair."""
        roots = self.levels[-1]
        roots = roots[roots < NO_MERGE << 32]
        return roots >> 32, roots & 0xFFFFFFFF

    def update(self, leaves: np.ndarray, ranks: np.ndarray) -> None:
        self.levels[0][leaves] = _pack_nodes(ranks, leaves)
        nodes = leaves
        for child_level, parent_level in pairwise(self.levels):
            min_values = np.minimum(child_level[nodes], child_level[nodes ^ 1])
            nodes = nodes >> 1
            parent_level[nodes] = min_values


def merge_with_segment_trees(
    symbols: RaggedArray, vocabulary: Vocabulary
) -> RaggedArray:
    """Apply BPE merges to each symbol sequence and return the resulting token IDs."""
    merged = symbols.values.copy()
    lengths = symbols.lengths
    # Pad each sequence with at least one BLANK on both sides so every symbol has two neighbours.
    widths = 2 ** np.ceil(np.log2(lengths + 2)).astype(np.int64)
    for width in np.unique(widths).tolist():
        sequence_ids = np.flatnonzero(widths == width)
        n_trees = max(1, FOREST_LEAVES // width)
        for start in range(0, len(sequence_ids), n_trees):
            batch = sequence_ids[start : start + n_trees]
            source_indices = concat_ranges(symbols.offsets[batch], lengths[batch])
            leaves = concat_ranges(np.arange(len(batch)) * width + 1, lengths[batch])
            padded = np.full(len(batch) * width, BLANK)
            padded[leaves] = merged[source_indices]
            if len(batch) >= MIN_FOREST_TREES:
                _merge_batch(padded, width, vocabulary)
            else:
                for sequence in padded.reshape(-1, width):
                    _merge_single(sequence, vocabulary)
            merged[source_indices] = padded[leaves]
    is_token = merged != BLANK
    return RaggedArray(
        merged[is_token].astype(np.int32), lengths_to_offsets(is_token)[symbols.offsets]
    )


def _merge_batch(symbols: np.ndarray, width: int, vocabulary: Vocabulary) -> None:
    """Merge a batch of padded sequences in place.

    Each merge replaces the left symbol with the merged token and the right one with ``BLANK``.
    Each leaf stores the rank of the pair starting at its position.
    """
    prev_index = np.arange(-1, len(symbols) - 1)
    next_index = np.arange(1, len(symbols) + 1)
    forest = RankForest(vocabulary.ranks(symbols, np.roll(symbols, -1)), width)
    while True:
        ranks, left = forest.next_merges()
        if not len(left):
            return
        right = next_index[left]
        symbols[left], symbols[right] = vocabulary.merged_ids[ranks], BLANK
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        changed_leaves = np.concatenate([prev_index[left], left, right])
        forest.update(
            changed_leaves,
            vocabulary.ranks(
                symbols[changed_leaves], symbols[next_index[changed_leaves]]
            ),
        )


def _merge_single(sequence: np.ndarray, vocabulary: Vocabulary) -> None:
    """Merge a single padded sequence in place. Scalar equivalent of ``_merge_batch``."""
    tree = RankForest(vocabulary.ranks(sequence, np.roll(sequence, -1)), len(sequence))
    symbols = memoryview(sequence)
    merged_ids = memoryview(vocabulary.merged_ids)
    get_rank = vocabulary.rank_by_pair.get
    prev_index = memoryview(np.arange(-1, len(symbols) - 1))
    next_index = memoryview(np.arange(1, len(symbols) + 1))
    levels = list(map(memoryview, tree.levels))
    while (root := levels[-1][0]) < NO_MERGE << 32:
        left = root & 0xFFFFFFFF
        right = next_index[left]
        symbols[left], symbols[right] = merged_ids[root >> 32], BLANK
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        for node in (prev_index[left], right, left):
            min_value = levels[0][node] = (
                get_rank(symbols[node] << 32 | symbols[next_index[node]], NO_MERGE)
                << 32
                | node
            )
            for child_level, parent_level in pairwise(levels):
                min_value = min(min_value, child_level[node ^ 1])
                node = node >> 1
                if parent_level[node] == min_value:
                    break
                parent_level[node] = min_value


def _pack_nodes(ranks: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Pack each rank and leaf index into an int64 so that the minimum is the leftmost leaf with the lowest rank."""
    return ranks.astype(np.int64) << 32 | leaves
