"""Build, compress and intersect the posting lists for one segment of a positional index.

Positions are word offsets from the start of the segment and do not reset between texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leafline.llm.support.ragged import (
    RaggedArray,
    split_by_size_budget,
    lengths_to_offsets,
    concat_ranges,
)

# Terms consist of ASCII letters, ASCII digits and any non-ASCII bytes.
_SEPARATORS = bytes(byte for byte in range(0x80) if not bytes([byte]).isalnum())
_IS_TERM_BYTE = bytes(byte not in _SEPARATORS for byte in range(0x100))

CANDIDATES_PER_BATCH = 500_000


def build_inverted_index(texts: pa.Array) -> tuple[pa.Array, RaggedArray, np.ndarray]:
    """Return the sorted distinct terms (ASCII-lowercased), their positions, and each text's word count."""
    text_bytes = RaggedArray.of_bytes(texts)
    raw = np.insert(text_bytes.values, text_bytes.offsets[1:], 0).tobytes()
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(raw.translate(_IS_TERM_BYTE), bool), prepend=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    words = RaggedArray.of_lengths(
        np.frombuffer(raw.lower().translate(None, _SEPARATORS), np.uint8), ends - starts
    )

    encoded = pc.dictionary_encode(words.to_binary())
    order = pc.sort_indices(encoded.dictionary)
    term_ids = (
        pc.inverse_permutation(order.cast(pa.int64())).take(encoded.indices).to_numpy()
    )
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))) & 0xFFFFFFFF
    n_words = np.diff(
        np.searchsorted(starts, text_bytes.offsets + np.arange(len(text_bytes.offsets)))
    )
    return (
        encoded.dictionary.take(order),
        RaggedArray.of_lengths(positions, np.bincount(term_ids)),
        n_words,
    )


def pack_gaps(positions: RaggedArray) -> pa.Array:
    """Delta-encode posting lists as varints (7 data bits and a continuation bit per byte). Lists must be non-empty."""
    list_starts = positions.offsets[:-1]
    gaps = np.diff(positions.values, prepend=0)
    gaps[list_starts] = positions.values[list_starts]
    widths = 1 + sum(gaps >= 1 << bits for bits in (7, 14, 21, 28))
    packed = RaggedArray.of_lengths(
        (np.repeat(gaps, widths) >> 7 * concat_ranges(0, widths)).astype(np.uint8)
        | 0x80,
        widths,
    )
    packed.values[packed.offsets[1:] - 1] &= 0x7F
    return packed.joined(positions.offsets).to_binary()


def unpack_gaps(packed_lists: pa.Array) -> RaggedArray:
    packed = RaggedArray.of_bytes(packed_lists)
    gap_offsets = np.flatnonzero(np.insert(packed.values < 0x80, 0, True))
    prefix_sums = lengths_to_offsets(
        (packed.values & 0x7F) << 7 * concat_ranges(0, np.diff(gap_offsets))
    )[gap_offsets]
    offsets = np.searchsorted(gap_offsets, packed.offsets)
    return RaggedArray(
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


class PostingLists:
    """Sorted lists of word positions, indexed by term id."""

    def __init__(self, positions: RaggedArray):
        self._positions = positions
        self._lengths = positions.lengths
        self._entries = np.append(
            positions.owners() << 32 | positions.values, np.iinfo(np.int64).max
        )

    def match(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the phrase index, start and end of every match, in batches. Each phrase is a row of term ids.

        Terms must appear in order, with at most ``slop`` inserted words in total. Only the shortest match is returned
        for each start position.
        """
        rarity_order = np.argsort(self._lengths[phrases], axis=1)
        rarest_terms = np.take_along_axis(phrases, rarity_order[:, :1], axis=1)[:, 0]
        for batch in split_by_size_budget(
            self._lengths[rarest_terms] * (slop + 1), CANDIDATES_PER_BATCH
        ):
            # Every possible start is a position of the rarest term, minus its offset in the phrase and any slop.
            rarest_postings = self._positions.take(rarest_terms[batch])
            phrase_idx = batch.start + rarest_postings.owners()
            starts = (rarest_postings.values - rarity_order[phrase_idx, 0])[
                :, None
            ] - np.arange(slop + 1)
            candidates = np.unique((phrase_idx[:, None] << 32 | starts)[starts >= 0])
            phrase_idx = candidates >> 32
            start = candidates & 0xFFFFFFFF
            for offsets in rarity_order.T[1:]:
                expected_pos = start + offsets[phrase_idx]
                is_match = (
                    self._next(phrases[phrase_idx, offsets[phrase_idx]], expected_pos)
                    <= expected_pos + slop
                )
                phrase_idx = phrase_idx[is_match]
                start = start[is_match]
            yield (
                self._in_order(phrases, phrase_idx, start, slop)
                if slop
                else (phrase_idx, start, start + phrases.shape[1])
            )

    def _in_order(
        self, phrases: np.ndarray, phrase_idx: np.ndarray, start: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Filter candidates that passed the proximity check to those whose terms also appear in phrase order."""
        end = start
        for offset, term_ids in enumerate(phrases.T):
            next_pos = self._next(term_ids[phrase_idx], end)
            is_match = next_pos <= (start + offset + slop if offset else start)
            phrase_idx = phrase_idx[is_match]
            start = start[is_match]
            end = next_pos[is_match] + 1
        return phrase_idx, start, end

    def _next(self, term_ids: np.ndarray, min_pos: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_pos``, or a value >= 2**32 if there is none."""
        return self._entries[
            np.searchsorted(self._entries, term_ids << 32 | min_pos)
        ] - (term_ids << 32)
