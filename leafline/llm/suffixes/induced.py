"""Suffix array and longest common prefix (LCP) array construction by induced sorting with external priority queues.

This follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013). A suffix is
*S-type* if it sorts before the next one and *L-type* otherwise; an S-type suffix that follows an L-type one is *LMS*
(leftmost S-type, S* in the paper). The LMS substrings are ranked, and the suffixes of the string of ranks are sorted
recursively. The order of the LMS suffixes then induces the L-type order, which induces the S-type order. Each queue
entry holds a suffix and its LCP with the preceding suffix.

To vectorize the work with numpy, entries are popped in the largest batches that no newly induced entry can sort into.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from leafline.llm.suffixes.external import SpillingQueue, Workspace

MAX_SYMBOLS = 2**31 - 1
RUN_SUFFIXES_PER_BATCH = 8_192
# A queue key packs the suffix's first symbol, a seed flag and a sequence number.
_SYMBOL_SHIFT, _IS_SEED = 33, 1 << 32
# A queue value packs the suffix's start, a flag set if the suffix it would induce is already queued, and its LCP.
_HAS_INDUCED = 1 << 31
_COMMON_MASK = (1 << 31) - 1


class SortedSuffixes(NamedTuple):
    """A suffix array (``starts``) and each suffix's capped LCP with the preceding suffix (``common``)."""

    starts: np.ndarray
    common: np.ndarray


def sort_suffixes(
    text: np.ndarray, n_symbols: int, max_lcp: int, space: Workspace
) -> SortedSuffixes:
    """Sort all suffixes of ``text``, whose symbols must be below ``n_symbols`` and end with a unique 0 sentinel."""
    if len(text) > MAX_SYMBOLS:
        raise ValueError(f"a shard may have {MAX_SYMBOLS} symbols at most")
    if len(text) == 1:
        return SortedSuffixes(np.zeros(1, np.int32), np.zeros(1, np.uint8))
    level = _RecursionLevel(
        text, n_symbols, max_lcp, space, _classify_suffixes(text, space)
    )
    sorted_lms = _sort_lms_suffixes(level)
    seeds = (
        (sorted_lms.starts[block], sorted_lms.common[block])
        for block in space.blocks(len(sorted_lms.starts))
    )
    n_l_type = len(text) - int(np.count_nonzero(level.is_small))
    ascending = _InducedSortPass(
        level, len(sorted_lms.starts) + n_l_type, small=False
    ).run(seeds)
    descending = _InducedSortPass(level, len(text), small=True).run(
        _iter_l_suffixes_descending(level, ascending)
    )
    # The descending pass stores each suffix's LCP with the next greater suffix. The extra last entry is 0.
    return SortedSuffixes(descending.starts[::-1], descending.common[:0:-1])


@dataclass(frozen=True)
class _RecursionLevel:
    text: np.ndarray
    n_symbols: int
    cap: int
    space: Workspace
    is_small: np.ndarray

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the capped LCP of pairs of distinct suffixes by direct comparison, doubling the step width."""
        lcp, active, depth, width = (
            np.zeros(len(left), np.int64),
            np.arange(len(left)),
            0,
            4,
        )
        while len(active) and depth < self.cap:
            offsets = np.arange(depth, depth + width)[:, None]
            matches = np.equal(
                *(
                    self.text.take(starts[active] + offsets, mode="clip")
                    for starts in (left, right)
                )
            )
            n_matched = np.logical_and.accumulate(matches).sum(axis=0)
            lcp[active] += n_matched
            active, depth = active[n_matched == width], depth + width
            width = min(2 * width, max(4, self.space.block_items // (len(active) + 1)))
        return np.minimum(lcp, self.cap)


class _RangeMinimumTable:
    """Append-only sparse table for range minimum queries. Row k covers the 2**k values ending at each position."""

    def __init__(self, n_values: int, max_value: int, space: Workspace):
        self._width = n_values + 1
        self._table = space.zeros(
            self._width * n_values.bit_length(), np.min_scalar_type(max_value)
        )
        self._rows = list(self._table.reshape(-1, self._width))
        self.values = self._rows[0]

    def put(self, start: int, values: np.ndarray) -> None:
        end = start + len(values)
        prev_row = self.values
        span = 1
        prev_row[start:end] = values
        for row in self._rows[1 : end.bit_length()]:
            start = max(start, 2 * span - 1)
            np.minimum(
                prev_row[start:end],
                prev_row[start - span : end - span],
                out=row[start:end],
            )
            prev_row, span = row, 2 * span

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        exponents = np.frexp(last - first + 1)[1].astype(np.int64) - 1
        row_offsets = exponents * self._width
        return np.minimum(
            self._table[row_offsets + last],
            self._table[row_offsets + first + (1 << exponents) - 1],
        )


def _classify_suffixes(text: np.ndarray, space: Workspace) -> np.ndarray:
    """Return a mask of the S-type suffixes. A suffix's type is determined by its first change of symbol."""
    is_s_type = space.zeros(len(text), bool)
    is_s_type[-1] = True
    for end in range(len(text) - 1, 0, -space.block_items):
        start = max(0, end - space.block_items)
        symbols = text[start:end]
        next_symbols = text[start + 1 : end + 1]
        changes = np.flatnonzero(symbols != next_symbols)
        run_is_s_type = np.append(
            symbols[changes] < next_symbols[changes], is_s_type[end]
        )
        is_s_type[start:end] = np.repeat(
            run_is_s_type, np.diff(changes, prepend=-1, append=end - start - 1)
        )
    return is_s_type


def _sort_lms_suffixes(level: _RecursionLevel) -> SortedSuffixes:
    space = level.space
    lms_starts = space.zeros(len(level.text) // 2, np.int32)
    n_lms = 0
    for block in space.blocks(len(level.text)):
        block_lms = block[level.is_small[block] & ~level.is_small[block - 1]]
        lms_starts[n_lms : n_lms + len(block_lms)] = block_lms
        n_lms += len(block_lms)
    lms_starts = lms_starts[:n_lms]

    ranks, n_distinct = _rank_lms_substrings(level, lms_starts)
    if n_distinct < n_lms:
        # Each rank represents at least two symbols, so the LCP cap can be halved.
        reduced = sort_suffixes(ranks, n_lms, (level.cap + 1) // 2, space)
    else:
        reduced = SortedSuffixes(
            space.zeros(n_lms, np.int32), space.zeros(n_lms, np.uint8)
        )
        for block in space.blocks(n_lms):
            reduced.starts[ranks[block]] = block

    result = SortedSuffixes(
        space.zeros(n_lms, np.int32), space.zeros(n_lms, np.min_scalar_type(level.cap))
    )
    result.starts[0] = lms_starts[-1]
    for block in space.blocks(n_lms - 1):
        lower = reduced.starts[block]
        upper = reduced.starts[block + 1]
        reduced_lcp = reduced.common[block + 1]
        lcp = lms_starts[upper + reduced_lcp] - lms_starts[upper]
        below_cap = np.flatnonzero(lcp < level.cap)
        lcp[below_cap] += level.common_prefixes(
            lms_starts[(lower + reduced_lcp)[below_cap]],
            lms_starts[(upper + reduced_lcp)[below_cap]],
        )
        result.starts[block + 1], result.common[block + 1] = lms_starts[
            upper
        ], np.minimum(lcp, level.cap)
    return result


def _rank_lms_substrings(
    level: _RecursionLevel, lms_starts: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return each LMS substring's rank (the number of smaller LMS substrings) and the number of distinct ranks.

    Each pass sorts the substrings that have symbols remaining by their current rank and their next few symbols.
    """
    space = level.space
    code_bits = (2 * level.n_symbols).bit_length()
    n_codes = (63 - len(lms_starts).bit_length()) // code_bits
    ranks = space.zeros(len(lms_starts), np.int32)
    n_distinct = 1
    depth = 0

    def get_ends(indices: np.ndarray) -> np.ndarray:
        return lms_starts.take(indices + 1, mode="clip")

    def enqueue(queue: SpillingQueue, indices: np.ndarray, start_offset: int) -> None:
        keys = ranks[indices].astype(np.int64)
        starts = lms_starts[indices]
        ends = get_ends(indices)
        for offset in range(start_offset, start_offset + n_codes):
            positions = np.minimum(starts + np.int64(offset), ends)
            keys = (
                keys << code_bits - 1 | level.text[positions]
            ) << 1 | level.is_small[positions]
        order = keys.argsort()
        queue.push(keys[order], indices[order])

    queue = SpillingQueue(space)
    for block in space.blocks(len(lms_starts)):
        enqueue(queue, block, 0)
    while len(queue.peek(1)[0]):
        depth += n_codes
        next_queue = SpillingQueue(space)
        key_runs = _RunStartTracker()
        rank_runs = _RunStartTracker()
        for keys, indices in queue.drain():
            old_ranks = keys >> n_codes * code_bits
            ranks[indices] = (
                old_ranks + key_runs.extend(keys) - rank_runs.extend(old_ranks)
            )
            enqueue(
                next_queue,
                indices[get_ends(indices) - lms_starts[indices] >= depth],
                depth,
            )
        queue, n_distinct = next_queue, n_distinct + key_runs.n_runs - rank_runs.n_runs
    return ranks, n_distinct


class _RunStartTracker:
    """Tracks, for each value in a sorted stream, the index at which its run of equal values starts."""

    def __init__(self) -> None:
        self.n_runs = self._n_seen = self._run_start = 0
        self._last = -1

    def extend(self, values: np.ndarray) -> np.ndarray:
        is_run_start = np.diff(values, prepend=self._last) != 0
        starts = np.maximum.accumulate(
            np.where(
                is_run_start, self._n_seen + np.arange(len(values)), self._run_start
            )
        )
        self.n_runs += np.count_nonzero(is_run_start)
        self._n_seen, self._run_start, self._last = (
            self._n_seen + len(values),
            starts[-1],
            values[-1],
        )
        return starts


def _iter_l_suffixes_descending(
    level: _RecursionLevel, ascending: SortedSuffixes
) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Yield the L-type suffixes in descending order, each with its LCP with the previously yielded suffix."""
    last = len(ascending.starts) - 1
    for block in level.space.blocks(last + 1):
        ranks = last - block
        ranks = ranks[~level.is_small[ascending.starts[ranks]]]
        # LMS suffixes sort last in their first-symbol bucket, so the next L-type suffix has a different first symbol.
        is_before_lms = level.is_small[ascending.starts.take(ranks + 1, mode="clip")]
        yield ascending.starts[ranks], np.where(
            is_before_lms, 0, ascending.common[ranks + 1]
        )


class _InducedSortPass:
    """One pass that merges sorted seeds with the L-type suffixes (ascending) or, if ``small``, S-type (descending).

    When a suffix is popped, its child (the suffix starting one symbol earlier) is pushed if it has the target type.
    Suffixes with the same first symbol are popped in FIFO order, ahead of the seeds.
    """

    def __init__(self, level: _RecursionLevel, n_out: int, small: bool):
        self._level = level
        self._small = small
        self._n_done = 0
        self._queue = SpillingQueue(level.space)
        self._in_order = level.space.zeros(n_out, np.int32)
        self._minima = _RangeMinimumTable(n_out, level.cap, level.space)
        # Per symbol, 1 + the sequence number of the last pushed suffix that starts with it, or 0 if there is none.
        self._entered = level.space.zeros(level.n_symbols, np.int32)
        self._symbol_type = np.min_scalar_type(level.n_symbols)

    def run(self, seeds: Iterable[tuple[np.ndarray, np.ndarray]]) -> SortedSuffixes:
        n_seeds = batch_size = 0
        for starts, lcp in seeds:
            seq_nums = np.arange(n_seeds, n_seeds := n_seeds + len(starts))
            keys = self._symbols_at(starts) << _SYMBOL_SHIFT | _IS_SEED | seq_nums
            self._queue.push(keys, starts.astype(np.int64) << 32 | lcp)
        while self._n_done < len(self._in_order):
            batch_size = self._step(*self._queue.peek(4 * batch_size + 256))
        return SortedSuffixes(self._in_order, self._minima.values)

    def _step(self, keys: np.ndarray, values: np.ndarray) -> int:
        """Pop the smallest entries that precede all their children, push the children, and return the number popped."""
        starts, first_seq_num = values >> 32, self._n_done
        # The child of the full text wraps around to the 0 sentinel, which is thus popped last in the descending pass.
        parents = (
            (self._level.is_small[starts - 1] == self._small)
            & (values & _HAS_INDUCED == 0)
        ).nonzero()[0]
        symbols = self._symbols_at(starts[parents] - 1)
        batch_size = (
            int(keys.searchsorted(symbols.min() << _SYMBOL_SHIFT | _IS_SEED))
            if len(parents)
            else len(keys)
        )
        self._queue.drop(batch_size)
        self._put_out(
            keys[:batch_size], starts[:batch_size], values[:batch_size] & _COMMON_MASK
        )

        order = (
            symbols[: parents.searchsorted(batch_size)]
            .astype(self._symbol_type)
            .argsort(kind="stable")
        )
        parents, symbols = parents[order], symbols[order]
        children = starts[parents] - 1
        seq_nums = parents + first_seq_num
        n_in_runs = symbols.searchsorted(keys[batch_size - 1] >> _SYMBOL_SHIFT, "right")
        if (
            n_in_runs
            and (self._queue.peek(1)[0] >> 32 > keys[batch_size - 1] >> 32).all()
        ):
            self._queue_runs(symbols[0], children[:n_in_runs], seq_nums[:n_in_runs])
            symbols = symbols[n_in_runs:]
            children = children[n_in_runs:]
            seq_nums = seq_nums[n_in_runs:]
        if len(children):
            self._queue_children(symbols, children, seq_nums)
        return batch_size

    def _put_out(self, keys: np.ndarray, starts: np.ndarray, lcp: np.ndarray) -> None:
        offset = self._n_done
        self._in_order[offset : offset + len(starts)] = starts
        # The first seed of each symbol has not been compared with its predecessor, so compute that LCP directly.
        boundaries = (lcp == 0).nonzero()[0][offset == 0 :]
        boundaries = boundaries[keys[boundaries] & _IS_SEED != 0]
        if len(boundaries):
            lcp[boundaries] = self._level.common_prefixes(
                starts[boundaries], self._in_order[boundaries + (offset - 1)]
            )
        self._minima.put(offset, lcp)
        self._n_done += len(starts)

    def _queue_children(
        self, symbols: np.ndarray, children: np.ndarray, seq_nums: np.ndarray
    ) -> None:
        """Push induced suffixes. For equal first symbols, the LCP is 1 + the minimum LCP between their parents."""
        is_boundary = np.concatenate([[True], symbols[1:] != symbols[:-1], [True]])
        range_starts = np.where(
            is_boundary[:-1],
            self._entered[symbols],
            np.concatenate([[0], seq_nums[:-1] + 1]),
        )
        self._entered[symbols[is_boundary[1:]]] = seq_nums[is_boundary[1:]] + 1
        lcp = (
            np.minimum(self._minima.least(range_starts, seq_nums), self._level.cap - 1)
            + 1
        ) * (range_starts > 0)
        children[-1] %= len(self._level.text)
        self._queue.push(symbols << _SYMBOL_SHIFT | seq_nums, children << 32 | lcp)

    def _queue_runs(
        self, symbol: int, children: np.ndarray, seq_nums: np.ndarray
    ) -> None:
        """Push the children that will be popped next, along with their descendants within runs of the same symbol.

        These are popped consecutively, generation by generation, and would otherwise need one step per generation.
        """
        text = self._level.text
        descendants = (
            children
            - np.arange(
                1 + min(len(text), RUN_SUFFIXES_PER_BATCH) // (len(children) + 8)
            )[:, None]
        )
        in_run = np.logical_and.accumulate(text[descendants] == text[children[0]])
        starts = descendants[in_run]
        has_induced = np.append(in_run[1:], np.zeros_like(in_run[:1]), axis=0)[in_run]
        seq_nums = np.append(seq_nums, self._n_done + has_induced.nonzero()[0])
        self._entered[symbol] = seq_nums[-1] + 1
        lcp = self._level.common_prefixes(
            starts, np.append(self._in_order[self._n_done - 1], starts[:-1])
        )
        self._queue.push(
            symbol << _SYMBOL_SHIFT | seq_nums,
            starts << 32 | has_induced * _HAS_INDUCED | lcp,
        )

    def _symbols_at(self, positions: np.ndarray) -> np.ndarray:
        symbols = self._level.text[positions].astype(np.int64)
        return self._level.n_symbols - 1 - symbols if self._small else symbols
