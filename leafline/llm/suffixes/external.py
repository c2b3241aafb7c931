"""External-memory arrays and a priority queue that spill to disk to bound memory usage."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Keys in ascending order and their corresponding values.
SortedRun = tuple[np.ndarray, np.ndarray]

FRONT_ITEMS = 8_192
MAX_RUNS = 48
_SAMPLE_STEP = 128
_EMPTY_RUN: SortedRun = np.empty(0, np.int64), np.empty(0, np.int64)


@dataclass(frozen=True)
class Workspace:
    """Scratch storage for processing arrays in blocks of ``block_items``.

    Larger arrays are memory-mapped to files in ``folder``, unless it is None. The files are anonymous, so they are
    freed along with their arrays, even if the task is killed.
    """

    folder: str | None
    block_items: int = 2**18

    def zeros(self, n_items: int, dtype: type) -> np.ndarray:
        if self.folder is None or n_items <= self.block_items:
            return np.zeros(n_items, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.memmap(file, dtype, "w+", shape=n_items).view(np.ndarray)

    def keep(self, items: np.ndarray) -> np.ndarray:
        """Store an array for read-only use, spilling it to disk if it is large and a folder is set."""
        if self.folder is None or len(items) <= self.block_items:
            return items
        with tempfile.TemporaryFile(dir=self.folder) as file:
            items.tofile(file)
            return np.memmap(file, items.dtype, "r").view(np.ndarray)

    def blocks(self, n_items: int) -> Iterator[np.ndarray]:
        """Yield the indices in ``range(n_items)``, one block at a time."""
        for start in range(0, n_items, self.block_items):
            yield np.arange(start, min(start + self.block_items, n_items))


class SpillingQueue:
    """A priority queue of 64-bit keys and values, pushed and popped in bulk.

    The smallest items are kept sorted in memory as the front. The rest accumulate in a buffer that is sorted and
    spilled as a run when full. An empty front is refilled by merging the heads of the runs, each read sequentially.
    """

    def __init__(self, space: Workspace):
        self._space = space
        self._front, self._front_limit = _EMPTY_RUN, -1
        self._buffer: list[SortedRun] = []
        self._n_buffered = 0
        self._runs: list[SortedRun] = []

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add items. Keys must be non-negative and sorted in ascending order."""
        n_front = keys.searchsorted(self._front_limit, "right")
        if n_front:
            self._front = _merge_runs([self._front, (keys[:n_front], values[:n_front])])
        if n_front < len(keys):
            self._buffer.append((keys[n_front:], values[n_front:]))
            self._n_buffered += len(keys) - n_front
            if self._n_buffered > self._space.block_items:
                self._spill()

    def peek(self, n_items: int) -> SortedRun:
        """Return up to ``n_items`` of the smallest items in order. The result is empty only if the queue is empty."""
        if not len(self._front[0]):
            self._spill()
            self._front = _pop_smallest(self._runs)
            self._front_limit = self._front[0][-1] if len(self._front[0]) else -1
        return self._front[0][:n_items], self._front[1][:n_items]

    def drop(self, n_items: int) -> None:
        """Remove the first ``n_items`` of the items returned by ``peek``."""
        self._front = self._front[0][n_items:], self._front[1][n_items:]

    def drain(self) -> Iterator[SortedRun]:
        while len((smallest := self.peek(self._space.block_items))[0]):
            self.drop(len(smallest[0]))
            yield smallest

    def _spill(self) -> None:
        if self._buffer:
            keys, values = _merge_runs(self._buffer)
            self._runs.append((self._space.keep(keys), self._space.keep(values)))
            self._buffer, self._n_buffered = [], 0
        if len(self._runs) > MAX_RUNS:
            self._runs.sort(key=lambda run: len(run[0]))
            self._runs[: MAX_RUNS // 2] = [self._as_one(self._runs[: MAX_RUNS // 2])]

    def _as_one(self, runs: list[SortedRun]) -> SortedRun:
        n_items = sum(len(keys) for keys, _ in runs)
        start = 0
        keys = self._space.zeros(n_items, np.int64)
        values = self._space.zeros(n_items, np.int64)
        while runs:
            smallest = _pop_smallest(runs)
            end = start + len(smallest[0])
            keys[start:end], values[start:end] = smallest
            start = end
        return keys, values


def _pop_smallest(runs: list[SortedRun]) -> SortedRun:
    """Pop roughly the ``FRONT_ITEMS`` smallest items from ``runs``, removing exhausted runs in place."""
    heads = [keys[:FRONT_ITEMS] for keys, _ in runs]
    samples = np.sort(
        np.concatenate(
            [_EMPTY_RUN[0], *(head[_SAMPLE_STEP - 1 :: _SAMPLE_STEP] for head in heads)]
        )
    )
    n_samples = FRONT_ITEMS // _SAMPLE_STEP
    max_key = (
        samples[n_samples - 1] if len(samples) >= n_samples else np.iinfo(np.int64).max
    )
    splits = [head.searchsorted(max_key, "right") for head in heads]
    smallest = _merge_runs(
        [
            _EMPTY_RUN,
            *(
                (keys[:split], values[:split])
                for (keys, values), split in zip(runs, splits)
                if split
            ),
        ]
    )
    runs[:] = [
        (keys[split:], values[split:])
        for (keys, values), split in zip(runs, splits)
        if split < len(keys)
    ]
    return smallest


def _merge_runs(runs: list[SortedRun]) -> SortedRun:
    keys, values = map(np.concatenate, zip(*runs))
    order = keys.argsort(kind="stable")
    return keys[order], values[order]
