"""Histogram-based tree training for large datasets, using label statistics per node and bin.

Rows are cached as blocks of bin indices, one byte each for up to 256 bins. Each level runs as one job: tasks build
partial histograms, these are shuffled by node, and only each node's best split is collected. Gains, tie-breaking
and pruning match Spark ML, so both learners produce the same tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row

from leafline.functions.expressions import quoted
from leafline.parallel import cached, rebalance_with_row_limit
from leafline.shipping import ship_package
from leafline.trees.bin_sums import bin_sums
from leafline.trees.settings import Impurity, TreeSettings
from leafline.trees.tree import (
    ROOT,
    ClassCounts,
    RegressionStats,
    Split,
    Tree,
    node_depth,
)
from leafline.trees.vectors import Slot, VectorLayout

# Task size in cells (bin indices): the minimum that justifies a task's overhead, and the approximate maximum.
MIN_CELLS_PER_TASK = 500_000
MAX_CELLS_PER_TASK = 30_000_000
NODES_PER_ROW = 8

_BLOCK_SCHEMA = "bins binary, labels binary"
_SUMS_SCHEMA = "first_place bigint, sums binary"
_BEST_SPLIT_SCHEMA = "place bigint, total array<double>, slot_no bigint, goes_right binary, left array<double>"


class _BinSplit(NamedTuple):
    """A split encoded as a slot index and a mask with one byte per bin, set to 1 if the bin goes right."""

    slot_no: int
    goes_right: bytes


class _RoutingTable(NamedTuple):
    """A partially grown tree stored as per-node arrays, used to route rows to leaves.

    Leaves point to themselves. ``places`` holds each node's index among the active (splittable) leaves, or -1.
    """

    depth: int
    slot_nos: np.ndarray
    offsets: np.ndarray
    goes_right: np.ndarray
    lefts: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls,
        bin_splits: Mapping[int, _BinSplit],
        active_nodes: Sequence[int],
        widths: Sequence[int],
    ) -> _RoutingTable:
        node_ids = [
            ROOT,
            *(2 * node_id + side for node_id in bin_splits for side in (0, 1)),
        ]
        index_by_id = {node_id: i for i, node_id in enumerate(node_ids)}
        noop_split = _BinSplit(0, bytes(widths[0]))
        slot_indices, masks = zip(
            *(bin_splits.get(node_id, noop_split) for node_id in node_ids)
        )
        offsets = np.cumsum([0, *map(len, masks)])
        goes_right = np.frombuffer(b"".join(masks), np.uint8)
        left_children = np.array(
            [index_by_id.get(2 * node_id, index_by_id[node_id]) for node_id in node_ids]
        )
        active_indices = np.full(len(node_ids), -1)
        active_indices[[index_by_id[node_id] for node_id in active_nodes]] = np.arange(
            len(active_nodes)
        )
        return cls(
            node_depth(active_nodes[0]),
            np.array(slot_indices),
            offsets,
            goes_right,
            left_children,
            active_indices,
        )

    def places_of(self, bins: np.ndarray) -> np.ndarray:
        n_rows = bins.shape[1]
        node_idx = np.zeros(n_rows, np.intp)
        row_idx = np.arange(n_rows)
        starts = self.slot_nos * n_rows
        for _ in range(self.depth):
            node_idx = (
                self.lefts[node_idx]
                + self.goes_right[
                    self.offsets[node_idx] + bins.take(starts[node_idx] + row_idx)
                ]
            )
        return self.places[node_idx]


def grow_from_histograms(
    rows: DataFrame,
    partition_sizes: Sequence[int],
    layout: VectorLayout,
    settings: TreeSettings,
) -> Tree:
    """Grow a tree greedily from a non-empty training set. ``partition_sizes`` holds each partition's row count."""
    ship_package(rows.sparkSession)
    task = layout.task
    widths = [slot.n_bins for slot in layout.slots]
    string_exprs = [
        f"string({quoted(name)}) AS {quoted(name)}" for name in task.categorical
    ]
    numeric_exprs = [
        f"double({quoted(name)}) AS {quoted(name)}"
        for name in (*task.numeric, task.label)
    ]
    packed_df = rows.selectExpr(*string_exprs, *numeric_exprs).mapInArrow(
        partial(_pack_batches, layout), _BLOCK_SCHEMA
    )
    row_limits = (
        1 + n_cells // len(widths)
        for n_cells in (MIN_CELLS_PER_TASK, MAX_CELLS_PER_TASK)
    )

    sums, bin_splits, active_nodes = {}, {}, [ROOT]
    with cached(
        rebalance_with_row_limit(packed_df, partition_sizes, *row_limits)
    ) as blocks_df:
        n_partitions = blocks_df.rdd.getNumPartitions()
        while active_nodes:
            partial_sums_df = blocks_df.mapInArrow(
                partial(
                    _build_partial_histograms,
                    _RoutingTable.of(bin_splits, active_nodes, widths),
                    widths,
                ),
                _SUMS_SCHEMA,
            )
            shuffled_df = partial_sums_df.repartition(
                min(n_partitions, 1 + len(active_nodes) // NODES_PER_ROW), "first_place"
            )
            best_splits_df = shuffled_df.mapInArrow(
                partial(_merge_and_select_splits, layout.slots, settings.impurity),
                _BEST_SPLIT_SCHEMA,
            )
            children = []
            for best_split in sorted(best_splits_df.collect()):
                node_id = active_nodes[best_split.place]
                sums.setdefault(node_id, np.array(best_split.total))
                if best_split.goes_right and node_depth(node_id) < settings.max_depth:
                    bin_splits[node_id], sums[2 * node_id], sums[2 * node_id + 1] = (
                        _unpack_best_split(best_split, layout)
                    )
                    children += [2 * node_id, 2 * node_id + 1]
            active_nodes = [
                child
                for child in children
                if node_depth(child) < settings.max_depth
                and _is_impure(sums[child], settings)
            ]
    return _build_pruned_tree(layout, sums, bin_splits)


def _unpack_best_split(
    best_split: Row, layout: VectorLayout
) -> tuple[_BinSplit, np.ndarray, np.ndarray]:
    left = np.array(best_split.left)
    right = np.subtract(best_split.total, best_split.left)
    # Rows matching a one-hot category always go right, regardless of which side has the lower labels.
    if (
        layout.slots[best_split.slot_no].category is not None
        and best_split.goes_right[0]
    ):
        return _BinSplit(best_split.slot_no, bytes([0, 1])), right, left
    return _BinSplit(best_split.slot_no, bytes(best_split.goes_right)), left, right


def _pack_batches(
    layout: VectorLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    dtype = _bin_dtype([slot.n_bins for slot in layout.slots])
    for batch in batches:
        bins = np.array(
            [
                _bin_indices(batch[slot.feature], slot).astype(dtype)
                for slot in layout.slots
            ]
        )
        yield pa.record_batch(
            {
                "bins": [bins.tobytes()],
                "labels": [batch[layout.task.label].to_numpy().tobytes()],
            }
        )


def _bin_dtype(widths: Sequence[int]) -> np.dtype:
    return np.min_scalar_type(max(widths) - 1)


def _bin_indices(values: pa.Array, slot: Slot) -> np.ndarray:
    if slot.category is not None:
        return (
            pc.equal(values, slot.category)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
    if slot.codes is None:
        return np.searchsorted(slot.cuts, values.to_numpy())
    sort_order = np.argsort(slot.codes)
    return sort_order[np.searchsorted(slot.codes, values.to_numpy(), sorter=sort_order)]


def _build_partial_histograms(
    routes: _RoutingTable, widths: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the row count, label sum and sum of squared labels per node and bin for one partition."""
    bins, labels = [], []
    for block in (block for batch in batches for block in batch.to_pylist()):
        labels.append(np.frombuffer(block["labels"]))
        bins.append(
            np.frombuffer(block["bins"], _bin_dtype(widths)).reshape(
                len(widths), len(labels[-1])
            )
        )
    if not bins:
        return
    active_indices, bins, labels = (
        np.concatenate([routes.places_of(block_bins) for block_bins in bins]),
        np.hstack(bins),
        np.hstack(labels),
    )
    if not np.isfinite(labels).all():
        raise ValueError("labels must be finite")
    for node_slice, slot_sums in bin_sums(
        bins, widths, active_indices, routes.places.max() + 1, [labels, labels * labels]
    ):
        sums = np.concatenate(slot_sums, axis=2)
        starts = range(0, sums.shape[1], NODES_PER_ROW)
        chunks = [sums[:, start : start + NODES_PER_ROW].tobytes() for start in starts]
        yield pa.record_batch(
            {
                "first_place": [node_slice.start + start for start in starts],
                "sums": chunks,
            }
        )


def _merge_and_select_splits(
    slots: Sequence[Slot], impurity: Impurity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the partial histograms and select the best split for each node in this partition."""
    n_bins = sum(slot.n_bins for slot in slots)
    merged = {}
    for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
        sums = np.frombuffer(chunk["sums"]).reshape(3, -1, n_bins)
        merged[chunk["first_place"]] = merged.get(chunk["first_place"], 0) + sums
    for node_offset, sums in merged.items():
        yield pa.record_batch(
            {
                "place": node_offset + np.arange(sums.shape[1]),
                **_best_splits(sums, slots, impurity),
            }
        )


def _best_splits(
    sums: np.ndarray, slots: Sequence[Slot], impurity: Impurity
) -> dict[str, Sequence]:
    """Return each node's highest-gain split, taking the first on ties. ``goes_right`` is empty if no gain is positive."""
    starts = np.cumsum([0, *(slot.n_bins for slot in slots)])
    left, ranks = np.empty_like(sums), []
    for slot, start, end in zip(slots, starts, starts[1:]):
        slot_sums = sums[:, :, start:end]
        if slot.n_values:
            # Sort categories by mean label (regression) or positive count (classification), with empty bins last.
            sort_key = (
                slot_sums[1] / np.maximum(slot_sums[0], 1)
                if impurity == Impurity.VARIANCE
                else slot_sums[1]
            )
            order = np.where(slot_sums[0] > 0, sort_key, np.inf).argsort(kind="stable")
            slot_sums = np.take_along_axis(slot_sums, order[None], axis=2)
            ranks.append(order.argsort())
        else:
            ranks.append(np.broadcast_to(np.arange(slot.n_bins), slot_sums[0].shape))
        left[:, :, start:end] = slot_sums.cumsum(axis=2)

    totals = left[:, :, starts[1:] - 1]
    total = totals[:, :, :1]
    right = np.repeat(totals, np.diff(starts), axis=2) - left
    with np.errstate(divide="ignore", invalid="ignore"):
        weighted_left, weighted_right = (
            side[0] / total[0] * _impurity(side, impurity) for side in (left, right)
        )
    gains = np.where(
        (left[0] > 0) & (right[0] > 0),
        _impurity(total, impurity) - weighted_left - weighted_right,
        0,
    )
    best_bins = gains.argmax(axis=1)
    slot_indices = np.searchsorted(starts, best_bins, "right") - 1
    goes_right = [
        (
            (ranks[slot_idx][node] > best_bins[node] - starts[slot_idx]).tobytes()
            if gains[node, best_bins[node]] > 0
            else b""
        )
        for node, slot_idx in enumerate(slot_indices)
    ]
    best_left_sums = left[:, np.arange(len(best_bins)), best_bins].T.tolist()
    return {
        "total": total[:, :, 0].T.tolist(),
        "slot_no": slot_indices,
        "goes_right": goes_right,
        "left": best_left_sums,
    }


def _impurity(sums: np.ndarray, impurity: Impurity) -> np.ndarray:
    n, total, sum_squares = sums
    if impurity == Impurity.VARIANCE:
        return (sum_squares - total * total / n) / n
    neg, pos = (n - total) / n, total / n
    if impurity == Impurity.GINI:
        return 1 - neg * neg - pos * pos
    return -sum(p * (np.log(np.where(p > 0, p, 1)) / np.log(2)) for p in (neg, pos))


def _is_impure(sums: np.ndarray, settings: TreeSettings) -> bool:
    return abs(_impurity(sums, settings.impurity)) >= np.finfo(float).eps


def _build_pruned_tree(
    layout: VectorLayout,
    sums: Mapping[int, np.ndarray],
    bin_splits: Mapping[int, _BinSplit],
) -> Tree:
    """Build the tree, pruning subtrees whose leaves all have the same prediction."""
    nodes = {
        node_id: (
            ClassCounts(int(n - total), int(total))
            if layout.task.binary
            else RegressionStats(int(n), float(total / n))
        )
        for node_id, (n, total, _) in sums.items()
    }
    splits = {}
    for node_id in sorted(bin_splits, reverse=True):
        left, right = 2 * node_id, 2 * node_id + 1
        if (
            left in splits
            or right in splits
            or nodes[left].prediction != nodes[right].prediction
        ):
            splits[node_id] = _decode_split(
                layout.slots[bin_splits[node_id].slot_no],
                bin_splits[node_id].goes_right,
            )
        else:
            del nodes[left], nodes[right]
    return Tree(layout.task, nodes, splits)


def _decode_split(slot: Slot, goes_right: bytes) -> Split:
    if slot.category is not None:
        return Split(slot.feature, category=slot.category)
    if slot.codes is not None:
        left_values = sorted(
            code for code, is_right in zip(slot.codes, goes_right) if not is_right
        )
        return Split(slot.feature, left_values=tuple(left_values))
    return Split(slot.feature, threshold=slot.cuts[goes_right.count(0) - 1])
