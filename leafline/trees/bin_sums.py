"""Aggregation of a single task's rows by node, feature and bin."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Nodes are processed in batches with at most this many bins in total.
MAX_BINS_PER_BATCH = 1_000_000


def bin_sums(
    bins: np.ndarray,
    bins_per_feature: Sequence[int],
    node_indices: np.ndarray,
    n_nodes: int,
    values: Sequence[np.ndarray],
) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Yield per-feature row counts and sums of ``values`` by node and bin, one batch of nodes at a time.

    ``bins`` holds one array of bin indices per feature, each index below that feature's ``bins_per_feature``.
    ``node_indices`` assigns each row to one of the ``n_nodes`` nodes, and is negative for unassigned rows.
    """
    batch_size = max(1, MAX_BINS_PER_BATCH // sum(bins_per_feature))
    for start in range(0, n_nodes, batch_size):
        n_batch_nodes = min(batch_size, n_nodes - start)
        is_in_batch = (node_indices >= start) & (node_indices < start + n_batch_nodes)
        batch_rows = slice(None) if is_in_batch.all() else np.flatnonzero(is_in_batch)
        node_offsets, weights = node_indices[batch_rows] - start, [
            None,
            *(column[batch_rows] for column in values),
        ]
        histograms, flat_indices = [], np.empty_like(node_offsets)
        for feature_bins, n_bins in zip(bins, bins_per_feature):
            np.add(
                np.multiply(node_offsets, n_bins, out=flat_indices),
                feature_bins[batch_rows],
                out=flat_indices,
            )
            sums = [
                np.bincount(flat_indices, weight, n_batch_nodes * n_bins)
                for weight in weights
            ]
            histograms.append(
                np.array(sums, np.float64).reshape(-1, n_batch_nodes, n_bins)
            )
        yield slice(start, start + n_batch_nodes), histograms
