"""Candidate split thresholds, computed before training from row content alone.

Thresholds are estimated from a sample of the distinct rows, selected by a seeded row hash. The same data
therefore always gives the same thresholds, regardless of its size or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, count

from leafline.functions.expressions import quoted

MIN_SAMPLE_ROWS = 10_000
SAMPLING_RESOLUTION = 2**53


class RowCounts(NamedTuple):
    """Total and per-partition row counts, plus an order-independent approximate distinct count."""

    n_rows: int
    n_distinct: int
    task_sizes: list[int]

    @classmethod
    def of(cls, df: DataFrame) -> RowCounts:
        by_partition = df.selectExpr(
            "spark_partition_id() AS task", "xxhash64(*) AS content"
        ).rollup("task")
        count_rows = by_partition.agg(
            count("*"), approx_count_distinct("content", 0.1)
        ).collect()
        counts = {
            partition_id: (n_rows, n_distinct)
            for partition_id, n_rows, n_distinct in count_rows
        }
        return cls(*counts.pop(None, (0, 0)), [n_rows for n_rows, _ in counts.values()])


def learn_cut_points(
    df: DataFrame, counts: RowCounts, features: Sequence[str], max_bins: int, seed: int
) -> dict[str, tuple[float, ...]]:
    """Return fewer than ``max_bins`` ascending thresholds per finite feature, for roughly equal-frequency bins."""
    fraction = min(
        1.0,
        max(MIN_SAMPLE_ROWS, max_bins**2)
        / max(1, min(counts.n_rows, counts.n_distinct)),
    )
    sample_df = df.filter(
        f"pmod(xxhash64({seed}, *), {SAMPLING_RESOLUTION}) < {int(fraction * SAMPLING_RESOLUTION)}"
    )
    sample = sample_df.groupBy(*map(quoted, df.columns)).count().toArrow()
    # Cap the weights so that a heavily duplicated row fills one bin without dominating the sample.
    weights = np.minimum(
        sample.columns[-1].to_numpy(), max(1.0, fraction * counts.n_rows / max_bins)
    )
    return {
        name: cut_points(sample[df.columns.index(name)].to_numpy(), weights, max_bins)
        for name in features
    }


def cut_points(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> tuple[float, ...]:
    """Return midpoints of adjacent values: all if ``max_bins`` allows, else those nearest the weighted quantiles."""
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    cut_indices = np.arange(len(unique_values) - 1)
    if len(unique_values) > max_bins:
        cum_weights = np.cumsum(np.bincount(inverse_indices, weights))
        steps = np.arange(1, max_bins)
        nearest = np.searchsorted(
            (cum_weights[:-1] + cum_weights[1:]) / 2,
            cum_weights[-1] * steps / max_bins,
            "right",
        )
        # When a frequent value causes duplicate cut points, shift them to the following positions.
        cut_indices = np.intersect1d(
            cut_indices, np.maximum.accumulate(nearest - steps) + steps
        )
    lower = unique_values[cut_indices]
    upper = unique_values[cut_indices + 1]
    # The midpoint of two adjacent doubles may round up to the larger one.
    return tuple(
        np.where(lower / 2 + upper / 2 < upper, lower / 2 + upper / 2, lower).tolist()
    )
