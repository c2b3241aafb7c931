"""The trees of groups that fit in a task: one shuffle by group, after which all levels grow in place.

Bins, gains and ties follow the rules of ``split_search``, so a group's tree is the one that queries would grow.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from leafline.shipping import ship_package
from leafline.task import Task
from leafline.trees.bin_sums import bin_sums
from leafline.trees.split_search import VARIANCE_TOLERANCE
from leafline.trees.tree import ROOT

_WHOLE, _REAL = pa.int64(), pa.float64()
_NODE_TYPE = pa.struct(
    {
        "node_no": _WHOLE,
        "n_rows": _WHOLE,
        "mean": _REAL,
        "column_no": pa.int32(),
        "threshold": _REAL,
    }
)
_ADDED_COLUMNS_SCHEMA = pa.schema(
    {"leaf_no": _WHOLE, "prediction": _REAL, "_nodes": pa.list_(_NODE_TYPE)}
)


def fit_small_groups(
    rows: DataFrame,
    group: str,
    task: Task,
    max_depth: int,
    max_bins: int,
    keep: Sequence[str],
) -> DataFrame:
    """Columns ``keep``, ``leaf_no`` and ``prediction`` of examples that have a ``side``, in groups of bounded size.

    One row of each group lists the group's tree in ``_nodes``.
    """

    def fit_and_score(own: pa.Table) -> pa.Table:
        added = _fit_and_score_group(own, task, max_depth, max_bins)
        return pa.table(
            [*own.select(keep).columns, *added],
            names=[*keep, *_ADDED_COLUMNS_SCHEMA.names],
        )

    ship_package(rows.sparkSession)
    schema = StructType(
        [
            *(rows.schema[name] for name in keep),
            *from_arrow_schema(_ADDED_COLUMNS_SCHEMA),
        ]
    )
    return rows.groupBy(group).applyInArrow(fit_and_score, schema)


def _fit_and_score_group(
    own: pa.Table, task: Task, max_depth: int, max_bins: int
) -> list[pa.Array]:
    training = np.flatnonzero(
        pc.equal(own["side"], "train").fill_null(False).to_numpy()
    )
    if not len(training):
        return [pa.nulls(len(own), field.type) for field in _ADDED_COLUMNS_SCHEMA]
    *features, labels = (
        np.asarray(own[name].to_numpy(), np.float64) for name in task.columns
    )
    tops = [_bin_upper_bounds(values[training], max_bins) for values in features]
    bins = np.array(
        [
            np.searchsorted(*pair).astype(np.min_scalar_type(max_bins))
            for pair in zip(tops, features)
        ]
    )
    training_bins = bins.take(training, axis=1)
    labels = labels[training]
    widths = [len(edges) + 1 for edges in tops]

    leaf_nos = np.array([ROOT])
    places = np.zeros(len(own), np.intp)
    nodes = []
    for depth in range(max_depth + 1):
        at = places[training]
        n_rows = np.bincount(at)
        means = np.bincount(at, labels) / n_rows
        if depth == max_depth:
            break
        splits, column_nos, last_bins = _best_splits(
            training_bins, widths, at, n_rows, labels - means[at]
        )
        if not splits.any():
            break
        thresholds = [
            tops[column_no][last]
            for column_no, last in zip(column_nos[splits], last_bins[splits])
        ]
        nodes.append(
            _build_node_array(
                leaf_nos[splits],
                n_rows[splits],
                means[splits],
                column_nos[splits],
                thresholds,
            )
        )

        lefts = np.cumsum(1 + splits) - 1 - splits
        is_above = bins[column_nos[places], np.arange(len(own))] > last_bins[places]
        places = lefts[places] + (splits[places] & is_above)
        leaf_nos = np.repeat(leaf_nos * (1 + splits), 1 + splits)
        leaf_nos[lefts[splits] + 1] += 1

    no_split = [None] * len(leaf_nos)
    tree = pa.concat_arrays(
        [*nodes, _build_node_array(leaf_nos, n_rows, means, no_split, no_split)]
    )
    in_first_row = pa.ListArray.from_arrays(
        np.append(0, np.full(len(own), len(tree))).astype(np.int32), tree
    )
    return [pa.array(leaf_nos[places]), pa.array(means[places]), in_first_row]


def _bin_upper_bounds(values: np.ndarray, max_bins: int) -> np.ndarray:
    ranks = (np.arange(1, max_bins) * len(values) - 1) // max_bins
    # Adding 0 turns -0 into 0, as grouping by a value does.
    return np.unique(np.sort(values)[ranks]) + 0.0


def _best_splits(
    bins: np.ndarray,
    widths: Sequence[int],
    places: np.ndarray,
    n_rows: np.ndarray,
    deviations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each leaf, whether it gains by a split; and the feature and the last left bin of the best."""
    tolerances = (
        VARIANCE_TOLERANCE * np.bincount(places, deviations * deviations) / n_rows
    )
    best = np.empty(len(n_rows))
    winners = np.empty(len(n_rows), np.intp)
    for lot, by_feature in bin_sums(bins, widths, places, len(n_rows), [deviations]):
        gains = np.hstack([_gains(*sums.cumsum(axis=2)) for sums in by_feature])
        best[lot] = gains.max(axis=1)
        winners[lot] = (gains >= (best[lot] - tolerances[lot])[:, None]).argmax(axis=1)
    starts = np.cumsum([0, *widths])
    column_nos = np.searchsorted(starts, winners, "right") - 1
    return best > tolerances, column_nos, winners - starts[column_nos]


def _gains(n_left: np.ndarray, deviation_left: np.ndarray) -> np.ndarray:
    n = n_left[:, -1:]
    deviation = deviation_left[:, -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (deviation_left - deviation / n * n_left) ** 2 / n_left / (n - n_left)
    return np.where((n_left > 0) & (n_left < n), gains, -np.inf)


def _build_node_array(*columns: Sequence[float | None]) -> pa.StructArray:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, _NODE_TYPE, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(_NODE_TYPE))
