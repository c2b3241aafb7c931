"""A decision tree defined over named feature columns, and its serialization as a node table.

The root is node 1, and the children of node n are 2n (left) and 2n + 1 (right).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leafline.functions.expressions import quoted
from leafline.operators.reshape import create_small_dataframe
from leafline.task import Task

ROOT = 1
# Trees are serialized to every task as part of the query plan. These limits cap the plan at a few dozen megabytes.
MAX_DEPTH = 17
MAX_NODES = 2 ** (MAX_DEPTH + 1)


class Split(NamedTuple):
    """The split condition of an internal node.

    A row goes left if its ``feature`` is at most ``threshold`` or in ``left_values``, so unseen values
    go right. If ``category`` is set instead, only rows of that category go right.
    """

    feature: str
    threshold: float | None = None
    left_values: tuple[float, ...] | tuple[str, ...] | None = None
    category: str | None = None


class RegressionStats(NamedTuple):
    """Training statistics for a regression tree node. The row count is optional in stored trees."""

    n_rows: int | None
    prediction: float


class ClassCounts(NamedTuple):
    """Training example counts per class for a classification tree node."""

    n_neg: int
    n_pos: int

    @property
    def n_rows(self) -> int:
        """The total number of examples across both classes."""
        return self.n_neg + self.n_pos

    @property
    def probability(self) -> float | None:
        """The fraction of positive examples."""
        return self.n_pos / self.n_rows if self.n_rows else None

    @property
    def prediction(self) -> float:
        """The majority label, or 0 on a tie."""
        return float(self.n_pos > self.n_neg)


def node_depth(node_id: int) -> int:
    """Return the depth of a node, where the root has depth 0."""
    return node_id.bit_length() - 1


@dataclass(frozen=True)
class Tree:
    """Statistics for every node and splits for the internal nodes. A tree fitted on empty input has no nodes."""

    task: Task
    nodes: Mapping[int, RegressionStats | ClassCounts]
    splits: Mapping[int, Split]

    def __post_init__(self) -> None:
        if self.nodes and ROOT not in self.nodes:
            raise ValueError("the tree has no root")
        features = set(self.task.features)
        for node_id, split in self.splits.items():
            if split.feature not in features:
                raise ValueError(
                    f"node {node_id} splits on {split.feature!r}, which is not a feature"
                )
            if 2 * node_id not in self.nodes or 2 * node_id + 1 not in self.nodes:
                raise ValueError(f"node {node_id} has a split but not both children")

    @property
    def n_rows(self) -> int | None:
        """The number of training examples."""
        return self.nodes[ROOT].n_rows if self.nodes else 0

    def cut(self, max_depth: int) -> Tree:
        """Return the tree truncated to ``max_depth``. Its predictions match a greedy fit to that depth."""
        nodes, splits = {}, {}
        for node_id in sorted(self.nodes):
            if node_id == ROOT or node_id // 2 in splits:
                nodes[node_id] = self.nodes[node_id]
                if node_id in self.splits and node_depth(node_id) < max_depth:
                    splits[node_id] = self.splits[node_id]
        return Tree(self.task, nodes, splits)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node with its split (null for leaves) and its class counts or row count and mean label."""
        task = self.task
        has_string_values = any(
            split.left_values and split.feature in task.categorical
            for split in self.splits.values()
        )
        stats_schema = (
            "n_neg bigint, n_pos bigint"
            if task.binary
            else f"n_rows bigint, {quoted(_mean_column_name(task))} double"
        )
        schema = f"""node_no bigint, feature string, threshold double,
                     left_values array<{"string" if has_string_values else "double"}>, category string, {stats_schema}"""
        null_split = (None,) * len(Split._fields)
        rows = (
            (node_id, *self.splits.get(node_id, null_split), *node)
            for node_id, node in sorted(self.nodes.items())
        )
        return create_small_dataframe(spark, rows, schema)

    @classmethod
    def from_table(cls, nodes_df: DataFrame, task: Task) -> Tree:
        """Load a tree from the output of ``to_table``. Columns for unused split types may be omitted."""
        return _tree_from_rows(_collect_nodes(nodes_df), task)


def read_trees(nodes_df: DataFrame, task: Task) -> dict[str, Tree]:
    """Load all trees from a node table, keyed by its ``tree_name`` column."""
    rows_by_tree = defaultdict(list)
    for row in _collect_nodes(nodes_df):
        rows_by_tree[row["tree_name"]].append(row)
    return {
        name: _tree_from_rows(rows, task) for name, rows in sorted(rows_by_tree.items())
    }


def _collect_nodes(nodes_df: DataFrame) -> list[dict[str, Any]]:
    rows = nodes_df.take(MAX_NODES + 1)
    if len(rows) > MAX_NODES:
        raise ValueError(
            f"a table of more than {MAX_NODES} nodes is too large to be sent to every task"
        )
    return [row.asDict() for row in rows]


def _tree_from_rows(rows: Iterable[Mapping[str, Any]], task: Task) -> Tree:
    nodes: dict[int, RegressionStats | ClassCounts] = {}
    splits = {}
    for row in rows:
        node_id, raw_left_values = row["node_no"], row.get("left_values")
        if task.binary:
            nodes[node_id] = ClassCounts(row["n_neg"], row["n_pos"])
        else:
            nodes[node_id] = RegressionStats(
                row.get("n_rows"), row[_mean_column_name(task)]
            )
        if row["feature"] is not None:
            left_values = (
                None
                if raw_left_values is None
                else tuple(value for value in raw_left_values if value is not None)
            )
            splits[node_id] = Split(
                row["feature"], row.get("threshold"), left_values, row.get("category")
            )
    return Tree(task, nodes, splits)


def _mean_column_name(task: Task) -> str:
    return f"mean_{task.label}"
