"""Exact tree training over all possible thresholds, or over exact quantile bins.

Spark ML estimates its thresholds from a sample. This module grows the tree from exact aggregates
instead: one query per level finds the best split for each node, and only those splits are collected.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, zip_with

from leafline.functions.expressions import (
    array_sql,
    nested_literal,
    count_below,
    quoted,
    with_column_computed_once,
)
from leafline.operators.histogram import Histogram
from leafline.operators.profiling import compute_exact_bin_thresholds
from leafline.parallel import rebalance
from leafline.storage import scratch_scope, staged
from leafline.task import Task
from leafline.trees.scoring import score_deepest
from leafline.trees.settings import Impurity, check_impurity
from leafline.trees.split_search import best_splits, label_sums
from leafline.trees.tree import (
    MAX_DEPTH,
    ROOT,
    ClassCounts,
    RegressionStats,
    Split,
    Tree,
)


def grow_exact_tree(
    examples: DataFrame,
    task: Task,
    impurity: Impurity,
    max_depth: int,
    max_bins: int | None = None,
) -> Tree:
    """Grow a tree greedily to ``max_depth``, or until no split has positive gain. The tree is not pruned.

    Without ``max_bins``, every midpoint of a node's adjacent values is a candidate threshold. With it,
    thresholds are computed once, at exact quantiles of all examples. Categorical features use
    one-vs-rest splits and may have any cardinality.
    """
    check_impurity(impurity, task)
    if max_depth > MAX_DEPTH:
        raise ValueError(f"max_depth must be at most {MAX_DEPTH}: {max_depth}")

    spark = examples.sparkSession
    projected_df = examples.selectExpr(*map(quoted, task.columns))
    prepared_df = rebalance(projected_df)
    if max_bins is not None:
        with scratch_scope(spark):
            prepared_df = _round_up_to_thresholds(
                prepared_df,
                compute_exact_bin_thresholds(projected_df, task.numeric, max_bins),
            )

    with staged(prepared_df) as train_df:
        n_rows, label_sum = train_df.selectExpr(
            "count(*)", f"sum({quoted(task.label)})"
        ).first()
        if n_rows == 0:
            return Tree(task, {}, {})
        tree = Tree(task, {ROOT: _build_node_stats(task, n_rows, label_sum)}, {})
        histogram = None
        for _ in range(max_depth):
            with scratch_scope(spark):
                histogram = _partition_histogram(
                    _label_sums(score_deepest(train_df, tree, max_depth - 1), task),
                    above=histogram,
                )
                split_rows = _find_positive_gain_splits(histogram, impurity)
            if not split_rows:
                break
            tree = _with_splits(tree, split_rows, at_midpoints=max_bins is None)
    return tree


def _label_sums(scored_df: DataFrame, task: Task) -> DataFrame:
    """Compute ``label_sums`` by leaf, feature and value for rows already assigned to leaves."""
    label = quoted(task.label)
    # Represent each category by its hash wherever the work is partitioned by value.
    values = [
        *(f"xxhash64({quoted(name)})" for name in task.categorical),
        *map(quoted, task.numeric),
    ]
    unpivoted_df = scored_df.selectExpr(
        "leaf_no",
        f"{label} AS label",
        *([] if task.binary else [f"{label} - prediction AS deviation"]),
        f"{array_sql(map(quoted, task.categorical), 'string')} AS texts",
        f"{array_sql(values)} AS numbers",
    ).selectExpr("*", "posexplode(numbers) AS (column_no, value)")

    # Spark's fast aggregation hash map rejects null keys and collides on whole-number doubles.
    # Coalescing nulls to '' and adding a hash key keeps rows on that fast path without changing the groups.
    extra_keys = {"_value_hash": F.hash("value")}
    if task.categorical:
        extra_keys["_text"] = expr("coalesce(get(texts, column_no), '')")
    sums = label_sums(
        unpivoted_df.withColumns(extra_keys),
        ["leaf_no", "column_no", "value", *extra_keys],
    )
    category = (
        f"if(column_no < {len(task.categorical)}, _text, NULL)"
        if task.categorical
        else "string(NULL)"
    )
    return sums.withColumn("category", expr(category)).drop(*extra_keys)


def _partition_histogram(sums: DataFrame, above: Histogram | None) -> Histogram:
    """Partition a level's histogram. The root contains every value, so it decides the partitioning of all levels."""
    if above is None:
        return Histogram.of_any_size(sums)
    return (
        above.cut_alike(sums)
        if above.is_cut
        else Histogram(sums.repartition("leaf_no"))
    )


def _find_positive_gain_splits(histogram: Histogram, impurity: Impurity) -> list[Row]:
    """Collect the best positive-gain split of each leaf, if it has one."""
    splits_df = best_splits(histogram, ["leaf_no"], [impurity]).filter("is_worthwhile")
    child_stat_cols = ["n_left", "sum_left", "n_right", "sum_right"]
    return splits_df.selectExpr(
        "leaf_no", "column_no", "category", "value", "midpoint", *child_stat_cols
    ).collect()


def _with_splits(tree: Tree, split_rows: Sequence[Row], at_midpoints: bool) -> Tree:
    task = tree.task
    nodes = dict(tree.nodes)
    splits = dict(tree.splits)
    for row in split_rows:
        feature = task.features[row.column_no]
        if row.category is not None:
            splits[row.leaf_no] = Split(feature, category=row.category)
        else:
            splits[row.leaf_no] = Split(
                feature, row.midpoint if at_midpoints else row.value
            )
        nodes[2 * row.leaf_no] = _build_node_stats(task, row.n_left, row.sum_left)
        nodes[2 * row.leaf_no + 1] = _build_node_stats(task, row.n_right, row.sum_right)
    return Tree(task, nodes, splits)


def _round_up_to_thresholds(
    df: DataFrame, thresholds: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Replace each value with the smallest threshold at or above it, or with the maximum double if there is none."""
    upper_bounds = [[*cuts, sys.float_info.max] for cuts in thresholds.values()]
    binned_values = zip_with(
        expr(array_sql(map(quoted, thresholds))),
        nested_literal(upper_bounds, "array<array<double>>"),
        lambda value, bounds: bounds[
            count_below(value, bounds, max(map(len, upper_bounds), default=0))
        ],
    )
    columns = {
        name: expr(f"get(_raised, {position})")
        for position, name in enumerate(thresholds)
    }
    return (
        with_column_computed_once(df, "_raised", binned_values)
        .withColumns(columns)
        .drop("_raised")
    )


def _build_node_stats(
    task: Task, n_rows: int, label_sum: float
) -> RegressionStats | ClassCounts:
    return (
        ClassCounts(n_rows - int(label_sum), int(label_sum))
        if task.binary
        else RegressionStats(n_rows, label_sum / n_rows)
    )
