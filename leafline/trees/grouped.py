"""One regression tree per group, for any number of groups of any size.

A group that fits in a single task is shuffled once and trained there. Larger groups are trained together, one
query per level, from label sums per node and bin, so their rows never have to fit in one task. Both strategies
choose the same splits, and no tree is collected to the driver.
"""

from __future__ import annotations

import sys
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    every,
    expr,
    pmod,
    xxhash64,
    zip_with,
)

from leafline.functions.expressions import array_sql, count_below, quoted
from leafline.operators.histogram import Histogram
from leafline.operators.holdout import Holdout
from leafline.operators.lookup import SizedTable, lookup_join
from leafline.operators.profiling import compute_bin_edges_by_group
from leafline.operators.reshape import column_name
from leafline.parallel import MIN_ROWS_PER_TASK
from leafline.storage import scratch_scope, stage, write_table
from leafline.task import Task
from leafline.trees.settings import Impurity
from leafline.trees.small_groups import fit_small_groups
from leafline.trees.split_search import best_splits, label_sums
from leafline.trees.tree import ROOT

# Maximum group size for single-task training. Far below this, sums per node and bin outnumber the input rows.
MAX_GATHERED_ROWS = 1_000_000
TASKS_PER_CORE = 3


class GroupTrees(NamedTuple):
    """The ``nodes`` of all trees in one table, and the ``scored`` rows with their ``leaf_no`` and ``prediction``."""

    nodes: DataFrame
    scored: DataFrame


def fit_group_trees(
    holdout: Holdout, group: str, task: Task, max_depth: int, max_bins: int, folder: str
) -> GroupTrees:
    """Fit a tree to each group's training set, score its train and test rows, and write both tables to a new folder.

    Features are treated as ordered and binned at exact quantiles of the group's own training rows. A group with
    no training rows or a null key gets no tree, and its rows are not assigned a leaf.
    """
    if task.binary or task.categorical:
        raise ValueError(
            "trees per group take numeric features and a quantity as the label"
        )
    rows = holdout.rows
    output_cols = [
        group,
        *(
            name
            for name in rows.columns
            if name not in (group, *task.numeric, "leaf_no", "prediction")
        ),
    ]
    with scratch_scope(rows.sparkSession):
        is_complete = every(task.has_features() & task.has_label())
        is_small = ((count("*") <= MAX_GATHERED_ROWS) & is_complete).alias("_is_small")
        keyed_df = rows.filter(f"{group} IS NOT NULL")
        group_sizes = stage(
            keyed_df.groupBy(group).agg(expr("count(*) AS _size"), is_small)
        )
        n_small, n_large = group_sizes.selectExpr(
            "sum(if(_is_small, _size, 0))", "sum(if(_is_small, 0, _size))"
        ).first()
        sized_df = lookup_join(
            keyed_df,
            SizedTable.of(group_sizes.filter("NOT _is_small").drop("_is_small")),
            [group],
        )

        small_groups_df = (
            sized_df.filter("_size IS NULL")
            .drop("_size")
            .repartition(_n_tasks(rows, n_small or 0), group)
        )
        fitted_df = stage(
            fit_small_groups(
                small_groups_df, group, task, max_depth, max_bins, output_cols
            )
        )
        nodes = fitted_df.selectExpr(group, "inline(_nodes)")
        null_key_df = rows.filter(f"{group} IS NULL").select(*map(quoted, output_cols))
        scored_df = fitted_df.drop("_nodes").unionByName(
            null_key_df, allowMissingColumns=True
        )
        if n_large:
            large_groups_df = _stage_group_slices(
                sized_df.filter("_size IS NOT NULL"), group, task, n_large
            )
            large_group_trees = _grow_by_level(
                Holdout(large_groups_df), group, task, max_depth, max_bins
            )
            nodes, scored_df = nodes.unionByName(
                large_group_trees.nodes
            ), scored_df.unionByName(large_group_trees.scored)
        return GroupTrees(
            write_table(_format_nodes(nodes, group, task), f"{folder}/nodes"),
            write_table(scored_df, f"{folder}/scored"),
        )


def _n_tasks(rows: DataFrame, n_rows: int) -> int:
    tasks_for_cores = TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    tasks_for_rows = 1 + n_rows // max(MAX_GATHERED_ROWS, MIN_ROWS_PER_TASK)
    return max(min(tasks_for_cores, n_rows // MIN_ROWS_PER_TASK), tasks_for_rows)


def _stage_group_slices(
    rows: DataFrame, group: str, task: Task, n_rows: int
) -> DataFrame:
    """Salt each group in proportion to its ``_size`` and stage it, so a task gets many rows from few groups."""
    n_tasks = _n_tasks(rows, n_rows)
    salt = pmod(
        xxhash64(*map(quoted, task.columns)), ceil(col("_size") / n_rows * n_tasks)
    )
    return stage(rows.repartition(n_tasks, group, salt).drop("_size"))


def _grow_by_level(
    holdout: Holdout, group: str, task: Task, max_depth: int, max_bins: int
) -> GroupTrees:
    train_df = holdout.train
    roots = SizedTable.of(
        train_df.groupBy(group).agg(
            expr("count(*) AS n_rows"), avg(task.label).alias("mean")
        )
    )
    binned_df = _bin_features(holdout.rows, train_df, group, task, max_bins)
    root_cols = {
        "leaf_no": expr(f"if(n_rows > 0, {ROOT}L, NULL)"),
        "prediction": col("mean"),
    }
    rows = stage(
        lookup_join(binned_df, roots, [group])
        .withColumns(root_cols)
        .drop("n_rows", "mean")
    )
    levels = []
    while (
        len(levels) < max_depth
        and (
            splits := SizedTable.of(_find_best_splits(rows, group, task, len(levels)))
        ).n_rows
    ):
        rows = stage(_route_to_children(rows, group, splits))
        levels.append(splits.rows)
    splits = reduce(
        DataFrame.unionByName, levels, _find_best_splits(rows, group, task, 0).limit(0)
    )
    return GroupTrees(_nodes(roots.rows, splits, group), rows.drop("_values"))


def _bin_features(
    rows: DataFrame, train_df: DataFrame, group: str, task: Task, max_bins: int
) -> DataFrame:
    """Replace the features with a ``_values`` array of bin upper bounds. The last bin ends at the maximum double."""
    edges = compute_bin_edges_by_group(train_df, task.numeric, max_bins, [group])
    upper_bounds = [
        f"array_append(sort_array(collect_list(value) FILTER (WHERE column_no = {column_no})), {sys.float_info.max}D)"
        for column_no in range(len(task.numeric))
    ]
    group_bounds = SizedTable.of(
        edges.groupBy(group).agg(expr(f"array({', '.join(upper_bounds)}) AS _tops"))
    )
    binned_values = zip_with(
        expr(array_sql(map(quoted, task.numeric))),
        "_tops",
        lambda value, bounds: bounds[count_below(value, bounds, max_bins)],
    )
    return (
        lookup_join(rows, group_bounds, [group])
        .withColumn("_values", binned_values)
        .drop("_tops", *task.numeric)
    )


def _find_best_splits(rows: DataFrame, group: str, task: Task, depth: int) -> DataFrame:
    """Find the best positive-gain split of each node at this depth, if it has one."""
    label = quoted(task.label)
    level_df = Holdout(rows).train.filter(f"leaf_no >= {2**depth}")
    label_exprs = f"{label} AS label", f"{label} - prediction AS deviation"
    unpivoted_df = level_df.selectExpr(
        group, "leaf_no", *label_exprs, "posexplode(_values) AS (column_no, value)"
    )
    sums = label_sums(
        unpivoted_df, [group, "leaf_no", "column_no", "value"]
    ).repartition(group, "leaf_no")
    splits_df = best_splits(
        Histogram(sums), [group, "leaf_no"], [Impurity.VARIANCE]
    ).filter("is_worthwhile")
    left, right = (
        f"named_struct('n_rows', n_{side}, 'mean', sum_{side} / n_{side})"
        for side in ("left", "right")
    )
    return splits_df.selectExpr(
        group,
        "leaf_no",
        "column_no",
        "value AS threshold",
        f"array({left}, {right}) AS children",
    )


def _route_to_children(rows: DataFrame, group: str, splits: SizedTable) -> DataFrame:
    child_index = expr("int(_values[column_no] > threshold)")
    updated_cols = {
        "leaf_no": coalesce(2 * col("leaf_no") + child_index, "leaf_no"),
        "prediction": coalesce(col("children")[child_index]["mean"], "prediction"),
    }
    return (
        lookup_join(rows, splits, [group, "leaf_no"])
        .withColumns(updated_cols)
        .select(*map(quoted, rows.columns))
    )


def _nodes(roots: DataFrame, splits: DataFrame, group: str) -> DataFrame:
    children = splits.selectExpr(
        group, "leaf_no", "posexplode(children) AS (side, child)"
    )
    nodes = roots.selectExpr("*", f"{ROOT}L AS node_no").unionByName(
        children.selectExpr(group, "child.*", "2 * leaf_no + side AS node_no")
    )
    return nodes.join(
        splits.withColumnRenamed("leaf_no", "node_no"), [group, "node_no"], "left"
    ).drop("children")


def _format_nodes(nodes: DataFrame, group: str, task: Task) -> DataFrame:
    return nodes.select(
        group,
        "node_no",
        column_name(task.numeric).alias("feature"),
        "threshold",
        "n_rows",
        col("mean").alias(f"mean_{task.label}"),
    )
