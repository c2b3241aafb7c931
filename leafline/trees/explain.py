"""Node-level tree diagnostics on a dataset: metrics by depth and feature importance.

The data is scanned once and aggregated per leaf. A node's ancestors can be derived from its number,
so all internal node statistics are computed from the leaf aggregates.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from leafline.functions.expressions import nested_literal, quoted
from leafline.operators.metrics import compute_confusion_matrix
from leafline.operators.reshape import create_small_dataframe
from leafline.trees.scoring import score_each
from leafline.trees.tree import Tree

_LEAF_DEPTH = "length(bin(leaf_no)) - 1"


def rmse_by_depth(
    examples: DataFrame,
    trees: Sequence[Tree],
    depths: Iterable[int],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the RMSE of each regression tree truncated at each of ``depths``.

    Returns one row per ``tree_no``, ``max_depth`` and group, with ``n_rows``, ``n_nodes`` (the number of
    terminal nodes reached) and ``rmse``.
    """
    return (
        _terminal_nodes_by_depth(examples, trees, depths, group_cols)
        .groupBy("tree_no", "max_depth", *group_cols)
        .agg(
            expr("sum(n) AS n_rows"),
            expr("count(DISTINCT node_no) AS n_nodes"),
            expr(
                "sqrt(sum(n * (variance + pow(total / n - prediction, 2))) / sum(n)) AS rmse"
            ),
        )
    )


def confusion_by_depth(
    examples: DataFrame, trees: Sequence[Tree], depths: Iterable[int]
) -> DataFrame:
    """Compute the confusion matrix of each truncated classification tree, by ``tree_no`` and ``max_depth``."""
    by_label = _terminal_nodes_by_depth(examples, trees, depths).selectExpr(
        "*", "explode(array(0, 1)) AS label"
    )
    return compute_confusion_matrix(
        by_label,
        "label",
        ["tree_no", "max_depth"],
        weight="bigint(if(label = 1, total, n - total))",
    )


def feature_importance(examples: DataFrame, tree: Tree) -> DataFrame:
    """Compute each feature's split count (``n_splits``) and the label variation that those splits explain.

    A split explains the between-group sum of squares of its two children. For classification, that is half its
    Gini gain times its row count. ``importance`` is the feature's fraction of the total ``explained``.
    """
    # The bits of a leaf's number encode its path from the root: 0 for left, 1 for right.
    path_edges = (
        _label_stats_by_leaf(examples, [tree])
        .filter("leaf_no > 1")
        .selectExpr("*", f"explode(sequence(0, {_LEAF_DEPTH} - 1)) AS steps_up")
        .selectExpr(
            "n",
            "total",
            "shiftright(leaf_no, steps_up + 1) AS node_no",
            "getbit(leaf_no, steps_up) AS turn",
        )
    )
    child_stats = path_edges.groupBy("node_no").agg(
        expr("sum(n) FILTER (WHERE turn = 0) AS n_left"),
        expr("sum(n) FILTER (WHERE turn = 1) AS n_right"),
        expr("sum(total) FILTER (WHERE turn = 0) AS sum_left"),
        expr("sum(total) FILTER (WHERE turn = 1) AS sum_right"),
    )
    explained_sql = "n_left / (n_left + n_right) * n_right * pow(sum_left / n_left - sum_right / n_right, 2)"

    splits = [(split.feature, node_no) for node_no, split in tree.splits.items()]
    all_features = [(feature, None) for feature in tree.task.features]
    by_feature = (
        create_small_dataframe(
            examples.sparkSession,
            splits + all_features,
            "feature string, node_no bigint",
        )
        .join(child_stats, "node_no", "left")
        .groupBy("feature")
        .agg(
            expr("count(node_no) AS n_splits"),
            expr(f"coalesce(sum({explained_sql}), 0D) AS explained"),
        )
    )
    summary_df = by_feature.selectExpr(
        "collect_list(struct(*)) AS features", "sum(explained) AS in_all"
    )
    return summary_df.selectExpr("in_all", "inline(features)").selectExpr(
        *by_feature.columns, "try_divide(explained, in_all) AS importance"
    )


def _terminal_nodes_by_depth(
    examples: DataFrame,
    trees: Sequence[Tree],
    depths: Iterable[int],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each leaf's statistics per ``max_depth``, with the truncated tree's terminal node and ``prediction``."""
    predictions = create_small_dataframe(
        examples.sparkSession,
        (
            (i, node_no, node.prediction)
            for i, tree in enumerate(trees)
            for node_no, node in tree.nodes.items()
        ),
        "tree_no int, node_no bigint, prediction double",
    )
    return (
        _label_stats_by_leaf(examples, trees, group_cols)
        .withColumn("max_depth", explode(nested_literal(list(depths), "array<int>")))
        .selectExpr(
            "*",
            f"shiftright(leaf_no, greatest({_LEAF_DEPTH} - max_depth, 0)) AS node_no",
        )
        .join(predictions, ["tree_no", "node_no"], "left")
    )


def _label_stats_by_leaf(
    examples: DataFrame, trees: Sequence[Tree], group_cols: Sequence[str] = ()
) -> DataFrame:
    label = quoted(trees[0].task.label)
    return (
        score_each(examples, trees)
        .groupBy("tree_no", "leaf_no", *group_cols)
        .agg(
            expr("count(*) AS n"),
            expr(f"sum({label}) AS total"),
            expr(f"var_pop({label}) AS variance"),
        )
    )
