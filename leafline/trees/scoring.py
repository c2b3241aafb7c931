"""Tree scoring within the scan stage, with no joins, shuffles or Python UDFs.

Each tree level is encoded as an array literal of splits, and a row advances one level at a time by
indexing into that array. The generated code therefore grows only with tree depth. One nested
CASE per node would exceed the JVM's compilation size limit and run several times slower.

Regression trees add ``leaf_no`` and ``prediction``. Classification trees add ``leaf_no``, the leaf's class
counts ``raw_neg`` and ``raw_pos``, ``probability`` and ``prediction``, which is 0 on a tie. All outputs are null
if a row is missing any of the task's features, even one that is not used on its decision path.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    explode,
    expr,
    get,
    inline,
    lit,
    when,
)

from leafline.functions.expressions import array_sql, nested_literal, quoted
from leafline.task import Task
from leafline.trees.tree import ROOT, Split, Tree, node_depth

# Maps each ROC AUC metric of a classification tree to its score column.
AUC_SCORES = {
    "auc_hard": "prediction",
    "auc_raw": "raw_pos",
    "auc_probability": "probability",
}

REGRESSION_COLUMNS = {"leaf_no": "bigint", "prediction": "double"}
CLASSIFICATION_COLUMNS = {
    "leaf_no": "bigint",
    "raw_neg": "bigint",
    "raw_pos": "bigint",
    "probability": "double",
    "prediction": "double",
}
# A row matches a split if the feature at index ``slot`` is at most ``up_to`` or is in ``among``.
# ``yes`` and ``no`` are the positions in the next level for matching and non-matching rows.
_SPLIT_FIELDS = {
    "slot": "int",
    "up_to": "double",
    "among": "array<double>",
    "yes": "int",
    "no": "int",
}

Entry = dict[str, Any]


def score(df: DataFrame, tree: Tree) -> DataFrame:
    """Add the tree's prediction columns to a batch or streaming DataFrame."""
    return score_by_tree_index(df, [tree], lit(0))


def score_each(df: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Return one scored row per input row and tree, with the tree's index in ``tree_no``."""
    exploded_df = df.select(
        "*",
        explode(nested_literal(list(range(len(trees))), "array<int>")).alias("tree_no"),
    )
    return score_by_tree_index(exploded_df, trees, col("tree_no"))


def with_tree_name(
    df: DataFrame, trees: Mapping[str, Tree], output_col: str = "tree_name"
) -> DataFrame:
    """Replace ``tree_no`` with a leading column containing the tree's key in ``trees``."""
    return df.select(
        nested_literal(list(trees), "array<string>")[col("tree_no")].alias(output_col),
        "*",
    ).drop("tree_no")


def score_by_tree_index(
    df: DataFrame, trees: Sequence[Tree], tree_idx: Column
) -> DataFrame:
    """Score each row with the tree at index ``tree_idx``. All trees must have the same task."""
    if len({tree.task for tree in trees}) != 1:
        raise ValueError("scoring needs at least one tree, and all for the same task")
    category_codes = _text_codes(trees)
    return _traverse_trees(
        df,
        trees[0].task,
        category_codes,
        tree_idx,
        *_flatten_trees(trees, category_codes),
    )


def score_deepest(df: DataFrame, tree: Tree, n_steps: int) -> DataFrame:
    """Score with a partially grown tree, returning only the rows that reach its deepest level.

    Traversal is padded to ``n_steps`` with no-op levels. Only the literals then change as the tree grows,
    so every level runs the same generated code and the JVM compiles it once.
    """
    category_codes = _text_codes([tree])
    levels, leaves = _flatten_trees([tree], category_codes)
    padding = [[{"no": 0}]] * (n_steps - len(levels))
    deepest_leaves = [
        leaf if node_depth(leaf["leaf_no"]) == len(levels) else None for leaf in leaves
    ]
    return _traverse_trees(
        df, tree.task, category_codes, lit(0), padding + levels, deepest_leaves
    ).filter("leaf_no IS NOT NULL")


def _traverse_trees(
    df: DataFrame,
    task: Task,
    category_codes: Mapping[str, int],
    tree_idx: Column,
    levels: Sequence[Sequence[Entry]],
    leaves: Sequence[Entry | None],
) -> DataFrame:
    routed_df = df.withColumns(
        {
            "_features": _feature_array(task, category_codes),
            "_start": when(task.has_features(), tree_idx),
        }
    )
    position_sql = "_start"
    for depth, entries in enumerate(levels):
        slot, up_to, among, yes, no = aliases = [
            f"_{field}_{depth}" for field in _SPLIT_FIELDS
        ]
        routed_df = routed_df.select(
            "*", _fields_at(position_sql, entries, _SPLIT_FIELDS).alias(*aliases)
        )
        value_sql = f"get(_features, {slot})"
        position_sql = f"if({value_sql} <= {up_to} OR array_contains({among}, {value_sql}), {yes}, {no})"

    output_cols = CLASSIFICATION_COLUMNS if task.binary else REGRESSION_COLUMNS
    return routed_df.select(
        "*", _fields_at(position_sql, leaves, output_cols)
    ).selectExpr(*map(quoted, df.columns), *output_cols)


def _fields_at(
    position_sql: str, entries: Sequence[Entry | None], fields: Mapping[str, str]
) -> Column:
    """Look up the entry at ``position_sql`` and expand its fields into columns.

    Using a generator also prevents the optimizer from inlining each step into the next, which would
    make the query plan grow exponentially with depth.
    """
    entry_schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in fields.items()
    )
    return inline(
        array(
            get(
                nested_literal(entries, f"array<struct<{entry_schema}>>"),
                expr(position_sql),
            )
        )
    )


def _text_codes(trees: Sequence[Tree]) -> dict[str, int]:
    """Assign a 1-based code to each string category used in a split, so that all splits compare doubles."""
    categories: set[str] = set()
    for tree in trees:
        for split in tree.splits.values():
            if split.feature in tree.task.categorical:
                categories.update(_split_categories(split))
    return {category: code for code, category in enumerate(sorted(categories), start=1)}


def _split_categories(split: Split) -> Sequence[Any]:
    return (split.left_values or ()) if split.category is None else (split.category,)


def _feature_array(task: Task, category_codes: Mapping[str, int]) -> Column:
    categories = nested_literal(list(category_codes), "array<string>")
    codes = [
        array_position(categories, col(quoted(name))).cast("double")
        for name in task.categorical
    ]
    numeric_values = expr(array_sql(map(quoted, task.numeric)))
    return concat(array(*codes), numeric_values) if codes else numeric_values


def _flatten_trees(
    trees: Sequence[Tree], category_codes: Mapping[str, int]
) -> tuple[list[list[Entry]], list[Entry | None]]:
    """Return the split entries per level and the final leaf entries. Shallow leaves get pass-through entries."""
    levels = []
    frontier = [(tree, ROOT) for tree in trees]
    while any(node_id in tree.splits for tree, node_id in frontier):
        entries, next_frontier = [], []
        for tree, node_id in frontier:
            if node_id in tree.splits:
                entries.append(
                    _split_entry(
                        tree.task,
                        tree.splits[node_id],
                        len(next_frontier),
                        category_codes,
                    )
                )
                next_frontier += [(tree, 2 * node_id), (tree, 2 * node_id + 1)]
            else:
                entries.append({"no": len(next_frontier)})
                next_frontier.append((tree, node_id))
        levels.append(entries)
        frontier = next_frontier
    return levels, [_leaf_entry(tree, node_id) for tree, node_id in frontier]


def _split_entry(
    task: Task, split: Split, left_idx: int, category_codes: Mapping[str, int]
) -> Entry:
    yes, no = (
        (left_idx, left_idx + 1) if split.category is None else (left_idx + 1, left_idx)
    )
    entry = {"slot": task.features.index(split.feature), "yes": yes, "no": no}
    if split.feature in task.categorical:
        return entry | {
            "among": [category_codes[category] for category in _split_categories(split)]
        }
    numeric_values = [
        value for value in _split_categories(split) if not isinstance(value, str)
    ]
    return (
        entry
        | {"up_to": split.threshold}
        | ({"among": numeric_values} if numeric_values else {})
    )


def _leaf_entry(tree: Tree, node_id: int) -> Entry | None:
    node = tree.nodes.get(node_id)
    if node is None:
        return None
    leaf = {"leaf_no": node_id, "prediction": node.prediction}
    if tree.task.binary:
        leaf |= {
            "raw_neg": node.n_neg,
            "raw_pos": node.n_pos,
            "probability": node.probability,
        }
    return leaf
