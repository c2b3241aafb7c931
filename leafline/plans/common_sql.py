"""DuckDB SQL fragments shared by the other ``_sql`` modules. Each table is exposed as a view of the same name."""

from __future__ import annotations

from collections.abc import Iterable

from leafline.datasets import DEMAND_TASK, PAGE_TASK


def render_for_each(
    template: str, names: Iterable[object], separator: str = ", "
) -> str:
    """Render ``template`` for each name, substituting ``{name}`` and the 1-based ``{no}``, and join the results."""
    return separator.join(
        template.replace("{name}", str(name)).replace("{no}", str(i))
        for i, name in enumerate(names, start=1)
    )


DEMAND_FEATURE_COLUMNS = ", ".join(DEMAND_TASK.numeric)
PAGE_NUMERIC_COLUMNS = ", ".join(PAGE_TASK.numeric)

HOUR_IS_COMPLETE = render_for_each("isfinite({name})", DEMAND_TASK.numeric, " AND ")
PAGE_IS_COMPLETE = "alchemy_category IS NOT NULL AND " + render_for_each(
    "isfinite({name})", PAGE_TASK.numeric, " AND "
)
DEMAND_EXAMPLES = f"(FROM hourly_demand WHERE {HOUR_IS_COMPLETE} AND isfinite(cnt))"
PAGE_EXAMPLES = f"(FROM web_pages WHERE {PAGE_IS_COMPLETE} AND label IN (0, 1))"

CONFUSION_METRICS = """
    count(*) FILTER (prediction = 1 AND label = 1) AS tp, count(*) FILTER (prediction = 1 AND label = 0) AS fp,
    count(*) FILTER (prediction = 0 AND label = 0) AS tn, count(*) FILTER (prediction = 0 AND label = 1) AS fn,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc"""


def side(key: str) -> str:
    """Build SQL that assigns a key to 'train' or 'test' in a 70/30 split."""
    return f"if(('0x' || substr(md5({key}::VARCHAR), 1, 8))::BIGINT % 10 < 7, 'train', 'test')"


def unpivot_sql(relation: str, columns: Iterable[str]) -> str:
    """Build SQL that unpivots ``columns`` into ``name``, a 1-based ``position`` and the value ``x``."""
    structs = render_for_each(
        "{'name': '{name}', 'position': {no}, 'x': {name}}", columns
    )
    return f"(SELECT *, unnest([{structs}], recursive := true) FROM {relation})"


def newest(relation: str, key: str, order_by: str) -> str:
    """Build SQL that selects the latest row per key according to ``order_by``."""
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY ({order_by}) DESC) = 1)"


def mid_rank_auc(relation: str, group_by: str, score_col: str) -> str:
    """Build SQL for per-group label counts and ROC AUC, computed from the mean rank of the positives."""
    return f"""(
        SELECT {group_by}, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
               (avg(mid_rank) FILTER (label = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY {score_col})
                        + (count(*) OVER (PARTITION BY {group_by}, {score_col}) - 1) / 2 AS mid_rank
              FROM {relation})
        GROUP BY {group_by})"""


def hour_paths(table: str, key: str) -> str:
    """Build SQL for the nodes on each complete row's path through each demand tree, with ``depth`` and ``key``."""
    value_sql = (
        "CASE feature "
        + render_for_each("WHEN '{name}' THEN {name}", DEMAND_TASK.numeric, " ")
        + " END"
    )
    complete_rows = f"SELECT DISTINCT {key}, {DEMAND_FEATURE_COLUMNS} FROM {table} WHERE {HOUR_IS_COMPLETE}"
    return _decision_paths(
        complete_rows,
        key,
        "demand_trees",
        f"{value_sql} <= threshold OR list_contains(left_values, {value_sql})",
    )


def hour_leaves(table: str, key: str) -> str:
    """Build SQL for each complete row's leaf and prediction in each demand tree."""
    return f"""(SELECT tree_name, {key}, node_no AS leaf_no, mean_cnt AS prediction
                FROM {hour_paths(table, key)} WHERE feature IS NULL)"""


def page_paths(table: str, key: str) -> str:
    """Build SQL for the nodes on each complete row's path through each page tree, with ``depth`` and ``key``."""
    value_sql = (
        "CASE feature "
        + render_for_each("WHEN '{name}' THEN {name}", PAGE_TASK.numeric, " ")
        + " END"
    )
    complete_rows = f"SELECT DISTINCT {key}, alchemy_category, {PAGE_NUMERIC_COLUMNS} FROM {table} WHERE {PAGE_IS_COMPLETE}"
    left_condition = f"if(feature = 'alchemy_category', list_contains(left_values, alchemy_category), {value_sql} <= threshold)"
    return _decision_paths(complete_rows, key, "page_trees", left_condition)


def page_leaves(table: str, key: str) -> str:
    """Build SQL for each complete row's leaf, leaf class counts and prediction in each page tree."""
    return f"""(SELECT tree_name, {key}, node_no AS leaf_no, n_neg AS raw_neg, n_pos AS raw_pos,
                       n_pos / (n_neg + n_pos) AS probability, (n_pos > n_neg)::DOUBLE AS prediction
                FROM {page_paths(table, key)} WHERE feature IS NULL)"""


def filter_serving_tree(relation: str) -> str:
    """Build SQL that filters ``relation`` to the serving tree's rows."""
    return f"(FROM {relation} WHERE tree_name = 'current')"


def _decision_paths(
    complete_rows: str, key: str, trees_table: str, left_condition: str
) -> str:
    return f"""(
        WITH RECURSIVE complete AS ({complete_rows}),
        walk AS (
            SELECT {key}, unnest((SELECT list(DISTINCT tree_name) FROM {trees_table})) AS tree_name,
                   1::BIGINT AS node_no, 0 AS depth
            FROM complete
            UNION ALL
            SELECT {key}, tree_name, 2 * node_no + if({left_condition}, 0, 1), depth + 1
            FROM walk JOIN {trees_table} USING (tree_name, node_no) JOIN complete USING ({key})
            WHERE feature IS NOT NULL)
        FROM walk JOIN {trees_table} USING (tree_name, node_no))"""
