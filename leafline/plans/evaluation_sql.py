"""DuckDB reference SQL for the exact queries in ``evaluation``."""

from __future__ import annotations

import string
from collections.abc import Sequence

from leafline.datasets import DEMAND_TASK, PAGE_TASK
from leafline.plans.common_sql import (
    CONFUSION_METRICS,
    DEMAND_EXAMPLES,
    PAGE_EXAMPLES,
    render_for_each,
    hour_leaves,
    hour_paths,
    filter_serving_tree,
    mid_rank_auc,
    page_leaves,
    page_paths,
)

_SCORED_HOURS = f"(FROM {DEMAND_EXAMPLES} JOIN {hour_leaves('hourly_demand', 'instant')} USING (instant))"
_SCORED_PAGES = (
    f"(FROM {PAGE_EXAMPLES} JOIN {page_leaves('web_pages', 'urlid')} USING (urlid))"
)


def _terminal_nodes_cte(paths_sql: str) -> str:
    """Build the ``stops`` CTE, which holds each row's terminal node at every ``max_depth``.

    It is materialized because DuckDB intermittently fails an internal assertion when streaming it into a join.
    """
    return f"""stops AS MATERIALIZED (
        SELECT *, unnest(generate_series(depth, if(feature IS NULL, 10, depth)))::INT AS max_depth FROM {paths_sql})"""


def _importances(
    scored_sql: str, label: str, trees_table: str, features: Sequence[str]
) -> str:
    return f"""
        WITH passing AS (
            SELECT node_no, count(*) AS n, avg({label}) AS mean
            FROM (SELECT {label}, unnest([leaf_no >> up FOR up IN range(11)]) AS node_no FROM {filter_serving_tree(scored_sql)})
            GROUP BY node_no),
        splits AS (
            SELECT feature, t.node_no, l.n * r.n / (l.n + r.n) * (l.mean - r.mean) ** 2 AS squares
            FROM {filter_serving_tree(trees_table)} t
            LEFT JOIN passing l ON l.node_no = 2 * t.node_no LEFT JOIN passing r ON r.node_no = 2 * t.node_no + 1)
        SELECT feature, count(node_no) AS n_splits, coalesce(sum(squares), 0) AS explained,
               explained / nullif(sum(explained) OVER (), 0) AS importance
        FROM (SELECT unnest([{render_for_each("'{name}'", features)}]) AS feature) LEFT JOIN splits USING (feature)
        GROUP BY feature"""


DEMAND_ERRORS = f"""
    SELECT tree_name, count(*) AS n_rows, sqrt(avg((prediction - cnt) ** 2)) AS rmse,
           avg((prediction - cnt) ** 2) AS mse, avg(abs(prediction - cnt)) AS mae,
           if(count(DISTINCT cnt) > 1, 1 - mse / var_pop(cnt), NULL) AS r2
    FROM {_SCORED_HOURS} GROUP BY tree_name"""

DEMAND_ERRORS_BY_DEPTH = f"""
    WITH {_terminal_nodes_cte(hour_paths("hourly_demand", "instant"))}
    SELECT tree_name, max_depth, count(DISTINCT node_no) AS n_nodes, sqrt(avg((mean_cnt - cnt) ** 2)) AS rmse
    FROM stops JOIN {DEMAND_EXAMPLES} USING (instant) GROUP BY ALL"""

DEMAND_IMPORTANCES = _importances(
    _SCORED_HOURS, DEMAND_TASK.label, "demand_trees", DEMAND_TASK.features
)
PAGE_IMPORTANCES = _importances(
    _SCORED_PAGES, PAGE_TASK.label, "page_trees", PAGE_TASK.features
)

DEMAND_ERRORS_BY_CITY_AND_HOUR = f"""
    SELECT city_id, hr, count(*) AS n_rows, avg(cnt) AS mean_actual, avg(prediction) AS mean_prediction,
           sqrt(avg((prediction - cnt) ** 2)) AS rmse,
           first(instant ORDER BY abs(prediction - cnt) DESC, instant) AS worst_instant
    FROM {filter_serving_tree(_SCORED_HOURS)} GROUP BY city_id, hr"""

PAGE_CONFUSION = (
    f"SELECT tree_name, {CONFUSION_METRICS} FROM {_SCORED_PAGES} GROUP BY tree_name"
)

PAGE_CONFUSION_BY_DEPTH = f"""
    WITH {_terminal_nodes_cte(page_paths("web_pages", "urlid"))}
    SELECT tree_name, max_depth, {CONFUSION_METRICS}
    FROM (SELECT *, (n_pos > n_neg)::DOUBLE AS prediction FROM stops) JOIN {PAGE_EXAMPLES} USING (urlid)
    GROUP BY tree_name, max_depth"""

PAGE_SCORE_AUCS = f"""
    WITH scored AS {_SCORED_PAGES}
    SELECT tree_name, r.n_positive, r.n_negative, r.auc AS auc_raw, p.auc AS auc_probability
    FROM {mid_rank_auc("scored", "tree_name", "raw_pos")} r
    JOIN {mid_rank_auc("scored", "tree_name", "probability")} p USING (tree_name)"""

PAGE_ROC_POINTS = f"""
    SELECT tree_name, raw_pos AS raw_score,
           (sum(sum(label)) OVER downward)::BIGINT AS tp, (sum(sum(1 - label)) OVER downward)::BIGINT AS fp,
           tp / nullif(sum(sum(label)) OVER whole, 0) AS tpr, fp / nullif(sum(sum(1 - label)) OVER whole, 0) AS fpr
    FROM {_SCORED_PAGES} GROUP BY tree_name, raw_pos
    WINDOW whole AS (PARTITION BY tree_name), downward AS (PARTITION BY tree_name ORDER BY raw_pos DESC)"""

_HOST = f"""translate(regexp_extract(if(contains(url, '://'), url[instr(url, '://') + 3:], url), '^[^/?#:]*'),
                      '{string.ascii_uppercase}', '{string.ascii_lowercase}')"""
PAGE_AUCS_BY_HOST = f"""
    WITH scored AS (SELECT *, {_HOST} AS host FROM {filter_serving_tree(_SCORED_PAGES)})
    FROM {mid_rank_auc("scored", "host", "raw_pos")}"""
