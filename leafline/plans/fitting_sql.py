"""DuckDB reference SQL for the exact queries in ``fitting``."""

from __future__ import annotations

from leafline.datasets import DEMAND_TASK, PAGE_TASK
from leafline.plans.common_sql import (
    DEMAND_EXAMPLES,
    DEMAND_FEATURE_COLUMNS,
    PAGE_NUMERIC_COLUMNS,
    PAGE_EXAMPLES,
    render_for_each,
    unpivot_sql,
)

_MAX_DEPTH = 10
_LABEL_AGGREGATES = "count(*) AS k, sum(cnt) AS s, sum(cnt * cnt) AS q"


def _variance_gains(histogram: str, partition_by: str, order_by: str) -> str:
    """Build SQL for the left and right means and variance gain at every split point in each group's sorted values."""
    return f"""(
        SELECT *, (x + next_x) / 2 AS threshold, n - n_left AS n_right,
               s_left / n_left AS mean_left, (s_all - s_left) / n_right AS mean_right,
               q_all / n - (s_all / n) ** 2 AS variance, 1e-9 * variance AS tolerance,
               variance - (q_all - n_left * mean_left ** 2 - n_right * mean_right ** 2) / n AS gain
        FROM (SELECT *, lead(x) OVER so_far AS next_x,
                     (sum(k) OVER so_far)::BIGINT AS n_left, sum(s) OVER so_far AS s_left,
                     (sum(k) OVER whole)::BIGINT AS n, sum(s) OVER whole AS s_all, sum(q) OVER whole AS q_all
              FROM {histogram}
              WINDOW whole AS (PARTITION BY {partition_by}), so_far AS (PARTITION BY {partition_by} ORDER BY {order_by}))
        WHERE n_left < n)"""


def _best_splits(gains: str, partition_by: str, tiebreaker: str) -> str:
    return f"""(
        FROM (SELECT *, max(gain) OVER (PARTITION BY {partition_by}) AS best FROM {gains})
        WHERE gain >= best - tolerance
        QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {tiebreaker}) = 1)"""


def _gini(pos: str, n: str) -> str:
    return f"2 * ({pos} / {n}) * (1 - {pos} / {n})"


def _entropy(pos: str, n: str) -> str:
    p = f"({pos} / {n})"
    return f"CASE WHEN {pos} IN (0, {n}) THEN 0 ELSE -{p} * log2({p}) - (1 - {p}) * log2(1 - {p}) END"


def _class_gain(impurity: str) -> str:
    impurity_fn = {"gini": _gini, "entropy": _entropy}[impurity]
    return f"{impurity_fn('pos', 'n')} - (n_left * {impurity_fn('pos_left', 'n_left')} + n_right * {impurity_fn('pos_right', 'n_right')}) / n"


_DEMAND_HISTOGRAM = f"(SELECT name, x, {_LABEL_AGGREGATES} FROM {unpivot_sql(DEMAND_EXAMPLES, DEMAND_TASK.numeric)} GROUP BY ALL)"
_SPLIT_STATS = "n_left, n_right, mean_left, mean_right, gain"

BEST_DEMAND_THRESHOLDS = f"""
    SELECT name AS feature, threshold, {_SPLIT_STATS}
    FROM {_best_splits(_variance_gains(_DEMAND_HISTOGRAM, "name", "x"), "name", "threshold")}"""

_CODE_HISTOGRAM = f"""(
    SELECT *, list_sort(list(x) OVER (PARTITION BY name ORDER BY s / k, x)) AS left_values
    FROM {_DEMAND_HISTOGRAM} QUALIFY count(*) OVER (PARTITION BY name) <= 24)"""
BEST_DEMAND_VALUE_SETS = f"""
    SELECT name AS feature, left_values, {_SPLIT_STATS}
    FROM {_best_splits(_variance_gains(_CODE_HISTOGRAM, "name", "s / k, x"), "name", "n_left")}"""

BEST_PAGE_THRESHOLDS = f"""
    WITH sides AS (
        SELECT name, (x + lead(x) OVER so_far) / 2 AS threshold, 1e-12 AS tolerance,
               (sum(count(*)) OVER so_far)::BIGINT AS n_left, (sum(sum(label)) OVER so_far)::BIGINT AS pos_left,
               (sum(count(*)) OVER whole)::BIGINT AS n, (sum(sum(label)) OVER whole)::BIGINT AS pos,
               n - n_left AS n_right, pos - pos_left AS pos_right
        FROM {unpivot_sql(PAGE_EXAMPLES, PAGE_TASK.numeric)} GROUP BY name, x
        WINDOW whole AS (PARTITION BY name), so_far AS (PARTITION BY name ORDER BY x)),
    gains AS (
        SELECT *, 'gini' AS impurity, {_class_gain("gini")} AS gain FROM sides WHERE n_right > 0
        UNION ALL SELECT *, 'entropy', {_class_gain("entropy")} FROM sides WHERE n_right > 0)
    SELECT impurity, name AS measure, threshold, n_left, n_right, pos_left, pos_right, if(gain < 1e-12, 0, gain) AS gain
    FROM {_best_splits("gains", "impurity, name", "threshold")}"""


def _demand_level(depth: int) -> str:
    """Build the CTEs that split the demand tree's nodes at ``depth`` and route their rows to child nodes."""
    unpivoted = unpivot_sql(f"rows_{depth}", DEMAND_TASK.numeric)
    histogram = f"(SELECT node_no, name, position, x, {_LABEL_AGGREGATES} FROM {unpivoted} GROUP BY ALL)"
    return f"""
        splits_{depth} AS MATERIALIZED (
            SELECT node_no, name AS feature, position, threshold
            FROM {_best_splits(_variance_gains(histogram, "node_no, name", "x"), "node_no", "position, threshold")}
            SEMI JOIN (SELECT node_no FROM rows_{depth} GROUP BY ALL HAVING min(cnt) < max(cnt)) USING (node_no)
            WHERE best > tolerance),
        rows_{depth + 1} AS MATERIALIZED (
            SELECT 2 * node_no + ([{DEMAND_FEATURE_COLUMNS}][position] > threshold)::INT AS node_no, cnt, {DEMAND_FEATURE_COLUMNS}
            FROM rows_{depth} JOIN splits_{depth} USING (node_no))"""


def _page_level(depth: int) -> str:
    """Build the CTEs that split the page tree's nodes at ``depth`` and route their rows to child nodes."""
    return f"""
        rights_{depth} AS (
            SELECT node_no, name AS feature, position, threshold, NULL AS category,
                   count(*) AS n_right, sum(label) AS pos_right
            FROM {unpivot_sql(f"rows_{depth}", PAGE_TASK.numeric)} JOIN thresholds USING (name) WHERE x > threshold GROUP BY ALL
            UNION ALL
            SELECT node_no, 'alchemy_category', 0, NULL, alchemy_category, count(*), sum(label)
            FROM rows_{depth} GROUP BY ALL),
        gains_{depth} AS (
            SELECT *, n - n_right AS n_left, pos - pos_right AS pos_left,
                   1e-12 AS tolerance, {_class_gain("gini")} AS gain
            FROM rights_{depth}
            JOIN (SELECT node_no, count(*) AS n, sum(label) AS pos FROM rows_{depth} GROUP BY ALL) USING (node_no)
            WHERE n_right < n),
        splits_{depth} AS MATERIALIZED (
            SELECT node_no, feature, position, threshold, category
            FROM {_best_splits(f"gains_{depth}", "node_no", "position, category, threshold")} WHERE best > tolerance),
        rows_{depth + 1} AS MATERIALIZED (
            SELECT 2 * node_no + coalesce(alchemy_category = category, [{PAGE_NUMERIC_COLUMNS}][position] > threshold)::INT
                       AS node_no, label, alchemy_category, {PAGE_NUMERIC_COLUMNS}
            FROM rows_{depth} JOIN splits_{depth} USING (node_no))"""


_ALL_ROWS = render_for_each("FROM rows_{name}", range(_MAX_DEPTH + 1), " UNION ALL ")
_ALL_SPLITS = render_for_each("FROM splits_{name}", range(_MAX_DEPTH), " UNION ALL ")

EXACT_DEMAND_NODES = f"""
    WITH rows_0 AS MATERIALIZED (SELECT 1::BIGINT AS node_no, cnt, {DEMAND_FEATURE_COLUMNS} FROM {DEMAND_EXAMPLES}),
    {", ".join(map(_demand_level, range(_MAX_DEPTH)))}
    SELECT node_no, feature, threshold, count(*) AS n_rows, avg(cnt) AS mean_cnt
    FROM ({_ALL_ROWS}) LEFT JOIN ({_ALL_SPLITS}) USING (node_no) GROUP BY ALL"""

EXACT_PAGE_NODES = f"""
    WITH rows_0 AS MATERIALIZED (SELECT 1::BIGINT AS node_no, label, alchemy_category, {PAGE_NUMERIC_COLUMNS} FROM {PAGE_EXAMPLES}),
    thresholds AS MATERIALIZED (
        SELECT DISTINCT name, unnest([ascending[(k * len(ascending) + 13) // 14] FOR k IN range(1, 14)]) AS threshold
        FROM (SELECT name, list(x ORDER BY x) AS ascending FROM {unpivot_sql("rows_0", PAGE_TASK.numeric)} GROUP BY name)),
    {", ".join(map(_page_level, range(_MAX_DEPTH)))}
    SELECT node_no, feature, threshold, category,
           count(*) FILTER (label = 0) AS n_neg, count(*) FILTER (label = 1) AS n_pos
    FROM ({_ALL_ROWS}) LEFT JOIN ({_ALL_SPLITS}) USING (node_no) GROUP BY ALL"""
