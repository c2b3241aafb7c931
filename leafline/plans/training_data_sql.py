"""DuckDB reference SQL for the ``training_data`` queries that have exact results."""

from __future__ import annotations

from collections.abc import Sequence

from leafline.datasets import DEMAND_TASK, PAGE_TASK
from leafline.plans.common_sql import (
    render_for_each,
    mid_rank_auc,
    newest,
    side,
    unpivot_sql,
)


def _invalid_value_counts(table: str, columns: Sequence[str]) -> str:
    validity_checks = {
        name: "label IN (0, 1)" if name == "label" else f"isfinite({name})"
        for name in columns
    }
    n_failed_checks = " + ".join(
        f"if({is_valid}, 0, 1)" for is_valid in validity_checks.values()
    )
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
                   count(*) FILTER ({name} IS NULL) AS n_null, count(*) FILTER (NOT {is_valid}) AS n_invalid,
                   count(*) FILTER (({is_valid}) IS NOT TRUE AND {n_failed_checks} = 1) AS n_sole_fault,
                   min({name}) FILTER ({is_valid}) AS min_value, max({name}) FILTER ({is_valid}) AS max_value
            FROM {table}""" for name, is_valid in validity_checks.items()
    )


def _drift(history_table: str, feed_table: str, features: Sequence[str]) -> str:
    return f"""(
        WITH cells AS (
            SELECT name, x, false AS is_fed FROM {unpivot_sql(history_table, features)}
            UNION ALL SELECT name, x, true FROM {unpivot_sql(f"(SELECT DISTINCT * FROM {feed_table})", features)}
        ), ranked AS (
            SELECT *, count(*) FILTER (is_fed) OVER up_to / count(*) FILTER (is_fed) OVER whole
                      - count(*) FILTER (NOT is_fed) OVER up_to / count(*) FILTER (NOT is_fed) OVER whole AS gap,
                   x NOT BETWEEN min(x) FILTER (NOT is_fed) OVER whole
                             AND max(x) FILTER (NOT is_fed) OVER whole AS is_out
            FROM cells WHERE isfinite(x) WINDOW whole AS (PARTITION BY name), up_to AS (PARTITION BY name ORDER BY x)
        )
        SELECT '{feed_table}' AS feed_name, name AS feature,
               count(*) FILTER (NOT is_fed) AS n_history, count(*) FILTER (is_fed) AS n_feed,
               if(least(n_history, n_feed) > 0, max(abs(gap)), NULL) AS max_gap,
               if(least(n_history, n_feed) > 0, count(*) FILTER (is_out), NULL) AS n_outside
        FROM (SELECT unnest([{render_for_each("'{name}'", features)}]) AS name) LEFT JOIN ranked USING (name) GROUP BY name)"""


FEATURE_DRIFT = f"""
    {_drift("hourly_demand", "hour_feed", DEMAND_TASK.numeric)}
    UNION ALL {_drift("web_pages", "page_feed", PAGE_TASK.numeric)}"""

MERGED_HISTORY = f"""
    SELECT DISTINCT *, NULL::BIGINT AS message_id FROM hourly_demand ANTI JOIN hour_feed USING (instant)
    UNION ALL BY NAME
    SELECT * EXCLUDE (sent_at) FROM {newest("hour_feed", "instant", "sent_at, message_id")}"""

PAGE_SPLIT_ASSIGNMENTS = f"SELECT urlid, url, {side('urlid')} AS side FROM web_pages"

INVALID_VALUE_COUNTS = f"""
    {_invalid_value_counts("hourly_demand", DEMAND_TASK.columns)}
    UNION ALL {_invalid_value_counts("web_pages", [*PAGE_TASK.numeric, PAGE_TASK.label])}"""

_LABELLED_MEASURES = f"(FROM {unpivot_sql('web_pages', PAGE_TASK.numeric)} WHERE label IN (0, 1) AND isfinite(x))"
MEASURE_AUCS = f"""
    SELECT name AS measure, coalesce(n_positive, 0) AS n_positive, coalesce(n_negative, 0) AS n_negative, auc
    FROM (SELECT unnest([{render_for_each("'{name}'", PAGE_TASK.numeric)}]) AS name)
    LEFT JOIN {mid_rank_auc(_LABELLED_MEASURES, "name", "x")} USING (name)"""
