"""DuckDB reference SQL for the queries in ``serving``."""

from leafline.datasets import DEMAND_TASK
from leafline.plans.common_sql import (
    DEMAND_EXAMPLES,
    render_for_each,
    hour_leaves,
    filter_serving_tree,
    newest,
    page_leaves,
)
from leafline.plans.streams_sql import LATEST_PAGE_SCORES

_HOUR_LEAVES = filter_serving_tree(hour_leaves("hourly_demand", "instant"))
_PAGE_LEAVES = filter_serving_tree(page_leaves("web_pages", "urlid"))

SCORED_HOURS = f"""
    SELECT instant, city_id, cnt, leaf_no, prediction FROM hourly_demand LEFT JOIN {_HOUR_LEAVES} USING (instant)"""

SCORED_PAGES = f"""
    SELECT urlid, url, leaf_no, raw_neg, raw_pos, probability, prediction
    FROM web_pages LEFT JOIN {_PAGE_LEAVES} USING (urlid)"""

# Only valid for 0 and values in [0.0001, 1e16), where DuckDB formats doubles without scientific notation.
HOUR_REPORT_LINES = f"""
    SELECT DISTINCT instant, prediction,
           concat_ws(' ', {render_for_each("'{name}: ' || {name}", [*DEMAND_TASK.columns, "prediction"])}) AS report_line
    FROM {DEMAND_EXAMPLES} JOIN {_HOUR_LEAVES} USING (instant) ORDER BY instant LIMIT 10"""

PAGE_REPORT_LINES = f"""
    SELECT DISTINCT urlid, url[:20] AS url_prefix, prediction,
           ' url：' || url_prefix || '.... ==>prediction:' || prediction AS report_line
    FROM web_pages JOIN {_PAGE_LEAVES} USING (urlid) ORDER BY urlid LIMIT 10"""

PREDICTIONS_WITH_VERDICTS = f"""
    SELECT urlid, fetch_id, verdict_id, prediction, label, prediction = label AS correct
    FROM ({LATEST_PAGE_SCORES})
    FULL JOIN {newest("(FROM page_verdicts WHERE label IN (0, 1))", "urlid", "judged_at, verdict_id")} USING (urlid)"""
