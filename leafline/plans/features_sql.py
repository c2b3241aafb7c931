"""DuckDB reference SQL for the queries in ``features``."""

from __future__ import annotations

from leafline.datasets import DEMAND_TASK, PAGE_TASK
from leafline.plans.common_sql import (
    DEMAND_EXAMPLES,
    DEMAND_FEATURE_COLUMNS,
    HOUR_IS_COMPLETE,
    PAGE_NUMERIC_COLUMNS,
    PAGE_EXAMPLES,
    render_for_each,
    side,
)


def _category_index_sql(relation: str) -> str:
    return f"""
        SELECT alchemy_category, (row_number() OVER (ORDER BY count(*) DESC, alchemy_category) - 1)::INT
                   AS category_index, count(*) AS n_rows
        FROM {relation} WHERE alchemy_category IS NOT NULL GROUP BY alchemy_category"""


_CATEGORY_COUNT = "(SELECT count(*) FROM categories)::INT"
_INDEXED_VALUES_TEMPLATE = "(SELECT coalesce(list(x ORDER BY x != 0, x), []) FROM (SELECT DISTINCT {name} AS x FROM learned))"
_KNOWN_VALUES = render_for_each(
    _INDEXED_VALUES_TEMPLATE + " AS known_{name}", DEMAND_TASK.numeric
)


def _indexed_vector(max_categories: int) -> str:
    index_template = (
        "coalesce(list_position(known_{name}, {name}) - 1, len(known_{name}))"
    )
    return (
        "["
        + render_for_each(
            f"if(len(known_{{name}}) <= {max_categories}, {index_template}, {{name}})",
            DEMAND_TASK.numeric,
        )
        + "]"
    )


DEMAND_VECTORS = f"SELECT instant, cnt AS label, [{DEMAND_FEATURE_COLUMNS}] AS features FROM {DEMAND_EXAMPLES}"

PAGE_VECTORS = f"""
    WITH categories AS ({_category_index_sql(PAGE_EXAMPLES)})
    SELECT urlid, url, label, [(slot = category_index)::DOUBLE FOR slot IN range({_CATEGORY_COUNT})] || [{PAGE_NUMERIC_COLUMNS}] AS features
    FROM {PAGE_EXAMPLES} JOIN categories USING (alchemy_category)"""

CATEGORY_INDICES = _category_index_sql("web_pages")

TRAINING_CATEGORY_INDICES = f"""
    WITH sides AS (SELECT *, {side("urlid")} AS side FROM web_pages),
    categories AS ({_category_index_sql("(FROM sides WHERE side = 'train')")})
    SELECT urlid, side, alchemy_category, coalesce(category_index, {_CATEGORY_COUNT}) AS category_index
    FROM sides LEFT JOIN categories USING (alchemy_category)"""

FETCH_VECTORS = f"""
    WITH categories AS ({_category_index_sql("web_pages")}),
    fetches AS (
        SELECT DISTINCT fetch_id, urlid, category_index IS NULL AS unseen, coalesce(category_index, {_CATEGORY_COUNT}) AS own,
               [{render_for_each("if(isfinite({name}), {name}, 'NaN'::DOUBLE)", PAGE_TASK.numeric)}] AS measured
        FROM page_feed LEFT JOIN categories USING (alchemy_category))
    SELECT fetch_id, urlid, [(slot = own)::DOUBLE FOR slot IN range({_CATEGORY_COUNT} + 1)] || measured AS features,
           unseen, len([x FOR x IN measured IF isnan(x)])::INT AS n_missing
    FROM fetches"""

_ONE_HOT_CATEGORIES = "(SELECT coalesce(list(DISTINCT {name} ORDER BY {name}), []) FROM hourly_demand WHERE isfinite({name}))"
_ONE_HOT = (
    "[coalesce(slot = {name}, false)::DOUBLE FOR slot IN "
    + _ONE_HOT_CATEGORIES
    + "] AS {name}_vector"
)
ONE_HOT_CODES = f"SELECT instant, {render_for_each(_ONE_HOT, ['season', 'weekday', 'weathersit'])} FROM hourly_demand"

FEATURE_CARDINALITIES = f"""
    WITH learned AS {DEMAND_EXAMPLES}
    SELECT feature, len(known) AS n_distinct, len(known) <= 24 AS categorical_at_24,
           len(known) <= 20 AS categorical_at_20, if(len(known) <= 24, known, NULL) AS indexed_values
    FROM ({render_for_each("SELECT '{name}' AS feature, " + _INDEXED_VALUES_TEMPLATE + " AS known", DEMAND_TASK.numeric, " UNION ALL ")})"""

INDEXED_DEMAND_VECTORS = f"""
    WITH sides AS (SELECT *, {side("instant")} AS side FROM {DEMAND_EXAMPLES}),
    learned AS (FROM sides WHERE side = 'train')
    SELECT instant, side, cnt AS label, {_indexed_vector(24)} AS features
    FROM (SELECT *, {_KNOWN_VALUES} FROM sides)"""

_IS_UNSEEN = (
    "(len(known_{name}) <= 20 AND NOT list_contains(known_{name}, {name}))::INT"
)
INDEXED_FEED_VECTORS = f"""
    WITH learned AS {DEMAND_EXAMPLES}
    SELECT DISTINCT message_id, instant, {_indexed_vector(20)} AS features,
           {render_for_each(_IS_UNSEEN, DEMAND_TASK.numeric, " + ")} AS n_unseen
    FROM (SELECT *, {_KNOWN_VALUES} FROM hour_feed WHERE {HOUR_IS_COMPLETE})"""
