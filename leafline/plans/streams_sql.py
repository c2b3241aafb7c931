"""DuckDB reference SQL for the results of the ``streams`` queries after all input is processed."""

from leafline.plans.common_sql import (
    CONFUSION_METRICS,
    hour_leaves,
    filter_serving_tree,
    newest,
    page_leaves,
)
from leafline.plans.files_sql import VALIDATED_HOUR_LINES

_MESSAGE_LEAVES = filter_serving_tree(hour_leaves("hour_feed", "message_id"))
_FETCH_LEAVES = filter_serving_tree(page_leaves("page_feed", "fetch_id"))

HOUR_FILE_LOAD_STATS = f"""
    SELECT file_id, count(*) FILTER (reason IS NULL) AS n_loaded, count(reason) AS n_rejected,
           coalesce(sum(cnt) FILTER (reason IS NULL), 0) AS total_cnt
    FROM {VALIDATED_HOUR_LINES} GROUP BY file_id"""

SCORED_MESSAGES = f"""
    SELECT DISTINCT message_id, instant, city_id, sent_at, leaf_no, prediction
    FROM hour_feed LEFT JOIN {_MESSAGE_LEAVES} USING (message_id)"""

LATEST_PAGE_SCORES = f"""
    SELECT urlid, fetch_id, url, fetched_at, probability, prediction
    FROM {newest("page_feed", "urlid", "fetched_at, fetch_id")} LEFT JOIN {_FETCH_LEAVES} USING (fetch_id)"""

DAILY_ERRORS = f"""
    SELECT try_cast(dteday AS DATE) AS rental_day, count(*) AS n_hours, sqrt(avg((prediction - cnt) ** 2)) AS rmse
    FROM {newest("hour_feed", "instant", "sent_at, message_id")} JOIN {_MESSAGE_LEAVES} USING (message_id)
    WHERE isfinite(cnt) AND length(dteday) = 10 AND rental_day::VARCHAR = dteday
    GROUP BY rental_day"""

WEEKLY_CONFUSION = f"""
    SELECT date_trunc('week', fetched_at)::DATE AS week_start, {CONFUSION_METRICS}
    FROM (SELECT DISTINCT fetch_id, urlid, fetched_at FROM page_feed)
    JOIN {_FETCH_LEAVES} USING (fetch_id)
    JOIN (SELECT DISTINCT * FROM page_verdicts WHERE label IN (0, 1)) USING (urlid)
    WHERE judged_at BETWEEN fetched_at AND fetched_at + INTERVAL 168 HOURS
    GROUP BY week_start"""

UNSEEN_CATEGORIES = """
    SELECT alchemy_category, count(DISTINCT fetch_id) AS n_fetches,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM page_feed ANTI JOIN web_pages USING (alchemy_category)
    WHERE alchemy_category IS NOT NULL GROUP BY alchemy_category"""
