"""Resolve the current version of hourly records, pages and verdicts from late, duplicate or corrected messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leafline.datasets import PAGE_TASK
from leafline.operators.by_key import get_latest_by_key
from leafline.sinks.keyed_table import KeyedTable
from leafline.sources.tables import SCHEMAS

# Order messages by timestamp, breaking ties by arrival sequence number.
HOUR_ORDER = ("sent_at", "message_id")
FETCH_ORDER = ("fetched_at", "fetch_id")
VERDICT_ORDER = ("judged_at", "verdict_id")


class DemandHistory(KeyedTable):
    """Table keyed by ``instant`` that upserts feed messages. Any message supersedes a row from the initial load."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, SCHEMAS["hour_feed"], ["instant"], HOUR_ORDER)

    def create(self, df: DataFrame) -> None:
        """Load the hourly records that predate the feed. No-op if the table already exists."""
        null_metadata = {
            "message_id": lit(None).cast("bigint"),
            "sent_at": lit(None).cast("timestamp_ntz"),
        }
        super().create(df.withColumns(null_metadata))


def get_latest_fetches(fetches_df: DataFrame) -> DataFrame:
    """Return the latest fetch for each page, even if it is incomplete."""
    return get_latest_by_key(fetches_df, ["urlid"], FETCH_ORDER)


def get_latest_verdicts(verdicts_df: DataFrame) -> DataFrame:
    """Return the latest verdict with a valid label (0 or 1) for each page."""
    return get_latest_by_key(
        verdicts_df.filter(PAGE_TASK.has_label()), ["urlid"], VERDICT_ORDER
    )


def build_current_page_examples(
    pages_df: DataFrame, fetches_df: DataFrame, verdicts_df: DataFrame
) -> DataFrame:
    """Build one example per page from its latest fetch and verdict, or from ``pages_df`` if either is missing.

    Pages whose selected version is incomplete are dropped, with no fallback to an older version.
    """
    columns = ["urlid", *PAGE_TASK.columns]
    latest_fetches_df = get_latest_fetches(
        fetches_df.select("urlid", *PAGE_TASK.features, *FETCH_ORDER)
    )
    labeled_df = latest_fetches_df.join(get_latest_verdicts(verdicts_df), "urlid")
    versions_df = labeled_df.selectExpr(*columns, "true AS is_fed").unionByName(
        pages_df.selectExpr(*columns, "false AS is_fed")
    )
    return PAGE_TASK.examples(
        get_latest_by_key(versions_df, ["urlid"], ["is_fed"])
    ).drop("is_fed")
