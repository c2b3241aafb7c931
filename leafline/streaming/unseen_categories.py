"""Detect categories in the page feed that are absent from the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from leafline.datasets import PAGE_CATEGORY_COLUMN
from leafline.sinks.keyed_table import KeyedTable
from leafline.streaming.feed_job import FeedJob, batch_name, deduplicate_stream


class UnseenCategories(FeedJob):
    """Tracks the fetch count and the first and last fetch times of each category absent from ``known_pages``.

    A fitted encoding cannot distinguish these categories, so a growing count is a signal to retrain. All categories
    are counted and known ones are filtered out at read time, since the training data changes between runs.
    """

    SCHEMA = f"{PAGE_CATEGORY_COLUMN} string, n_fetches bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"

    def __init__(
        self, spark: SparkSession, folder: str, known_pages: DataFrame
    ) -> None:
        # Counts increase monotonically, so the row with the highest count is the latest.
        self.categories = KeyedTable(
            spark,
            f"{folder}/categories",
            self.SCHEMA,
            [PAGE_CATEGORY_COLUMN],
            ["n_fetches"],
        )
        super().__init__(spark, folder, self.categories.log)
        self.known = known_pages.select(PAGE_CATEGORY_COLUMN).distinct()

    def prepare(self, page_feed: DataFrame) -> DataFrame:
        categorized_fetches = page_feed.select(
            PAGE_CATEGORY_COLUMN, "fetch_id", "fetched_at"
        ).filter(f"{PAGE_CATEGORY_COLUMN} IS NOT NULL")
        return deduplicate_stream(
            categorized_fetches, [PAGE_CATEGORY_COLUMN, "fetch_id"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = batch_df.selectExpr(
            PAGE_CATEGORY_COLUMN,
            "1L AS n_fetches",
            "fetched_at AS first_seen",
            "fetched_at AS last_seen",
            "true AS is_new",
        )
        totals = (
            deltas.unionByName(self.categories.read(), allowMissingColumns=True)
            .groupBy(PAGE_CATEGORY_COLUMN)
            .agg(
                F.sum("n_fetches").alias("n_fetches"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                bool_or("is_new").alias("has_changed"),
            )
        )
        self.categories.upsert_unique(
            batch_name(batch_id), totals.filter("has_changed").drop("has_changed")
        )

    def result(self) -> DataFrame:
        return self.categories.read().join(
            self.known, PAGE_CATEGORY_COLUMN, "left_anti"
        )
