"""Streaming jobs that score incoming messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leafline.feeds import FETCH_ORDER
from leafline.sinks.batch_log import BatchLog
from leafline.sinks.keyed_table import KeyedTable
from leafline.sources.layout import enforce_schema
from leafline.storage import read_folders
from leafline.streaming.feed_job import FeedJob, batch_name, deduplicate_stream
from leafline.trees.scoring import score
from leafline.trees.tree import Tree


class DemandScorer(FeedJob):
    """Appends exactly one prediction per demand message, even across redeliveries and model changes."""

    SCHEMA = """message_id bigint, instant bigint, city_id bigint, sent_at timestamp_ntz,
                leaf_no bigint, prediction double"""

    def __init__(self, spark: SparkSession, folder: str, tree: Tree) -> None:
        super().__init__(spark, folder, BatchLog(spark, f"{folder}/predictions"))
        self.tree = tree

    def prepare(self, hour_feed: DataFrame) -> DataFrame:
        return deduplicate_stream(
            enforce_schema(
                score(hour_feed, self.tree), StructType.fromDDL(self.SCHEMA)
            ),
            ["message_id"],
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.log.writing(batch_name(batch_id)) as folder:
            batch_df.write.parquet(folder)

    def result(self) -> DataFrame:
        return read_folders(self.spark, list(self.log.batches().values()), self.SCHEMA)


class LatestPageScores(FeedJob):
    """Maintains the prediction for each page's latest fetch. The sink resolves ordering, so the query is stateless."""

    SCHEMA = """urlid bigint, fetch_id bigint, url string, fetched_at timestamp_ntz,
                probability double, prediction double"""

    def __init__(self, spark: SparkSession, folder: str, tree: Tree) -> None:
        self.scores = KeyedTable(
            spark, f"{folder}/scores", self.SCHEMA, ["urlid"], FETCH_ORDER
        )
        super().__init__(spark, folder, self.scores.log)
        self.tree = tree

    def prepare(self, page_feed: DataFrame) -> DataFrame:
        return enforce_schema(
            score(page_feed, self.tree), StructType.fromDDL(self.SCHEMA)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.scores.upsert(batch_name(batch_id), batch_df)

    def result(self) -> DataFrame:
        return self.scores.read()
