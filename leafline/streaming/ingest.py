"""Streaming ingestion of delimited files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafline.sinks.record_store import RecordStore
from leafline.sources.layout import FileLayout
from leafline.sources.lines import number_lines
from leafline.streaming.feed_job import FeedJob, batch_name


class FileIngest(FeedJob):
    """Appends valid records from a ``stream_lines`` stream to a typed table and quarantines invalid lines."""

    def __init__(self, spark: SparkSession, folder: str, layout: FileLayout) -> None:
        self.tables = RecordStore(spark, f"{folder}/records", layout)
        super().__init__(spark, folder, self.tables.log)

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tables.append(batch_name(batch_id), number_lines(batch_df))

    def result(self) -> DataFrame:
        return self.tables.records()
