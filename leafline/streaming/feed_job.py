"""Base class and helpers for streaming jobs: startup, checkpoint recovery and exactly-once processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, first
from pyspark.sql.streaming import StreamingQuery

from leafline.sinks.batch_log import BatchLog
from leafline.storage import scratch_scope

# State never expires, so keep it on disk in RocksDB. Session settings override these defaults.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class FeedJob(ABC):
    """A streaming query that stores its checkpoint and tables in one directory and resumes from it on restart.

    Spark replays any micro-batch that was in progress when the job stopped. ``log`` records whether
    that batch was already committed, which ensures it is written exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str, log: BatchLog) -> None:
        self.spark = spark
        self.folder = folder
        self.log = log

    @abstractmethod
    def prepare(self, *feeds: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Read the whole micro-batch once, and commit it to ``log`` under its ``batch_name``."""

    def refresh(self, batch_id: int) -> None:
        """Update the tables derived from a committed micro-batch. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, *feeds: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. '1 minute'), or with ``availableNow`` if omitted."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self.prepare(*feeds)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with _session_defaults(self.spark, STATE_STORE_DEFAULTS):
            return writer.start()

    def catch_up(self, *feeds: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(*feeds).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            if batch_name(batch_id) in self.log:
                # Force evaluation, because Spark commits a batch's state only when its rows are consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.store(batch_df, batch_id)
            self.refresh(batch_id)


def batch_name(batch_id: int) -> str:
    return f"batch-{batch_id}"


def deduplicate_stream(messages: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit one row per key in the micro-batch where it first appears, dropping later rows even if they differ.

    ``dropDuplicates`` would shuffle every duplicate of a message to one task, whereas partial aggregation
    combines them before the shuffle. ``current_timestamp`` is fixed per micro-batch, even on replay,
    so a key is new if and only if it has been seen with a single timestamp.
    """
    timestamped_df = messages.withColumn("_batch_time", current_timestamp())
    aggregated_df = timestamped_df.groupBy(*key_cols).agg(
        expr("min(_batch_time) = max(_batch_time) AS _is_new"),
        *(first(name).alias(name) for name in messages.columns if name not in key_cols),
    )
    return aggregated_df.filter("_is_new").select(*messages.columns)


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
