"""Concurrency, partitioning and caching helpers that improve cluster utilization."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 5
# Below this row count, task startup overhead exceeds the processing time.
MIN_ROWS_PER_TASK = 5_000
MAX_SPLITS_PER_SKETCH = 64


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and return results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count for a wide stage: the greater of the current core and shuffle partition counts."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def task_sizes(rows: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [
        partition["count"]
        for partition in rows.groupBy(spark_partition_id()).count().collect()
    ]


def rebalance(rows: DataFrame, unique_key: Sequence[str] = ()) -> DataFrame:
    """Repartition evenly before expensive per-row work, if that would more than halve the runtime.

    A Parquet row group or a compressed file is read by a single task, so a small input can leave most
    cores idle. An input with more partitions than cores is returned unchanged, without counting its rows.
    """
    if rows.rdd.getNumPartitions() > rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    return rebalance_by_sizes(rows, task_sizes(rows), MIN_ROWS_PER_TASK, unique_key)


def rebalance_by_sizes(
    rows: DataFrame,
    partition_sizes: Sequence[int],
    min_task_rows: int,
    unique_key: Sequence[str] = (),
) -> DataFrame:
    """Like ``rebalance``, but with precomputed ``task_sizes`` and an explicit minimum row count per task."""
    n_tasks = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        sum(partition_sizes) // min_task_rows,
    )
    is_skewed = max(partition_sizes, default=0) * n_tasks > 2 * sum(partition_sizes)
    return rows.repartition(n_tasks, *unique_key) if is_skewed else rows


def rebalance_with_row_limit(
    rows: DataFrame,
    partition_sizes: Sequence[int],
    min_task_rows: int,
    max_task_rows: int,
) -> DataFrame:
    """Like ``rebalance_by_sizes``, but use more partitions than cores if needed to stay within ``max_task_rows``.

    Spark splits a scan by compressed size, which is a poor predictor of in-memory size.
    """
    if max(partition_sizes, default=0) <= max_task_rows:
        return rebalance_by_sizes(rows, partition_sizes, min_task_rows)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        n_cores * math.ceil(sum(partition_sizes) / max_task_rows / n_cores)
    )


def coalesce_for_sketching(rows: DataFrame) -> DataFrame:
    """Coalesce a large scan so that each task reads several input splits, without a shuffle.

    Each task emits one sketch per group, so fewer tasks mean fewer sketches to merge. Enough tasks remain
    to use all cores, and each stays short enough to retry after an executor is lost.
    """
    n_splits = rows.rdd.getNumPartitions()
    n_tasks = max(get_parallelism(rows.sparkSession), n_splits // MAX_SPLITS_PER_SKETCH)
    return rows.coalesce(n_tasks) if n_splits > 2 * n_tasks else rows


def pin_partitions(rows: DataFrame) -> DataFrame:
    """Freeze a scan's input splits so that every pass sees the same partitioning, without copying the data."""
    spark = rows.sparkSession
    # The same RDD round trip in PySpark would serialize every row through Python.
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.javaRDD(), rows._jdf.schema()),
        spark,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    # Spark shares one cache entry among identical plans. The unique column prevents a finished job
    # from unpersisting data that another job is still using.
    cached_df = rows.withColumn("_cache_id", lit(uuid.uuid4().int >> 65)).persist()
    try:
        yield cached_df.drop("_cache_id")
    finally:
        cached_df.unpersist()
