"""Collect input and shuffle task metrics for the Spark jobs run in a block of code."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class Costs:
    largest_read_bytes: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[Costs]:
    """Yield a ``Costs`` object that is populated when the block exits."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    costs = Costs()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield costs
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        job_stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for job_stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = status_store.taskList(stage_id, 0, 10_000)
        for i in range(tasks.size()):
            metrics = tasks.apply(i).taskMetrics().get()
            bytes_read = metrics.inputMetrics().bytesRead()
            costs.largest_read_bytes = max(costs.largest_read_bytes, bytes_read)
            costs.shuffled_rows += metrics.shuffleWriteMetrics().recordsWritten()
            costs.shuffled_bytes += metrics.shuffleWriteMetrics().bytesWritten()
