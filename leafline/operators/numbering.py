"""Consecutive row numbering without moving a whole file or table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from leafline.operators.lookup import SizedTable, lookup_join
from leafline.storage import stage


def number_chunked_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    chunk_col: str,
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Number each group's rows from ``start``, ordered by ``chunk_col`` and then by existing row order.

    Each chunk of a group must be contiguous within one partition, as in a range-partitioned sorted
    table. Rows are numbered locally, and only one row per chunk is shuffled to compute the chunk
    offsets. The local IDs are materialized first so that both steps see the same values.
    """
    indexed_df = stage(df.withColumn("_count", monotonically_increasing_id()))
    chunk_stats = indexed_df.groupBy(*group_cols, chunk_col).agg(
        F.min("_count").alias("_first"), count("*").alias("_size")
    )
    n_preceding = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy(chunk_col)
    ) - col("_size")
    offsets = chunk_stats.select(
        *group_cols, chunk_col, (n_preceding - col("_first") + start).alias("_shift")
    )
    joined_df = lookup_join(
        indexed_df, SizedTable.of(offsets), [*group_cols, chunk_col]
    )
    return joined_df.select(*df.columns, expr("_count + _shift").alias(output_col))


def number_in_order(
    table: SizedTable, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add zero-based row numbers sorted by ``order_by``, which must have no ties."""
    if table.is_small:
        sorted_df = table.rows.coalesce(1).sortWithinPartitions(*order_by)
        return sorted_df.withColumn(output_col, monotonically_increasing_id())
    sorted_df = table.rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return number_chunked_rows(
        sorted_df.withColumn("_range", spark_partition_id()), [], "_range", output_col
    ).drop("_range")
