"""Materialization of intermediate tables, and size-aware joins back to their source rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
)

from leafline.llm.support.columns import (
    DOCUMENT_KEY,
    document_key,
    get_unused_column_name,
)
from leafline.operators.lookup import SizedTable
from leafline.storage import scratch_path, scratch_scope

BROADCAST_BYTES = 32 * 1024 * 1024
KEY_BYTES = 64
# Maximum build-side size per task, since a join's hash table cannot spill.
HASH_TABLE_BYTES = 128 * 1024 * 1024
# Target row count per salt bucket of a hot key, and the maximum number of keys treated as hot.
LANE_ROWS = 1_000
MAX_HOT_KEYS = 100_000

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> SizedTable:
    """Write the result of ``build`` to the shared folder and clean up its scratch tables and shuffle files."""
    path = scratch_path(spark)
    with scratch_scope(spark), _eager_shuffle_cleanup(spark):
        return SizedTable.of(build(), path)


def fits_broadcast(table: SizedTable) -> bool:
    return table.n_bytes <= BROADCAST_BYTES


def join_to_documents(
    docs: DataFrame, results: SizedTable, how: str = "left"
) -> DataFrame:
    """Join each document to its row in ``results``, which is keyed by all or part of ``DOCUMENT_KEY``.

    Results too large to broadcast are shuffled. A sort-merge join, which sorts the texts, is used only if the results
    do not fit in memory either.
    """
    return _join_with_hint(
        docs,
        results.rows,
        how,
        "broadcast" if fits_broadcast(results) else _choose_shuffle_join_hint(results),
    )


def inner_join_to_documents(docs: DataFrame, results: SizedTable) -> DataFrame:
    """Inner-join documents to a results table with large rows.

    The results are always shuffled. If their keys can be broadcast, a semi join avoids shuffling unmatched documents.
    """
    if results.n_rows * KEY_BYTES <= BROADCAST_BYTES:
        keys = results.rows.select(
            [name for name in results.rows.columns if name in DOCUMENT_KEY]
        )
        docs = _join_with_hint(docs, keys, "left_semi", "broadcast")
    return _join_with_hint(
        docs, results.rows, "inner", _choose_shuffle_join_hint(results)
    )


def salted_join(
    rows: DataFrame, table: SizedTable, key: str, salt: Column, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the table is small enough, otherwise ``salted_shuffle_join``."""
    if fits_broadcast(table):
        return rows.join(broadcast(table.rows), key, how)
    return salted_shuffle_join(rows, table, key, salt, how)


def salted_shuffle_join(
    rows: DataFrame, table: SizedTable, key: str, salt: Column, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table whose ``n_rows`` column holds each key's count in ``rows``, salting hot keys.

    A hot key's rows are spread across buckets by ``salt``, a hash of the row, and its table entry is replicated to
    every bucket. Only the capped list of hot keys is broadcast.
    """
    hot_keys = (
        table.rows.filter(col("n_rows") > LANE_ROWS)
        .orderBy(desc("n_rows"), key)
        .limit(MAX_HOT_KEYS)
    )
    salt_counts = broadcast(
        hot_keys.select(key, ceil(col("n_rows") / LANE_ROWS).alias("_lanes"))
    )
    n_salts = coalesce("_lanes", lit(1))
    salted = (
        rows.join(salt_counts, key, "left")
        .withColumn("_lane", pmod(salt, n_salts))
        .drop("_lanes")
    )
    replicated = table.rows.join(salt_counts, key, "left").withColumn(
        "_lane", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(
        replicated.drop("_lanes").hint(_choose_shuffle_join_hint(table)),
        [key, "_lane"],
        how,
    ).drop("_lane")


def _choose_shuffle_join_hint(table: SizedTable) -> str:
    """Choose a shuffle hash join if each partition of the table fits in memory, else sort-merge, which can spill."""
    n_partitions = int(table.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        "shuffle_hash" if table.n_bytes <= n_partitions * HASH_TABLE_BYTES else "merge"
    )


def _join_with_hint(
    docs: DataFrame, results: DataFrame, how: str, hint: str
) -> DataFrame:
    temp_name = get_unused_column_name(docs)
    key_exprs = dict(zip(DOCUMENT_KEY, document_key()))
    join_conditions = [
        key_exprs[key].eqNullSafe(col(temp_name)[key])
        for key in results.columns
        if key in key_exprs
    ]
    value_columns = {
        field: col(temp_name)[field]
        for field in results.columns
        if field not in key_exprs
    }
    return (
        docs.join(
            results.select(struct("*").alias(temp_name)).hint(hint),
            join_conditions,
            how,
        )
        .withColumns(value_columns)
        .drop(temp_name)
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when their query ends instead of waiting for the next garbage collection."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)
