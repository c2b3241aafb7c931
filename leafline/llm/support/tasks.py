"""Helpers for running Python functions over size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leafline.llm.support.columns import with_struct_fields
from leafline.shipping import ship_package

BATCH_BYTES = 4 * 1024 * 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maps column names to Arrow arrays, NumPy arrays or lists.
Columns = Mapping[str, Any]


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *input_cols: Column | str
) -> DataFrame:
    """Apply ``func`` to ``input_cols`` as a scalar Arrow UDF and add the columns it returns."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return _to_record_batch(func(*arrays), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic, or Spark inlines it into every filter on its result and evaluates it twice.
    return with_struct_fields(
        df, arrow_udf(process_batch, spark_schema).asNondeterministic()(*input_cols)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing any number of rows."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch independently, producing any number of rows."""
    return map_partitions(
        df,
        lambda batches: (columns for batch in batches for columns in func(batch)),
        schema,
    )


def map_groups(
    df: DataFrame,
    key_cols: list[str],
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group, producing any number of rows. The caller must ensure each group fits in memory."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(pa.Table.from_batches(list(batches))):
            yield _to_record_batch(columns, arrow_schema)

    return df.groupBy(*key_cols).applyInArrow(process_group, spark_schema)


def rows_to_columns(names: Iterable[str], rows: Iterable[tuple]) -> Columns:
    """Transpose row tuples into named columns. Empty input produces empty columns."""
    rows = list(rows)
    return {name: [row[index] for row in rows] for index, name in enumerate(names)}


def iter_bounded_batches(
    names: Iterable[str], rows: Iterable[tuple], size_func: Callable[[tuple], int]
) -> Iterator[Columns]:
    """Yield rows as columnar batches, flushing whenever the buffered size reaches ``BATCH_BYTES``."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        if (n_bytes := n_bytes + size_func(row)) >= BATCH_BYTES:
            yield rows_to_columns(names, buffer)
            buffer, n_bytes = [], 0
    yield rows_to_columns(names, buffer)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each string, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(columns), schema)


def _prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and set the Arrow batch size limit if it is not already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    ship_package(spark)
