"""Helpers for unpivoting columns and creating small DataFrames from driver-side results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leafline.functions.expressions import nested_literal, quoted


def stack_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns``, which must share a type, into ``id_cols``, ``column_no`` and ``value``, dropping nulls.

    Columns are identified by index, which is much cheaper to group by than a name.
    """
    explode_sql = (
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (column_no, value)"
    )
    return df.selectExpr(*map(quoted, id_cols), explode_sql).where("value IS NOT NULL")


def column_name(columns: Sequence[str]) -> Column:
    """Return an expression that maps ``column_no`` to its column name."""
    return nested_literal(list(columns), "array<string>")[col("column_no")]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow to avoid starting Python workers on the executors."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)
