"""Helpers for adding columns to a DataFrame with arbitrary existing column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

# Per-document results are keyed by both id and text hash, since ids may be null or duplicated.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def document_key() -> list[Column]:
    """Return the expressions that compute ``DOCUMENT_KEY`` from the ``doc_id`` and ``text`` columns."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def get_unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for i in range(len(existing_names) + 1)
        if (name := f"_added{i}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    temp_name = get_unused_column_name(df)
    with_struct = df.withColumn(temp_name, struct_col)
    return with_struct.withColumns(
        {
            field: col(temp_name)[field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)
