"""Streaming source for incoming files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single file, or the existing and new files in a directory."""
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory. A glob pattern matches either a file or a directory.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.load(f"{parent}{separator}{{{name}}}")
