"""Read input files as numbered lines: ``file_id``, ``line_no`` (1-based) and ``line_text``.

A path may be a plain path or a URI, and may point to a file, a directory or a glob pattern. A path
ending in ``.parquet`` is read as a table that already has these three columns. Any other path is read
as text files, using the file URI as ``file_id`` because it sorts by name and is stable as new files arrive.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from leafline.functions.expressions import with_column_computed_once
from leafline.operators.lookup import SizedTable, lookup_join
from leafline.parallel import pin_partitions
from leafline.sources.watch import read_file_stream

LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"
LINE_KEY = ("file_id", "line_no")

_FILE_URI = "_metadata.file_path AS file_id"
_BLOCK_KEY = ("file_id", "block_start")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines at ``path``. Large text files are read and numbered in parallel."""
    return number_lines(_scan_text(spark, path))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_id`` of every non-empty file at ``path`` without reading its contents."""
    if _is_line_table(path):
        return _scan_text(spark, path).select("file_id").distinct()
    return (
        spark.read.format("binaryFile")
        .load(path)
        .filter("length > 0")
        .selectExpr(_FILE_URI)
    )


def read_lines_from_files(
    spark: SparkSession, path: str, files: SizedTable
) -> DataFrame:
    """Read the lines of a subset of the files returned by ``list_files``.

    Files outside the subset's ``file_id`` range are pruned from the scan. This skips nearly all other
    files when input files are named or numbered sequentially.
    """
    min_file_id, max_file_id = files.rows.select(
        F.min("file_id"), F.max("file_id")
    ).first()
    in_range = number_lines(
        _scan_text(spark, path).filter(col("file_id").between(min_file_id, max_file_id))
    )
    selected_files = replace(files, rows=files.rows.withColumn("_is_wanted", lit(True)))
    return (
        lookup_join(in_range, selected_files, ["file_id"])
        .filter("_is_wanted")
        .drop("_is_wanted")
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of incoming files. Callers must apply ``number_lines`` to each micro-batch."""
    if _is_line_table(path):
        return read_file_stream(spark, path, "parquet", LINE_SCHEMA, files_per_batch)
    return _with_file_metadata(
        read_file_stream(spark, path, "text", "value string", files_per_batch)
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add per-file line numbers to rows that come directly from a text scan.

    A first pass collects the line count of each file block and the first line of each file. Parsing passes
    then reread the same blocks and offset them by the preceding counts, so the text is never copied.
    """
    if "line_no" in lines.columns:
        return lines
    # Casting the lines to binary avoids two encoding conversions.
    indexed_lines = pin_partitions(
        lines.selectExpr(
            *_BLOCK_KEY,
            "binary(line_text) AS line",
            "monotonically_increasing_id() AS count",
        )
    )
    block_offsets = SizedTable.of(_compute_block_offsets(indexed_lines))
    with_offsets = lookup_join(
        indexed_lines,
        replace(block_offsets, rows=block_offsets.rows.drop("header")),
        _BLOCK_KEY,
    )
    # Headers get their own union branch so that a query for line 1 alone skips the text scan.
    data_lines = with_column_computed_once(
        with_offsets, "line_no", expr("count + shift")
    ).filter("line_no > 1")
    header_lines = block_offsets.rows.filter("header IS NOT NULL").selectExpr(
        "file_id", "1L", "string(header)"
    )
    return data_lines.selectExpr(*LINE_KEY, "string(line) AS line_text").union(
        header_lines
    )


def get_header_candidates(lines: DataFrame) -> DataFrame:
    """Return the lines that could be first in their file. Text files always have a line 1; line tables may not."""
    return (
        lines.filter("line_no = 1")
        if dict(lines.dtypes)["file_id"] == "string"
        else lines
    )


def _compute_block_offsets(indexed_lines: DataFrame) -> DataFrame:
    """Compute each block's ``shift`` from ``count`` to line number, plus the ``header`` for a file's first block."""
    blocks = indexed_lines.groupBy(*_BLOCK_KEY).agg(
        expr("count(*) AS n_lines"),
        expr("min(count) AS first_count"),
        expr("min_by(line, count) AS first_line"),
        # Including a collection aggregate makes Spark use hash aggregation, which avoids sorting the text.
        expr("collect_set(block_start)[0] AS start"),
    )
    n_preceding = F.sum("n_lines").over(
        Window.partitionBy("file_id").orderBy("start")
    ) - col("n_lines")
    offset = n_preceding - col("first_count") + 1
    header = when(n_preceding == 0, col("first_line"))
    return blocks.select(*_BLOCK_KEY, offset.alias("shift"), header.alias("header"))


def _scan_text(spark: SparkSession, path: str) -> DataFrame:
    if _is_line_table(path):
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    return _with_file_metadata(spark.read.text(path))


def _is_line_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        _FILE_URI, "_metadata.file_block_start AS block_start", "value AS line_text"
    )
