"""Parse, load and validate the demand and page source files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from leafline.datasets import DEMAND_TASK, DEMAND_LAYOUT, PAGE_LAYOUT, PAGE_TASK
from leafline.parallel import run_concurrently
from leafline.sinks.record_store import RecordStore
from leafline.sources.audit import check_headers, quoting_differences
from leafline.sources.layout import FileLayout, Quoting
from leafline.sources.lines import LINE_KEY, read_lines
from leafline.sources.records import (
    FieldBinding,
    validate_records,
    drop_header_lines,
    header_positions,
    read_fields,
    split_lines,
)
from leafline.sources.tables import lines_path
from leafline.storage import new_folder


class FileSource(NamedTuple):
    """A file source: its name in the data directory, its layout and the columns a model requires."""

    name: str
    layout: FileLayout
    needed: tuple[str, ...]


HOUR_SOURCE = FileSource(
    "hour_lines", DEMAND_LAYOUT, (DEMAND_TASK.label, *DEMAND_TASK.features)
)
PAGE_SOURCE = FileSource("page_lines", PAGE_LAYOUT, ("url", *PAGE_TASK.columns))


def hour_lines_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split demand lines on commas without trimming or casting, dropping lines that match the first header."""
    return _cells(_lines(spark, data_dir, HOUR_SOURCE), DEMAND_LAYOUT)


def page_lines_unquote_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip all quotes from page lines and split on tabs, dropping lines that match the first header."""
    return _cells(
        _lines(spark, data_dir, PAGE_SOURCE),
        replace(PAGE_LAYOUT, quoting=Quoting.STRIP),
    )


def hour_csv_cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rental count and the 11 features using each file's header; invalid numbers become null.

    A file missing any of these columns yields no rows. It is logged and reported by ``files_lacking_columns``.
    """
    return _read_valid_by_header(spark, data_dir, HOUR_SOURCE)


def page_tsv_cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the URL, category, numeric features and label using each file's header; invalid numbers become null.

    A file missing any of these columns yields no rows. It is logged and reported by ``files_lacking_columns``.
    """
    return _read_valid_by_header(spark, data_dir, PAGE_SOURCE)


def hour_csv_typed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the demand files with the declared schema, quarantine invalid records and return the table."""
    return _load(spark, data_dir, HOUR_SOURCE, output_dir).records()


def page_tsv_typed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the page files with the declared schema, quarantine invalid records and return the table."""
    return _load(spark, data_dir, PAGE_SOURCE, output_dir).records()


def page_files_resumable_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load new page files into ``output_dir`` and return load statistics for every file.

    Rerun with the same ``output_dir`` when new files arrive or to resume an interrupted run.
    """
    return _load(spark, data_dir, PAGE_SOURCE, output_dir).account(
        expr("count_if(label = 1) AS n_positive")
    )


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file's header matches the declared schema, as positional binding assumes."""
    return _check_both_sources(
        spark, data_dir, lambda lines, delivery: check_headers(lines, delivery.layout)
    )


def files_lacking_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required columns missing from each file's header. Header-based reads skip such files entirely."""

    def find_missing_columns(lines: DataFrame, delivery: FileSource) -> DataFrame:
        headers = header_positions(lines, delivery.layout, delivery.needed)
        return headers.selectExpr("file_id", "explode(lacking) AS column_name")

    return _check_both_sources(spark, data_dir, find_missing_columns)


def rejected_line_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line that a typed load would quarantine, with the reason and the invalid field."""

    def find_rejected_lines(lines: DataFrame, delivery: FileSource) -> DataFrame:
        invalid_records = validate_records(lines, delivery.layout).filter(
            "reason IS NOT NULL"
        )
        return invalid_records.select(*LINE_KEY, "reason", "field_name", "field_text")

    return _check_both_sources(spark, data_dir, find_rejected_lines)


def page_parser_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page lines where quote stripping and quote-aware parsing produce different model inputs."""
    return quoting_differences(
        _lines(spark, data_dir, PAGE_SOURCE), PAGE_LAYOUT, ignored=["boilerplate"]
    )


def _lines(spark: SparkSession, data_dir: str, delivery: FileSource) -> DataFrame:
    return read_lines(spark, lines_path(spark, data_dir, delivery.name))


def _cells(lines: DataFrame, layout: FileLayout) -> DataFrame:
    tokenized = split_lines(drop_header_lines(lines), layout, "cells")
    return tokenized.selectExpr(*LINE_KEY, "size(cells) AS n_cells", "cells")


def _read_valid_by_header(
    spark: SparkSession, data_dir: str, delivery: FileSource
) -> DataFrame:
    records = read_fields(
        _lines(spark, data_dir, delivery),
        delivery.layout,
        FieldBinding.HEADER,
        delivery.needed,
    )
    return records.filter("reason IS NULL").drop("reason")


def _load(
    spark: SparkSession, data_dir: str, delivery: FileSource, output_dir: str | None
) -> RecordStore:
    store = RecordStore(
        spark, output_dir or new_folder(spark, "records"), delivery.layout
    )
    store.load_new_files(lines_path(spark, data_dir, delivery.name))
    return store


def _check_both_sources(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame, FileSource], DataFrame],
) -> DataFrame:
    def run_check(delivery: FileSource) -> DataFrame:
        return check(_lines(spark, data_dir, delivery), delivery).selectExpr(
            f"'{delivery.name}' AS table_name", "*"
        )

    hour_results, page_results = run_concurrently(
        spark, [partial(run_check, HOUR_SOURCE), partial(run_check, PAGE_SOURCE)]
    )
    return hour_results.unionByName(page_results)
