"""Readers for delimited files with no declared schema, whose columns are inferred from their headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from leafline.functions.expressions import nested_literal, with_column_computed_once
from leafline.functions.text import lower_case
from leafline.functions.values import to_decimals
from leafline.operators.lookup import SizedTable, lookup_join
from leafline.parallel import rebalance
from leafline.sources.layout import FileLayout, Quoting
from leafline.sources.lines import LINE_KEY
from leafline.sources.records import split_lines


def read_header_names(lines: DataFrame, delimiter: str, quoting: Quoting) -> list[str]:
    """Return the first file's header names, or an empty list if there is no file or the quoting is malformed."""
    first_header = lines.filter("line_no = 1").orderBy("file_id").limit(1)
    header_row = split_lines(
        first_header, FileLayout(StructType(), delimiter, quoting), "names"
    ).first()
    return header_row and header_row.names or []


def read_by_headers(
    lines: DataFrame,
    delimiter: str,
    quoting: Quoting,
    text_columns: Sequence[str],
    n_leading: int,
) -> DataFrame:
    """Read ``text_columns`` (null if empty) and a ``numbers`` array of all fields after the first ``n_leading``.

    The array is ordered by lower-cased column name, then by position, so it is consistent across files with
    different column orders. Values that are not decimal numbers become null. Files missing any of ``text_columns``
    are skipped, as are lines with malformed quoting or a field count that differs from their header's.
    """
    layout = FileLayout(StructType(), delimiter, quoting)
    parsed_headers = with_column_computed_once(
        lines.filter("line_no = 1"), "names", layout.split(lower_case(col("line_text")))
    )
    headers = parsed_headers.withColumn(
        "texts",
        nested_literal([name.lower() for name in text_columns], "array<string>"),
    ).selectExpr(
        "file_id",
        "size(names) AS n_fields",
        "transform(texts, name -> int(array_position(names, name)) - 1) AS text_places",
        f"sort_array(filter(transform(names, (name, at) -> (name, at)), it -> it.at >= {n_leading})).at AS places",
    )
    valid_headers = SizedTable.of(headers.filter("NOT array_contains(text_places, -1)"))

    data_lines = lookup_join(
        rebalance(lines.filter("line_no > 1"), LINE_KEY), valid_headers, ["file_id"]
    )
    records = split_lines(data_lines, layout, "cells").filter("size(cells) = n_fields")
    reordered_df = with_column_computed_once(
        records, "number_texts", expr("transform(places, at -> cells[at])")
    )
    return reordered_df.select(
        *LINE_KEY,
        *(
            expr(f"nullif(cells[text_places[{index}]], '')").alias(name)
            for index, name in enumerate(text_columns)
        ),
        to_decimals(col("number_texts")).alias("numbers"),
    )
