"""Data quality checks that show how a loader would parse the input files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from leafline.functions.delimited import split_stripped
from leafline.functions.expressions import array_sql, nested_literal
from leafline.functions.text import lower_case
from leafline.operators.lookup import SizedTable, lookup_join
from leafline.parallel import rebalance
from leafline.sources.layout import FileLayout, Quoting
from leafline.sources.lines import LINE_KEY
from leafline.sources.records import split_lines


def check_headers(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Compare each file's first line, unquoted and lower-cased, with the declared field names.

    Returns one row per file: ``status`` ('ok', 'reordered' or 'mismatch'), the position of the
    ``first_difference``, ``n_lines``, and ``n_header_repeats`` (the number of repeated header lines).
    """
    file_headers = SizedTable.of(
        lines.groupBy("file_id").agg(
            expr("min_by(line_text, line_no) AS header"), expr("count(*) AS n_lines")
        )
    )
    header_lines = lookup_join(lines, file_headers, ["file_id"]).filter(
        "line_text = header"
    )
    header_counts = header_lines.groupBy("file_id", "header", "n_lines").agg(
        expr("count(*) - 1 AS n_header_repeats")
    )
    parsed_headers = header_counts.withColumns(
        {
            "found": split_stripped(lower_case(col("header")), layout.delimiter),
            "declared": nested_literal(
                [name.lower() for name in layout.schema.names], "array<string>"
            ),
        }
    )
    return parsed_headers.selectExpr(
        "file_id",
        """CASE WHEN found = declared THEN 'ok'
                WHEN sort_array(found) = sort_array(declared) THEN 'reordered'
                ELSE 'mismatch' END AS status""",
        "int(nullif(array_position(zip_with(found, declared, (a, b) -> a <=> b), false), 0)) AS first_difference",
        "n_lines",
        "n_header_repeats",
    )


def quoting_differences(
    lines: DataFrame, layout: FileLayout, ignored: Sequence[str] = ()
) -> DataFrame:
    """Return the lines after line 1 that parse differently when quotes are stripped instead of honoured.

    ``difference`` is 'quoted_only' or 'stripped_only' if only that mode yields the declared number
    of fields, and 'values' if both do but they differ in a field that is not in ``ignored``.
    """
    data_lines = rebalance(lines.filter("line_no > 1"), LINE_KEY).filter(
        col("line_text").contains('"')
    )
    stripped_df = split_lines(
        data_lines, replace(layout, quoting=Quoting.STRIP), "stripped"
    )
    parsed_df = split_lines(
        stripped_df, replace(layout, quoting=Quoting.ENCLOSE), "honoured"
    )
    field_counts = parsed_df.selectExpr(
        "*", "array_size(stripped) AS n_stripped", "array_size(honoured) AS n_quoted"
    )

    n_fields = len(layout.schema)
    compared_positions = [
        str(position)
        for position, name in enumerate(layout.schema.names)
        if name not in ignored
    ]
    values_differ = f"exists({array_sql(compared_positions, 'int')}, position -> stripped[position] != honoured[position])"
    difference_expr = f"""
        CASE WHEN n_quoted = {n_fields} AND n_stripped = {n_fields} THEN if({values_differ}, 'values', NULL)
             WHEN n_quoted = {n_fields} THEN 'quoted_only'
             WHEN n_stripped = {n_fields} THEN 'stripped_only' END AS difference"""
    return field_counts.selectExpr(
        *LINE_KEY, difference_expr, "n_stripped", "n_quoted"
    ).filter("difference IS NOT NULL")
