"""Parse numbered lines into typed records.

Every function takes lines produced by ``leafline.sources.lines`` and preserves ``file_id`` and
``line_no``, so each record and each rejected line can be traced back to its source.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    nullif,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StructField, StructType

from leafline.functions.expressions import (
    array_sql,
    nested_literal,
    quoted,
    with_column_computed_once,
)
from leafline.functions.text import lower_case
from leafline.functions.values import is_missing, to_decimals, to_integer
from leafline.operators.lookup import SizedTable, lookup_join
from leafline.parallel import run_concurrently, rebalance
from leafline.sources.layout import FileLayout, select_schema_fields
from leafline.sources.lines import LINE_KEY, get_header_candidates

log = logging.getLogger(__name__)

# Reasons a line cannot be split into record fields, in order of precedence.
MALFORMED_LINE_REASONS = ("header", "blank", "quoting", "field_count")
MAX_FILES_IN_WARNING = 10


class FieldBinding(StrEnum):
    """Strategy for mapping fields to column names and identifying header lines."""

    LINES = "lines"
    """Bind by position. Any line equal to the first line of the first file is a header. Empty strings are preserved."""
    HEADER = "header"
    """Bind by the names in line 1 of each file, case-insensitively. Empty strings become null."""
    SCHEMA = "schema"
    """Bind by position. Line 1 of each file is skipped without parsing. Empty strings become null."""


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Remove the first line of the first file, and every line equal to it in any file."""
    # Looking up the header's key first avoids scanning the text of every line.
    header_key = (
        get_header_candidates(lines).select(*LINE_KEY).orderBy(*LINE_KEY).first()
    )
    if header_key is None:
        return lines
    is_first_line = (col("file_id") == header_key.file_id) & (
        col("line_no") == header_key.line_no
    )
    (header,) = lines.filter(is_first_line).select("line_text").first()
    return lines.filter(col("line_text") != header)


def split_lines(lines: DataFrame, layout: FileLayout, output_col: str) -> DataFrame:
    """Add each line's fields as a string array column, which is null if the line's quoting is malformed."""
    return with_column_computed_once(lines, output_col, layout.split(col("line_text")))


def header_positions(
    lines: DataFrame, layout: FileLayout, field_names: Sequence[str]
) -> DataFrame:
    """Locate the given columns in each file's header.

    Returns one row per file with the header's field count (``n_fields``), the 1-based ``positions`` of
    ``field_names`` (using the first occurrence of a duplicate name) and any missing names (``lacking``).
    """
    required_names = nested_literal(
        [name.lower() for name in field_names], "array<string>"
    )
    header_names = coalesce(layout.split(lower_case(col("line_text"))), array())
    headers = lines.filter("line_no = 1").select(
        "file_id", header_names.alias("found"), required_names.alias("wanted")
    )
    return headers.selectExpr(
        "file_id",
        "size(found) AS n_fields",
        "transform(wanted, name -> int(array_position(found, name))) AS positions",
        "array_except(wanted, found) AS lacking",
    )


def read_fields(
    lines: DataFrame,
    layout: FileLayout,
    binding: FieldBinding,
    field_names: Sequence[str],
) -> DataFrame:
    """Parse the given fields from all non-header lines. Values that do not match their declared type become null.

    Lines that cannot be split into fields have one of ``MALFORMED_LINE_REASONS`` in the ``reason`` column.
    """
    if binding is FieldBinding.HEADER:
        split_df = _split_by_header(lines, layout, field_names)
        cell_exprs = {
            name: f"element_at(_cells, _positions[{i}])"
            for i, name in enumerate(field_names)
        }
    else:
        data_lines = (
            drop_header_lines(lines)
            if binding is FieldBinding.LINES
            else lines.filter("line_no > 1")
        )
        split_df = _split_by_schema(data_lines, layout)
        cell_exprs = _positional_cell_exprs(layout, field_names)
    typed_df = _with_typed_fields(
        split_df, layout, cell_exprs, empty_is_null=binding is not FieldBinding.LINES
    )
    return typed_df.selectExpr(*LINE_KEY, "reason", *map(quoted, field_names))


def validate_records(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Validate every line after line 1 against the full declared schema, binding fields by position.

    Returns the line, its typed fields and ``reason``, which is null for valid lines. Otherwise it is
    the first match among 'blank', 'quoting', 'field_count', 'bad_id' (an ID is not a 64-bit
    integer) and 'bad_number' (a number is neither a decimal nor a missing-value marker). For the last two,
    ``field_name`` and ``field_text`` identify the leftmost invalid field.
    """
    cell_exprs = _positional_cell_exprs(layout, layout.schema.names)
    typed_df = _with_typed_fields(
        _split_by_schema(lines.filter("line_no > 1"), layout), layout, cell_exprs
    )
    validated_df = with_column_computed_once(
        typed_df, "_fault", _first_parse_error(layout.schema, cell_exprs)
    ).withColumns(
        {
            "reason": coalesce("reason", "_fault.reason"),
            "field_name": col("_fault.name"),
            "field_text": layout.text_of(get("_cells", "_fault.position")),
        }
    )
    return validated_df.drop("_cells", "_numbers", "_fault")


def _split_by_schema(data_lines: DataFrame, layout: FileLayout) -> DataFrame:
    split_df = with_column_computed_once(
        rebalance(data_lines, LINE_KEY), "_cells", layout.cells(col("line_text"))
    )
    return _validate_line_structure(
        split_df, n_fields=str(len(layout.schema)), has_header="true"
    )


def _split_by_header(
    lines: DataFrame, layout: FileLayout, field_names: Sequence[str]
) -> DataFrame:
    headers, data_lines = run_concurrently(
        lines.sparkSession,
        [
            lambda: _read_headers(lines, layout, field_names),
            lambda: rebalance(lines.filter("line_no > 1"), LINE_KEY),
        ],
    )
    split_df = with_column_computed_once(
        lookup_join(data_lines, headers, ["file_id"]),
        "_cells",
        layout.cells(col("line_text")),
    )
    return _validate_line_structure(
        split_df,
        "n_fields",
        has_header="size(lacking) <=> 0",
        keep=["positions AS _positions"],
    )


def _read_headers(
    lines: DataFrame, layout: FileLayout, field_names: Sequence[str]
) -> SizedTable:
    """Compute ``header_positions`` and warn about files that yield no records because a column is missing."""
    headers = SizedTable.of(header_positions(lines, layout, field_names))
    incomplete = headers.rows.filter("size(lacking) > 0")
    examples = incomplete.orderBy("file_id").take(MAX_FILES_IN_WARNING + 1)
    for header in examples[:MAX_FILES_IN_WARNING]:
        log.warning(
            "file %s gives no records: its header lacks %s",
            header.file_id,
            ", ".join(header.lacking),
        )
    if len(examples) > MAX_FILES_IN_WARNING:
        log.warning(
            "%d files in all lack a needed column; header_positions lists them",
            incomplete.count(),
        )
    return headers


def _validate_line_structure(
    split_df: DataFrame, n_fields: str, has_header: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Flag malformed lines with a ``reason`` and set their cells to null."""
    validated_df = split_df.selectExpr(
        "*",
        f"""CASE WHEN NOT ({has_header}) THEN 'header'
                 WHEN size(_cells) = {n_fields} THEN NULL
                 WHEN line_text = '' THEN 'blank'
                 WHEN _cells IS NULL THEN 'quoting'
                 ELSE 'field_count' END AS reason""",
    )
    return validated_df.selectExpr(
        *LINE_KEY,
        "line_text",
        "reason",
        "if(reason IS NULL, _cells, NULL) AS _cells",
        *keep,
    )


def _positional_cell_exprs(
    layout: FileLayout, field_names: Sequence[str]
) -> dict[str, str]:
    """Map each field name to a SQL expression that selects its cell by schema position."""
    return {
        field.name: f"_cells[{layout.schema.names.index(field.name)}]"
        for field in select_schema_fields(layout.schema, field_names)
    }


def _with_typed_fields(
    split_df: DataFrame,
    layout: FileLayout,
    cell_exprs: Mapping[str, str],
    empty_is_null: bool = True,
) -> DataFrame:
    """Add one typed column for each entry in ``cell_exprs``.

    Numeric fields are parsed as a single array, ``_numbers``. With one expression per field, the generated
    code exceeds the JVM's JIT compilation limit at about a dozen columns and runs three times slower.
    """
    schema = select_schema_fields(layout.schema, list(cell_exprs))
    numeric_fields = _field_names_of_type(schema, DoubleType())

    def parse_field(field: StructField) -> Column:
        if field.dataType == DoubleType():
            return expr(f"get(_numbers, {numeric_fields.index(field.name)})")
        if field.dataType == LongType():
            return to_integer(expr(cell_exprs[field.name]))
        text = layout.text_of(expr(cell_exprs[field.name]))
        return nullif(text, lit("")) if empty_is_null else text

    parsed_df = with_column_computed_once(
        split_df, "_numbers", to_decimals(_cell_text_array(cell_exprs, numeric_fields))
    )
    return parsed_df.withColumns({field.name: parse_field(field) for field in schema})


def _first_parse_error(schema: StructType, cell_exprs: Mapping[str, str]) -> Column:
    """Return the ``reason``, ``name`` and ``position`` of the first unparseable field, checking IDs before numbers."""
    id_fields = _field_names_of_type(schema, LongType())
    numeric_fields = _field_names_of_type(schema, DoubleType())
    error_details = [
        {
            "reason": "bad_id" if name in id_fields else "bad_number",
            "name": name,
            "position": schema.names.index(name),
        }
        for name in id_fields + numeric_fields
    ]
    null_checks = [f"{quoted(name)} IS NULL" for name in id_fields + numeric_fields]
    invalid_flags = concat(
        expr(array_sql(null_checks[: len(id_fields)], "boolean")),
        zip_with(
            _cell_text_array(cell_exprs, numeric_fields),
            "_numbers",
            lambda text, number: number.isNull() & ~is_missing(text),
        ),
    )
    may_have_error = expr(
        f"reason IS NULL AND ({' OR '.join(['false', *null_checks])})"
    )
    first_error_index = when(
        may_have_error, array_position(invalid_flags, True).cast("int") - 1
    )
    return get(
        nested_literal(
            error_details, "array<struct<reason:string,name:string,position:int>>"
        ),
        first_error_index,
    )


def _cell_text_array(
    cell_exprs: Mapping[str, str], field_names: Sequence[str]
) -> Column:
    return expr(array_sql((cell_exprs[name] for name in field_names), "string"))


def _field_names_of_type(schema: StructType, data_type: DataType) -> list[str]:
    return [field.name for field in schema if field.dataType == data_type]
