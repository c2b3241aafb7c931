"""DuckDB reference SQL for the queries in ``files``."""

from __future__ import annotations

from collections.abc import Sequence

from leafline.datasets import DEMAND_TASK, PAGE_TASK, DemandRecord, PageRecord
from leafline.plans.common_sql import render_for_each

_TEXT_FIELDS = ("dteday", "url", "boilerplate", "alchemy_category")
_ID_FIELDS = ("instant", "urlid")

_FIELD = r'(?:"(?:[^"]|"")*"|[^"\t]*)'
_COMMA_CELLS = "string_split(line_text, ',')"
_STRIPPED_CELLS = """string_split(replace(line_text, '"', ''), chr(9))"""
QUOTED_CELLS = rf"""
    CASE WHEN regexp_full_match(line_text, '{_FIELD}(?:\t{_FIELD})*') THEN
        [if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
         FOR cell IN regexp_extract_all(line_text || chr(9), '({_FIELD})\t', 1)]
    END"""


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a double, yielding null unless it is a finite decimal number."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                      AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def _parse_integer_sql(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, ' *[+-]?\d+ *') THEN try_cast({expr} AS BIGINT) END"


def _cast_field_sql(name: str, expr: str) -> str:
    if name in _TEXT_FIELDS:
        return f"nullif({expr}, '') AS {name}"
    return f"{_parse_integer_sql(expr) if name in _ID_FIELDS else parse_decimal_sql(expr)} AS {name}"


def _name_list_sql(fields: Sequence[str]) -> str:
    return "[" + render_for_each("'{name}'", fields) + "]"


def _drop_header_lines_sql(table: str, cells_expr: str) -> str:
    return f"""
        SELECT file_id, line_no, len({cells_expr})::INT AS n_cells, {cells_expr} AS cells FROM {table}
        WHERE line_text != (SELECT line_text FROM {table} ORDER BY file_id, line_no LIMIT 1)"""


def _read_by_header_sql(table: str, cells_expr: str, fields: Sequence[str]) -> str:
    return f"""
        WITH split AS (SELECT file_id, line_no, {cells_expr} AS cells FROM {table}),
        headers AS (SELECT file_id, [lower(cell) FOR cell IN cells] AS header FROM split WHERE line_no = 1)
        SELECT file_id, line_no, {", ".join(_cast_field_sql(name, f"cells[list_position(header, '{name}')]") for name in fields)}
        FROM split JOIN headers USING (file_id)
        WHERE line_no > 1 AND len(cells) = len(header) AND list_has_all(header, {_name_list_sql(fields)})"""


def _missing_columns_sql(table: str, cells_expr: str, fields: Sequence[str]) -> str:
    return f"""
        SELECT '{table}' AS table_name, file_id,
               unnest([name FOR name IN {_name_list_sql(fields)} IF list_contains(header, name) IS NOT TRUE]) AS column_name
        FROM (SELECT file_id, [lower(cell) FOR cell IN {cells_expr}] AS header FROM {table} WHERE line_no = 1)"""


def _validate_lines_sql(table: str, cells_expr: str, fields: Sequence[str]) -> str:
    """Build SQL that parses lines after line 1, adding a rejection ``reason`` and invalid field position (``fault``)."""
    (id_position,) = (
        position for position, name in enumerate(fields, start=1) if name in _ID_FIELDS
    )
    numeric_positions = [
        position
        for position, name in enumerate(fields, start=1)
        if name not in _TEXT_FIELDS + _ID_FIELDS
    ]
    return f"""(
        SELECT file_id, line_no, cells,
               {", ".join(_cast_field_sql(name, f"cells[{position}]") for position, name in enumerate(fields, start=1))},
               CASE WHEN line_text = '' THEN 'blank'
                    WHEN cells IS NULL THEN 'quoting'
                    WHEN len(cells) != {len(fields)} THEN 'field_count'
                    WHEN {_parse_integer_sql(f"cells[{id_position}]")} IS NULL THEN 'bad_id'
                    WHEN len(bad_numbers) > 0 THEN 'bad_number' END AS reason,
               CASE reason WHEN 'bad_id' THEN {id_position} WHEN 'bad_number' THEN bad_numbers[1] END AS fault
        FROM (SELECT *, [i FOR i IN {numeric_positions}
                         IF {parse_decimal_sql("cells[i]")} IS NULL AND trim(cells[i], ' ') NOT IN ('', '?')] AS bad_numbers
              FROM (SELECT *, {cells_expr} AS cells FROM {table} WHERE line_no > 1)))"""


def _header_status_sql(table: str, delimiter: str, fields: Sequence[str]) -> str:
    return f"""
        SELECT '{table}' AS table_name, file_id,
               CASE WHEN found = declared THEN 'ok'
                    WHEN list_sort(found) = list_sort(declared) THEN 'reordered' ELSE 'mismatch' END AS status,
               [i FOR i IN range(1, len(declared) + 2) IF found[i] IS DISTINCT FROM declared[i]][1]::INT
                   AS first_difference,
               n_lines, n_header_repeats
        FROM (SELECT file_id, string_split(lower(replace(header, '"', '')), {delimiter}) AS found,
                     {_name_list_sql(fields)} AS declared,
                     count(*) AS n_lines, count(*) FILTER (line_text = header) - 1 AS n_header_repeats
              FROM (SELECT *, first(line_text) OVER (PARTITION BY file_id ORDER BY line_no) AS header FROM {table})
              GROUP BY file_id, header)"""


def _rejected_lines_sql(table: str, validated_lines: str, fields: Sequence[str]) -> str:
    return f"""
        SELECT '{table}' AS table_name, file_id, line_no, reason,
               {_name_list_sql(fields)}[fault] AS field_name, cells[fault] AS field_text
        FROM {validated_lines} WHERE reason IS NOT NULL"""


VALIDATED_HOUR_LINES = _validate_lines_sql(
    "hour_lines", _COMMA_CELLS, DemandRecord._fields
)
VALIDATED_PAGE_LINES = _validate_lines_sql(
    "page_lines", QUOTED_CELLS, PageRecord._fields
)

HOUR_CELLS = _drop_header_lines_sql("hour_lines", _COMMA_CELLS)
UNQUOTED_PAGE_CELLS = _drop_header_lines_sql("page_lines", _STRIPPED_CELLS)

HOURS_BY_HEADER = _read_by_header_sql(
    "hour_lines", _COMMA_CELLS, [DEMAND_TASK.label, *DEMAND_TASK.numeric]
)
PAGES_BY_HEADER = _read_by_header_sql(
    "page_lines", QUOTED_CELLS, ["url", *PAGE_TASK.columns]
)

MISSING_COLUMNS = f"""
    {_missing_columns_sql("hour_lines", _COMMA_CELLS, DEMAND_TASK.columns)}
    UNION ALL {_missing_columns_sql("page_lines", QUOTED_CELLS, ["url", *PAGE_TASK.columns])}"""

TYPED_HOURS = f"SELECT * EXCLUDE (cells, reason, fault) FROM {VALIDATED_HOUR_LINES} WHERE reason IS NULL"
TYPED_PAGES = f"SELECT * EXCLUDE (cells, reason, fault) FROM {VALIDATED_PAGE_LINES} WHERE reason IS NULL"

PAGE_FILE_LOAD_STATS = f"""
    SELECT file_id, count(line_no) FILTER (reason IS NULL) AS n_loaded, count(reason) AS n_rejected,
           count(*) FILTER (reason IS NULL AND label = 1) AS n_positive
    FROM (SELECT DISTINCT file_id FROM page_lines) LEFT JOIN {VALIDATED_PAGE_LINES} USING (file_id)
    GROUP BY file_id"""

HEADER_STATUS = f"""
    {_header_status_sql("hour_lines", "','", DemandRecord._fields)}
    UNION ALL {_header_status_sql("page_lines", "chr(9)", PageRecord._fields)}"""

REJECTED_LINES = f"""
    {_rejected_lines_sql("hour_lines", VALIDATED_HOUR_LINES, DemandRecord._fields)}
    UNION ALL {_rejected_lines_sql("page_lines", VALIDATED_PAGE_LINES, PageRecord._fields)}"""

QUOTING_DIFFERENCES = f"""
    SELECT file_id, line_no,
           CASE WHEN len(stripped) != 27 THEN if(len(honoured) = 27, 'quoted_only', NULL)
                WHEN len(honoured) IS DISTINCT FROM 27 THEN 'stripped_only'
                WHEN stripped[:2] != honoured[:2] OR stripped[4:] != honoured[4:] THEN 'values' END AS difference,
           len(stripped)::INT AS n_stripped, len(honoured)::INT AS n_quoted
    FROM (SELECT *, {_STRIPPED_CELLS} AS stripped, {QUOTED_CELLS} AS honoured FROM page_lines WHERE line_no > 1)
    WHERE difference IS NOT NULL"""
