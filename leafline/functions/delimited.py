"""Four strategies for splitting delimited lines into fields. All preserve empty fields, including trailing ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from leafline.functions.expressions import let

# Lines never contain a newline, so it is safe to use as an end-of-line sentinel.
_END_SENTINEL = "\n"


def split_plain(line: Column, delimiter: str) -> Column:
    """Split on every delimiter, treating double quotes as literal characters."""
    return split(line, _escape_delimiter(delimiter), -1)


def split_stripped(line: Column, delimiter: str) -> Column:
    """Remove all double quotes, then split on every delimiter, including those that were inside quotes."""
    return split_plain(replace(line, lit('"')), delimiter)


def split_quoted(line: Column, delimiter: str) -> Column:
    """Split on delimiters outside quotes and unquote the fields. Return null for malformed lines."""
    return transform(split_enclosed(line, delimiter), undouble_quotes)


def split_enclosed(line: Column, delimiter: str) -> Column:
    """Split like ``split_quoted``, but leave inner quotes doubled, for callers that need few fields as strings.

    In a well-formed line, each field either contains no double quotes or is fully quoted with its inner
    quotes doubled. Spark's CSV reader parses other lines on a best-effort basis without flagging them.
    """
    separator = _escape_delimiter(delimiter)
    quoted_pattern = '(?<=")[^"]*+(?:""[^"]*+)*+'
    unquoted_pattern = f'[^"{separator}]*+'
    return _extract_well_formed_fields(
        line,
        delimiter,
        rf'\G("?+)({quoted_pattern}|{unquoted_pattern})\1{separator}',
        group=2,
    )


def split_escaped(line: Column, delimiter: str) -> Column:
    """Split like ``split_quoted``, for lines whose quoted fields backslash-escape inner quotes and backslashes.

    This is Spark's default CSV output format. A backslash is literal outside quotes or before any other character.
    """
    separator = _escape_delimiter(delimiter)
    field_pattern = rf'(?s)\G("[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"{separator}]*+){separator}'

    def unquote(field: Column) -> Column:
        unescaped = regexp_replace(
            field.substr(lit(2), length(field) - 2), r'\\(["\\])', "$1"
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    return transform(
        _extract_well_formed_fields(line, delimiter, field_pattern, group=1), unquote
    )


def undouble_quotes(field: Column) -> Column:
    """Unescape doubled quotes in the contents of a quoted field."""
    return replace(field, lit('""'), lit('"'))


def _extract_well_formed_fields(
    line: Column, delimiter: str, field_pattern: str, group: int
) -> Column:
    # Matching stops at the first malformed field, so only well-formed lines reach the sentinel.
    terminated_line = concat(line, lit(f"{delimiter}{_END_SENTINEL}{delimiter}"))

    def strip_sentinel(matches: Column) -> Column:
        return when(
            try_element_at(matches, lit(-1)) == _END_SENTINEL,
            F.slice(matches, 1, size(matches) - 1),
        )

    return let(
        regexp_extract_all(terminated_line, lit(field_pattern), group), strip_sentinel
    )


def _escape_delimiter(delimiter: str) -> str:
    return delimiter if delimiter.isalnum() else "\\" + delimiter
