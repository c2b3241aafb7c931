"""Declared schemas and format options for delimited files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from typing import get_type_hints

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from leafline.functions.delimited import (
    split_enclosed,
    split_escaped,
    split_plain,
    split_quoted,
    split_stripped,
    undouble_quotes,
)
from leafline.functions.expressions import quoted

# Supported field types: IDs, numbers and text.
FIELD_TYPES = {int: LongType(), float: DoubleType(), str: StringType()}
# Metadata columns added by readers and loaders. Their temporary columns start with '_'.
RESERVED_NAMES = (
    "file_id",
    "line_no",
    "line_text",
    "reason",
    "field_name",
    "field_text",
    "outcome",
)


class Quoting(StrEnum):
    """How double quotes are handled when parsing a line."""

    NONE = "none"
    """Quotes are ordinary characters."""
    STRIP = "strip"
    """Quotes are removed before the line is split."""
    ENCLOSE = "enclose"
    """Quotes enclose a field, in which delimiters are literal and quotes are escaped by doubling."""
    ESCAPE = "escape"
    """Quotes enclose a field, in which delimiters are literal and quotes and backslashes are backslash-escaped."""


_SPLITTERS = {
    Quoting.NONE: split_plain,
    Quoting.STRIP: split_stripped,
    Quoting.ENCLOSE: split_quoted,
    Quoting.ESCAPE: split_escaped,
}


@dataclass(frozen=True)
class FileLayout:
    """The ordered schema, delimiter and quoting mode of a delimited file."""

    schema: StructType
    delimiter: str = ","
    quoting: Quoting = Quoting.NONE

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n':
            raise ValueError(f"{self.delimiter!r} cannot be a delimiter")
        unsupported = [
            field.name
            for field in self.schema
            if field.dataType not in FIELD_TYPES.values()
        ]
        if unsupported:
            raise ValueError(f"fields must be bigint, double or string: {unsupported}")
        reserved = [
            name
            for name in self.schema.names
            if name.lower() in RESERVED_NAMES or name.startswith("_")
        ]
        if reserved:
            raise ValueError(
                f"these names are kept for the columns that describe a line: {reserved}"
            )

    def split(self, line: Column) -> Column:
        """Split a line into an array of strings, or return null if its quoting is malformed."""
        return _SPLITTERS[self.quoting](line, self.delimiter)

    def cells(self, line: Column) -> Column:
        """Split a line into raw cells. Cheaper than ``split``, but cells that may contain quotes need ``text_of``."""
        return (
            split_enclosed(line, self.delimiter)
            if self.quoting == Quoting.ENCLOSE
            else self.split(line)
        )

    def text_of(self, cell: Column) -> Column:
        """Return the unescaped value of a raw cell from ``cells``."""
        return undouble_quotes(cell) if self.quoting == Quoting.ENCLOSE else cell


def schema_from_annotations(record_type: type) -> StructType:
    """Build a schema from a class whose attributes are annotated as ``int``, ``float`` or ``str``."""
    hints = get_type_hints(record_type)
    return StructType(
        [
            StructField(name, FIELD_TYPES[python_type])
            for name, python_type in hints.items()
        ]
    )


def select_schema_fields(schema: StructType, names: Sequence[str]) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    unknown = [name for name in names if name not in schema.names]
    if unknown:
        raise ValueError(f"the schema has no field {unknown}")
    return StructType([schema[name] for name in names])


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema`` without casting. Raises ``TypeError`` if any is missing or mistyped."""
    actual_types = {field.name: field.dataType for field in df.schema}
    mismatched = [
        field.simpleString()
        for field in schema
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatched:
        raise TypeError(f"expected columns {mismatched} in {df.schema.simpleString()}")
    return df.select(*map(quoted, schema.names))
