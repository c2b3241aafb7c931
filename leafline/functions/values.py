"""Validation predicates and strict type conversions for scalar values.

Spark's built-in casts accept values that are invalid in a data file (``nan``, ``1d``, ``0x1p3``, ``2024-1``)
and raise on other bad input. These conversions validate the string first and return null if it is invalid.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, transform, trim, when

from leafline.functions.expressions import quoted

DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
PLAIN_NUMBER_PATTERN = r"-?+[0-9]{1,30}+(?:\.[0-9]*+)?+"
INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Placeholders for missing numeric values in input files.
MISSING_MARKERS = ("", "?")


def finite_sql(name: str) -> str:
    """Return a SQL predicate that is true for finite values, false for NaN and infinities, and null for null."""
    return f"abs({quoted(name)}) < double('Infinity')"


def finite_or_null_sql(name: str) -> str:
    """Return SQL that replaces non-finite values with null and normalizes -0.0 to 0.0, keeping the column name."""
    return f"if({finite_sql(name)}, {quoted(name)} + 0D, NULL) AS {quoted(name)}"


def to_decimals(fields: Column) -> Column:
    """Parse an array of one line's fields as doubles, with null for any field that is not a finite decimal number."""

    def parse_decimal(text: Column) -> Column:
        number = text.cast("double")
        return when(text.rlike(DECIMAL_PATTERN), when(F.abs(number) < math.inf, number))

    # Fast path: most lines contain only plain numbers and need just one regex match and one cast.
    all_plain = array_join(fields, "\n").rlike(
        rf"\A{PLAIN_NUMBER_PATTERN}(?:\n{PLAIN_NUMBER_PATTERN})*+\z"
    )
    return when(all_plain, fields.cast("array<double>")).otherwise(
        transform(fields, parse_decimal)
    )


def to_integer(text: Column) -> Column:
    """Parse a string as a bigint, returning null unless it is an integer that fits in 64 bits."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def is_missing(text: Column) -> Column:
    """Check whether the trimmed string is a missing-value marker."""
    return trim(text).isin(*MISSING_MARKERS)


def to_iso_date(text: Column) -> Column:
    """Parse a string as a date, returning null unless it is a valid date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))
