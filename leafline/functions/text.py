"""String expressions for key bucketing, URL parsing and report formatting."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    get,
    greatest,
    length,
    lit,
    lower,
    md5,
    octet_length,
    printf,
    regexp_extract,
    repeat,
    replace,
    rpad,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from leafline.functions.expressions import let, quoted

URL_PREFIX_LENGTH = 20
# Literal text before and after the URL prefix in a page's report line.
URL_LINE_START = " url："
URL_LINE_MIDDLE = ".... ==>prediction:"

MAX_DOUBLE_DIGITS = 17


def key_bucket(key: str, n_buckets: int) -> Column:
    """Return the key's hash bucket: the first 8 hex digits of the MD5 of its string value, modulo ``n_buckets``.

    Uses MD5 instead of Spark's built-in hash so that other systems can reproduce the bucket.
    """
    hash_prefix = substring(md5(col(quoted(key)).cast("string")), 1, 8)
    return (conv(hash_prefix, 16, 10).cast("bigint") % n_buckets).cast("int")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def lower_case(text: Column) -> Column:
    """Lowercase text, with an ASCII fast path that saves each executor seconds of loading Unicode case tables."""
    return when(octet_length(text) == length(text), ascii_lower(text)).otherwise(
        lower(text)
    )


def url_host(url: Column) -> Column:
    """Extract the lowercased host: the text after the first ``://``, if any, up to a port, path, query or fragment."""
    return ascii_lower(regexp_extract(url, r"(?s)\A(?:.*?://)?([^/?#:]*)", 1))


def url_prefix(url: Column) -> Column:
    """Truncate a URL to the length shown in reports."""
    return substring(url, 1, URL_PREFIX_LENGTH)


def format_url_line(url: Column, prediction: Column) -> Column:
    """Format a report line with the URL prefix and predicted class."""
    return concat(
        lit(URL_LINE_START),
        url_prefix(url),
        lit(URL_LINE_MIDDLE),
        prediction.cast("string"),
    )


def format_named_values(columns: Sequence[str]) -> Column:
    """Format columns of finite doubles as a report line of ``name: value`` pairs."""
    values = array(*map(quoted, columns))
    items = zip_with(
        lit(list(columns)),
        values,
        lambda name, value: concat_ws(": ", name, format_plain_decimal(value)),
    )
    return array_join(items, " ")


def format_plain_decimal(number: Column) -> Column:
    """Format a finite double as the shortest decimal string that round-trips, without scientific notation.

    Casting to string would produce ``1.0E-4``, and occasionally an extra digit on older JVMs.
    """
    magnitude = F.abs(number)
    candidates = transform(
        expr(
            f"transform(sequence(0, {MAX_DOUBLE_DIGITS - 1}), places -> concat('%.', places, 'e'))"
        ),
        lambda pattern: printf(pattern, magnitude),
    )
    shortest = get(
        F.filter(candidates, lambda text: text.try_cast("double") == magnitude), 0
    )
    sign = when(number.cast("string").startswith("-"), "-").otherwise("")
    return concat(sign, let(shortest, _expand_scientific_notation))


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert to plain decimal notation, e.g. ``1.25e-03`` to ``0.00125`` and ``2e+03`` to ``2000.0``."""
    exponent = substring_index(scientific, "e", -1).cast("int")
    significant_digits = replace(substring_index(scientific, "e", 1), lit("."))
    digits = concat(repeat(lit("0"), -exponent), significant_digits)
    n_integer_digits = greatest(exponent, lit(0)) + 1
    fraction = when(
        length(digits) > n_integer_digits, substr(digits, n_integer_digits + 1)
    ).otherwise("0")
    return concat(rpad(digits, n_integer_digits, "0"), lit("."), fraction)
