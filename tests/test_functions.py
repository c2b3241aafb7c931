"""Column expressions against plain Python. The junk texts are made up for the tests."""

import csv
import itertools
import math
import random
import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, struct

from leafline.functions.delimited import split_plain, split_quoted, split_stripped
from leafline.functions.text import (
    key_bucket,
    lower_case,
    format_plain_decimal,
    url_host,
    format_url_line,
)
from leafline.functions.values import to_decimals, to_integer, to_iso_date
from leafline.operators.reshape import create_small_dataframe
from tests.support import md5_bucket


def evaluate_expression(spark, expression, values, data_type="string"):
    """Load the values into column x and return the expression's result for each."""
    df = create_small_dataframe(spark, ([value] for value in values), f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def generate_all_lines(delimiter):
    alphabet = ['"', delimiter, "a", "\\"]
    return [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def parse_csv_line(line, delimiter):
    escaped_delimiter = re.escape(delimiter)
    field_pattern = f'(?:"(?:[^"]|"")*"|[^"{escaped_delimiter}]*)'
    if not re.fullmatch(
        f"{field_pattern}(?:{escaped_delimiter}{field_pattern})*", line
    ):
        return None
    return next(csv.reader([line], delimiter=delimiter)) or [""]


@pytest.mark.parametrize("delimiter", [",", "\t", "|", "^", "]"])
def test_split_functions_match_python_on_all_short_lines(spark, delimiter):
    lines = generate_all_lines(delimiter)
    splits = struct(
        *(
            split(col("x"), delimiter)
            for split in (split_plain, split_stripped, split_quoted)
        )
    )
    for line, (plain, stripped, quoted) in zip(
        lines, evaluate_expression(spark, splits, lines), strict=True
    ):
        assert plain == line.split(delimiter)
        assert stripped == line.replace('"', "").split(delimiter)
        assert quoted == parse_csv_line(line, delimiter), line


def test_split_quoted_preserves_very_long_field(spark):
    text = 'a"\t' * 200_000
    line = '"' + text.replace('"', '""') + '"\tend'
    assert evaluate_expression(spark, split_quoted(col("x"), "\t"), [line]) == [
        [text, "end"]
    ]


def test_to_decimals_accepts_only_finite_decimal_numbers(spark):
    valid = {
        ".5": 0.5,
        "+3.": 3.0,
        " 5e-01 ": 0.5,
        "-12": -12.0,
        "1E2": 100.0,
        "1e-999": 0.0,
        "007": 7.0,
    }
    invalid = [
        "",
        " ",
        "?",
        "nan",
        "Infinity",
        "-1e999",
        "9" * 400,
        "1d",
        "2f",
        "0x1p3",
        "1,5",
        "1\t",
        ".",
        "e5",
        "١",
    ]
    expected = valid | dict.fromkeys([*invalid, "-", "1.2.3", None])
    actual = evaluate_expression(
        spark, to_decimals(expr("array('2.5', x, '-1')")), expected
    )
    assert actual == [[2.5, number, -1.0] for number in expected.values()]


def test_to_integer_accepts_only_64_bit_integers(spark):
    valid = {" +7 ": 7, "-9223372036854775808": -(2**63), "0" * 30 + "1": 1}
    invalid = ["9223372036854775808", "1.0", "1.", "1e3", "1L", "", "-", "7\t"]
    assert evaluate_expression(spark, to_integer(col("x")), [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_to_iso_date_accepts_only_valid_iso_dates(spark):
    inputs = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-09",
        "2024-02",
        "29/02/2024",
        " 2024-02-29",
        "2024-02-29\n",
    ]
    assert evaluate_expression(spark, to_iso_date(col("x")), inputs) == [
        date(2024, 2, 29),
        *[None] * 6,
    ]


def test_format_plain_decimal_returns_shortest_string_without_exponent(spark):
    rng = random.Random(0)
    numbers = [
        0.0,
        -0.0,
        1.0,
        -12.5,
        1e-4,
        1e7,
        123456789.0,
        0.1 + 0.2,
        2e23,
        1e-300,
        1.7976931348623157e308,
    ]
    numbers += [
        rng.uniform(-1, 1) * math.pow(10, rng.randint(-12, 15)) for _ in range(2_000)
    ]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert (
        evaluate_expression(spark, format_plain_decimal(col("x")), numbers, "double")
        == expected
    )


def test_url_host_extracts_hostname(spark):
    hosts = {
        "HTTP://WWW.Ab.Example:80/x": "www.ab.example",
        "a.example/path": "a.example",
        "a.example?next=http://b.example#top": "b.example",
        "file:///etc": "",
        "ÄB.example": "Äb.example",
    }
    assert evaluate_expression(spark, url_host(col("x")), hosts) == list(hosts.values())


def test_lower_case_handles_non_ascii(spark):
    assert evaluate_expression(
        spark, lower_case(col("x")), ["Hr,CNT", "GRÖSSE", ""]
    ) == ["hr,cnt", "grösse", ""]


def test_format_url_line_truncates_url_by_code_points(spark):
    (line,) = evaluate_expression(
        spark, format_url_line(col("x"), lit(1.0)), ["\U0001f33f" * 25]
    )
    assert line == " url：" + "\U0001f33f" * 20 + ".... ==>prediction:1.0"


def test_key_bucket_is_reproducible_outside_spark(spark):
    keys = [0, -1, 2**63 - 1, *range(1, 200)]
    assert evaluate_expression(spark, key_bucket("x", 10), keys, "bigint") == [
        md5_bucket(key, 10) for key in keys
    ]
