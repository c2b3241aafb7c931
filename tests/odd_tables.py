"""Build small test datasets with edge cases that are rare in real tables.

All invalid values, malformed lines and unusual URLs here are synthetic.
"""

from __future__ import annotations

import itertools
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from leafline.datasets import DEMAND_TASK, PAGE_TASK, DemandRecord, PageRecord
from leafline.sources.tables import SCHEMAS, table_path
from tests.support import Record, filter_valid_examples, read_table_records

EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, -0.0, -3.0, 12.0)
EDGE_CASE_CATEGORIES = (
    None,
    "",
    " ",
    "?",
    "Cooking",
    "cafés",
    "\U0001f33f",
    "Ａ",
    "it's",
    'a"b\\',
)
EDGE_CASE_URLS = (
    "",
    "://",
    "HTTP://Ab.Example:80/x",
    "a.example?u=http://b.example",
    "Ünï.example#top",
    "\U0001f33f" * 25,
)
EDGE_CASE_DATES = (
    None,
    "",
    "2025-02-30",
    "2025-1-05",
    "05/01/2025",
    "2025-01-05 ",
    "2025-01-05T00",
    "2024-02-29",
)
EDGE_CASE_NUMBER_STRINGS = (
    *("", "?", " ? ", "  ", ".5", "+3.", " 5e-01 ", "-0", "1E2"),
    *(
        "nan",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "12%",
        "1_0",
        "١",
        ".",
        "e5",
        "1 2",
        " 1",
    ),
)
EDGE_CASE_ID_STRINGS = (
    "",
    "?",
    " +7 ",
    "-9223372036854775808",
    "9223372036854775808",
    "1.0",
    "1e3",
)

FIRST_NEW_ID = 2**40


def write_truncated_tables(source_dir: str, output_dir: Path, n_rows: int) -> str:
    """Write the first `n_rows` rows of each table. Tree tables are copied in full."""
    tables = {name: read_table_records(source_dir, name) for name in SCHEMAS}
    return _write(
        source_dir,
        output_dir,
        {
            name: rows if name.endswith("_trees") else rows[:n_rows]
            for name, rows in tables.items()
        },
    )


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Write the tables in random row order with edge cases added. Duplicates of one row make up a third of each data table."""
    tables = {name: read_table_records(source_dir, name) for name in SCHEMAS}
    ids = itertools.count(FIRST_NEW_ID)
    rng = random.Random(1)

    hour = filter_valid_examples(tables["hourly_demand"], DEMAND_TASK)[0]
    page = filter_valid_examples(tables["web_pages"], PAGE_TASK)[0]
    edge_case_hours = [
        hour | {name: value}
        for name in ("season", "hr", "hum", "cnt", "casual")
        for value in EDGE_CASE_NUMBERS
    ]
    edge_case_hours += [hour | {"dteday": day} for day in EDGE_CASE_DATES]
    edge_case_pages = [
        page | {name: value}
        for name in ("avglinksize", "is_news", "label")
        for value in EDGE_CASE_NUMBERS
    ]
    edge_case_pages += [
        page | {"alchemy_category": category, "label": 1.0}
        for category in EDGE_CASE_CATEGORIES
    ]
    edge_case_pages += [
        page | {"url": url, "label": label}
        for url in EDGE_CASE_URLS
        for label in (0.0, 1.0)
    ]

    tables["hourly_demand"] += [row | {"instant": next(ids)} for row in edge_case_hours]
    tables["web_pages"] += [row | {"urlid": -next(ids)} for row in edge_case_pages]
    tables["hour_feed"] += _build_edge_case_messages(edge_case_hours, ids, rng)
    fetches, verdicts = _build_skewed_page_records(
        edge_case_pages + filter_valid_examples(tables["web_pages"], PAGE_TASK)[:40],
        ids,
        rng,
    )
    tables["page_feed"] += fetches
    tables["page_verdicts"] += verdicts
    tables["hour_lines"] += _build_edge_case_file_lines(
        tables["hour_lines"], list(DemandRecord._fields), ",", ids
    )
    tables["page_lines"] += _build_edge_case_file_lines(
        tables["page_lines"], list(PageRecord._fields), "\t", ids
    )

    for name, rows in tables.items():
        if name.endswith("_trees"):
            for row in rng.sample(rows, 30):
                row.update(threshold=None if row["feature"] else 0.5, left_values=None)
        elif not name.endswith("_lines"):
            rows += [rows[3]] * (len(rows) // 2)
        rng.shuffle(rows)
    return _write(source_dir, output_dir, tables)


def _build_edge_case_messages(
    edge_case_hours: list[Record], ids: itertools.count, rng: random.Random
) -> list[Record]:
    """Build updates to a few hourly records, with tied timestamps, changed dates and invalid values."""
    instants = [1, 2, *itertools.islice(ids, 12)]
    timestamps = [datetime(2025, 1, day) for day in (1, 2, 3)]
    return [
        row
        | {
            "message_id": next(ids),
            "instant": rng.choice(instants),
            "sent_at": rng.choice(timestamps),
        }
        for row in rng.sample(edge_case_hours, len(edge_case_hours))
    ]


def _build_skewed_page_records(
    pages: list[Record], ids: itertools.count, rng: random.Random
) -> tuple[list[Record], list[Record]]:
    """Build many fetches and verdicts for two pages, timestamped at seven-day window boundaries and in a DST gap."""
    urlids = [next(ids), next(ids)]
    starts = (
        datetime(2025, 3, 2, 2, 30),
        datetime(2025, 3, 3),
        datetime(2025, 3, 9, 2, 30),
    )
    offsets = [
        timedelta(hours=hours, microseconds=micros)
        for hours in (0, 168)
        for micros in (-1, 0, 1)
    ]
    timestamps = [start + offset for start in starts for offset in offsets]
    new_category_pages = [
        pages[-1] | {"alchemy_category": category}
        for category in ("new", "new", "New", "new ")
    ]
    fetches = [
        row
        | {
            "fetch_id": next(ids),
            "urlid": rng.choice(urlids),
            "fetched_at": rng.choice(timestamps),
        }
        for row in pages + new_category_pages
    ]
    verdicts = [
        {
            "verdict_id": next(ids),
            "urlid": urlid,
            "label": label,
            "judged_at": timestamp,
        }
        for urlid in urlids
        for timestamp in timestamps
        for label in rng.sample((0.0, 1.0, 1.0, -1.0, None), 2)
    ]
    return fetches + fetches[-3:], verdicts


def _build_edge_case_file_lines(
    lines: list[Record], columns: list[str], delimiter: str, ids: itertools.count
) -> list[Record]:
    valid_row = lines[1]["line_text"].split(delimiter)
    id_position = 0 if delimiter == "," else 1

    def replace_fields(*replacements: tuple[int, str]) -> list[str]:
        return [
            dict(replacements).get(position, field)
            for position, field in enumerate(valid_row)
        ]

    data_rows = [
        replace_fields((position, text))
        for position in (5, len(columns) - 1)
        for text in EDGE_CASE_NUMBER_STRINGS
    ]
    data_rows += [replace_fields((id_position, text)) for text in EDGE_CASE_ID_STRINGS]
    data_rows += [
        replace_fields((id_position, "x"), (6, "y")),
        replace_fields((9, "y"), (6, "x")),
    ]
    data_rows += [[""], [" "], valid_row[:-1], [*valid_row, ""], columns]
    quoting_cases = (
        '""',
        '""""',
        '"a\tb"',
        '"a""b"',
        '"a"b"',
        'a"b',
        '"a',
        '"a" ',
        '"a\\"',
        '"\t"',
        "é" * 40_000,
    )
    data_rows += [
        replace_fields((position, text))
        for position in (0, 2, 3)
        for text in quoting_cases
    ]
    data_rows += [
        replace_fields((0, '"a'), (1, 'b"')),
        replace_fields((2, '"' + '""' * 20_000 + '"')),
        replace_fields((len(columns) - 1, '"1')),
    ]

    files = [
        [columns, *data_rows],
        [columns],
        [[""], valid_row],
        [columns[::-1], valid_row[::-1], valid_row],
        [[name.upper() for name in columns], valid_row],
        [[*columns, columns[5]], [*valid_row, "99"], valid_row],
        [columns[:-1], valid_row[:-1]],
        [
            [f" {columns[5]}" if name == columns[5] else name for name in columns],
            valid_row,
        ],
        [[f'"{columns[0]}', *columns[1:]], valid_row],
    ]
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": delimiter.join(fields)}
        for file_id, rows in zip(ids, files)
        for line_no, fields in enumerate(rows, start=1)
    ]


def _write(source_dir: str, output_dir: Path, tables: dict[str, list[Record]]) -> str:
    for name, rows in tables.items():
        schema = pq.read_schema(table_path(source_dir, name))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(output_dir), name)
        )
    return str(output_dir)
