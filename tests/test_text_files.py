"""Reading and loading real text files. Their contents, the broken lines too, are made up for the tests."""

import gzip
import logging
from typing import NamedTuple

import pytest
from pyspark.sql.types import StructType

from leafline import storage
from leafline.datasets import PAGE_LAYOUT
from leafline.plans.files import page_files_resumable_load, page_tsv_typed_load
from leafline.plans.files_sql import PAGE_FILE_LOAD_STATS
from leafline.sinks.record_store import RecordStore
from leafline.sources.headed import read_by_headers
from leafline.sources.layout import (
    FileLayout,
    Quoting,
    enforce_schema,
    schema_from_annotations,
)
from leafline.sources.lines import read_lines, stream_lines
from leafline.sources.records import FieldBinding, read_fields
from leafline.streaming.ingest import FileIngest
from tests.deliveries import DeliverySimulator, Stopped, inject_failure
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    group_rows,
    is_finite,
    records,
    read_table_records,
)


class Reading(NamedTuple):
    id: int
    place: str
    level: float


READINGS_LAYOUT = FileLayout(schema_from_annotations(Reading), ";", Quoting.ENCLOSE)


def get_load_counts_by_file(store):
    return {
        row.file_id.rpartition("/")[2]: (row.n_loaded, row.n_rejected)
        for row in store.account().collect()
    }


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    return input_dir


@pytest.mark.usefixtures("small_blocks")
def test_lines_are_numbered_per_file_across_input_splits(spark, inbox):
    long_file_lines = [f"line {i}" * (i % 4) for i in range(1, 1_500)]
    (inbox / "long.txt").write_text("\n".join(long_file_lines) + "\n")
    (inbox / "windows.txt").write_bytes(b"one\r\n\r\nthree")
    (inbox / "packed.txt.gz").write_bytes(gzip.compress("ünf\nsechs\n".encode()))
    (inbox / "nothing.txt").touch()

    rows_by_file = group_rows(
        records(read_lines(spark, str(inbox))),
        lambda row: row["file_id"].rpartition("/")[2],
    )
    actual = {
        name: sorted((row["line_no"], row["line_text"]) for row in rows)
        for name, rows in rows_by_file.items()
    }
    expected = {
        "long.txt": long_file_lines,
        "windows.txt": ["one", "", "three"],
        "packed.txt.gz": ["ünf", "sechs"],
    }
    assert actual == {
        name: list(enumerate(lines, start=1)) for name, lines in expected.items()
    }


def test_line_numbering_stages_no_text_and_is_stable_when_split_size_changes(
    spark, inbox
):
    (inbox / "long.txt").write_text("".join(f"{i}\n" for i in range(1, 20_000)))
    lines_df = read_lines(spark, str(inbox))
    staged_df = spark.read.parquet(*lines_df.inputFiles())
    assert "line_text" not in staged_df.columns and staged_df.count() == 1
    assert (
        "RDD"
        not in lines_df.filter("line_no = 1")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )

    spark.conf.set("spark.sql.files.maxPartitionBytes", "9k")
    try:
        assert (
            lines_df.filter("line_text = string(line_no)").count()
            == lines_df.count()
            == 19_999
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_read_by_headers_parses_spark_csv_output_without_schema(spark, inbox):
    source_df = spark.sql(
        r"""SELECT 'say "x;y" \\"' AS Place, 2.5 AS b, 'n/a' AS a UNION ALL SELECT 'c:\\\\dir', 1, '-3'"""
    )
    source_df.coalesce(1).write.options(header=True, sep=";", compression="gzip").mode(
        "append"
    ).csv(str(inbox))
    (inbox / "other.csv").write_bytes(b'place;a;b\r\n;1;2\r\n"open;3;4\r\nshort;5\r\n')
    (inbox / "lacking.csv").write_text("name;a;b\nx;1;2\n")

    parsed_df = read_by_headers(
        read_lines(spark, str(inbox)), ";", Quoting.ESCAPE, ["place"], n_leading=1
    )
    expected = {
        'say "x;y" \\"': [None, 2.5],
        "c:\\\\dir": [-3.0, 1.0],
        None: [1.0, 2.0],
    }
    assert dict(parsed_df.select("place", "numbers").collect()) == expected


def test_read_lines_accepts_file_paths_uris_directories_and_globs(spark, inbox):
    (inbox / "a.csv").write_text("x\ny\n")
    paths = [
        f"{inbox}/a.csv",
        f"file:{inbox}/a.csv",
        f"file://{inbox}",
        f"{inbox}/*.csv",
    ]
    first, *others = (sorted(read_lines(spark, path).collect()) for path in paths)
    assert len(first) == 2
    assert others == [first] * 3


def test_header_handling_depends_on_field_binding(spark, inbox, caplog):
    (inbox / "a.csv").write_text("id;place;level\n1;;0.5\nid;place;level\n")
    (inbox / "b.csv").write_text('LEVEL;place;id\n7;"x;y";2\n')
    (inbox / "c.csv").write_text("3;z;9\n4;z;?\n")
    lines_df = read_lines(spark, str(inbox))

    def parse_lines(binding):
        fields_df = read_fields(
            lines_df, READINGS_LAYOUT, binding, Reading._fields
        ).orderBy("file_id", "line_no")
        return [
            row.reason or (row.id, row.place, row.level) for row in fields_df.collect()
        ]

    assert parse_lines(FieldBinding.LINES) == [
        (1, "", 0.5),
        (None, "place", None),
        (7, "x;y", 2),
        (3, "z", 9),
        (4, "z", None),
    ]
    assert parse_lines(FieldBinding.SCHEMA) == [
        (1, None, 0.5),
        (None, "place", None),
        (7, "x;y", 2),
        (4, "z", None),
    ]
    with caplog.at_level(logging.WARNING):
        assert parse_lines(FieldBinding.HEADER) == [
            (1, None, 0.5),
            (None, "place", None),
            (2, "x;y", 7),
            "header",
        ]
    assert "c.csv gives no records: its header lacks id, place, level" in caplog.text


def test_pages_round_trip_through_tsv(spark, odd_dir, tmp_path):
    def normalize_value(value):
        return (
            value
            if value != "" and (isinstance(value, str) or is_finite(value))
            else None
        )

    def format_tsv_line(values):
        return "\t".join(
            '"' + ("" if value is None else str(value)).replace('"', '""') + '"'
            for value in values
        )

    pages = [
        {name: normalize_value(value) for name, value in page.items()}
        for page in read_table_records(odd_dir, "web_pages")
    ]
    lines = [
        format_tsv_line(PAGE_LAYOUT.schema.names),
        *(format_tsv_line(page.values()) for page in pages),
    ]
    (tmp_path / "page_lines").mkdir()
    (tmp_path / "page_lines" / "pages.tsv").write_text(
        "\n".join(lines), encoding="utf-8"
    )
    assert_same_rows(
        records(page_tsv_typed_load(spark, str(tmp_path)).drop("file_id", "line_no")),
        pages,
    )


def test_record_store_loads_each_file_exactly_once(spark, inbox, tmp_path):
    store = RecordStore(spark, str(tmp_path / "store"), READINGS_LAYOUT)
    (inbox / "b.csv").write_text('id;place;level\n1;x;2\n1;x;2\n2;x;"high"\n')
    store.load_new_files(str(inbox))
    (inbox / "a.csv").write_text("id;place;level\n")
    (inbox / "c.csv").write_text("id;place;level\n3;y;\n")
    store.load_new_files(f"file:{inbox}")
    store.load_new_files(str(inbox))

    assert len(store.log.batches()) == 2
    assert get_load_counts_by_file(store) == {
        "a.csv": (0, 0),
        "b.csv": (2, 1),
        "c.csv": (1, 0),
    }
    assert store.quarantine().drop("file_id").collect() == [
        (4, '2;x;"high"', "bad_number", "level", "high")
    ]


def test_failure_preserves_committed_file_batches(spark, inbox, tmp_path, monkeypatch):
    for i in range(3):
        (inbox / f"{i}.csv").write_text(f"id;place;level\n{i};x;1\n")
    store = RecordStore(spark, str(tmp_path / "store"), READINGS_LAYOUT)
    original_write_text = storage.write_text

    def commit_then_fail(*args):
        original_write_text(*args)
        raise Stopped

    with monkeypatch.context() as patcher, pytest.raises(Stopped):
        patcher.setattr(storage, "write_text", commit_then_fail)
        store.load_new_files(str(inbox), files_per_commit=1)
    assert get_load_counts_by_file(store) == {"0.csv": (1, 0)}
    store.load_new_files(str(inbox), files_per_commit=1)
    assert get_load_counts_by_file(store) == {
        "0.csv": (1, 0),
        "1.csv": (1, 0),
        "2.csv": (1, 0),
    }


def test_streaming_ingest_loads_new_text_files(spark, inbox, tmp_path):
    for name, text in (
        ("a.csv", "id;place;level\n1;x;2\n\n"),
        ("b.csv", "id;place;level\n2;x;3\n3;x;4\n"),
    ):
        (inbox / name).write_text(text)
        job = FileIngest(spark, str(tmp_path / "job"), READINGS_LAYOUT)
        job.catch_up(stream_lines(spark, str(inbox)))
    assert get_load_counts_by_file(job.tables) == {"a.csv": (1, 1), "b.csv": (2, 0)}


def test_resumed_load_matches_uninterrupted_load(spark, odd_dir, tmp_path):
    deliveries = DeliverySimulator(
        odd_dir, tmp_path / "data", ["page_lines"], n_parts=3
    )
    output_dir = str(tmp_path / "store")
    page_files_resumable_load(spark, deliveries.deliver(), output_dir)
    with inject_failure(storage, "write_text"), pytest.raises(Stopped):
        page_files_resumable_load(spark, deliveries.deliver(), output_dir)
    page_files_resumable_load(spark, deliveries.deliver(), output_dir)
    assert_matches_sql(
        page_files_resumable_load(spark, deliveries.folder, output_dir),
        PAGE_FILE_LOAD_STATS,
        odd_dir,
    )


@pytest.mark.parametrize(
    ("fields", "delimiter"),
    [("a double", '"'), ("a double", ", "), ("a date", ","), ("reason string", ",")],
)
def test_invalid_file_layout_is_rejected(spark, fields, delimiter):
    with pytest.raises(ValueError):
        FileLayout(StructType.fromDDL(fields), delimiter)


def test_enforce_schema_selects_columns_without_casting(spark):
    df = spark.range(1).selectExpr("1.5D AS level", "'x' AS place", "id", "0 AS extra")
    assert enforce_schema(df, READINGS_LAYOUT.schema).first() == (0, "x", 1.5)
    with pytest.raises(TypeError, match="level:double"):
        enforce_schema(
            df.withColumn("level", df.level.cast("string")), READINGS_LAYOUT.schema
        )
