"""Check queries on the supplied tables against SQL, brute force and the tokenizers library, and test empty inputs."""

import hashlib
import struct
import zlib
from itertools import accumulate

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from leafline.llm import queries, queries_sql
from leafline.llm.tables import (
    BYTE_LEVEL_TOKENIZER,
    WORD_LEVEL_TOKENIZER,
    get_tokenizer_path,
)
from leafline.sources.tables import table_path
from tests.llm.brute_force import (
    fingerprint_of,
    segments_outside_spans,
    reached,
    repeated_byte_spans,
)
from tests.support import assert_same_rows, read_table_records

TABLES = ("documents", "benchmark", "pages")
SQL_BY_QUERY = {
    queries.quality_verdicts: queries_sql.QUALITY_RESULTS,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
}
QUERIES_WITHOUT_SQL = [
    queries.stored_token_ids,
    queries.token_round_trips,
    queries.near_duplicates,
    queries.token_counts,
    queries.repeated_bytes,
    corpus_pipeline.run,
]


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_with_library(tokenizer_name, texts):
    encodings = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode_batch(
        list(texts), add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def collect_by_id(df):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in read_table_records(data_dir, "documents")
        )
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, pq.read_table(table_path(data_dir, name)))
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    actual = query(spark, data_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize(
    "query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL], ids=lambda query: query.__name__
)
def test_query_returns_no_rows_for_empty_tables(spark, tiny_dir, tmp_path, query):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(table_path(tiny_dir, name)).empty_table(),
            table_path(tmp_path, name),
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_stored_token_ids_match_reference_tokenizer_in_document_order(
    spark, data_dir, texts
):
    ids_with_eos = [
        [*ids, 1] for ids in encode_with_library(WORD_LEVEL_TOKENIZER, texts.values())
    ]
    offsets = accumulate(map(len, ids_with_eos), initial=0)
    expected = [
        (offset, len(ids), zlib.crc32(pack_token_ids(ids)))
        for offset, ids in zip(offsets, ids_with_eos)
    ]
    assert collect_by_id(queries.stored_token_ids(spark, data_dir)) == dict(
        zip(texts, expected)
    )


def test_token_round_trips_and_counts_match_reference_tokenizer(spark, data_dir, texts):
    round_trips = collect_by_id(queries.token_round_trips(spark, data_dir))
    counts = collect_by_id(queries.token_counts(spark, data_dir))
    assert round_trips.keys() == counts.keys() == texts.keys()
    for (doc_id, text), ids in zip(
        texts.items(), encode_with_library(BYTE_LEVEL_TOKENIZER, texts.values())
    ):
        assert round_trips[doc_id] == (
            len(ids),
            sha256(pack_token_ids(ids)),
            sha256(text.encode()),
        )
        assert counts[doc_id] == (len(text.encode()), len(ids), len(ids) > 512)


def test_near_duplicates_match_pairwise_fingerprint_comparison(spark, data_dir, texts):
    doc_ids = list(texts)
    fingerprints = list(map(fingerprint_of, texts.values()))
    expected = [
        (f"{fingerprint:016x}", doc_ids[min(component)])
        for fingerprint, component in zip(fingerprints, reached(fingerprints))
    ]
    assert collect_by_id(queries.near_duplicates(spark, data_dir)) == dict(
        zip(doc_ids, expected)
    )


def test_repeated_bytes_match_brute_force_window_counts(spark, data_dir, texts):
    encoded_texts = [text.encode() for text in texts.values()]
    expected = [
        (
            len(text),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(b"".join(segments_outside_spans(text, spans))),
        )
        for text, spans in zip(encoded_texts, repeated_byte_spans(encoded_texts, 200))
    ]
    assert collect_by_id(queries.repeated_bytes(spark, data_dir)) == dict(
        zip(texts, expected)
    )
