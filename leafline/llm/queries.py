"""Queries that run each operator on a full table in a data directory and summarise the output as counts and digests."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from leafline.llm import bpe, chat, token_store, warc
from leafline.llm.decontamination import detect_contamination
from leafline.llm.phrase_index import PhraseIndex
from leafline.llm.quality import apply_quality_rules
from leafline.llm.simhash import find_near_duplicate_groups
from leafline.llm.substrings import remove_repeats
from leafline.llm.suffixes import remove_repeated_bytes
from leafline.llm.support.columns import text_or_empty
from leafline.llm.support.ragged import to_little_endian_bytes
from leafline.llm.support.tasks import Columns, with_arrow_columns
from leafline.llm.tables import (
    BYTE_LEVEL_TOKENIZER,
    WORD_LEVEL_TOKENIZER,
    read_documents,
    read_table,
    get_tokenizer_path,
)
from leafline.storage import scratch_path, scratch_scope

END_OF_DOCUMENT_ID = 1
CONTEXT_TOKENS = 512


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it is kept after boilerplate removal."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        _size("removed_lines").alias("n_removed_lines"),
        "n_kept_words",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a summary of the matched items, and a contamination flag."""
    index = PhraseIndex.build(read_documents(spark, data_dir), scratch_path(spark))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return detect_contamination(index, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size("item_ids").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages found in earlier documents, and hash the remaining words."""
    single_spaced = trim(regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def formatted_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text conversations, then hash the turns and loss-span text parsed back from the result.

    A digest cannot be partially aggregated, so multi-piece conversations are collected and concatenated first.
    """
    pieces = chat.format_conversations(turns, chat.text_parts(col("text")))
    parsed = pieces.withColumn("turns", chat.parse_turns(col("text")))
    turn_strings = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    extracted = parsed.withColumns(
        {
            "listed": array_join(turn_strings, ""),
            "trained": chat.extract_trained_text(col("text"), col("loss_spans")),
        }
    )

    def aggregate_digest(text_col: str) -> Column:
        single_piece_digest = F.max(when(col("n_pieces") == 1, sha2(text_col, 256)))
        sorted_pieces = sort_array(
            collect_list(when(col("n_pieces") > 1, struct("piece", text_col)))
        )
        return coalesce(
            single_piece_digest, sha2(array_join(sorted_pieces[text_col], ""), 256)
        )

    return extracted.groupBy("conv_id").agg(
        F.sum(_size("turns")).alias("n_turns"),
        aggregate_digest("listed").alias("turns_sha256"),
        F.sum(length("trained")).alias("loss_chars"),
        aggregate_digest("trained").alias("loss_sha256"),
        F.sum(length("text")).alias("formatted_chars"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store, and read back each document's offset, length and checksum."""
    encoder = token_store.WordEncoder(
        get_tokenizer_path(WORD_LEVEL_TOKENIZER, tokenizer_dir)
    )
    path = scratch_path(spark)
    token_store.write_store(
        read_table(spark, data_dir, "documents"), path, encoder, END_OF_DOCUMENT_ID
    )
    with_checksums = with_arrow_columns(
        token_store.read_store(spark, path), _crc32_of_ids, "ids_crc32 bigint", "ids"
    )
    return with_checksums.select("doc_id", "start", "n_tokens", "ids_crc32")


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_file(
        get_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir)
    )
    return bpe.round_trip(
        read_documents(spark, data_dir), vocabulary, packed=True
    ).select(
        "doc_id",
        expr("length(ids) div 4 AS n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's length in bytes and tokens, and whether it exceeds the model's context window."""
    vocabulary = bpe.Vocabulary.from_file(
        get_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir)
    )
    return bpe.count_tokens(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        _text_byte_length(),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, make the archives seekable, and read back each page's payload metadata."""
    seekable_path = scratch_path(spark)
    with scratch_scope(spark):
        raw_archives = warc.write_archives(
            read_table(spark, data_dir, "pages"), scratch_path(spark)
        )
        warc.normalise_archives(raw_archives, seekable_path)
    records = warc.read_records(spark, seekable_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 200-byte substrings, and hash the remaining bytes."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        _text_byte_length(),
        "n_removed",
        _size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _size(array_col: str) -> Column:
    return size(array_col).cast("bigint")


def _text_byte_length() -> Column:
    return octet_length(text_or_empty()).cast("bigint").alias("n_bytes")


def _crc32_of_ids(ids: pa.ListArray) -> Columns:
    return {"ids_crc32": list(map(zlib.crc32, to_little_endian_bytes(ids).to_pylist()))}
