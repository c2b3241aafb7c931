"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, decontaminate and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All stages but the last preserve the input columns, regardless of their names, and empty input
produces empty output. A stage that modifies ``text`` also updates ``n_chars``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from leafline.llm.bpe import Vocabulary, round_trip
from leafline.llm.decontamination import drop_contaminated
from leafline.llm.quality import apply_quality_rules
from leafline.llm.simhash import drop_near_duplicates
from leafline.llm.suffixes import remove_repeated_bytes
from leafline.llm.support.columns import text_or_empty
from leafline.llm.tables import (
    BYTE_LEVEL_TOKENIZER,
    repartition_small_corpus,
    read_table,
    get_tokenizer_path,
)
from leafline.storage import scratch_path, scratch_scope, stage


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that fail the quality rules, including null and empty texts."""
    return _unwrap_with_kept_text(
        apply_quality_rules(_wrap_rows(docs, "source")).filter("kept")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each group of exact duplicates, near-duplicates and repeated rows."""
    return drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 200-byte substrings and drop documents that become blank as a result.

    Null and empty texts pass through unchanged.
    """
    deduplicated_df = remove_repeated_bytes(_wrap_rows(docs))
    return _unwrap_with_kept_text(
        deduplicated_df.filter((col("n_removed") == 0) | col("kept_text").rlike(r"\S"))
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens`` and a round-trip check for each row. Null text yields no tokens."""
    vocabulary = Vocabulary.from_file(get_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    return round_trip(docs, vocabulary).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == text_or_empty()).alias("decodes_exactly"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_strings),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage.

    The final table is written to the new directory ``output_dir``, if given. Intermediate tables are deleted at the end.
    """
    paths = [*[None] * (len(STAGES) - 1), output_dir or scratch_path(spark)]
    docs = read_table(spark, sf_dir, "documents")
    with scratch_scope(spark):
        for (_, transform), path in zip(STAGES, paths):
            docs = stage(transform(spark, repartition_small_corpus(docs), sf_dir), path)
    return docs


def _wrap_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's inputs and nest the original row in a struct so added columns cannot overwrite its fields."""
    wrapped_df = docs.select("doc_id", "text", *extra_columns, struct("*").alias("row"))
    return wrapped_df.withColumn("row", col("row").withField("text", lit("")))


def _unwrap_with_kept_text(wrapped_df: DataFrame) -> DataFrame:
    is_changed = col("kept_text") != col("text")
    row = col("row").withField(
        "text", when(is_changed, col("kept_text")).otherwise(col("text"))
    )
    if "n_chars" in (row_schema := wrapped_df.schema["row"].dataType).names:
        n_chars = length("kept_text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, n_chars).otherwise(col("row.n_chars"))
        )
    return wrapped_df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR")
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), *sys.argv[1:])
