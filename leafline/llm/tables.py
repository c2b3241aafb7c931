"""Table readers and tokenizer paths used by the queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from leafline.sources.tables import table_path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_corpus(read_table(spark, data_dir, "documents"))


def repartition_small_corpus(docs_df: DataFrame) -> DataFrame:
    """Repartition by ``doc_id`` only if the corpus has too few partitions to use every core."""
    n_cores = docs_df.sparkSession.sparkContext.defaultParallelism
    return (
        docs_df.repartition(n_cores, "doc_id")
        if docs_df.rdd.getNumPartitions() < n_cores
        else docs_df
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
