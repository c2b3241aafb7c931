"""ORC storage for a tokenized corpus.

A store is a directory with two ORC tables. ``shards`` has one row per document, sorted by ``doc_id`` across its
files. ``starts`` has one row per shard, with the total token count of all preceding shards. ORC compresses token IDs
with integer run-length encoding and splits each file into stripes that are read in parallel. Row indexes and Bloom
filters on ``doc_id`` let document lookups skip stripes and row groups that contain no matches.
"""

from __future__ import annotations

import os
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from leafline.llm.support.columns import text_or_empty
from leafline.llm.support.ragged import RaggedArray
from leafline.llm.support.tasks import Columns, map_partitions
from leafline.operators.lookup import SizedTable, lookup_join
from leafline.parallel import get_parallelism

SHARD_SCHEMA = "doc_id bigint, start_in_shard bigint, n_tokens bigint, ids array<int>"
REMEMBERED_WORDS = 1_000_000
# Also cap the cached token IDs: in writing systems without spaces, one word can span a whole document.
REMEMBERED_IDS = 8_000_000
WORDS_PER_CALL = 256
# Limit shard size, since each shard is sorted by a single task and recomputed if its executor is lost.
MAX_SPLITS_PER_SHARD = 2


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings that control the granularity of input splits and data skipping."""

    stripe_bytes: int = 16 * 1024 * 1024
    row_group_docs: int = 1_000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.row_group_docs,
            "orc.row.index.stride": self.row_group_docs,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


class TextEncoder:
    """Encodes text using any ``tokenizers`` tokenizer file, without adding special tokens."""

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.StringArray) -> RaggedArray:
        return self._encode_each(texts.to_pylist())

    def _encode_each(self, texts: list[str]) -> RaggedArray:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return RaggedArray.of_lengths(
            np.fromiter(chain.from_iterable(ids), np.int32),
            np.fromiter(map(len, ids), np.int64),
        )


class WordEncoder(TextEncoder):
    """A faster ``TextEncoder`` that caches token IDs per word, for tokenizers that split on and discard whitespace."""

    _DIVIDER = "|"

    def __init__(self, tokenizer_path: str):
        super().__init__(tokenizer_path)
        separator_ids = self._encode_each([self._DIVIDER.join(" \t\n\v\f\r ")]).values
        if len(separator_ids) != 6 or len(set(separator_ids)) != 1:
            raise ValueError("this tokenizer keeps white space; use TextEncoder")
        self._divider_id = separator_ids[0]
        self._known_words, self._known_ids = pa.array(
            [], pa.large_binary()
        ), self._encode_words([])

    def encode(self, texts: pa.StringArray) -> RaggedArray:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = pc.dictionary_encode(words.flatten())
        self._make_room()
        cache_indices = self._learn(dict_encoded.dictionary.cast(pa.large_binary()))
        ids_by_word = self._known_ids.take(cache_indices).take(
            dict_encoded.indices.to_numpy()
        )
        return ids_by_word.joined(words.offsets.to_numpy())

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, and return each word's cache index. ``words`` must be distinct."""
        word_indices = (
            pc.index_in(self._known_words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known_words) + np.arange(len(misses))

        new_words = words.take(misses)
        self._known_ids = self._known_ids.followed_by(
            self._encode_words(new_words.to_pylist())
        )
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        return cache_indices

    def _make_room(self) -> None:
        """Evict the newest entries when the cache exceeds its limits, since frequent words tend to be cached first."""
        if (
            len(self._known_words) > REMEMBERED_WORDS
            or len(self._known_ids.values) > REMEMBERED_IDS
        ):
            n_retained = (
                min(
                    REMEMBERED_WORDS,
                    int(np.searchsorted(self._known_ids.offsets, REMEMBERED_IDS)),
                )
                * 7
                // 8
            )
            self._known_words, self._known_ids = self._known_words[
                :n_retained
            ], self._known_ids.head(n_retained)

    def _encode_words(self, words: list[bytes]) -> RaggedArray:
        """Encode words in delimited batches, falling back to per-word encoding if a word yields the separator token."""
        separator = f" {self._DIVIDER} ".encode()
        lines = [
            (separator.join(batch) + separator).decode()
            for batch in batched(words, WORDS_PER_CALL)
        ]
        encoded = self._encode_each(lines)
        ids = [np.empty(0, np.int32)]
        lengths = [np.empty(0, np.int64)]
        for batch, batch_ids in zip(
            batched(words, WORDS_PER_CALL),
            np.split(encoded.values, encoded.offsets[1:-1]),
        ):
            word_ends = np.flatnonzero(batch_ids == self._divider_id)
            if len(word_ends) == len(batch):
                ids_by_word = RaggedArray.of_lengths(
                    np.delete(batch_ids, word_ends), np.diff(word_ends, prepend=-1) - 1
                )
            else:
                ids_by_word = self._encode_each([word.decode() for word in batch])
            ids.append(ids_by_word.values)
            lengths.append(ids_by_word.lengths)
        return RaggedArray.of_lengths(np.concatenate(ids), np.concatenate(lengths))


def write_store(
    docs_df: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each document in full, append ``end_id`` and write a new store. Fails if one exists at ``path``.

    Null or empty text is stored as just ``end_id``. Duplicate rows are preserved, rows with the same ``doc_id`` are
    ordered by text hash, and null IDs sort first. Other columns are dropped. The shard count grows with the corpus,
    so shard size stays bounded.
    """
    spark = docs_df.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        token_offset = 0
        for batch in batches:
            tokens = broadcast_encoder.value.encode(batch["text"])
            terminated = RaggedArray.of_lengths(
                np.insert(tokens.values, tokens.offsets[1:], end_id), tokens.lengths + 1
            )
            yield {
                "doc_id": batch["doc_id"],
                "start_in_shard": token_offset + terminated.offsets[:-1],
                "n_tokens": terminated.lengths,
                "ids": terminated.to_lists(),
            }
            token_offset += len(terminated.values)

    # Sort before tokenizing, since range partitioning evaluates its input an extra time to sample boundaries.
    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
    sort_keys = ["doc_id", xxhash64("text")]
    n_shards = texts_df.rdd.getNumPartitions() // MAX_SPLITS_PER_SHARD
    is_large = n_shards > get_parallelism(spark)
    partitioned_df = (
        texts_df.repartitionByRange(n_shards, *sort_keys)
        if is_large
        else texts_df.repartitionByRange(*sort_keys)
    )
    shards_df = map_partitions(
        partitioned_df.sortWithinPartitions(*sort_keys), encode_shard, SHARD_SCHEMA
    )
    shards_df.withColumn("shard", spark_partition_id()).write.options(
        **layout.options()
    ).orc(f"{path}/shards")

    sizes_df = (
        _read_shards(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    sizes_df.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{path}/starts"
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for every document.

    Filters on ``doc_id`` are pushed down to the ORC reader.
    """
    shard_starts = SizedTable.of(
        spark.read.schema("shard int, shard_start bigint").orc(f"{path}/starts")
    )
    joined_df = lookup_join(_read_shards(spark, path), shard_starts, ["shard"])
    return joined_df.select(
        "doc_id", expr("shard_start + start_in_shard AS start"), "n_tokens", "ids"
    )


def read_documents(
    spark: SparkSession, path: str, doc_ids: Collection[int]
) -> DataFrame:
    """Read documents by ID, using ORC metadata to skip stripes and row groups that cannot match."""
    return read_store(spark, path).filter(col("doc_id").isin(list(doc_ids)))


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{SHARD_SCHEMA}, shard int").orc(f"{path}/shards")
