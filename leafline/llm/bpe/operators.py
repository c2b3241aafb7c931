"""DataFrame operators for BPE encoding, decoding and token counting.

Rows are processed independently during the scan, with no shuffle, so duplicate rows and null IDs need no special
handling. Null text is treated as empty, invalid UTF-8 is replaced with U+FFFD, and special token strings map to
their token IDs. The vocabulary is broadcast; its size depends only on the tokenizer file.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from leafline.llm.bpe.lockstep import count_merged_tokens
from leafline.llm.bpe.segment_tree import merge_with_segment_trees
from leafline.llm.bpe.vocabulary import Vocabulary
from leafline.llm.support.ragged import (
    split_by_size_budget,
    to_little_endian_bytes,
    lengths_to_offsets,
)
from leafline.llm.support.tasks import Columns, with_arrow_columns

IDS_PER_BATCH = 2**16


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``ids`` column with the token IDs of the full ``text``. Null or empty text yields an empty array."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def process_batch(texts: pa.Array) -> Columns:
        return {"ids": encode_batch(texts, broadcast_vocab.value)}

    return with_arrow_columns(
        docs, process_batch, "ids array<int>", make_valid_utf8("text")
    )


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, including special tokens.

    Null arrays, null IDs and unknown IDs decode to empty strings. Truncated UTF-8 sequences become U+FFFD.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def process_batch(ids: pa.Array) -> Columns:
        return {"decoded": decode_batch(ids, broadcast_vocab.value)}

    return with_arrow_columns(docs, process_batch, "decoded string", "ids")


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Encode and decode in a single pass. If ``packed``, serialize the IDs as little-endian 32-bit integers."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def process_batch(texts: pa.Array) -> Columns:
        ids = encode_batch(texts, broadcast_vocab.value)
        return {
            "ids": to_little_endian_bytes(ids) if packed else ids,
            "decoded": decode_batch(ids, broadcast_vocab.value),
        }

    schema = f"ids {'binary' if packed else 'array<int>'}, decoded string"
    return with_arrow_columns(docs, process_batch, schema, make_valid_utf8("text"))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``n_tokens`` column with the number of IDs ``encode`` would produce (0 for null or empty text)."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def process_batch(texts: pa.Array) -> Columns:
        return {"n_tokens": count_tokens_batch(texts, broadcast_vocab.value)}

    return with_arrow_columns(
        docs, process_batch, "n_tokens bigint", make_valid_utf8("text")
    )


def encode_batch(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    pre_tokens, indices_by_text = vocabulary.pre_tokenizer.split(texts)
    return (
        merge_with_segment_trees(pre_tokens, vocabulary)
        .take(indices_by_text.values)
        .joined(indices_by_text.offsets)
        .to_lists()
    )


def decode_batch(ids: pa.ListArray, vocabulary: Vocabulary) -> list[str]:
    texts, lengths, unknown_id = (
        [],
        ids.value_lengths().fill_null(0).to_numpy(),
        len(vocabulary.spellings) - 1,
    )
    for block in split_by_size_budget(lengths, IDS_PER_BATCH):
        flat_ids = ids[block].flatten().fill_null(-1).to_numpy()
        token_bytes = vocabulary.spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        texts += (
            token_bytes.joined(lengths_to_offsets(lengths[block]))
            .to_binary()
            .to_pylist()
        )
    return [text.decode(errors="replace") for text in texts]


def count_tokens_batch(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    pre_tokens, indices_by_text = vocabulary.pre_tokenizer.split(texts)
    return np.diff(
        lengths_to_offsets(
            count_merged_tokens(pre_tokens, vocabulary)[indices_by_text.values]
        )[indices_by_text.offsets]
    )
