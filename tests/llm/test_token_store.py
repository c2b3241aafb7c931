"""Tests for the ORC token store on synthetic documents."""

import random
from itertools import accumulate

import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from leafline.llm import token_store
from leafline.llm.tables import (
    BYTE_LEVEL_TOKENIZER,
    WORD_LEVEL_TOKENIZER,
    get_tokenizer_path,
)
from leafline.llm.token_store import (
    OrcLayout,
    TextEncoder,
    WordEncoder,
    read_documents,
    read_store,
    write_store,
)


@pytest.fixture
def settings(spark):
    overridden_keys = []
    yield lambda key, value: (overridden_keys.append(key), spark.conf.set(key, value))
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.mark.parametrize("limit", ["REMEMBERED_WORDS", "REMEMBERED_IDS"])
def test_word_cache_does_not_change_token_ids(monkeypatch, limit):
    monkeypatch.setattr(token_store, limit, 500)
    rng = random.Random(0)
    tokenizer_path = get_tokenizer_path(WORD_LEVEL_TOKENIZER)
    fragments = [*"  \n\v ́\x1cΣİe1'.🙂", "ll", "The", "<|endoftext|>"]
    word_encoder = WordEncoder(tokenizer_path)
    text_encoder = TextEncoder(tokenizer_path)
    for extra in ([], [], ["|"]):
        texts = pa.array(
            [
                "".join(rng.choices(fragments + extra, k=rng.randrange(15)))
                for _ in range(2_000)
            ]
        )[1:]
        assert (
            word_encoder.encode(texts).to_lists()
            == text_encoder.encode(texts).to_lists()
        )


def test_word_encoder_handles_empty_batches_fully_cached_batches_and_oversized_words(
    monkeypatch,
):
    monkeypatch.setattr(token_store, "REMEMBERED_IDS", 100)
    tokenizer_path = get_tokenizer_path(WORD_LEVEL_TOKENIZER)
    word_encoder = WordEncoder(tokenizer_path)
    text_encoder = TextEncoder(tokenizer_path)
    for batch in (
        ["語" * 500],
        [],
        [""],
        ["a b", " "],
        ["b a"],
        ["語" * 500, "a"],
        ["a"],
    ):
        texts = pa.array(batch, pa.string())
        assert (
            word_encoder.encode(texts).to_lists()
            == text_encoder.encode(texts).to_lists()
        )


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(get_tokenizer_path(BYTE_LEVEL_TOKENIZER))


def test_stores_all_edge_case_rows_in_order_and_rejects_overwrite(
    spark, odd_rows, odd_docs, tmp_path, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tokenizer_path = get_tokenizer_path(WORD_LEVEL_TOKENIZER)
    store_path = str(tmp_path / "store")
    write_store(odd_docs, store_path, WordEncoder(tokenizer_path), end_id=1)
    with pytest.raises(AnalysisException):
        write_store(odd_docs, store_path, TextEncoder(tokenizer_path), end_id=2)

    stored_rows = read_store(spark, store_path).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (
            doc.doc_id,
            [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1],
        )
        for doc in odd_rows
    ]
    assert sorted(((row.doc_id, row.ids) for row in stored_rows), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.start for row in stored_rows] == list(
        accumulate((len(row.ids) for row in stored_rows[:-1]), initial=0)
    )

    shard_doc_ids = [
        orc.read_table(shard)["doc_id"].to_pylist()
        for shard in sorted(tmp_path.glob("store/shards/*.orc"))
    ]
    sorted_doc_ids = sorted(
        (doc.doc_id for doc in odd_rows),
        key=lambda doc_id: (doc_id is not None, doc_id or 0),
    )
    assert (
        len(shard_doc_ids) > 1
        and sum(shard_doc_ids, [])
        == [row.doc_id for row in stored_rows]
        == sorted_doc_ids
    )


def test_shard_count_exceeds_shuffle_partitions_for_many_input_splits(spark, tmp_path):
    docs_df = spark.range(0, 2_400, numPartitions=24).selectExpr(
        "2399 - id AS doc_id", "'a b' AS text"
    )
    write_store(
        docs_df,
        str(tmp_path),
        WordEncoder(get_tokenizer_path(WORD_LEVEL_TOKENIZER)),
        end_id=1,
    )
    assert (
        len(list(tmp_path.glob("shards/*.orc")))
        == 24 // token_store.MAX_SPLITS_PER_SHARD
    )
    offsets = read_store(spark, str(tmp_path)).select("doc_id", "start").collect()
    assert sorted(offsets) == [(doc_id, 3 * doc_id) for doc_id in range(2_400)]


def test_stripes_are_read_in_parallel_and_pruned_by_metadata(spark, tmp_path, settings):
    docs_df = spark.range(0, 8_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 512) AS text"
    )
    layout = OrcLayout(stripe_bytes=20_000, bloom_false_positives=0.001)
    write_store(
        docs_df,
        str(tmp_path),
        TextEncoder(get_tokenizer_path(BYTE_LEVEL_TOKENIZER)),
        1,
        layout,
    )
    (shard,) = tmp_path.glob("shards/*.orc")
    assert orc.ORCFile(shard).nstripes == 4

    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.files.maxPartitionBytes", shard.stat().st_size // 8)
    assert (
        read_store(spark, str(tmp_path)).select(spark_partition_id()).distinct().count()
        == 4
    )

    def get_matched_ids_and_rows_scanned(doc_ids):
        result = read_documents(spark, str(tmp_path), doc_ids)
        matched_ids = [row.doc_id for row in result.collect()]
        scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
        return matched_ids, scan.metrics().apply("numOutputRows").value()

    assert get_matched_ids_and_rows_scanned([4_500]) == ([4_500], layout.row_group_docs)
    # Odd-numbered IDs fall within the row groups' min/max ranges, so only the Bloom filters can rule them out.
    assert get_matched_ids_and_rows_scanned([501, 4_501]) == ([], 0)
