"""Test both BPE merge implementations against the tokenizers library on synthetic text."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leafline.llm.bpe import Vocabulary, count_tokens, decode, encode
from leafline.llm.bpe.operators import count_tokens_batch, decode_batch, encode_batch
from leafline.llm.tables import (
    BYTE_LEVEL_TOKENIZER,
    WORD_LEVEL_TOKENIZER,
    get_tokenizer_path,
)
from tests.llm.corpora import collect_in_input_order

TEXT_FRAGMENTS = [
    *"'stdml \n\t1!é語🙂 \u0085 \x1c\x00",
    "re",
    "ve",
    "  ",
    "aaa",
    "<|endoftext|>",
    "<|",
    "|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(get_tokenizer_path(BYTE_LEVEL_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL_TOKENIZER))


def assert_matches_library(texts, vocabulary, reference_tokenizer):
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    token_ids = encode_batch(pa.array(texts, pa.string()), vocabulary)
    assert token_ids.to_pylist() == expected
    assert count_tokens_batch(
        pa.array(texts, pa.string()), vocabulary
    ).tolist() == list(map(len, expected))
    assert decode_batch(token_ids, vocabulary) == texts


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
        ).map("".join),
        max_size=6,
    )
)
def test_encode_count_and_decode_match_library(vocabulary, library, texts):
    assert_matches_library(texts, vocabulary, library)


def test_contraction_and_whitespace_combinations_match_library(vocabulary, library):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert_matches_library(texts, vocabulary, library)


def test_character_classes_match_library_across_unicode_planes(vocabulary, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000, 7),
        *range(0x34000, 0x110000, 997),
    ]
    assert_matches_library(
        [f"a{chr(code_point)}1{chr(code_point)}'s" for code_point in code_points],
        vocabulary,
        library,
    )


def test_very_long_pre_tokens(vocabulary, library):
    letters = "".join(random.Random(0).choices("etaoinshr", k=5_000))
    assert_matches_library(
        [letters, "a" * 4_097, "=" * 3_001, " " * 2_000 + "x", "0" * 1_023],
        vocabulary,
        library,
    )
    assert_matches_library(
        ["x" * 100_000, *("ab" * n_repeats for n_repeats in range(130, 250))],
        vocabulary,
        library,
    )


def test_shuffled_merge_ranks_match_library():
    spec = json.loads(Path(get_tokenizer_path(BYTE_LEVEL_TOKENIZER)).read_bytes())
    random.Random(0).shuffle(spec["model"]["merges"])
    shuffled_vocabulary = Vocabulary(spec)
    assert not shuffled_vocabulary.ranks_only_rise
    texts = [
        "the theme of these theses",
        "=" * 37,
        "0" * 23,
        "aaaaaaaaa ........... ininining",
    ]
    assert_matches_library(
        texts, shuffled_vocabulary, Tokenizer.from_str(json.dumps(spec))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(94, 255) | st.integers(0, 60_000), max_size=12))
def test_decoding_arbitrary_ids_matches_library(vocabulary, library, ids):
    expected = library.decode(ids, skip_special_tokens=False)
    assert decode_batch(
        pa.array([None, [*ids, None, -1]], pa.list_(pa.int32())), vocabulary
    ) == ["", expected]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(get_tokenizer_path(WORD_LEVEL_TOKENIZER))


def test_edge_case_rows_round_trip_and_preserve_columns(
    odd_rows, odd_docs, vocabulary, library
):
    colliding_df = odd_docs.withColumn("ids", odd_docs.source)
    result = collect_in_input_order(
        count_tokens(decode(encode(colliding_df, vocabulary), vocabulary), vocabulary)
    )
    for doc, row in zip(odd_rows, result, strict=True):
        expected_ids = library.encode(doc.text or "").ids
        assert (row["doc_id"], row["ids"], row["n_tokens"]) == (
            doc.doc_id,
            expected_ids,
            len(expected_ids),
        )
        assert row["decoded"] == (doc.text or "")


def test_invalid_utf8_bytes_become_replacement_characters(spark, vocabulary):
    # Intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT string(x'61ff62') AS text")
    assert decode(encode(docs_df, vocabulary), vocabulary).select(
        "decoded"
    ).first() == ("a�b",)
