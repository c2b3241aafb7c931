"""Check repeated passage removal against brute force on synthetic documents."""

import random

import pytest

from leafline.llm.substrings import remove_repeats
from tests.llm.brute_force import split_words, duplicate_word_positions
from tests.llm.corpora import Doc, to_dataframe, collect_in_input_order, generate_text


def assert_matches_brute_force(docs, result, width):
    for doc, removed_positions, row in zip(
        docs, duplicate_word_positions(docs, width), result, strict=True
    ):
        words = split_words(doc.text)
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert split_words(row["kept_text"]) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert removed_positions or row["kept_text"] == (doc.text or "")
        for start, end, source_id, source_start in map(dict.values, row["repeats"]):
            sources = [
                split_words(other.text)[source_start:]
                for other in docs
                if other.doc_id == source_id
            ]
            assert source_id < doc.doc_id and words[start:end] in [
                source[: end - start] for source in sources
            ]


@pytest.mark.usefixtures("either_size")
def test_edge_case_rows_match_brute_force(odd_rows, odd_docs):
    result = collect_in_input_order(
        remove_repeats(odd_docs.withColumn("repeats", odd_docs.source))
    )
    assert_matches_brute_force(odd_rows, result, 50)


@pytest.mark.parametrize("width", [9, 12])
def test_blocks_repeated_in_many_contexts_match_brute_force(spark, width):
    rng = random.Random(width)
    docs = [
        Doc(doc_id, " ".join(rng.choices("ab", k=rng.randrange(40))))
        for doc_id in range(150)
    ]
    assert_matches_brute_force(
        docs,
        collect_in_input_order(remove_repeats(to_dataframe(spark, docs), width)),
        width,
    )


def test_deduplicates_shared_and_periodic_passages_across_batches(spark):
    docs = [
        Doc(
            i,
            f"{generate_text(i % 30, i)} {generate_text(60, 'shared')} {'to and fro ' * (i % 40)}",
        )
        for i in range(200)
    ]
    result = remove_repeats(to_dataframe(spark, docs).repartition(5, "doc_id"))
    assert_matches_brute_force(docs, collect_in_input_order(result), 50)
