"""Test phrase search, proximity search and contamination detection against brute force on synthetic text."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leafline.llm.decontamination import detect_contamination, drop_contaminated
from leafline.llm.phrase_index import PhraseIndex
from leafline.llm.postings import pack_gaps, unpack_gaps
from leafline.llm.support.ragged import RaggedArray
from leafline.operators.reshape import create_small_dataframe
from tests.llm.brute_force import benchmark_hits, extract_terms
from tests.llm.corpora import Doc, to_dataframe, collect_in_input_order, generate_text

ITEM_SCHEMA = "item_id string, text string"


def find_earliest_match_end(terms, start, phrase):
    end = start
    for term in phrase:
        if term not in terms[end:]:
            return None
        end = terms.index(term, end) + 1
    return end if terms[start] == phrase[0] else None


@settings(database=None, deadline=None)
@given(st.lists(st.sets(st.integers(0, 2**31), min_size=1).map(sorted)))
def test_gap_encoding_round_trips(lists):
    positions = RaggedArray.of_lengths(
        np.array(sum(lists, []), np.int64), np.array(list(map(len, lists)), np.int64)
    )
    assert unpack_gaps(pack_gaps(positions)).to_lists().to_pylist() == lists


def test_phrase_and_proximity_search_find_all_matches_within_documents(spark, tmp_path):
    rng = random.Random(0)
    docs = [
        Doc(i, " ".join(rng.choices(["a", "B", "c,", "é"], k=rng.randrange(30))))
        for i in range(40)
    ]
    items = [
        (str(i), "-".join(rng.choices("Abcéz", [5, 5, 5, 5, 1], k=1 + i % 6)))
        for i in range(30)
    ]
    PhraseIndex.build(to_dataframe(spark, docs), str(tmp_path / "index"))
    index = PhraseIndex.load(spark, str(tmp_path / "index"))

    for slop in (0, 2):
        expected = [
            (doc.doc_id, item_id, start, end)
            for doc in docs
            for item_id, item_text in items
            for start in range(len(extract_terms(doc.text)))
            if (
                end := find_earliest_match_end(
                    extract_terms(doc.text), start, extract_terms(item_text)
                )
            )
            and end - start <= len(extract_terms(item_text)) + slop
        ]
        matches_df = index.search(
            create_small_dataframe(spark, items, ITEM_SCHEMA), slop=slop
        )
        assert sorted(
            matches_df.select("doc_id", "item_id", "start", "end").collect()
        ) == sorted(expected)


@pytest.mark.usefixtures("either_size")
def test_contamination_matches_brute_force_on_edge_cases(
    spark, odd_rows, odd_docs, tmp_path, either_size
):
    items = [
        ("passage", f"{generate_text(20, 'passage')}! {generate_text(5, 'else')}"),
        *[("short", "DI, da")] * 2,
        ("short", "one"),
        ("periodic", "la " * 30),
        (
            "too short a part",
            f"{generate_text(12, 'original')} {generate_text(9, 'else')}",
        ),
        ("repeated row", generate_text(13, "repeated row")),
        (None, generate_text(30, "no id")),
        ("no words", "?!"),
        ("null", None),
    ]
    result_df = detect_contamination(
        PhraseIndex.build(odd_docs, str(tmp_path / "index")),
        create_small_dataframe(spark, items, ITEM_SCHEMA),
    )
    expected = []
    for doc in odd_rows:
        (matched_positions, matched_ids), n_words = benchmark_hits(
            doc.text, items
        ), len(extract_terms(doc.text))
        expected.append(
            (
                doc.doc_id,
                n_words,
                len(matched_positions),
                sorted(matched_ids - {None}),
                0 < len(matched_positions) >= n_words / 20,
            )
        )
    assert sorted(
        map(tuple, result_df.drop("text_hash").collect()), key=repr
    ) == sorted(expected, key=repr)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item_text = generate_text(13, "item")
    docs_df = to_dataframe(
        spark,
        [
            Doc(None, f"{item_text} {generate_text(247, 0)}"),
            Doc(None, f"{item_text} {generate_text(248, 0)}"),
            Doc(2, None),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, create_small_dataframe(spark, [("only", item_text)], ITEM_SCHEMA)
    )
    assert [row["no"] for row in collect_in_input_order(clean_df)] == [1, 2]
    assert (
        drop_contaminated(
            docs_df, create_small_dataframe(spark, [], ITEM_SCHEMA)
        ).count()
        == 3
    )
