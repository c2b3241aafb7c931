"""Tests for boilerplate removal and quality checks on synthetic documents."""

from collections import Counter

import pytest

from leafline.llm.quality import QualityRules, apply_quality_rules
from tests.llm.brute_force import sliding_windows, split_words
from tests.llm.corpora import Doc, to_dataframe, collect_in_input_order, generate_text


@pytest.mark.usefixtures("either_size")
def test_removes_lines_above_frequency_threshold_and_rejects_depleted_documents(spark):
    long_notice = generate_text(70, "notice")
    cases = [
        # Three variants of the same line exceed the per-host limit by one; another host is unaffected.
        ("a", "Page 1 of 20", 60, True),
        ("a", " PAGE 17, of 3!\r", 60, True),
        ("a", "page 2 of 2", 49, True),
        ("b", "Page 1 of 20", 60, False),
        # A line counts once per document, even if it is repeated.
        *[("b", "again\nagain\nagain", 60, False)] * 2,
        *((host, "All rights reserved", 60, True) for host in "cdefg"),
        *((host, "Some rights reserved", 60, False) for host in "cdef"),
        *((None, long_notice, n_words, True) for n_words in (69, 70, 71)),
        *[("h", "* * *\n", 60, False)] * 6,
    ]
    docs = [
        Doc(doc_id, f"{generate_text(n_words, doc_id)}\n{line}", host)
        for doc_id, (host, line, n_words, _) in enumerate(cases)
    ]
    duplicates = [Doc(100 + i, generate_text(60, "copied")) for i in range(9)]
    result = collect_in_input_order(
        apply_quality_rules(to_dataframe(spark, docs + duplicates), QualityRules(2, 4))
    )

    for doc_id, ((_, line, n_words, is_boilerplate), row) in enumerate(
        zip(cases, result)
    ):
        assert (row["removed_lines"], row["kept_text"]) == (
            ([1], generate_text(n_words, doc_id))
            if is_boilerplate
            else ([], row["text"])
        )
        assert row["depleted"] == (not row["kept"]) == (n_words in (49, 69))
        assert not row["base_failed"]
    assert all(
        row["kept"] and row["kept_text"] == row["text"] for row in result[len(docs) :]
    )


def test_edge_case_row_metrics_are_computed_on_original_text(odd_rows, odd_docs):
    result = collect_in_input_order(
        apply_quality_rules(odd_docs.withColumn("n_words", odd_docs.source))
    )
    for doc, row in zip(odd_rows, result, strict=True):
        words, lines = split_words(doc.text), (doc.text or "").split("\n")
        counts = Counter(trigrams := sliding_windows(words, 3))
        repeated_positions = {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
        assert (row["doc_id"], row["n_words"], row["word_chars"]) == (
            doc.doc_id,
            len(words),
            len("".join(words)),
        )
        assert row["n_dup_lines"] == sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        )
        assert row["n_repeat_words"] == len(repeated_positions)
        assert (
            row["base_failed"]
            == (not row["kept"])
            == (len(words) < 50 or 2 * len(repeated_positions) > len(words))
        )
