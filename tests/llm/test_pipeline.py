"""Tests for the pipeline stages on a synthetic corpus with known edge cases."""

import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from leafline.llm.tables import BYTE_LEVEL_TOKENIZER, get_tokenizer_path
from leafline.operators.reshape import create_small_dataframe
from leafline.sources.tables import table_path
from tests.llm.corpora import Doc, to_dataframe, collect_in_input_order, generate_text

BENCHMARK_ITEM = generate_text(20, "item")


@pytest.fixture
def folder(spark, tmp_path):
    create_small_dataframe(
        spark, [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(table_path(tmp_path, "benchmark"))
    return str(tmp_path)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, folder):
    passage = f" {generate_text(60, 'passage')} "
    original = generate_text(2_000, "original")
    expected_texts = {
        **{doc_id: generate_text(60, doc_id) for doc_id in range(12)},
        20: original,
        30: f"{generate_text(30, 30)}1" + f"2{generate_text(30, -30)}",
        31: f"{generate_text(30, 31)}3" + f"4{generate_text(30, -31)}",
    }
    docs = [
        *(
            Doc(doc_id, f"{expected_texts[doc_id]}\nAccept all cookies")
            for doc_id in range(12)
        ),
        Doc(12, "too short"),
        Doc(20, original),
        Doc(21, original),
        Doc(22, f"{original} more"),
        Doc(30, expected_texts[30].replace("12", f"1{passage}2")),
        Doc(31, expected_texts[31].replace("34", f"3{passage}4")),
        Doc(32, passage),
        Doc(40, f"{generate_text(50, 40)} {BENCHMARK_ITEM}"),
    ]
    to_dataframe(spark, docs).write.parquet(table_path(folder, "documents"))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    expected = [
        (doc_id, ids, len(ids), True)
        for doc_id, text in expected_texts.items()
        for ids in [tokenizer.encode(text).ids]
    ]
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == expected


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_input_columns(
    spark, odd_rows, odd_docs, folder, name, apply
):
    extra_columns = dict.fromkeys(
        ["kept", "kept_text", "n_removed", "fingerprint", "stays", "ids"], lit("own")
    )
    docs_df = odd_docs.withColumns(
        extra_columns | {"n_chars": length("text").cast("bigint")}
    )
    result = apply(spark, docs_df, folder)
    if name == "bpe_encoding":
        assert result.filter("decodes_exactly").count() == len(odd_rows)
        return

    rows = collect_in_input_order(result)
    assert result.dtypes == docs_df.dtypes
    assert all(row[column] == "own" for row in rows for column in extra_columns)
    assert all(
        row["n_chars"] == (row["text"] and len(row["text"])) or row["text"] == ""
        for row in rows
    )
    assert {generate_text(80, f"clean {i}") for i in range(5)} | {
        generate_text(70, "no id")
    } <= {row["text"] for row in rows}
    assert any(not row["text"] or row["text"].isspace() for row in rows) == (
        name != "quality_rules"
    )
