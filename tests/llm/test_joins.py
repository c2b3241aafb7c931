"""Test that a table's measured size determines the join strategy without affecting the result."""

import pytest
from pyspark.sql.functions import count, length, xxhash64

from leafline.llm.support import joins
from leafline.llm.support.columns import document_key
from leafline.operators.lookup import SizedTable

EXCEEDED_LIMITS = {
    "BroadcastHashJoin": [],
    "ShuffledHashJoin": ["BROADCAST_BYTES"],
    "SortMergeJoin": ["BROADCAST_BYTES", "HASH_TABLE_BYTES"],
}


@pytest.fixture(params=EXCEEDED_LIMITS)
def expected_join(request, monkeypatch):
    for limit in EXCEEDED_LIMITS[request.param]:
        monkeypatch.setattr(joins, limit, 0)
    return request.param


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_to_documents_annotates_every_matching_row(spark, expected_join):
    docs_df = spark.range(60).selectExpr(
        "id", "nullif(id % 6, 0) AS doc_id", "repeat('a', int(id % 4)) AS text"
    )
    annotations_df = (
        docs_df.filter("text != ''")
        .select(*document_key(), length("text").alias("found"))
        .distinct()
    )
    joined_df = joins.join_to_documents(docs_df, SizedTable.of(annotations_df)).select(
        "id", "found"
    )
    assert expected_join in get_executed_plan(joined_df)
    assert sorted(joined_df.collect()) == [
        (row_id, row_id % 4 or None) for row_id in range(60)
    ]


def test_salted_join_matches_each_row_of_skewed_key_once(
    spark, expected_join, monkeypatch
):
    monkeypatch.setattr(joins, "LANE_ROWS", 10)
    skewed_df = spark.range(300).selectExpr("id", "if(id < 100, 0, id) AS key")
    key_counts = SizedTable.of(skewed_df.groupBy("key").agg(count("*").alias("n_rows")))
    joined_df = joins.salted_join(skewed_df, key_counts, "key", xxhash64("id")).select(
        "id", "n_rows"
    )
    assert expected_join in get_executed_plan(joined_df)
    assert sorted(joined_df.collect()) == [
        (row_id, 100 if row_id < 100 else 1) for row_id in range(300)
    ]
