"""Test that results are unchanged when tasks fail midway and are retried, as happens on executor loss."""

from leafline.datasets import DEMAND_TASK, DEMAND_LAYOUT
from leafline.operators.holdout import split_at_random
from leafline.operators.lookup import SizedTable
from leafline.operators.numbering import number_chunked_rows
from leafline.plans.files_sql import TYPED_HOURS
from leafline.sinks.record_store import RecordStore
from leafline.sources.tables import demand_examples, read_table
from leafline.trees.settings import Impurity, TreeSettings
from leafline.trees.training import fit_tree
from tests.support import assert_matches_sql


def test_sized_table_counts_each_row_once_on_retry(spark, dying):
    table = SizedTable.of(dying(spark.range(0, 900, 1, 3)))
    assert table.n_rows == table.rows.count() == 900


def test_random_split_is_deterministic_on_retry(spark, dying):
    df = spark.range(0, 900, 1, 3)
    assert sorted(split_at_random(dying(df)).rows.collect()) == sorted(
        split_at_random(df).rows.collect()
    )


def test_row_numbering_is_deterministic_on_retry(spark, dying):
    df = spark.range(0, 900, 1, 3).selectExpr("id", "id DIV 100 AS chunk")
    numbered_df = number_chunked_rows(dying(df), [], "chunk", "no")
    assert sorted((row.id, row.no) for row in numbered_df.collect()) == [
        (i, i) for i in range(900)
    ]


def test_append_writes_each_line_once_on_retry(spark, tiny_dir, tmp_path, dying):
    store = RecordStore(spark, str(tmp_path / "store"), DEMAND_LAYOUT)
    store.append("only", dying(read_table(spark, tiny_dir, "hour_lines")))
    assert_matches_sql(store.records(), TYPED_HOURS, tiny_dir)


def test_fit_tree_is_deterministic_on_retry(spark, tiny_dir, dying):
    examples = demand_examples(spark, tiny_dir)
    settings = TreeSettings(Impurity.VARIANCE, 3, max_categories=24)
    assert fit_tree(dying(examples), DEMAND_TASK, settings) == fit_tree(
        examples, DEMAND_TASK, settings
    )
