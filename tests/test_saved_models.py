"""Test model persistence, handling of unseen and missing values, and per-group trees."""

from statistics import fmean, pstdev

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer

from leafline.datasets import DEMAND_TASK, PAGE_CATEGORY_COLUMN, PAGE_TASK
from leafline.operators.holdout import Holdout
from leafline.operators.reshape import create_small_dataframe
from leafline.plans.fitting import demand_city_trees, page_saved_model_scoring
from leafline.task import Task
from leafline.trees.estimator import TreeEstimator
from leafline.trees.exact import grow_exact_tree
from leafline.trees.grouped import fit_group_trees
from leafline.trees.model import OnUnseen
from leafline.trees.settings import Impurity, TreeSettings
from leafline.trees.tree import Tree
from tests.deliveries import inject_failure
from tests.support import (
    index_by_node_no,
    filter_valid_examples,
    group_rows,
    is_finite,
    trace_decision_path,
    records,
    compute_rmse,
    read_table_records,
)


def test_pipeline_round_trips_and_rejects_unseen_values_by_default(spark, tmp_path):
    schema = "word string, code double, y double"
    estimator = TreeEstimator(
        Task("y", ("code",), ("word",)),
        TreeSettings(Impurity.VARIANCE, 2, max_categories=2),
    )
    lowercase_stage = SQLTransformer(
        statement="SELECT lower(word) AS word, code, y FROM __THIS__"
    )
    Pipeline(stages=[lowercase_stage, estimator]).save(str(tmp_path / "unfitted"))
    train_df = create_small_dataframe(
        spark, [("A", 0.0, 1.0), ("b", 0.0, 2.0), ("b", 5.0, 9.0)], schema
    )
    Pipeline.load(str(tmp_path / "unfitted")).fit(train_df).save(
        str(tmp_path / "fitted")
    )
    model = PipelineModel.load(str(tmp_path / "fitted"))

    def predict(rows, on_unseen=None):
        params = {model.stages[-1].on_unseen: on_unseen} if on_unseen else {}
        return [
            row.prediction
            for row in model.transform(
                create_small_dataframe(spark, rows, schema), params
            ).collect()
        ]

    assert predict([("B", -0.0, None), ("c", None, None)]) == [2.0, None]
    for row, error_pattern in (
        (("c", 0.0, None), "word=c"),
        (("a", 7.0, None), "code=7.0"),
    ):
        with pytest.raises(PySparkException, match=error_pattern):
            predict([row])
        assert (
            predict([row], OnUnseen.SET_ASIDE)
            == [None]
            != predict([row], OnUnseen.SCORE)
        )


def test_rerun_scores_pages_with_saved_model_without_refitting(
    spark, odd_dir, tmp_path
):
    first_run_df = page_saved_model_scoring(spark, odd_dir, str(tmp_path))
    with inject_failure(TreeEstimator, "fit"):
        rerun_df = page_saved_model_scoring(spark, odd_dir, str(tmp_path))
    assert rerun_df.exceptAll(first_run_df).isEmpty()

    rows = records(rerun_df)
    examples = filter_valid_examples(
        read_table_records(odd_dir, "web_pages"), PAGE_TASK
    )
    known_categories = {page[PAGE_CATEGORY_COLUMN] for page in examples}

    def get_expected_status(fetch):
        if fetch[PAGE_CATEGORY_COLUMN] is None or not all(
            is_finite(fetch[name]) for name in PAGE_TASK.numeric
        ):
            return "incomplete"
        return "scored" if fetch[PAGE_CATEGORY_COLUMN] in known_categories else "unseen"

    fetches = {
        (get_expected_status(fetch), fetch["urlid"], fetch["fetch_id"])
        for fetch in read_table_records(odd_dir, "page_feed")
    }
    expected = [*fetches, *(("train", page["urlid"], None) for page in examples)]
    assert sorted(
        (row["status"], row["urlid"], row["fetch_id"]) for row in rows
    ) == sorted(expected)
    rows_by_leaf = group_rows(rows, "leaf")
    assert {(row["status"], row["prediction"]) for row in rows_by_leaf.pop(None)} == {
        ("incomplete", None),
        ("unseen", None),
    }
    for leaf_rows in rows_by_leaf.values():
        train_ids = {row["urlid"] for row in leaf_rows if row["status"] == "train"}
        positive_rate = fmean(
            page["label"] for page in examples if page["urlid"] in train_ids
        )
        assert all(
            (row["probability"], row["prediction"])
            == (pytest.approx(positive_rate), positive_rate > 0.5)
            for row in leaf_rows
        )


def test_each_city_is_scored_by_its_saved_tree(spark, data_dir, tmp_path):
    rows = records(demand_city_trees(spark, data_dir, str(tmp_path)))
    examples = filter_valid_examples(
        read_table_records(data_dir, "hourly_demand"), DEMAND_TASK
    )
    hours = group_rows(examples, "instant")
    nodes_by_city = group_rows(
        records(spark.read.parquet(str(tmp_path / "nodes"))), "city_id"
    )

    assert len(rows) == len(examples)
    for city_id, city_rows in group_rows(rows, "city_id").items():
        nodes = index_by_node_no(nodes_by_city[city_id])
        assert max(nodes) < 2**11 and all(
            row["leaf"] == trace_decision_path(hours[row["instant"]][0], nodes)[-1]
            for row in city_rows
        )
        for leaf_rows in group_rows(city_rows, "leaf").values():
            (prediction,) = {row["prediction"] for row in leaf_rows}
            assert prediction == pytest.approx(
                fmean(row["cnt"] for row in leaf_rows if row["side"] == "train")
            )
        (city_rmse,) = {row["city_rmse"] for row in city_rows}
        assert city_rmse == pytest.approx(
            compute_rmse(
                (row["prediction"], row["cnt"])
                for row in city_rows
                if row["side"] == "test"
            )
        )
    test_rows = group_rows(rows, "side")["test"]
    assert compute_rmse(
        (row["prediction"], row["cnt"]) for row in test_rows
    ) < 0.7 * pstdev(row["cnt"] for row in test_rows)


@pytest.mark.usefixtures("as_if_huge")
def test_group_tree_matches_standalone_fit_on_its_training_rows(spark, tmp_path):
    df = spark.range(400).selectExpr(
        "nullif(id % 4, 3) AS town",
        "double(id % 37) AS x",
        "double(hash(id) % 50) AS y",
        "if(id % 4 = 2 OR id % 5 = 0, 'test', 'train') AS side",
    )
    task = Task("y", ("x",))
    trees = fit_group_trees(Holdout(df), "town", task, 2, 8, str(tmp_path))
    expected_tree = grow_exact_tree(
        df.filter("town = 1 AND side = 'train'"), task, Impurity.VARIANCE, 2, 8
    )
    assert Tree.from_table(trees.nodes.filter("town = 1"), task) == expected_tree
    assert {(row.town, row.leaf_no is None) for row in trees.scored.collect()} == {
        (0, 0),
        (1, 0),
        (2, 1),
        (None, 1),
    }
