"""Test model quality on the largest tables against fixed thresholds and Spark ML reference models."""

from statistics import fmean

import pytest
from pyspark.sql.functions import col, trunc

from leafline.functions.values import to_iso_date
from leafline.operators.holdout import split_by_key
from leafline.plans import fitting, tuning
from leafline.sources.tables import demand_examples, page_examples
from tests.stock import compute_mllib_class_auc, compute_mllib_rmse
from tests.support import index_by_node_no, group_rows, records


@pytest.fixture(scope="module")
def hours(spark, large_dir):
    return split_by_key(demand_examples(spark, large_dir), "instant")


def test_page_styles_and_retrained_tree_meet_quality_threshold(spark, large_dir):
    assert all(
        leaf["auc_hard"] > 0.74
        for leaf in records(tuning.page_style_comparison(spark, large_dir))
    )
    test_rows = records(
        fitting.page_retrain_with_verdicts(spark, large_dir).filter("side = 'test'")
    )
    assert fmean(row["new_prediction"] == row["label"] for row in test_rows) > 0.74


def test_root_split_is_near_optimal(spark, large_dir):
    nodes = index_by_node_no(records(fitting.demand_tree_fit(spark, large_dir)))
    gain = sum(
        nodes[child]["n_rows"] * (nodes[child]["mean_cnt"] - nodes[1]["mean_cnt"]) ** 2
        for child in (2, 3)
    )
    split_queries = fitting.demand_best_splits, fitting.demand_best_category_splits
    best_gain = max(
        row["gain"]
        for query in split_queries
        for row in records(query(spark, large_dir))
    )
    assert gain / nodes[1]["n_rows"] >= 0.9 * best_gain


def test_demand_parameter_search_matches_spark_ml(spark, large_dir, hours):
    result = records(tuning.demand_parameter_search(spark, large_dir))
    trials = group_rows(result, lambda row: (row["max_depth"], row["max_bins"]))
    for params in ((5, 14), (10, 100)):
        assert trials[params][0]["test_rmse"] == pytest.approx(
            compute_mllib_rmse(hours.train, hours.test, *params), rel=0.1
        )


def test_demand_styles_match_spark_ml(spark, large_dir, hours):
    for row in records(tuning.demand_style_comparison(spark, large_dir)):
        mllib_rmse = compute_mllib_rmse(
            hours.train, hours.test, 10, 100, row["max_categories"]
        )
        assert row["rmse"] == pytest.approx(mllib_rmse, rel=0.1)
        assert row["rmse"] < row["baseline_rmse"] / 2


def test_page_parameter_search_matches_spark_ml(spark, large_dir):
    pages = split_by_key(page_examples(spark, large_dir), "urlid")
    for row in records(tuning.page_parameter_search(spark, large_dir))[::3]:
        mllib_auc = compute_mllib_class_auc(
            pages.train, pages.test, row["impurity"], row["max_depth"], row["max_bins"]
        )
        assert row["auc"] == pytest.approx(mllib_auc, abs=0.03)


def test_backtest_beats_baseline_and_matches_spark_ml(spark, large_dir, hours):
    quarters = records(
        tuning.demand_quarterly_backtest(spark, large_dir).orderBy("quarter_start")
    )
    assert len(quarters) > 3 and all(
        row["rmse"] < 0.6 * row["baseline_rmse"] for row in quarters[3:]
    )
    quarter = trunc(to_iso_date(col("dteday")), "quarter")
    start = quarters[3]["quarter_start"]
    mllib_rmse = compute_mllib_rmse(
        hours.rows.filter(quarter < start), hours.rows.filter(quarter == start), 10, 100
    )
    assert quarters[3]["rmse"] == pytest.approx(mllib_rmse, rel=0.1)
