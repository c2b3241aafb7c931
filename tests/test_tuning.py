"""Tests that check grid search, cross-validation and backtests against brute force and independently fitted trees."""

import re
from collections import Counter
from datetime import date
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leafline.datasets import DEMAND_TASK, PAGE_TASK
from leafline.jobs.presets import DEMAND_TREE
from leafline.operators.holdout import split_by_key
from leafline.operators.reshape import create_small_dataframe
from leafline.plans import tuning
from leafline.sources.tables import SCHEMAS, demand_examples, page_examples, table_path
from leafline.trees.model import TreeModel
from leafline.trees.settings import Impurity, TreeSettings
from leafline.trees.training import fit_tree
from tests.support import (
    compute_auc,
    index_by_node_no,
    filter_valid_examples,
    group_rows,
    md5_bucket,
    trace_decision_path,
    records,
    compute_rmse,
    split_train_test_rows,
    read_table_records,
)


def predict_in_python(spark, model, rows):
    """Return (prediction, label) for each row by traversing the model's node table in Python."""
    tree = model.tree
    nodes = index_by_node_no(records(tree.to_table(spark)))
    return [
        (
            tree.nodes[trace_decision_path(row, nodes)[-1]].prediction,
            row[tree.task.label],
        )
        for row in rows
    ]


def baseline_rmse(train, test):
    mean = fmean(row["cnt"] for row in train)
    return compute_rmse((mean, row["cnt"]) for row in test)


def quarter_of(hour):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", hour["dteday"] or ""):
        return None
    try:
        day = date.fromisoformat(hour["dteday"])
    except ValueError:
        return None
    return date(day.year, day.month - (day.month - 1) % 3, 1)


def test_demand_search_evaluates_full_grid_and_saves_best_model(
    spark, data_dir, tmp_path
):
    result = records(
        tuning.demand_parameter_search(spark, data_dir, str(tmp_path / "best"))
    )
    trials = {(row["max_depth"], row["max_bins"]): row for row in result}
    train, test = split_train_test_rows(
        filter_valid_examples(
            read_table_records(data_dir, "hourly_demand"), DEMAND_TASK
        ),
        "instant",
    )

    assert list(trials) == [
        (depth, bins) for depth in (5, 10, 15) for bins in (14, 100)
    ]
    assert {(row["n_train"], row["n_test"]) for row in result} == {
        (len(train), len(test))
    }
    for bins in (14, 100):
        assert (
            trials[5, bins]["train_rmse"]
            > trials[10, bins]["train_rmse"]
            > trials[15, bins]["train_rmse"]
        )
    best_trial = min(result, key=lambda row: row["test_rmse"])
    assert [row for row in result if row["is_best"]] == [best_trial]

    train_df = split_by_key(demand_examples(spark, data_dir), "instant").train
    reference_model = fit_tree(
        train_df, DEMAND_TASK, TreeSettings(Impurity.VARIANCE, 5, 14)
    )
    for trial, model in (
        (best_trial, TreeModel.load(spark, str(tmp_path / "best"))),
        (trials[5, 14], reference_model),
    ):
        assert trial["train_rmse"] == pytest.approx(
            compute_rmse(predict_in_python(spark, model, train))
        )
        assert trial["test_rmse"] == pytest.approx(
            compute_rmse(predict_in_python(spark, model, test))
        )


def test_page_search_evaluates_full_grid_and_saves_best_model(
    spark, data_dir, tmp_path
):
    result = records(
        tuning.page_parameter_search(spark, data_dir, str(tmp_path / "best"))
    )
    trials = {
        (row["impurity"], row["max_depth"], row["max_bins"]): row for row in result
    }
    train, test = split_train_test_rows(
        filter_valid_examples(read_table_records(data_dir, "web_pages"), PAGE_TASK),
        "urlid",
    )

    assert len(trials) == 8
    assert list(trials) == sorted(trials)
    assert all(row["n_train"] == len(train) and row["auc"] > 0.62 for row in result)
    best_trial = max(result, key=lambda row: row["auc"])
    assert [row for row in result if row["is_best"]] == [best_trial]

    train_df = split_by_key(page_examples(spark, data_dir), "urlid").train
    reference_model = fit_tree(train_df, PAGE_TASK, TreeSettings(Impurity.GINI, 5, 14))
    for trial, model in (
        (best_trial, TreeModel.load(spark, str(tmp_path / "best"))),
        (trials["gini", 5, 14], reference_model),
    ):
        predictions_and_labels = predict_in_python(spark, model, test)
        confusion_matrix = Counter(predictions_and_labels)
        assert confusion_matrix == {
            (1, 1): trial["tp"],
            (1, 0): trial["fp"],
            (0, 0): trial["tn"],
            (0, 1): trial["fn"],
        }
        assert trial["auc"] == pytest.approx(compute_auc(predictions_and_labels))


def test_demand_styles_share_train_test_split_and_beat_mean_baseline(spark, data_dir):
    result = records(tuning.demand_style_comparison(spark, data_dir))
    train, test = split_train_test_rows(
        filter_valid_examples(
            read_table_records(data_dir, "hourly_demand"), DEMAND_TASK
        ),
        "instant",
    )
    cardinalities = [len({row[name] for row in train}) for name in DEMAND_TASK.numeric]

    assert [row["max_categories"] for row in result] == [0, 20, 24]
    assert len({row["rmse"] for row in result}) == 3
    for row in result:
        assert row["n_categorical"] == sum(
            n <= row["max_categories"] for n in cardinalities
        )
        assert (row["n_train"], row["n_test"]) == (len(train), len(test))
        assert row["baseline_rmse"] == pytest.approx(baseline_rmse(train, test))
        assert row["rmse"] < row["baseline_rmse"] / 2


def test_page_styles_count_all_pages_and_report_three_auc_metrics(spark, odd_dir):
    trees = group_rows(
        records(tuning.page_style_comparison(spark, odd_dir)), "impurity"
    )
    pages_by_split = dict(
        zip(
            ("train", "test"),
            split_train_test_rows(
                filter_valid_examples(
                    read_table_records(odd_dir, "web_pages"), PAGE_TASK
                ),
                "urlid",
            ),
        )
    )
    score_fns = {
        "auc_hard": lambda leaf: leaf["train_pos"] > leaf["train_neg"],
        "auc_raw": lambda leaf: leaf["train_pos"],
        "auc_probability": lambda leaf: leaf["train_pos"]
        / (leaf["train_neg"] + leaf["train_pos"]),
    }
    assert trees.keys() == {"entropy", "gini"}
    for leaves in trees.values():
        for split_name, pages in pages_by_split.items():
            class_counts = [
                sum(leaf[f"{split_name}_{name}"] for leaf in leaves)
                for name in ("neg", "pos")
            ]
            assert class_counts == [
                sum(page["label"] == label for page in pages) for label in (0, 1)
            ]
        test_examples = [
            (leaf, label)
            for leaf in leaves
            for label in [0] * leaf["test_neg"] + [1] * leaf["test_pos"]
        ]
        for name, score_fn in score_fns.items():
            (auc,) = {leaf[name] for leaf in leaves}
            assert auc == pytest.approx(
                compute_auc((score_fn(leaf), label) for leaf, label in test_examples)
            )


def test_cross_validation_does_not_leak_held_out_labels(spark, data_dir, tmp_path):
    pages = read_table_records(data_dir, "web_pages")
    result = records(tuning.page_cross_validation(spark, data_dir))

    expected = [
        (page["urlid"], md5_bucket(page["urlid"], 5), page["label"])
        for page in filter_valid_examples(pages, PAGE_TASK)
    ]
    assert sorted(
        (row["urlid"], row["fold"], row["label"]) for row in result
    ) == sorted(expected)
    assert all(row["prediction"] == (row["probability"] > 0.5) for row in result)
    for fold_rows in group_rows(result, "fold").values():
        (auc,) = {row["fold_auc"] for row in fold_rows}
        assert auc == pytest.approx(
            compute_auc((row["prediction"], row["label"]) for row in fold_rows)
        )
        assert 0.62 < auc < 0.9

    for page in filter_valid_examples(pages, PAGE_TASK):
        if md5_bucket(page["urlid"], 5) == 0:
            page["label"] = 1 - page["label"]
    schema = pq.read_schema(table_path(data_dir, "web_pages"))
    pq.write_table(
        pa.Table.from_pylist(pages, schema), table_path(str(tmp_path), "web_pages")
    )
    flipped_result = records(tuning.page_cross_validation(spark, str(tmp_path)))
    original_probabilities = {
        row["urlid"]: row["probability"] for row in result if row["fold"] == 0
    }
    assert {
        row["urlid"]: row["probability"] for row in flipped_result if row["fold"] == 0
    } == original_probabilities


def test_backtest_trains_only_on_earlier_quarters(spark, odd_dir):
    rows_by_quarter = group_rows(
        filter_valid_examples(
            read_table_records(odd_dir, "hourly_demand"), DEMAND_TASK
        ),
        quarter_of,
    )
    quarter_starts = sorted(rows_by_quarter.keys() - {None})
    result = sorted(
        records(tuning.demand_quarterly_backtest(spark, odd_dir)),
        key=lambda row: row["quarter_start"],
    )

    assert [row["quarter_start"] for row in result] == quarter_starts[1:]
    for i, row in enumerate(result, start=1):
        train, test = [
            hour for start in quarter_starts[:i] for hour in rows_by_quarter[start]
        ], rows_by_quarter[quarter_starts[i]]
        assert (row["n_train"], row["n_test"]) == (len(train), len(test))
        assert row["baseline_rmse"] == pytest.approx(baseline_rmse(train, test))
        if i in (1, 5):
            train_df = create_small_dataframe(
                spark, (hour.values() for hour in train), SCHEMAS["hourly_demand"]
            )
            model = fit_tree(train_df, DEMAND_TASK, DEMAND_TREE)
            assert row["rmse"] == pytest.approx(
                compute_rmse(predict_in_python(spark, model, test))
            )
