"""Test approximate queries against exactly computed values."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from leafline.datasets import DEMAND_TASK, PAGE_TASK
from leafline.plans.evaluation import demand_error_quantiles
from leafline.plans.training_data import (
    page_bin_thresholds,
    page_distinct_estimates,
    page_measure_roc_estimate,
)
from leafline.sources.tables import table_path
from tests.support import (
    index_by_node_no,
    filter_valid_examples,
    group_rows,
    is_finite,
    trace_decision_path,
    records,
    read_table_records,
)


@pytest.fixture(params=["odd", "large"])
def folder(request, odd_dir, data_root):
    """Return the edge-case data directory, or one with enough rows to make the sketches lossy."""
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def read_page_column(folder, name):
    return pq.read_table(table_path(folder, "web_pages"), columns=[name])[
        name
    ].to_numpy()


def assert_is_quantile(estimate, sorted_values, quantile, tolerance):
    n_below, n_at_or_below = (
        np.searchsorted(sorted_values, estimate, side) for side in ("left", "right")
    )
    assert n_below < n_at_or_below
    assert n_below <= (quantile + tolerance) * len(sorted_values)
    assert n_at_or_below >= (quantile - tolerance) * len(sorted_values)


def test_bin_thresholds_are_within_rank_tolerance(spark, folder):
    thresholds = group_rows(
        records(page_bin_thresholds(spark, folder)),
        lambda row: (row["measure"], row["max_bins"]),
    )
    assert thresholds.keys() == {
        (feature, n_bins) for feature in PAGE_TASK.numeric for n_bins in (14, 200)
    }
    for (feature, n_bins), rows in thresholds.items():
        values = read_page_column(folder, feature)
        sorted_values = np.sort(values[np.isfinite(values)])
        rows.sort(key=lambda row: row["cut_no"])
        assert [row["cut_no"] for row in rows] == list(range(1, n_bins))
        assert np.all(np.diff([row["threshold"] for row in rows]) >= 0)
        for row in rows:
            assert row["n_values"] == len(sorted_values)
            assert_is_quantile(
                row["threshold"], sorted_values, row["cut_no"] / n_bins, 0.001
            )


def test_distinct_estimates_are_within_five_percent(spark, folder):
    pages = read_table_records(folder, "web_pages")
    estimates = records(page_distinct_estimates(spark, folder))
    assert sorted(row["column_name"] for row in estimates) == sorted(
        pages[0].keys() - {"boilerplate"}
    )
    for row in estimates:
        raw_values = [page[row["column_name"]] for page in pages]
        values = [
            value for value in raw_values if isinstance(value, str) or is_finite(value)
        ]
        assert row["n_values"] == len(values)
        assert (
            abs(row["distinct_estimate"] - len(set(values)))
            <= 0.05 * len(set(values)) + 1
        )
        assert row["looks_categorical"] == (row["distinct_estimate"] <= 24)


def test_estimated_roc_points_are_close_to_exact_curve(spark, folder):
    labels = read_page_column(folder, "label")
    curves = group_rows(records(page_measure_roc_estimate(spark, folder)), "measure")
    assert curves.keys() == set(PAGE_TASK.numeric)
    for feature, points in curves.items():
        values = read_page_column(folder, feature)
        thresholds = np.unique(values[np.isfinite(values)])[::-1]
        scores_by_label = (
            np.sort(values[np.isfinite(values) & (labels == label)]) for label in (0, 1)
        )
        fpr, tpr = (
            np.r_[0, 1 - np.searchsorted(scores, thresholds) / len(scores)]
            for scores in scores_by_label
        )

        points.sort(key=lambda point: point["fpr_percent"])
        x, y = np.array(
            [(point["fpr_percent"] / 100, point["tpr"]) for point in points]
        ).T
        assert [point["fpr_percent"] for point in points] == list(range(1, 100))
        assert np.all(np.diff(np.r_[0, y, 1]) >= 0)
        # On a non-decreasing curve, the nearest point (by Chebyshev distance) has the same coordinate sum.
        assert np.abs(np.interp(x + y, fpr + tpr, fpr) - x).max() <= 0.002


def test_error_quantiles_are_within_rank_tolerance(spark, folder):
    nodes = index_by_node_no(
        group_rows(read_table_records(folder, "demand_trees"), "tree_name")["current"]
    )
    hours_by_city = group_rows(
        filter_valid_examples(read_table_records(folder, "hourly_demand"), DEMAND_TASK),
        "city_id",
    )
    estimates = records(demand_error_quantiles(spark, folder))
    assert sorted(row["city_id"] for row in estimates) == sorted(hours_by_city)
    for row in estimates:
        hours = hours_by_city[row["city_id"]]
        errors = sorted(
            abs(nodes[trace_decision_path(hour, nodes)[-1]]["mean_cnt"] - hour["cnt"])
            for hour in hours
        )
        assert row["n_rows"] == len(errors)
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert_is_quantile(row[name], errors, quantile, 0.002)


def test_empty_tables_produce_no_estimates(spark, empty_dir):
    for query in (
        page_bin_thresholds,
        page_measure_roc_estimate,
        demand_error_quantiles,
    ):
        assert query(spark, empty_dir).collect() == []
    counts = records(page_distinct_estimates(spark, empty_dir).drop("column_name"))
    assert (
        counts
        == [{"n_values": 0, "distinct_estimate": 0, "looks_categorical": True}] * 26
    )
