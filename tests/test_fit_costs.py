"""Test the read and shuffle costs of training, and that optimized code paths produce identical trees."""

from dataclasses import replace

import pytest

from leafline.datasets import DEMAND_TASK, PAGE_TASK
from leafline.jobs.presets import (
    CATEGORICAL_DEMAND_TREE,
    DEMAND_TREE,
    ENTROPY_PAGE_TREE,
    GINI_PAGE_TREE,
)
from leafline.operators import lookup
from leafline.operators.holdout import split_by_key
from leafline.operators.reshape import create_small_dataframe
from leafline.plans import fitting, tuning
from leafline.sinks.keyed_table import KeyedTable
from leafline.sources.tables import demand_examples, page_examples, read_table
from leafline.streaming.refit import DemandTrainer, ModelRegistry
from leafline.trees import grouped, histograms, training
from leafline.trees.settings import Learner
from leafline.trees.training import fit_tree
from tests.costs import measured

UNPACKED_ROW_BYTES = 8 * len(DEMAND_TASK.columns)


def measure_max_read_per_row(spark, query, data_dir):
    """Return the largest task read in bytes, divided by the number of demand examples.

    The table is a single input split, so one task reads every row unless the query repartitions it.
    """
    with measured(spark) as costs:
        query(spark, data_dir).collect()
    return costs.largest_read_bytes / demand_examples(spark, data_dir).count()


def test_small_groups_are_shuffled_once_regardless_of_tree_depth(
    spark, tiny_dir, tmp_path
):
    holdout = split_by_key(demand_examples(spark, tiny_dir), "instant")
    with measured(spark) as costs:
        grouped.fit_group_trees(holdout, "city_id", DEMAND_TASK, 5, 100, str(tmp_path))
    assert 0 < costs.shuffled_rows < 1.1 * holdout.rows.count()


def test_single_task_and_distributed_group_fits_match(
    spark, odd_dir, tmp_path, monkeypatch
):
    holdout = split_by_key(demand_examples(spark, odd_dir), "instant")
    max_group_size = max(
        city["count"] for city in holdout.rows.groupBy("city_id").count().collect()
    )

    def fit_and_collect(max_rows):
        monkeypatch.setattr(grouped, "MAX_GATHERED_ROWS", max_rows)
        trees = grouped.fit_group_trees(
            holdout, "city_id", DEMAND_TASK, 5, 20, str(tmp_path / str(max_rows))
        )
        return [sorted(map(repr, table.collect())) for table in trees]

    assert (
        fit_and_collect(max_group_size)
        == fit_and_collect(max_group_size - 1)
        == fit_and_collect(0)
    )


@pytest.mark.parametrize(
    ("examples", "task", "settings"),
    [
        (demand_examples, DEMAND_TASK, CATEGORICAL_DEMAND_TREE),
        (
            demand_examples,
            DEMAND_TASK,
            replace(DEMAND_TREE, max_depth=14, max_bins=300),
        ),
        (page_examples, PAGE_TASK, GINI_PAGE_TREE),
        (page_examples, PAGE_TASK, replace(ENTROPY_PAGE_TREE, max_depth=4)),
    ],
)
def test_histogram_learner_matches_spark_ml(
    spark, data_dir, monkeypatch, examples, task, settings
):
    monkeypatch.setattr(histograms, "MAX_CELLS_PER_TASK", 100_000)
    df = examples(spark, data_dir)
    learners = (Learner.HISTOGRAMS, Learner.SPARK_ML)
    actual, expected = (
        fit_tree(df, task, replace(settings, learner=learner)).tree
        for learner in learners
    )
    assert actual.splits == expected.splits
    assert actual.nodes == expected.nodes


def test_backtest_reads_packed_rows_at_every_level(spark, data_dir):
    assert (
        measure_max_read_per_row(spark, tuning.demand_quarterly_backtest, data_dir)
        < UNPACKED_ROW_BYTES / 3
    )


def test_fit_does_not_materialize_unpacked_rows(spark, data_dir):
    assert (
        measure_max_read_per_row(spark, fitting.demand_tree_fit, data_dir)
        < UNPACKED_ROW_BYTES / 3
    )


def test_spark_ml_task_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(
        training, "MAX_CELLS_PER_TASK", 5_000 * len(DEMAND_TASK.features)
    )

    def measure_max_read_bytes(n_rows):
        df = spark.range(0, n_rows, 1, 4).selectExpr(
            *(f"double(id % 7) AS {name}" for name in DEMAND_TASK.columns)
        )
        with measured(spark) as costs:
            fit_tree(
                df,
                DEMAND_TASK,
                replace(DEMAND_TREE, max_depth=2, learner=Learner.SPARK_ML),
            )
        return costs.largest_read_bytes

    assert measure_max_read_bytes(80_000) < 1.5 * measure_max_read_bytes(20_000)


def test_refit_does_not_shuffle_unchanged_history(spark, large_dir, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    history_df = read_table(spark, large_dir, "hourly_demand")
    trainer = DemandTrainer(
        spark, str(tmp_path / "trainer"), registry, replace(DEMAND_TREE, max_depth=1), 1
    )
    trainer.begin_with(history_df)
    trainer.store(
        read_table(spark, large_dir, "hour_feed").filter("message_id % 50 = 0"), 0
    )
    with measured(spark) as costs:
        trainer.refresh(0)
    assert len(registry.names()) == 2
    assert 0 < costs.shuffled_bytes / history_df.count() < UNPACKED_ROW_BYTES / 6


@pytest.mark.parametrize("broadcast_bytes", [0, lookup.BROADCAST_BYTES])
def test_read_staged_returns_latest_row_per_key(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    schema = "version bigint, k bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ["k"], ["version"])
    table.create(
        create_small_dataframe(spark, [(5, 1), (0, 2), (0, 4), (0, None)], schema)
    )
    table.upsert(
        "one",
        create_small_dataframe(spark, [(1, 1), (None, 3), (2, 4), (1, None)], schema),
    )
    assert sorted(map(tuple, table.read_staged().collect()), key=str) == [
        (0, 2),
        (1, None),
        (2, 4),
        (5, 1),
        (None, 3),
    ]


def test_parameter_search_does_not_materialize_unpacked_rows(spark, data_dir):
    assert (
        measure_max_read_per_row(spark, tuning.demand_parameter_search, data_dir)
        < UNPACKED_ROW_BYTES / 3
    )


def test_style_comparison_does_not_materialize_unpacked_rows(spark, data_dir):
    assert (
        measure_max_read_per_row(spark, tuning.demand_style_comparison, data_dir)
        < UNPACKED_ROW_BYTES / 3
    )


def test_exact_tree_does_not_materialize_unpacked_rows(spark, data_dir):
    n_tasks = spark.sparkContext.defaultParallelism
    assert (
        measure_max_read_per_row(spark, fitting.demand_exact_tree, data_dir) * n_tasks
        < UNPACKED_ROW_BYTES / 3
    )
