"""Hyperparameter tuning and model validation: grid search, cross-validation and backtesting.

The examples are read once and staged for all fits. The resulting trees are then evaluated in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    date_from_unix_date,
    expr,
    unix_date,
)

from leafline.functions.expressions import nested_literal, quoted
from leafline.functions.text import key_bucket
from leafline.operators.holdout import Holdout
from leafline.operators.metrics import rmse
from leafline.parallel import MAX_CONCURRENT_JOBS, run_concurrently
from leafline.storage import staged
from leafline.task import Task
from leafline.trees.explain import confusion_by_depth, rmse_by_depth
from leafline.trees.model import TreeModel
from leafline.trees.scoring import score_by_tree_index
from leafline.trees.settings import TreeSettings
from leafline.trees.training import fit_tree
from leafline.trees.tree import ROOT, Tree

# Each running fit caches its own copy of its training rows in memory, at up to a few hundred bytes per row.
FITTED_ROWS_PER_CORE = 2_000_000


class RegressionMetrics(NamedTuple):
    """Regression tree metrics. The baseline predicts the mean training label. The RMSE of an empty set is None."""

    n_test: int = 0
    train_rmse: float | None = None
    test_rmse: float | None = None
    baseline_rmse: float | None = None

    @property
    def loss(self) -> float | None:
        """The holdout loss (test RMSE); lower is better."""
        return self.test_rmse


class ClassificationMetrics(NamedTuple):
    """Classification tree metrics on the test set. ``auc`` is None unless both classes are present."""

    tp: int = 0
    fp: int = 0
    tn: int = 0
    fn: int = 0
    auc: float | None = None

    @property
    def loss(self) -> float | None:
        """The holdout loss (negated AUC); lower is better."""
        return None if self.auc is None else -self.auc


@dataclass(frozen=True)
class Trial:
    """A fitted model and its evaluation metrics."""

    model: TreeModel
    scores: RegressionMetrics | ClassificationMetrics


def fit_grid(
    train_df: DataFrame,
    task: Task,
    grid: Sequence[TreeSettings],
    is_staged: bool = False,
) -> list[TreeModel]:
    """Fit one model per entry in ``grid`` using ``fit_tree``."""
    return _run_fits(
        [
            partial(fit_tree, train_df, task, settings, is_staged=is_staged)
            for settings in grid
        ],
        train_df,
    )


def evaluate_grid(
    holdout: Holdout, task: Task, grid: Sequence[TreeSettings]
) -> list[Trial]:
    """Fit each configuration on the training set and evaluate it, returning trials in ``grid`` order.

    A shallower tree is a truncation of a deeper one, so configurations that differ only in depth share one fit.
    """
    deepest_settings = [_deepest_matching_settings(settings, grid) for settings in grid]
    unique_settings = list(dict.fromkeys(deepest_settings))
    evaluate, empty_metrics = (
        (_evaluate_classifiers, ClassificationMetrics())
        if task.binary
        else (_evaluate_regressors, RegressionMetrics())
    )
    with staged(_select_task_columns(holdout.rows, task, "side")) as staged_df:
        models = fit_grid(
            Holdout(staged_df).train, task, unique_settings, is_staged=True
        )
        metrics = evaluate(
            Holdout(staged_df),
            [model.tree for model in models],
            {settings.max_depth for settings in grid},
        )
    trial_keys = [
        (unique_settings.index(deepest), settings.max_depth)
        for deepest, settings in zip(deepest_settings, grid)
    ]
    return [
        Trial(
            models[tree_index].cut(depth),
            metrics.get((tree_index, depth), empty_metrics),
        )
        for tree_index, depth in trial_keys
    ]


def best_trial(trials: Sequence[Trial]) -> Trial | None:
    """Return the first trial with the lowest loss, or None if no trial could be evaluated."""
    evaluated = [trial for trial in trials if trial.scores.loss is not None]
    return min(evaluated, key=lambda trial: trial.scores.loss, default=None)


def predict_out_of_fold(
    df: DataFrame, task: Task, settings: TreeSettings, key: str, n_folds: int
) -> DataFrame:
    """Assign each example a ``fold`` by key, and score it with a tree fitted only on the other folds."""
    folds_df = df.withColumn("fold", key_bucket(key, n_folds))
    with staged(_select_task_columns(folds_df, task, "fold")) as staged_df:
        train_dfs = [staged_df.filter(f"fold != {fold}") for fold in range(n_folds)]
        fit_jobs = [
            partial(fit_tree, train_df, task, settings, is_staged=True)
            for train_df in train_dfs
        ]
        trees = [model.tree for model in _run_fits(fit_jobs, staged_df)]
    return score_by_tree_index(folds_df, trees, col("fold"))


def backtest(
    df: DataFrame, task: Task, settings: TreeSettings, period_start: Column
) -> DataFrame:
    """Backtest a regression tree with an expanding window: test each period after the first, training on all earlier ones.

    ``period_start`` is the start date of each example's period; examples where it is null are excluded.
    Returns the columns ``period_start``, ``n_train``, ``n_test``, ``baseline_rmse`` and ``rmse``.
    """
    dated_df = df.withColumn("_day", unix_date(period_start))
    with staged(_select_task_columns(dated_df, task, "_day")) as staged_df:
        test_start_days = sorted(
            row[0] for row in staged_df.select("_day").dropna().distinct().collect()
        )[1:]
        # Schedule the largest training sets first.
        train_dfs = [
            staged_df.filter(f"_day < {day}") for day in reversed(test_start_days)
        ]
        fit_jobs = [
            partial(fit_tree, train_df, task, settings, is_staged=True)
            for train_df in train_dfs
        ]
        trees = [model.tree for model in reversed(_run_fits(fit_jobs, staged_df))]

    tree_index = (
        array_position(nested_literal(test_start_days, "array<int>"), col("_day")).cast(
            "int"
        )
        - 1
    )
    root_stats = nested_literal(
        [tree.nodes[ROOT]._asdict() for tree in trees],
        "array<struct<n_rows:bigint,prediction:double>>",
    )
    scored_df = score_by_tree_index(
        dated_df, trees or [Tree(task, {}, {})], tree_index
    ).filter("leaf_no IS NOT NULL")
    return (
        scored_df.withColumns(
            {
                "n_train": root_stats[tree_index].n_rows,
                "_baseline": root_stats[tree_index].prediction,
            }
        )
        .groupBy(date_from_unix_date("_day").alias("period_start"), "n_train")
        .agg(
            expr("count(*) AS n_test"),
            rmse(task.label, "_baseline").alias("baseline_rmse"),
            rmse(task.label).alias("rmse"),
        )
    )


def _run_fits(
    fit_jobs: Sequence[Callable[[], TreeModel]], df: DataFrame
) -> list[TreeModel]:
    """Run fits on subsets of ``df``: concurrently if they are small, sequentially if one saturates the cluster."""
    spark = df.sparkSession
    row_capacity = FITTED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return run_concurrently(
        spark,
        fit_jobs,
        at_once=min(1 + row_capacity // max(df.count(), 1), MAX_CONCURRENT_JOBS),
    )


def _select_task_columns(df: DataFrame, task: Task, group_col: str) -> DataFrame:
    """Select the task's columns plus ``group_col``, which determines the fits that use each row."""
    return df.selectExpr(*map(quoted, task.columns), group_col)


def _deepest_matching_settings(
    settings: TreeSettings, grid: Sequence[TreeSettings]
) -> TreeSettings:
    matches = [
        candidate
        for candidate in grid
        if replace(candidate, max_depth=settings.max_depth) == settings
    ]
    return max(matches, key=lambda candidate: candidate.max_depth)


def _evaluate_classifiers(
    holdout: Holdout, trees: Sequence[Tree], depths: Collection[int]
) -> dict[tuple[int, int], ClassificationMetrics]:
    return {
        (row.tree_no, row.max_depth): ClassificationMetrics(
            row.tp, row.fp, row.tn, row.fn, row.auc
        )
        for row in confusion_by_depth(holdout.test, trees, sorted(depths)).collect()
    }


def _evaluate_regressors(
    holdout: Holdout, trees: Sequence[Tree], depths: Collection[int]
) -> dict[tuple[int, int], RegressionMetrics]:
    # Include depth 0 as the baseline, since the root predicts the mean training label.
    rows = (
        rmse_by_depth(holdout.rows, trees, sorted({0, *depths}), ["side"])
        .drop("n_nodes")
        .collect()
    )
    rmse_lookup = {(row.tree_no, row.max_depth, row.side): row.rmse for row in rows}
    return {
        (row.tree_no, row.max_depth): RegressionMetrics(
            row.n_rows,
            rmse_lookup.get((row.tree_no, row.max_depth, "train")),
            row.rmse,
            rmse_lookup[row.tree_no, 0, "test"],
        )
        for row in rows
        if row.side == "test"
    }
