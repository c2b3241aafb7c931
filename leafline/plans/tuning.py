"""Hyperparameter tuning for the trees, and checks on the reliability of hold-out metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import StructType

from leafline.datasets import DEMAND_TASK, PAGE_TASK
from leafline.functions.values import to_iso_date
from leafline.jobs.presets import (
    MAX_CATEGORIES,
    DEFAULT_MAX_CATEGORIES,
    DEMAND_TREE,
    ENTROPY_PAGE_TREE,
    GINI_PAGE_TREE,
)
from leafline.operators.holdout import Holdout, split_by_key
from leafline.operators.lookup import SizedTable, lookup_join
from leafline.operators.metrics import areas_under_roc, compute_confusion_matrix
from leafline.operators.reshape import create_small_dataframe
from leafline.sources.tables import demand_examples, page_examples
from leafline.storage import new_folder, stage
from leafline.trees.scoring import AUC_SCORES, score_each, with_tree_name
from leafline.trees.settings import Impurity, TreeSettings
from leafline.trees.validation import (
    Trial,
    backtest,
    best_trial,
    fit_grid,
    predict_out_of_fold,
    evaluate_grid,
)

# Ties are broken in favour of the earlier entry in the grid.
DEMAND_GRID = [
    replace(DEMAND_TREE, max_depth=depth, max_bins=bins)
    for depth in (5, 10, 15)
    for bins in (14, 100)
]
PAGE_GRID = [
    TreeSettings(impurity, depth, bins)
    for impurity in (Impurity.ENTROPY, Impurity.GINI)
    for depth in (5, 10)
    for bins in (14, 200)
]
N_FOLDS = 5


def demand_parameter_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid-search depth and bin count for the demand tree, and save the model with the lowest hold-out RMSE."""
    trials = evaluate_grid(_demand_holdout(spark, data_dir), DEMAND_TASK, DEMAND_GRID)
    _save_best_model(spark, trials, output_dir)
    return _trials_to_df(
        spark,
        trials,
        """max_depth int, max_bins int, n_train bigint, n_test bigint,
           train_rmse double, test_rmse double, is_best boolean""",
    )


def page_parameter_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid-search impurity, depth and bin count for the page tree, and save the model with the highest hold-out AUC."""
    trials = evaluate_grid(_page_holdout(spark, data_dir), PAGE_TASK, PAGE_GRID)
    _save_best_model(spark, trials, output_dir)
    return _trials_to_df(
        spark,
        trials,
        """impurity string, max_depth int, max_bins int, n_train bigint,
           tp bigint, fp bigint, tn bigint, fn bigint, auc double, is_best boolean""",
    )


def demand_style_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hold-out RMSE when treating no features, or those with up to 20 or 24 values, as categorical."""
    grid = [
        replace(DEMAND_TREE, max_categories=limit)
        for limit in (0, DEFAULT_MAX_CATEGORIES, MAX_CATEGORIES)
    ]
    return _trials_to_df(
        spark,
        evaluate_grid(_demand_holdout(spark, data_dir), DEMAND_TASK, grid),
        "max_categories int, n_categorical int, n_train bigint, n_test bigint, baseline_rmse double, test_rmse double",
    ).withColumnRenamed("test_rmse", "rmse")


def page_style_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the entropy and Gini page trees on one split, with per-leaf counts and all three test AUC variants."""
    holdout = _page_holdout(spark, data_dir)
    models = fit_grid(holdout.train, PAGE_TASK, [ENTROPY_PAGE_TREE, GINI_PAGE_TREE])
    trees = {model.settings.impurity.value: model.tree for model in models}

    count_exprs = {
        f"{split}_{name}": f"count_if(side = '{split}' AND label = {label})"
        for split in ("train", "test")
        for name, label in (("neg", 0), ("pos", 1))
    }
    leaf_counts = stage(
        score_each(holdout.rows, list(trees.values()))
        .filter("leaf_no IS NOT NULL")
        .groupBy("tree_no", "leaf_no", *AUC_SCORES.values())
        .agg(*(F.expr(expr).alias(name) for name, expr in count_exprs.items()))
    )
    test_counts = leaf_counts.withColumnsRenamed(
        {"test_neg": "n_neg", "test_pos": "n_pos"}
    )
    aucs = areas_under_roc(test_counts, ["tree_no"], AUC_SCORES)
    leaf_metrics = with_tree_name(leaf_counts.join(aucs, "tree_no"), trees, "impurity")
    return leaf_metrics.selectExpr(
        "impurity", "leaf_no AS leaf", *count_exprs, *AUC_SCORES
    )


def page_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled page's out-of-fold prediction and its fold's AUC, to show the variance across splits."""
    scored_df = predict_out_of_fold(
        page_examples(spark, data_dir), PAGE_TASK, GINI_PAGE_TREE, "urlid", N_FOLDS
    )
    predictions = stage(
        scored_df.select("urlid", "fold", "label", "probability", "prediction")
    )
    fold_aucs = SizedTable.of(
        compute_confusion_matrix(predictions, PAGE_TASK.label, ["fold"]).selectExpr(
            "fold", "auc AS fold_auc"
        )
    )
    return lookup_join(predictions, fold_aucs, ["fold"]).select(
        *predictions.columns, "fold_auc"
    )


def demand_quarterly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the demand tree by quarter, fitting on past data only, since a random split underestimates error."""
    quarter_start = trunc(to_iso_date(col("dteday")), "quarter")
    errors = backtest(
        demand_examples(spark, data_dir), DEMAND_TASK, DEMAND_TREE, quarter_start
    )
    return errors.withColumnRenamed("period_start", "quarter_start")


def _demand_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    return split_by_key(demand_examples(spark, data_dir), "instant")


def _page_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    return split_by_key(page_examples(spark, data_dir), "urlid")


def _save_best_model(
    spark: SparkSession, trials: Sequence[Trial], output_dir: str | None
) -> None:
    best = best_trial(trials)
    if best is not None:
        best.model.save(spark, output_dir or new_folder(spark, "best-model"))


def _trials_to_df(
    spark: SparkSession, trials: Sequence[Trial], schema: str
) -> DataFrame:
    """Return one row per trial with the settings and metrics named in ``schema``."""
    best = best_trial(trials)
    columns = StructType.fromDDL(schema).names

    def build_row(trial: Trial) -> list[object]:
        model = trial.model
        fit_info = {
            "n_train": model.tree.n_rows,
            "n_categorical": len(model.codes),
            "is_best": trial is best,
        }
        values = asdict(model.settings) | trial.scores._asdict() | fit_info
        return [values[name] for name in columns]

    return create_small_dataframe(spark, map(build_row, trials), schema)
