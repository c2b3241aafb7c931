"""Decision tree training and best-split search on historical demand and labeled pages."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from leafline.datasets import DEMAND_TASK, PAGE_TASK
from leafline.feeds import build_current_page_examples
from leafline.jobs.presets import (
    MAX_CATEGORIES,
    CATEGORICAL_DEMAND_TREE,
    DEMAND_TREE,
    ENTROPY_PAGE_TREE,
    GINI_PAGE_TREE,
)
from leafline.operators.holdout import Holdout, split_by_key
from leafline.operators.lookup import SizedTable, lookup_join
from leafline.operators.metrics import compute_confusion_matrix, rmse
from leafline.parallel import run_concurrently
from leafline.plans.in_service import serving_page_tree
from leafline.sinks.batch_log import BatchLog
from leafline.sources.tables import demand_examples, page_examples, read_table
from leafline.storage import new_folder, stage, write_table
from leafline.trees.estimator import TreeEstimator, TreeScorer
from leafline.trees.exact import grow_exact_tree
from leafline.trees.grouped import fit_group_trees
from leafline.trees.model import OnUnseen, TreeModel, save_and_verify
from leafline.trees.scoring import score, score_each, with_tree_name
from leafline.trees.settings import Impurity
from leafline.trees.split_search import (
    CLASS_TOLERANCE,
    best_thresholds,
    best_value_sets,
)
from leafline.trees.training import fit_tree
from leafline.trees.validation import fit_grid

log = logging.getLogger(__name__)

_SPLIT_STATS = (
    "n_left",
    "n_right",
    "sum_left / n_left AS mean_left",
    "sum_right / n_right AS mean_right",
    "gain",
)


def demand_tree_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the demand tree on the full history, save it, verify the saved model and return its nodes."""
    examples = demand_examples(spark, data_dir)
    model = fit_tree(examples, DEMAND_TASK, CATEGORICAL_DEMAND_TREE)
    saved_model = save_and_verify(
        model, output_dir or new_folder(spark, "demand-model"), examples
    )
    return saved_model.tree.to_table(spark).drop("category")


def page_tree_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit Gini and entropy trees on all labeled pages, save and verify both, and return their nodes."""
    examples = page_examples(spark, data_dir)
    base_dir = output_dir or new_folder(spark, "page-models")

    def save_and_get_nodes(model: TreeModel) -> DataFrame:
        impurity = model.settings.impurity
        saved_model = save_and_verify(model, f"{base_dir}/{impurity}", examples)
        return saved_model.tree.to_table(spark).selectExpr(
            f"'{impurity}' AS impurity", "* EXCEPT (left_values)"
        )

    models = fit_grid(examples, PAGE_TASK, [GINI_PAGE_TREE, ENTROPY_PAGE_TREE])
    gini_nodes, entropy_nodes = run_concurrently(
        spark, [partial(save_and_get_nodes, model) for model in models]
    )
    return gini_nodes.unionByName(entropy_nodes)


def page_saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the training pages and all fetches with a saved model, leaving rows it cannot encode unscored.

    The first run for an ``output_dir`` fits and saves the ``model``; later runs only load it. Each run writes
    a new table under ``pages``.
    """
    base_dir = output_dir or new_folder(spark, "page-model")
    examples = page_examples(spark, data_dir)
    model_log = BatchLog(spark, f"{base_dir}/model")
    run_log = BatchLog(spark, f"{base_dir}/pages")
    if "fitted" not in model_log:
        with model_log.writing("fitted") as path:
            TreeEstimator(PAGE_TASK, GINI_PAGE_TREE).fit(examples).save(path)
    scorer = TreeScorer.load(model_log.batches()["fitted"])

    is_seen = scorer.model.unseen_value().isNull()
    status = (
        when(~PAGE_TASK.has_features(), "incomplete")
        .when(is_seen, "scored")
        .otherwise("unseen")
    )
    fetches = (
        read_table(spark, data_dir, "page_feed")
        .select("urlid", *PAGE_TASK.features, "fetch_id")
        .distinct()
    )
    training_pages = examples.selectExpr(
        "urlid", *PAGE_TASK.features, "bigint(NULL) AS fetch_id", "'train' AS status"
    )
    pages = training_pages.unionByName(fetches.withColumn("status", status))
    scored = scorer.transform(pages, {scorer.on_unseen: OnUnseen.SET_ASIDE})
    columns = (
        "urlid",
        "fetch_id",
        "status",
        "leaf_no AS leaf",
        "probability",
        "prediction",
    )
    with run_log.writing(f"run-{len(run_log.batches())}") as path:
        return write_table(scored.selectExpr(*columns), path)


def demand_city_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a demand tree on each city's training split and return hourly predictions with the city's test RMSE.

    Writes the trees' ``nodes``, the ``scored`` hours and each city's test ``errors``.
    """
    base_dir = output_dir or new_folder(spark, "city-trees")
    holdout = split_by_key(
        demand_examples(spark, data_dir).select(
            "instant", "city_id", *DEMAND_TASK.columns
        ),
        "instant",
    )
    trees = fit_group_trees(
        holdout,
        "city_id",
        DEMAND_TASK,
        DEMAND_TREE.max_depth,
        DEMAND_TREE.max_bins,
        base_dir,
    )
    rmse_by_city = (
        Holdout(trees.scored)
        .test.groupBy("city_id")
        .agg(rmse(DEMAND_TASK.label).alias("city_rmse"))
    )
    return lookup_join(
        trees.scored, SizedTable.of(rmse_by_city, f"{base_dir}/errors"), ["city_id"]
    ).selectExpr(
        "instant",
        "city_id",
        "cnt",
        "side",
        "leaf_no AS leaf",
        "prediction",
        "city_rmse",
    )


def demand_exact_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of a depth-10 demand tree fitted by exhaustive threshold search, reproducible on any cluster."""
    tree = grow_exact_tree(
        demand_examples(spark, data_dir),
        DEMAND_TASK,
        Impurity.VARIANCE,
        DEMAND_TREE.max_depth,
    )
    return tree.to_table(spark).drop("left_values", "category")


def page_exact_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of a depth-10 Gini tree fitted on categories and 14 exact bins, reproducible on any cluster."""
    examples = page_examples(spark, data_dir)
    settings = GINI_PAGE_TREE
    tree = grow_exact_tree(
        examples, PAGE_TASK, settings.impurity, settings.max_depth, settings.max_bins
    )
    return tree.to_table(spark).drop("left_values")


def demand_best_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold for each demand feature that most reduces the variance of the rental count."""
    best_splits = best_thresholds(
        demand_examples(spark, data_dir),
        DEMAND_TASK.numeric,
        DEMAND_TASK.label,
        [Impurity.VARIANCE],
    )
    return best_splits.selectExpr("feature", "threshold", *_SPLIT_STATS)


def demand_best_category_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best categorical split for each demand feature with at most 24 distinct values."""
    best_splits = best_value_sets(
        demand_examples(spark, data_dir),
        DEMAND_TASK.numeric,
        DEMAND_TASK.label,
        MAX_CATEGORIES,
    )
    return best_splits.selectExpr("feature", "left_values", *_SPLIT_STATS)


def page_best_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best split threshold for each numeric page feature, by Gini impurity and by entropy."""
    impurities = [Impurity.GINI, Impurity.ENTROPY]
    best_splits = best_thresholds(
        page_examples(spark, data_dir), PAGE_TASK.numeric, PAGE_TASK.label, impurities
    )
    return best_splits.selectExpr(
        "impurity",
        "feature AS measure",
        "threshold",
        "n_left",
        "n_right",
        "bigint(sum_left) AS pos_left",
        "bigint(sum_right) AS pos_right",
        f"if(gain < {CLASS_TOLERANCE}D, 0D, gain) AS gain",
    )


def page_retrain_with_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the page tree with newly labeled pages and return its predictions alongside the serving tree's.

    Writes the new ``model`` and a ``comparison`` of both trees on the same test set, and logs each tree's AUC.
    """
    base_dir = output_dir or new_folder(spark, "page-refit")
    tables = [
        read_table(spark, data_dir, name)
        for name in ("web_pages", "page_feed", "page_verdicts")
    ]
    holdout = Holdout(
        stage(split_by_key(build_current_page_examples(*tables), "urlid").rows)
    )
    model = fit_tree(holdout.train, PAGE_TASK, GINI_PAGE_TREE)
    model.save(spark, f"{base_dir}/model")

    trees = {"old": serving_page_tree(spark, data_dir), "new": model.tree}
    test_predictions = score_each(holdout.test, list(trees.values()))
    comparison = with_tree_name(
        compute_confusion_matrix(test_predictions, PAGE_TASK.label, ["tree_no"]), trees
    )
    for row in write_table(comparison, f"{base_dir}/comparison").collect():
        log.info("test AUC of the %s page tree: %s", row.tree_name, row.auc)

    old_predictions = score(holdout.rows, trees["old"]).selectExpr(
        *holdout.rows.columns, "prediction AS old_prediction"
    )
    return score(old_predictions, trees["new"]).selectExpr(
        "urlid",
        "side",
        "label",
        "old_prediction",
        "leaf_no AS leaf",
        "prediction AS new_prediction",
    )
