"""Evaluation of the stored trees on the demand history and the labelled pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, percentile_approx

from leafline.datasets import DEMAND_TASK, PAGE_TASK
from leafline.functions.text import url_host
from leafline.jobs.presets import DEMAND_TREE, GINI_PAGE_TREE
from leafline.operators.histogram import Histogram
from leafline.operators.metrics import (
    area_under_roc,
    areas_under_roc,
    compute_confusion_matrix,
    count_labels,
    compute_regression_metrics,
    rmse,
    with_roc_points,
)
from leafline.operators.profiling import QUANTILE_ACCURACY
from leafline.parallel import coalesce_for_sketching
from leafline.plans.in_service import (
    demand_trees,
    page_trees,
    serving_demand_tree,
    serving_page_tree,
)
from leafline.sources.tables import demand_examples, page_examples
from leafline.trees.explain import confusion_by_depth, feature_importance, rmse_by_depth
from leafline.trees.scoring import AUC_SCORES, score, score_each, with_tree_name
from leafline.trees.tree import Tree


def demand_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MSE, MAE and R-squared for each stored demand tree in one pass over the history."""
    trees = demand_trees(spark, data_dir)
    scored_df = score_each(demand_examples(spark, data_dir), list(trees.values()))
    return with_tree_name(
        compute_regression_metrics(scored_df, DEMAND_TASK.label, ["tree_no"]), trees
    )


def demand_rmse_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE for each stored demand tree truncated at each depth, to tune depth without retraining."""
    trees = demand_trees(spark, data_dir)
    errors = rmse_by_depth(
        demand_examples(spark, data_dir),
        list(trees.values()),
        range(DEMAND_TREE.max_depth + 1),
    )
    return with_tree_name(errors, trees).drop("n_rows")


def demand_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving demand tree's feature importances from the rental variance its splits explain."""
    return feature_importance(
        demand_examples(spark, data_dir), serving_demand_tree(spark, data_dir)
    )


def demand_error_by_city_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving tree's error by city and hour of day, with the highest-error record (earliest on ties)."""
    return (
        _score_with_errors(
            demand_examples(spark, data_dir), serving_demand_tree(spark, data_dir)
        )
        .groupBy("city_id", "hr")
        .agg(
            expr("count(*) AS n_rows"),
            avg("cnt").alias("mean_actual"),
            avg("prediction").alias("mean_prediction"),
            rmse("cnt").alias("rmse"),
            expr("min(struct(-error, instant)).instant AS worst_instant"),
        )
    )


def demand_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the serving tree's absolute error per city."""
    quantiles = percentile_approx("error", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
        "found"
    )
    errors = _score_with_errors(
        coalesce_for_sketching(demand_examples(spark, data_dir)),
        serving_demand_tree(spark, data_dir),
    )
    by_city = errors.groupBy("city_id").agg(expr("count(*) AS n_rows"), quantiles)
    return by_city.selectExpr(
        "city_id", "n_rows", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
    )


def page_auc_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored page tree's confusion matrix and the ROC AUC of its hard class predictions."""
    trees = page_trees(spark, data_dir)
    scored_df = score_each(page_examples(spark, data_dir), list(trees.values()))
    return with_tree_name(
        compute_confusion_matrix(scored_df, PAGE_TASK.label, ["tree_no"]), trees
    )


def page_auc_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored page tree's confusion matrix and AUC at each depth, to tune depth without retraining."""
    trees = page_trees(spark, data_dir)
    depths = range(GINI_PAGE_TREE.max_depth + 1)
    return with_tree_name(
        confusion_by_depth(
            page_examples(spark, data_dir), list(trees.values()), depths
        ),
        trees,
    )


def page_auc_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored page tree's exact ROC AUC, scoring by leaf positive count and by leaf probability."""
    trees = page_trees(spark, data_dir)
    score_cols = {name: AUC_SCORES[name] for name in ("auc_raw", "auc_probability")}
    scored_df = score_each(page_examples(spark, data_dir), list(trees.values()))
    leaf_counts = count_labels(
        scored_df, PAGE_TASK.label, ["tree_no", *score_cols.values()]
    )
    return with_tree_name(areas_under_roc(leaf_counts, ["tree_no"], score_cols), trees)


def page_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored page tree's full ROC curve over leaf positive counts, to choose a decision threshold."""
    trees = page_trees(spark, data_dir)
    scored_df = score_each(
        page_examples(spark, data_dir), list(trees.values())
    ).withColumnRenamed("raw_pos", "value")
    points = with_roc_points(
        Histogram(count_labels(scored_df, PAGE_TASK.label, ["tree_no", "value"])),
        ["tree_no"],
    )
    return with_tree_name(points, trees).selectExpr(
        "tree_name", "value AS raw_score", "tp", "fp", "tpr", "fpr"
    )


def page_auc_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving page tree's ROC AUC per host.

    Pages are pre-aggregated by host and score, so even the largest host has at most one row per leaf.
    """
    scored_df = score(
        page_examples(spark, data_dir), serving_page_tree(spark, data_dir)
    )
    host_scores = scored_df.withColumns(
        {"host": url_host(col("url")), "value": col("raw_pos")}
    )
    return area_under_roc(
        Histogram(count_labels(host_scores, PAGE_TASK.label, ["host", "value"])),
        ["host"],
    )


def page_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving page tree's feature importances from the label variance its splits explain."""
    return feature_importance(
        page_examples(spark, data_dir), serving_page_tree(spark, data_dir)
    )


def _score_with_errors(hours: DataFrame, tree: Tree) -> DataFrame:
    return score(hours, tree).selectExpr("*", "abs(prediction - cnt) AS error")
