"""Upserts, train/test splits and profiling for the training tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leafline.datasets import DEMAND_TASK, PAGE_TASK
from leafline.feeds import DemandHistory
from leafline.jobs.presets import MAX_CATEGORIES, ENTROPY_PAGE_TREE, GINI_PAGE_TREE
from leafline.operators.holdout import split_at_random, split_by_key
from leafline.operators.profiling import (
    estimate_distinct_counts,
    compute_drift,
    estimate_bin_thresholds,
    estimate_feature_rocs,
    compute_feature_aucs,
    count_invalid_values,
)
from leafline.parallel import run_concurrently
from leafline.sources.tables import read_table
from leafline.storage import new_folder, fingerprint_files


def demand_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the demand history at ``output_dir``, keeping the latest message for each hour.

    Only the first run loads the history, and each merge is identified by a fingerprint of the feed's files.
    Reruns are therefore idempotent, even after an interruption, and write nothing unless the feed has changed.
    """
    initial_df = read_table(spark, data_dir, "hourly_demand")
    history = DemandHistory(spark, output_dir or new_folder(spark, "demand-history"))
    history.create(initial_df)
    feed = read_table(spark, data_dir, "hour_feed")
    history.merge(fingerprint_files(spark, feed.inputFiles()), feed)
    return history.read().select(*initial_df.columns, "message_id")


def demand_random_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly split the demand rows 70/30 into train and test sets, and write both with all columns."""
    holdout = split_at_random(
        read_table(spark, data_dir, "hourly_demand"), weights=(7, 3), path=output_dir
    )
    return holdout.rows.select("instant", "cnt", "side")


def page_key_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the pages 70/30 into train and test sets based only on ``urlid``.

    The split is deterministic, so it is written (with all columns) only if ``output_dir`` is given.
    """
    holdout = split_by_key(read_table(spark, data_dir, "web_pages"), "urlid")
    if output_dir:
        holdout = holdout.write(output_dir)
    return holdout.rows.select("urlid", "url", "side")


def training_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each numeric input of both tasks, count values that would fail a fit and report the range of valid values."""
    demand_stats, page_stats = (
        count_invalid_values(read_table(spark, data_dir, name), task).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, task in (("hourly_demand", DEMAND_TASK), ("web_pages", PAGE_TASK))
    )
    return demand_stats.unionByName(page_stats)


def feed_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric feature's distribution drift between history and feed, to show when a refit is needed."""

    def compute_feed_drift(
        history_table: str, feed_table: str, id_column: str, features: Sequence[str]
    ) -> DataFrame:
        messages = (
            read_table(spark, data_dir, feed_table)
            .select(id_column, *features)
            .dropDuplicates([id_column])
        )
        drift_df = compute_drift(
            read_table(spark, data_dir, history_table), messages, features
        )
        return drift_df.selectExpr(
            f"'{feed_table}' AS feed_name",
            "column_name AS feature",
            "* EXCEPT (column_name)",
        )

    demand_drift, page_drift = run_concurrently(
        spark,
        [
            lambda: compute_feed_drift(
                "hourly_demand", "hour_feed", "message_id", DEMAND_TASK.numeric
            ),
            lambda: compute_feed_drift(
                "web_pages", "page_feed", "fetch_id", PAGE_TASK.numeric
            ),
        ],
    )
    return demand_drift.unionByName(page_drift)


def page_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each page column's cardinality to distinguish keys, categorical features and continuous features."""
    pages = read_table(spark, data_dir, "web_pages").drop("boilerplate")
    estimates = estimate_distinct_counts(pages, pages.columns)
    return estimates.selectExpr(
        "*", f"distinct_estimate <= {MAX_CATEGORIES} AS looks_categorical"
    )


def page_bin_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric page feature's thresholds for 14 and 200 bins, to show each setting's resolution."""
    bin_counts = (GINI_PAGE_TREE.max_bins, ENTROPY_PAGE_TREE.max_bins)
    thresholds = estimate_bin_thresholds(
        read_table(spark, data_dir, "web_pages"), PAGE_TASK.numeric, bin_counts
    )
    return thresholds.withColumnRenamed("column_name", "measure")


def page_measure_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact univariate ROC AUC of each numeric page feature."""
    return compute_feature_aucs(
        read_table(spark, data_dir, "web_pages"), PAGE_TASK
    ).withColumnRenamed("column_name", "measure")


def page_measure_roc_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each numeric page feature's ROC curve with 99 points instead of one per distinct value."""
    curves = estimate_feature_rocs(read_table(spark, data_dir, "web_pages"), PAGE_TASK)
    return curves.withColumnRenamed("column_name", "measure")
