"""Category indexing and feature vector assembly for the demand and page datasets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leafline.datasets import DEMAND_TASK, PAGE_CATEGORY_COLUMN, PAGE_TASK
from leafline.functions.values import finite_or_null_sql, finite_sql
from leafline.jobs.presets import MAX_CATEGORIES, DEFAULT_MAX_CATEGORIES
from leafline.operators.encoding import (
    CategoryIndex,
    CategoricalFeatureIndex,
    build_labeled_points,
)
from leafline.operators.holdout import split_by_key
from leafline.operators.profiling import profile_distinct_values
from leafline.parallel import run_concurrently
from leafline.sources.tables import demand_examples, read_table

ONE_HOT_DEMAND_COLUMNS = ("season", "weekday", "weathersit")


def demand_labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete hour's rental count and a vector of 11 features, none of which leaks the label."""
    return build_labeled_points(
        read_table(spark, data_dir, "hourly_demand"), DEMAND_TASK, keep=["instant"]
    )


def page_labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete page's label and a vector of its one-hot category and 22 numeric features."""
    return build_labeled_points(
        read_table(spark, data_dir, "web_pages"), PAGE_TASK, keep=["urlid", "url"]
    )


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all page categories with their row counts, indexed from 0 by descending frequency."""
    return CategoryIndex.by_frequency(
        read_table(spark, data_dir, "web_pages"), PAGE_CATEGORY_COLUMN
    ).entries


def category_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's category index, fitted on the training split only to avoid data leakage."""
    holdout = split_by_key(read_table(spark, data_dir, "web_pages"), "urlid")
    index = CategoryIndex.by_frequency(holdout.train, PAGE_CATEGORY_COLUMN)
    return index.with_index(holdout.rows.select("urlid", "side", PAGE_CATEGORY_COLUMN))


def page_feed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every fetch, including incomplete ones, using the category index of the labeled pages.

    Null and unseen categories map to an extra one-hot slot, and non-finite numeric features become NaN.
    """
    index = CategoryIndex.by_frequency(
        read_table(spark, data_dir, "web_pages"), PAGE_CATEGORY_COLUMN
    )
    fetches = read_table(spark, data_dir, "page_feed").select(
        "fetch_id", "urlid", *PAGE_TASK.features
    )
    encoded = index.with_one_hot(
        fetches.dropDuplicates(["fetch_id", PAGE_CATEGORY_COLUMN]),
        "slots",
        unseen_slot=True,
    )
    numeric_sql = ", ".join(
        f"if({finite_sql(name)}, {name}, double('NaN'))" for name in PAGE_TASK.numeric
    )
    return encoded.selectExpr("*", f"array({numeric_sql}) AS measures").selectExpr(
        "fetch_id",
        "urlid",
        "concat(slots, measures) AS features",
        "element_at(slots, -1) = 1 AS unseen",
        "size(filter(measures, measure -> isnan(measure))) AS n_missing",
    )


def demand_one_hot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode season, weekday and weather, with one slot per finite value in ascending order."""
    category_exprs = map(finite_or_null_sql, ONE_HOT_DEMAND_COLUMNS)
    hours = read_table(spark, data_dir, "hourly_demand").selectExpr(
        "instant", *category_exprs
    )
    indexes = run_concurrently(
        spark,
        [
            partial(CategoryIndex.by_value, hours, name)
            for name in ONE_HOT_DEMAND_COLUMNS
        ],
    )
    for index in indexes:
        hours = index.with_one_hot(hours, f"{index.column}_vector")
    return hours.drop(*ONE_HOT_DEMAND_COLUMNS)


def demand_category_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag categorical demand features at cardinality limits of 24 and 20, and list their values in index order."""
    return profile_distinct_values(
        demand_examples(spark, data_dir), DEMAND_TASK.numeric, MAX_CATEGORIES
    ).selectExpr(
        "column_name AS feature",
        "n_distinct",
        *(
            f"n_distinct <= {limit} AS categorical_at_{limit}"
            for limit in (MAX_CATEGORIES, DEFAULT_MAX_CATEGORIES)
        ),
        "concat(filter(ascending, v -> v = 0), filter(ascending, v -> v != 0)) AS indexed_values",
    )


def demand_indexed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build train and test demand vectors, indexing features with at most 24 distinct training values."""
    holdout = split_by_key(demand_examples(spark, data_dir), "instant")
    feature_index = CategoricalFeatureIndex.learn(
        holdout.train, DEMAND_TASK.numeric, MAX_CATEGORIES
    )
    indexed = holdout.rows.withColumn("features", feature_index.vector())
    return indexed.selectExpr("instant", "side", "cnt AS label", "features")


def hour_feed_indexed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the hourly feed with an index fitted on historical data (up to 20 categories) and count unseen values."""
    feature_index = CategoricalFeatureIndex.learn(
        demand_examples(spark, data_dir), DEMAND_TASK.numeric, DEFAULT_MAX_CATEGORIES
    )
    complete_rows = read_table(spark, data_dir, "hour_feed").filter(
        DEMAND_TASK.has_features()
    )
    messages = complete_rows.select(
        "message_id", "instant", *DEMAND_TASK.numeric
    ).dropDuplicates(["message_id"])
    return messages.select(
        "message_id",
        "instant",
        feature_index.vector().alias("features"),
        feature_index.n_unseen().alias("n_unseen"),
    )
