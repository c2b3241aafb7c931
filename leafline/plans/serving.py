"""Batch scoring and prediction reports using the serving trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leafline.datasets import DEMAND_TASK, PAGE_TASK
from leafline.feeds import FETCH_ORDER, get_latest_fetches, get_latest_verdicts
from leafline.functions.text import format_named_values, format_url_line, url_prefix
from leafline.jobs.run import REPORTED_RECORDS
from leafline.operators.by_key import take_lowest_keys
from leafline.plans.in_service import serving_demand_tree, serving_page_tree
from leafline.sources.tables import demand_examples, read_table
from leafline.storage import new_folder, write_table
from leafline.trees.scoring import score


def demand_batch_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write predicted and actual rentals for every hour. The prediction is null if a feature is missing."""
    scored = score(
        read_table(spark, data_dir, "hourly_demand"),
        serving_demand_tree(spark, data_dir),
    )
    predictions = scored.select("instant", "city_id", "cnt", "leaf_no", "prediction")
    return write_table(predictions, output_dir or new_folder(spark, "demand-scores"))


def page_batch_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each page's leaf class counts, probability and predicted class. All are null if a feature is missing."""
    scored = score(
        read_table(spark, data_dir, "web_pages"), serving_page_tree(spark, data_dir)
    )
    predictions = scored.select(
        "urlid", "url", "leaf_no", "raw_neg", "raw_pos", "probability", "prediction"
    )
    return write_table(predictions, output_dir or new_folder(spark, "page-scores"))


def demand_prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the first ten complete hours as report lines with named features, actual count and prediction."""
    first_hours = take_lowest_keys(
        demand_examples(spark, data_dir), "instant", REPORTED_RECORDS
    )
    report_line = format_named_values([*DEMAND_TASK.columns, "prediction"])
    return score(first_hours, serving_demand_tree(spark, data_dir)).select(
        "instant", "prediction", report_line.alias("report_line")
    )


def page_prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the first ten pages with complete features as report lines with URL prefix and prediction."""
    complete_pages = read_table(spark, data_dir, "web_pages").filter(
        PAGE_TASK.has_features()
    )
    scored = score(
        take_lowest_keys(complete_pages, "urlid", REPORTED_RECORDS),
        serving_page_tree(spark, data_dir),
    )
    url = col("url")
    prediction = col("prediction")
    return scored.select(
        "urlid",
        url_prefix(url).alias("url_prefix"),
        prediction,
        format_url_line(url, prediction).alias("report_line"),
    )


def page_prediction_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feed page's latest prediction to its latest verdict, with nulls where either has not arrived yet."""
    scored = score(
        read_table(spark, data_dir, "page_feed"), serving_page_tree(spark, data_dir)
    )
    predictions = get_latest_fetches(scored.select("urlid", "prediction", *FETCH_ORDER))
    verdicts = get_latest_verdicts(read_table(spark, data_dir, "page_verdicts"))
    return predictions.join(verdicts, "urlid", "full").selectExpr(
        "urlid",
        "fetch_id",
        "verdict_id",
        "prediction",
        "label",
        "prediction = label AS correct",
    )
