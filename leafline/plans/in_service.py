"""Load stored trees from a data directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from leafline.datasets import DEMAND_TASK, PAGE_TASK
from leafline.sources.tables import read_table
from leafline.trees.tree import Tree, read_trees

IN_SERVICE = "current"


def demand_trees(spark: SparkSession, data_dir: str) -> dict[str, Tree]:
    """Load all stored demand trees, keyed by name."""
    return read_trees(read_table(spark, data_dir, "demand_trees"), DEMAND_TASK)


def page_trees(spark: SparkSession, data_dir: str) -> dict[str, Tree]:
    """Load all stored page trees, keyed by name."""
    return read_trees(read_table(spark, data_dir, "page_trees"), PAGE_TASK)


def serving_demand_tree(spark: SparkSession, data_dir: str) -> Tree:
    """Load the demand tree used by scoring jobs."""
    return demand_trees(spark, data_dir)[IN_SERVICE]


def serving_page_tree(spark: SparkSession, data_dir: str) -> Tree:
    """Load the page tree used by scoring jobs."""
    return page_trees(spark, data_dir)[IN_SERVICE]
