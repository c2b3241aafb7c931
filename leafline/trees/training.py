"""Fit a tree with the configured learner, and convert Spark ML models to trees over the original columns."""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import nullcontext
from typing import Any

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession

from leafline.functions.expressions import quoted
from leafline.operators.encoding import CategoricalFeatureIndex
from leafline.parallel import cached, rebalance_with_row_limit, run_concurrently
from leafline.storage import staged
from leafline.task import Task
from leafline.trees.binning import RowCounts, learn_cut_points
from leafline.trees.exact import grow_exact_tree
from leafline.trees.histograms import grow_from_histograms
from leafline.trees.model import TreeModel
from leafline.trees.settings import Learner, TreeSettings, check_impurity
from leafline.trees.tree import ROOT, ClassCounts, RegressionStats, Split, Tree
from leafline.trees.vectors import Slot, VectorLayout

SparkTree = DecisionTreeClassificationModel | DecisionTreeRegressionModel

# Spark ML receives bin indices and discovers them from a sample of maxBins squared rows.
# This is the largest value whose square does not overflow. No memory is allocated for unused bins.
_NO_BIN_LIMIT = 46_340
# Below this many vector elements, a task's startup overhead at each level outweighs the added parallelism.
MIN_CELLS_PER_TASK = 150_000
# Spark ML stores about 14 bytes per vector element, and each task scans its whole partition at every level.
MAX_CELLS_PER_TASK = 6_000_000


def fit_tree(
    train: DataFrame,
    task: Task,
    settings: TreeSettings,
    categories_from: DataFrame | None = None,
    is_staged: bool = False,
) -> TreeModel:
    """Fit a tree on all rows of ``train``, which must be valid examples for the task.

    String features are one-hot encoded using the categories in ``categories_from`` if provided, otherwise
    ``train``. Encodings and thresholds depend only on the data values, so the tree is independent of row order.
    Set ``is_staged`` to skip the staging copy when the input is already cheap to read repeatedly.
    """
    check_impurity(settings.impurity, task)
    spark = train.sparkSession
    projected_df = train.selectExpr(*map(quoted, task.columns))
    with nullcontext(projected_df) if is_staged else staged(projected_df) as rows:
        counts = RowCounts.of(rows)
        category_source = rows if categories_from is None else categories_from
        encodings = run_concurrently(
            spark,
            [
                lambda: {
                    name: _categories_by_frequency(category_source, name)
                    for name in task.categorical
                },
                lambda: CategoricalFeatureIndex.learn(
                    rows, task.numeric, settings.max_categories
                ),
                lambda: learn_cut_points(
                    rows, counts, task.numeric, settings.max_bins, settings.seed
                ),
            ],
        )
        layout = VectorLayout(task, *encodings)
        if settings.learner is Learner.AGGREGATES:
            tree = grow_exact_tree(
                rows, task, settings.impurity, settings.max_depth, settings.max_bins
            )
        elif counts.n_rows < 2:
            # Spark ML fails to fit when there are too few rows to split.
            tree = grow_exact_tree(rows, task, settings.impurity, max_depth=0)
        elif settings.learner is Learner.HISTOGRAMS:
            tree = grow_from_histograms(rows, counts.task_sizes, layout, settings)
        else:
            row_limits = (
                1 + n_cells // len(layout.slots)
                for n_cells in (MIN_CELLS_PER_TASK, MAX_CELLS_PER_TASK)
            )
            rebalanced_df = rebalance_with_row_limit(
                rows, counts.task_sizes, *row_limits
            )
            tree = tree_from_spark_model(
                spark, _fit_spark_tree(rebalanced_df, layout, settings), layout
            )
    return TreeModel(
        tree, settings, len(layout.slots), layout.numbering.codes, layout.categories
    )


def tree_from_spark_model(
    spark: SparkSession, fitted: SparkTree, layout: VectorLayout
) -> Tree:
    """Convert a Spark ML model to a ``Tree``, mapping vector slots back to columns, categories and codes."""
    records_by_id = {record["id"]: record for record in _node_records(spark, fitted)}
    nodes, splits = {}, {}
    stack = [(ROOT, records_by_id[0])]
    while stack:
        node_id, record = stack.pop()
        nodes[node_id] = _parse_node_stats(record, layout.task)
        if record["leftChild"] >= 0:
            splits[node_id], left, right = _parse_split(
                record, layout.slots[record["split"]["featureIndex"]]
            )
            stack += [
                (2 * node_id, records_by_id[left]),
                (2 * node_id + 1, records_by_id[right]),
            ]
    return Tree(layout.task, nodes, splits)


def _fit_spark_tree(
    rows: DataFrame, layout: VectorLayout, settings: TreeSettings
) -> SparkTree:
    estimator = (
        DecisionTreeClassifier if layout.task.binary else DecisionTreeRegressor
    )(
        impurity=settings.impurity.value,
        maxDepth=settings.max_depth,
        maxBins=_NO_BIN_LIMIT,
    )
    with cached(layout.numbered(rows)) as indexed_df:
        return estimator.fit(layout.labeled_vectors(indexed_df))


def _node_records(spark: SparkSession, fitted: SparkTree) -> list[dict[str, Any]]:
    """Return the node records Spark ML would persist. PySpark does not expose them, so they are read from the JVM as JSON."""
    jvm = spark._jvm
    node_data = getattr(
        jvm.org.apache.spark.ml.tree, "DecisionTreeModelReadWrite$NodeData$"
    )
    records = getattr(node_data, "MODULE$").build(fitted._java_obj.rootNode(), 0)._1()
    jackson = jvm.com.fasterxml.jackson
    accessor = jackson.annotation.PropertyAccessor
    visibility = jackson.annotation.JsonAutoDetect.Visibility
    mapper = jackson.databind.ObjectMapper()
    mapper.setVisibility(accessor.ALL, visibility.NONE).setVisibility(
        accessor.FIELD, visibility.ANY
    )
    return json.loads(
        mapper.writeValueAsString(
            jvm.scala.jdk.javaapi.CollectionConverters.asJava(records)
        )
    )


def _parse_node_stats(
    record: Mapping[str, Any], task: Task
) -> RegressionStats | ClassCounts:
    if task.binary:
        return ClassCounts(*map(int, record["impurityStats"]))
    return RegressionStats(record["rawCount"], float(record["prediction"]))


def _parse_split(record: Mapping[str, Any], slot: Slot) -> tuple[Split, int, int]:
    """Parse a node record into a ``Split`` and the record IDs of that split's left and right children."""
    split_values = record["split"]["leftCategoriesOrThreshold"]
    left = record["leftChild"]
    right = record["rightChild"]
    if slot.category is not None:
        other_child, matching_child = (
            (right, left) if split_values == [1.0] else (left, right)
        )
        return Split(slot.feature, category=slot.category), other_child, matching_child
    if slot.codes is not None:
        return (
            Split(
                slot.feature,
                left_values=tuple(sorted(slot.codes[int(idx)] for idx in split_values)),
            ),
            left,
            right,
        )
    return Split(slot.feature, threshold=slot.cuts[int(split_values[0])]), left, right


def _categories_by_frequency(rows: DataFrame, column: str) -> tuple[str, ...]:
    counts = (
        rows.selectExpr(f"{quoted(column)} AS category")
        .dropna()
        .groupBy("category")
        .count()
        .collect()
    )
    return tuple(
        category
        for category, _ in sorted(
            counts, key=lambda row: (-row["count"], row["category"])
        )
    )
