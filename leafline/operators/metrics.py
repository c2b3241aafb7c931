"""Exact regression metrics, confusion matrices and ROC curves for any number of groups in one pass.

Spark's evaluators return one metric per job and bin the ROC curve, so plain aggregations are used instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from leafline.functions.expressions import array_sql, quoted
from leafline.operators.histogram import Histogram

# Maps each confusion matrix cell to its (predicted class, actual label).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "tn": (0, 0), "fn": (0, 1)}


def rmse(label: str, prediction: str = "prediction") -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return expr(f"sqrt(avg(pow({quoted(prediction)} - {quoted(label)}, 2)))")


def compute_regression_metrics(
    scored_df: DataFrame, label: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``rmse``, ``mse``, ``mae`` and ``r2`` (null for a constant label) from ``prediction``."""
    actual = quoted(label)
    mse = f"avg(pow(prediction - {actual}, 2))"
    return scored_df.groupBy(*group_cols).agg(
        expr("count(*) AS n_rows"),
        rmse(label).alias("rmse"),
        expr(f"{mse} AS mse"),
        expr(f"avg(abs(prediction - {actual})) AS mae"),
        expr(
            f"if(min({actual}) < max({actual}), 1 - try_divide({mse}, var_pop({actual})), NULL) AS r2"
        ),
    )


def compute_confusion_matrix(
    scored_df: DataFrame, label: str, group_cols: Sequence[str] = (), weight: str = "1L"
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``tn``, ``fn`` and ``auc`` from the classes in the ``prediction`` column.

    ``weight`` is a SQL expression for each row's sample weight.
    """
    cell_counts = [
        expr(
            f"coalesce(sum({weight}) FILTER (WHERE prediction = {predicted} AND {quoted(label)} = {actual}), 0) AS {name}"
        )
        for name, (predicted, actual) in CONFUSION_CELLS.items()
    ]
    return (
        scored_df.groupBy(*group_cols).agg(*cell_counts).withColumn("auc", class_auc())
    )


def class_auc() -> Column:
    """Return the ROC AUC of hard class predictions, which equals the mean recall of the two classes."""
    return expr("(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2")


def count_labels(df: DataFrame, label: str, group_cols: Sequence[str]) -> DataFrame:
    """Count the rows labelled 0 (``n_neg``) and 1 (``n_pos``) in each group."""
    return df.groupBy(*group_cols).agg(
        expr(f"count_if({quoted(label)} = 0) AS n_neg"),
        expr(f"count_if({quoted(label)} = 1) AS n_pos"),
    )


def area_under_roc(counts: Histogram, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC AUC from ``count_labels`` output per score ``value``, counting tied pairs as half.

    Returns ``n_positive``, ``n_negative`` and ``auc``, which is null if either class is missing. Uses
    cumulative sums to avoid materializing the positive-negative pairs.
    """
    return (
        counts.running_totals(group_cols, ["n_neg"])
        .groupBy(*group_cols)
        .agg(
            expr("sum(n_pos) AS n_positive"),
            expr("sum(n_neg) AS n_negative"),
            expr(
                "try_divide(sum(n_pos * (n_neg_so_far - n_neg / 2)), double(sum(n_pos)) * sum(n_neg)) AS auc"
            ),
        )
    )


def areas_under_roc(
    leaf_counts: DataFrame, group_cols: Sequence[str], score_cols: Mapping[str, str]
) -> DataFrame:
    """Compute ``area_under_roc`` for several scores at once from ``count_labels`` output per tree leaf.

    ``score_cols`` maps each output column name to its input score column.
    """
    scores_sql = array_sql(map(quoted, score_cols.values()))
    counts = (
        leaf_counts.selectExpr(
            *group_cols,
            "n_neg",
            "n_pos",
            f"posexplode({scores_sql}) AS (score_no, value)",
        )
        .repartition(*(group_cols or ["score_no"]))
        .groupBy(*group_cols, "score_no", "value")
        .agg(expr("sum(n_neg) AS n_neg"), expr("sum(n_pos) AS n_pos"))
    )
    auc_exprs = [
        expr(f"max(auc) FILTER (WHERE score_no = {i}) AS {name}")
        for i, name in enumerate(score_cols)
    ]
    return (
        area_under_roc(Histogram(counts), [*group_cols, "score_no"])
        .groupBy(*group_cols)
        .agg(
            expr("max(n_positive) AS n_positive"),
            expr("max(n_negative) AS n_negative"),
            *auc_exprs,
        )
    )


def with_roc_points(counts: Histogram, group_cols: Sequence[str]) -> DataFrame:
    """Add ROC points to ``count_labels`` output, using each score ``value`` as a threshold.

    ``tp`` and ``fp`` count the rows at or above the threshold by label; ``tpr`` and ``fpr`` are their rates.
    """
    at_or_above = counts.running_totals(group_cols, ["n_neg", "n_pos"]).selectExpr(
        "*",
        "n_pos_in_all - n_pos_so_far + n_pos AS tp",
        "n_neg_in_all - n_neg_so_far + n_neg AS fp",
    )
    return at_or_above.selectExpr(
        *counts.rows.columns,
        "tp",
        "fp",
        "try_divide(tp, n_pos_in_all) AS tpr",
        "try_divide(fp, n_neg_in_all) AS fpr",
    )
