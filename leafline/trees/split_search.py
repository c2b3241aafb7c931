"""Exhaustive split search over a histogram of label statistics per feature value.

A split's gain is the parent's impurity minus the row-weighted mean impurity of its children. Gains within
floating-point tolerance count as ties, which go to the earlier feature and then the lower value. This makes
the result independent of how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from leafline.functions.expressions import quoted
from leafline.operators.histogram import Histogram
from leafline.operators.reshape import column_name, stack_columns
from leafline.trees.settings import Impurity

# Tolerances for tied gains: relative to the label variance for regression, absolute for classification.
VARIANCE_TOLERANCE = 1e-9
CLASS_TOLERANCE = 1e-12


def best_thresholds(
    df: DataFrame, features: Sequence[str], label: str, impurities: Sequence[Impurity]
) -> DataFrame:
    """Find the best midpoint between adjacent values for each impurity and each feature with at least two values.

    Returns ``impurity``, ``feature``, ``threshold``, ``gain``, and each side's row count (``n_left``,
    ``n_right``) and label sum (``sum_left``, ``sum_right``).
    """
    sums_df = label_sums(
        _unpivot_features(df, features, label, impurities), ["column_no", "value"]
    )
    best_splits_df = best_splits(
        Histogram.of_any_size(sums_df), ["column_no"], impurities
    )
    return best_splits_df.withColumns(
        {"feature": column_name(features), "threshold": col("midpoint")}
    )


def best_value_sets(
    df: DataFrame, features: Sequence[str], label: str, max_values: int
) -> DataFrame:
    """Find the best categorical split for each feature with 2 to ``max_values`` distinct values.

    For variance, the optimal subset is a prefix of the values sorted by mean label, so only prefixes are
    evaluated. Returns ``left_values`` in place of the threshold returned by ``best_thresholds``.
    """
    sums_df = label_sums(
        _unpivot_features(df, features, label, [Impurity.VARIANCE]),
        ["column_no", "value"],
    )
    # One value over the limit is enough to exclude a feature, and Spark drops the rest before the shuffle.
    mean_window = "PARTITION BY column_no ORDER BY total / n, value"
    ranked_df = sums_df.selectExpr(
        "*", f"row_number() OVER ({mean_window}) AS place"
    ).filter(f"place <= {max_values + 1}")
    encoded_df = ranked_df.selectExpr(
        "* EXCEPT (value, place)",
        "double(place) AS value",
        f"sort_array(collect_list(value) OVER ({mean_window})) AS left_values",
        "count(*) OVER (PARTITION BY column_no) AS n_values",
    ).filter(f"n_values <= {max_values}")
    best_splits_df = best_splits(
        Histogram(encoded_df), ["column_no"], [Impurity.VARIANCE]
    )
    return best_splits_df.withColumn("feature", column_name(features))


def label_sums(unpivoted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the row count and the sum of ``label`` per key.

    For variance, the input also has a ``deviation`` column with the mean-centered label. Its sums stay
    numerically stable when labels are large and have little spread, unlike sums of the raw label.
    """
    agg_exprs = ["count(*) AS n", "sum(label) AS total"]
    if "deviation" in unpivoted_df.columns:
        agg_exprs += [
            "sum(deviation) AS deviation",
            "sum(deviation * deviation) AS squares",
        ]
    return unpivoted_df.groupBy(*keys).agg(*map(expr, agg_exprs))


def best_splits(
    histogram: Histogram, group_cols: Sequence[str], impurities: Sequence[Impurity]
) -> DataFrame:
    """Select the best split per ``impurity`` and ``group_cols``, given ``label_sums`` keyed by ``column_no``.

    Each histogram row is a candidate split that sends values up to and including its own left or, if it
    has a ``category``, sends all other categories left. The result includes both sides' sums, ``midpoint``,
    ``gain``, and ``is_worthwhile``, which is true if the group's best gain exceeds the tolerance.
    """
    feature_keys = list(dict.fromkeys([*group_cols, "column_no"]))
    gain_structs = ", ".join(
        f"('{impurity}', {_gain_sql(impurity)}, {_tolerance_sql(impurity)})"
        for impurity in impurities
    )
    candidates_df = _candidate_splits(histogram, feature_keys).selectExpr(
        "*", f"inline(array({gain_structs})) AS (impurity, gain, tolerance)"
    )
    if histogram.is_cut:
        candidates_df = _prune_candidates(
            candidates_df, [*feature_keys, "range_no", "impurity"]
        )

    group_window = f"PARTITION BY {', '.join(group_cols)}, impurity"
    tied_df = candidates_df.selectExpr(
        "*", f"max(gain) OVER ({group_window}) AS best"
    ).filter("gain >= best - tolerance")
    return tied_df.selectExpr(
        "*",
        "best > tolerance AS is_worthwhile",
        f"row_number() OVER ({group_window} ORDER BY column_no, category, value) AS tie_no",
    ).filter("tie_no = 1")


def _candidate_splits(histogram: Histogram, feature_keys: Sequence[str]) -> DataFrame:
    """Return all splits with at least one row on each side."""
    stat_cols = [
        name
        for name in ("n", "total", "deviation", "squares")
        if name in histogram.rows.columns
    ]
    cumulative_df = histogram.running_totals(feature_keys, stat_cols)
    if "category" not in histogram.rows.columns:
        cumulative_df = cumulative_df.selectExpr("*", "string(NULL) AS category")
    left_sums_df = cumulative_df.selectExpr(
        "*",
        *(
            f"if(category IS NULL, {name}_so_far, {name}_in_all - {name}) AS {name}_left"
            for name in stat_cols
        ),
    )
    return left_sums_df.filter("n_left > 0 AND n_left < n_in_all").selectExpr(
        "*",
        "n_in_all - n_left AS n_right",
        "total_left AS sum_left",
        "total_in_all - total_left AS sum_right",
        # The midpoint of two adjacent doubles can round up to the larger one.
        "if(value / 2 + next_value / 2 < next_value, value / 2 + next_value / 2, value) AS midpoint",
    )


def _prune_candidates(candidates_df: DataFrame, range_keys: Sequence[str]) -> DataFrame:
    """Drop candidates that cannot be the best split, working within each partition to avoid a shuffle.

    A candidate is kept if its gain is within tolerance of the best in its value range and exceeds all earlier gains there.
    """
    window_prefix = f"PARTITION BY {', '.join(range_keys)} ORDER BY category, value ROWS BETWEEN UNBOUNDED PRECEDING"
    return candidates_df.selectExpr(
        "*",
        f"max(gain) OVER ({window_prefix} AND 1 PRECEDING) AS best_before",
        f"max(gain) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS best_in_range",
    ).filter(
        "gain >= best_in_range - tolerance AND (best_before IS NULL OR gain > best_before)"
    )


def _unpivot_features(
    df: DataFrame, features: Sequence[str], label: str, impurities: Sequence[Impurity]
) -> DataFrame:
    unpivoted_df = stack_columns(df, features, [label]).withColumnRenamed(
        label, "label"
    )
    if Impurity.VARIANCE not in impurities:
        return unpivoted_df
    (mean,) = df.selectExpr(f"coalesce(avg({quoted(label)}), 0D)").first()
    return unpivoted_df.withColumn("deviation", col("label") - mean)


def _gain_sql(impurity: Impurity) -> str:
    if impurity == Impurity.ENTROPY:
        weighted_entropy = f"n_left * {_entropy_sql('sum_left', 'n_left')} + n_right * {_entropy_sql('sum_right', 'n_right')}"
        return f"{_entropy_sql('total_in_all', 'n_in_all')} - ({weighted_entropy}) / n_in_all"
    # A split's variance reduction equals the between-group variance of its children, and Gini
    # impurity is twice the variance of a 0/1 label.
    factor, stat_col = (
        (1, "deviation") if impurity == Impurity.VARIANCE else (2, "total")
    )
    return f"{factor} * pow({stat_col}_left - {stat_col}_in_all / n_in_all * n_left, 2) / n_left / n_right"


def _entropy_sql(n_pos: str, n: str) -> str:
    p = f"({n_pos} / {n})"
    q = f"(({n} - {n_pos}) / {n})"
    return f"if({n_pos} IN (0, {n}), 0D, -{p} * log2({p}) - {q} * log2({q}))"


def _tolerance_sql(impurity: Impurity) -> str:
    if impurity == Impurity.VARIANCE:
        return f"{VARIANCE_TOLERANCE}D * squares_in_all / n_in_all"
    return f"{CLASS_TOLERANCE}D"
