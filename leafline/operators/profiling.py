"""Column profiling for training data: data quality, distributions and predictive power.

Columns are unpivoted and aggregated together, so a profile takes one pass regardless of the column count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)
from pyspark.sql.types import DoubleType

from leafline.functions.expressions import array_sql, nested_literal, quoted
from leafline.functions.values import finite_or_null_sql, finite_sql
from leafline.operators.histogram import Histogram
from leafline.operators.metrics import area_under_roc, count_labels, with_roc_points
from leafline.operators.reshape import (
    column_name,
    create_small_dataframe,
    stack_columns,
)
from leafline.parallel import coalesce_for_sketching
from leafline.task import Task

# The relative rank error of a quantile sketch is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000
# A distinct-count sketch retains 2**14 hashes: exact up to that cardinality, within about 0.8% above it.
DISTINCT_SKETCH_LOG_SIZE = 14
# Number of quantiles per class used to approximate a ROC curve.
ROC_QUANTILES = 500


def count_invalid_values(df: DataFrame, task: Task) -> DataFrame:
    """Count the values that would fail training, with one row per numeric feature and one for the label.

    ``n_null`` counts nulls and ``n_invalid`` counts other invalid values. ``n_sole_fault`` counts rows
    where only this column is null or invalid. ``min_value`` and ``max_value`` cover valid values only.
    """
    columns = [*task.numeric, task.label]
    label = col(quoted(task.label))
    # Replace invalid class labels with NaN so that the same finiteness check validates every column.
    normalized_df = df.withColumn(
        task.label,
        when(task.has_label() | label.isNull(), label).otherwise(float("nan")),
    )
    n_invalid_sql = " + ".join(f"if({finite_sql(name)}, 0, 1)" for name in columns)
    stacked_df = normalized_df.selectExpr(
        f"{n_invalid_sql} AS n_faults", f"{array_sql(map(quoted, columns))} AS cells"
    ).selectExpr("n_faults", "posexplode(cells) AS (column_no, value)")
    valid_value_sql = f"if({finite_sql('value')}, value, NULL)"
    summaries = stacked_df.groupBy("column_no").agg(
        expr("count(*) AS n_rows"),
        expr("count(*) - count(value) AS n_null"),
        expr(f"count(value) - count({valid_value_sql}) AS n_invalid"),
        expr(f"count_if({valid_value_sql} IS NULL AND n_faults = 1) AS n_sole_fault"),
        expr(f"min({valid_value_sql}) AS min_value"),
        expr(f"max({valid_value_sql}) AS max_value"),
    )
    return _fill_missing_columns(summaries, columns).fillna(
        0, ["n_rows", "n_null", "n_invalid", "n_sole_fault"]
    )


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``distinct_estimate`` and exact non-null count ``n_values`` (finite only for doubles).

    The theta sketch retains the smallest hashes, so row order and duplicates do not affect the estimate.
    """
    double_cols = [field.name for field in df.schema if field.dataType == DoubleType()]
    values = df.selectExpr(
        *(
            finite_or_null_sql(name) if name in double_cols else quoted(name)
            for name in columns
        )
    )
    hashes = values.selectExpr(
        *(
            f"if({name} IS NULL, NULL, xxhash64({name})) AS {name}"
            for name in map(quoted, columns)
        )
    )
    estimate = theta_sketch_estimate(
        theta_sketch_agg("value", DISTINCT_SKETCH_LOG_SIZE)
    )
    estimates = (
        stack_columns(coalesce_for_sketching(hashes), columns)
        .groupBy("column_no")
        .agg(expr("count(*) AS n_values"), estimate.alias("distinct_estimate"))
    )
    return _fill_missing_columns(estimates, columns).fillna(0)


def get_lowest_values(distinct_df: DataFrame, n_values: int) -> DataFrame:
    """Return the ``lowest`` values per ``column_no`` as an ascending array, given deduplicated, unpivoted input."""
    # Spark applies the rank limit before the shuffle, so even high-cardinality columns shuffle few rows.
    return (
        distinct_df.selectExpr(
            "*", "row_number() OVER (PARTITION BY column_no ORDER BY value) AS place"
        )
        .filter(f"place <= {n_values}")
        .groupBy("column_no")
        .agg(expr("sort_array(collect_list(value)) AS lowest"))
    )


def profile_distinct_values(
    df: DataFrame, columns: Sequence[str], max_values: int
) -> DataFrame:
    """Return each double column's exact ``n_distinct``, and its ``ascending`` values if at most ``max_values``."""
    distinct_df = stack_columns(df, columns).distinct()
    counts = distinct_df.groupBy("column_no").agg(expr("count(*) AS n_distinct"))
    return _fill_missing_columns(
        counts.join(get_lowest_values(distinct_df, max_values), "column_no"), columns
    ).selectExpr(
        "column_name",
        "coalesce(n_distinct, 0) AS n_distinct",
        f"if(n_distinct > {max_values}, NULL, coalesce(lowest, array())) AS ascending",
    )


def estimate_bin_thresholds(
    df: DataFrame, columns: Sequence[str], bin_counts: Sequence[int]
) -> DataFrame:
    """Estimate equal-frequency bin thresholds for each column's finite values.

    Returns one row per column, ``max_bins`` and ``cut_no``. All bin counts share one sketch per column.
    """
    cuts = [
        {"max_bins": n_bins, "cut_no": cut_no}
        for n_bins in bin_counts
        for cut_no in range(1, n_bins)
    ]
    probabilities = nested_literal(
        [cut["cut_no"] / cut["max_bins"] for cut in cuts], "array<double>"
    )
    quantiles = (
        _stack_finite_values(coalesce_for_sketching(df), columns)
        .groupBy("column_no")
        .agg(
            expr("count(*) AS n_values"),
            percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias("found"),
        )
    )
    exploded_df = quantiles.selectExpr(
        "column_no", "n_values", "posexplode(found) AS (position, threshold)"
    )
    thresholds = exploded_df.withColumn(
        "cut",
        nested_literal(cuts, "array<struct<max_bins:int,cut_no:int>>")[col("position")],
    )
    return _with_column_names(
        thresholds.select("column_no", "cut.*", "n_values", "threshold"), columns
    )


def compute_exact_bin_thresholds(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Return the distinct values at ranks ``ceil(k n / n_bins)``, 0 < k < n_bins, per column of n finite values."""
    thresholds: dict[str, list[float]] = {name: [] for name in columns}
    if not columns:
        return thresholds
    for column_no, value in sorted(
        compute_bin_edges_by_group(df, columns, n_bins).collect()
    ):
        thresholds[columns[column_no]].append(value)
    return thresholds


def compute_bin_edges_by_group(
    df: DataFrame, columns: Sequence[str], n_bins: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Like ``compute_exact_bin_thresholds``, but per group, returning ``group_cols``, ``column_no`` and ``value``."""
    counts = (
        stack_columns(df, columns, group_cols)
        .groupBy(*group_cols, "column_no", "value")
        .agg(expr("count(*) AS n"))
    )
    cumulative_counts = Histogram.of_any_size(counts).running_totals(
        [*group_cols, "column_no"], ["n"]
    )
    # The first r ranks contain floor(r * n_bins / n) of the target ranks.
    is_bin_edge = f"least(n_so_far * {n_bins} DIV n_in_all, {n_bins - 1}) > (n_so_far - n) * {n_bins} DIV n_in_all"
    return cumulative_counts.filter(is_bin_edge).select(
        *group_cols, "column_no", "value"
    )


def compute_drift(
    history_df: DataFrame, feed_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure the distribution drift of each column's finite values from ``history_df`` to ``feed_df``.

    Returns both counts, ``max_gap`` (the Kolmogorov-Smirnov statistic) and ``n_outside`` (the number of
    feed values outside the historical range). The last two are null if either input has no finite values.
    """
    quoted_cols = list(map(quoted, columns))
    combined_df = history_df.selectExpr(*quoted_cols, "false AS _is_fed").union(
        feed_df.selectExpr(*quoted_cols, "true")
    )
    counts = (
        _stack_finite_values(combined_df, columns, ["_is_fed"])
        .groupBy("column_no", "value")
        .agg(expr("count_if(NOT _is_fed) AS old"), expr("count_if(_is_fed) AS new"))
    )
    cumulative_counts = Histogram.of_any_size(counts).running_totals(
        ["column_no"], ["old", "new"]
    )
    out_of_range_sql = "if(old = 0 AND old_so_far IN (0, old_in_all), new, 0)"
    drift_stats = cumulative_counts.groupBy("column_no").agg(
        expr("sum(old) AS n_history"),
        expr("sum(new) AS n_feed"),
        expr(
            "max(abs(try_divide(old_so_far, old_in_all) - try_divide(new_so_far, new_in_all))) AS max_gap"
        ),
        expr(
            f"sum({out_of_range_sql}) FILTER (WHERE old_in_all > 0 AND new_in_all > 0) AS n_outside"
        ),
    )
    return _fill_missing_columns(drift_stats, columns).fillna(
        0, ["n_history", "n_feed"]
    )


def compute_feature_aucs(df: DataFrame, task: Task) -> DataFrame:
    """Compute the exact ROC AUC of each numeric feature used as a score, over labelled rows where it is finite."""
    stacked_df = _stack_finite_values(
        df.filter(task.has_label()), task.numeric, [task.label]
    )
    counts = Histogram.of_any_size(
        count_labels(stacked_df, task.label, ["column_no", "value"])
    )
    aucs = area_under_roc(counts, ["column_no"])
    return _fill_missing_columns(aucs, task.numeric).fillna(
        0, ["n_positive", "n_negative"]
    )


def estimate_feature_rocs(df: DataFrame, task: Task) -> DataFrame:
    """Estimate each numeric feature's ROC curve as its ``tpr`` at every ``fpr_percent`` from 1 to 99.

    Per-class quantiles are sketched in one pass. The curve is computed exactly from those quantiles
    and is within 0.002 of the curve for the full dataset.
    """
    probabilities = nested_literal(
        [(k + 0.5) / ROC_QUANTILES for k in range(ROC_QUANTILES)], "array<double>"
    )
    quantiles = (
        _stack_finite_values(
            coalesce_for_sketching(df.filter(task.has_label())),
            task.numeric,
            [task.label],
        )
        .groupBy("column_no", task.label)
        .agg(
            percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias("found")
        )
        .repartition("column_no")
        .withColumn("value", explode("found"))
    )
    points = with_roc_points(
        Histogram(count_labels(quantiles, task.label, ["column_no", "value"])),
        ["column_no"],
    )

    # The segment ending at each point covers false positive counts in (fp - n_neg, fp].
    segments = points.filter("tpr IS NOT NULL").selectExpr(
        "*",
        f"int(100 * (fp - n_neg) DIV {ROC_QUANTILES}) + 1 AS first_percent",
        f"least(int(100 * fp DIV {ROC_QUANTILES}), 99) AS last_percent",
    )
    fpr_grid = segments.filter("first_percent <= last_percent").selectExpr(
        "*", "explode(sequence(first_percent, last_percent)) AS fpr_percent"
    )
    interpolated_tpr = f"(tp - n_pos * (fp - fpr_percent * {ROC_QUANTILES} / 100) / n_neg) / {ROC_QUANTILES} AS tpr"
    return _with_column_names(
        fpr_grid.selectExpr("column_no", "fpr_percent", interpolated_tpr), task.numeric
    )


def _stack_finite_values(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    return stack_columns(df, columns, id_cols).filter(finite_sql("value"))


def _with_column_names(column_stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    return column_stats.select(column_name(columns).alias("column_name"), "*").drop(
        "column_no"
    )


def _fill_missing_columns(column_stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``column_no`` with ``column_name``, adding a row of nulls for each column with no values."""
    names = create_small_dataframe(
        column_stats.sparkSession,
        enumerate(columns),
        "column_no int, column_name string",
    )
    return names.join(column_stats, "column_no", "left").drop("column_no")
