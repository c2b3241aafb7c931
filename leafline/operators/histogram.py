"""Running totals over the distinct values of columns of any cardinality.

Exact split points, quantiles and ROC AUC all require scanning a column's values in sorted order.
A window would do that in one task per column. Instead, high-cardinality columns are split into ranges
that are summed in parallel, and each range is then offset by the totals of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leafline.functions.expressions import nested_literal, count_below
from leafline.parallel import get_parallelism
from leafline.storage import stage, stage_and_measure

# Up to this row count, processing a histogram in a single task is faster than splitting it into ranges.
MAX_UNCUT_ROWS = 500_000
RANGES_PER_TASK = 16
PROBES_PER_RANGE = 8

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Histogram:
    """Measures summed by group and distinct ``value``.

    Use ``Histogram(rows)`` for groups known to have low cardinality, such as a tree's leaf scores.
    Otherwise, use ``of_any_size``.

    Attributes:
        rows: one row per group and value.
        cuts: ascending range boundaries for each ``column_no``. They only distribute work and never affect results.
    """

    rows: DataFrame
    cuts: Sequence[Sequence[float]] = ()

    @classmethod
    def of_any_size(cls, rows: DataFrame) -> Histogram:
        """Materialize ``rows`` and split large inputs into ranges. Each group must have a single ``column_no``."""
        staged_df, stats = stage_and_measure(
            rows, n_rows="count(*)", n_columns="max(column_no) + 1"
        )
        if stats["n_rows"] <= MAX_UNCUT_ROWS:
            return cls(staged_df)

        # As in range partitioning, the sample size depends only on the cluster size.
        n_samples = (
            PROBES_PER_RANGE * RANGES_PER_TASK * get_parallelism(rows.sparkSession)
        )
        sample_df = staged_df.select("column_no", "value").sample(
            fraction=min(1.0, n_samples / stats["n_rows"]), seed=0
        )
        sorted_samples: list[list[float]] = [[] for _ in range(stats["n_columns"])]
        for column_no, value in sorted(sample_df.collect()):
            sorted_samples[column_no].append(value)
        return cls(
            staged_df,
            [values[PROBES_PER_RANGE::PROBES_PER_RANGE] for values in sorted_samples],
        )

    @property
    def is_cut(self) -> bool:
        """Whether any column has more than one range."""
        return any(self.cuts)

    def cut_alike(self, rows: DataFrame) -> Histogram:
        """Build a histogram with the same range boundaries. Its groups must only contain values present in this one."""
        return Histogram(stage(rows), self.cuts)

    def running_totals(
        self, group: Sequence[str], sum_cols: Sequence[str]
    ) -> DataFrame:
        """Compute running totals of ``sum_cols`` within each group, ordered by ascending value.

        Adds ``<col>_so_far`` (including the current row), ``<col>_in_all`` and ``next_value``. If the histogram
        is split into ranges, the result also has ``range_no`` and is partitioned by group and ``range_no``.
        """
        if self.is_cut:
            return self._running_totals_by_range(group, sum_cols)
        value_window = f"PARTITION BY {', '.join(group)} ORDER BY value"
        return self.rows.selectExpr(
            "*",
            *(
                f"sum({name}) OVER ({value_window} {_CUMULATIVE_FRAME}) AS {name}_so_far"
                for name in sum_cols
            ),
            *(
                f"sum({name}) OVER ({value_window} {_UNBOUNDED_FRAME}) AS {name}_in_all"
                for name in sum_cols
            ),
            f"lead(value) OVER ({value_window}) AS next_value",
        )

    def _running_totals_by_range(
        self, group: Sequence[str], sum_cols: Sequence[str]
    ) -> DataFrame:
        boundaries = nested_literal(self.cuts, "array<array<double>>")[col("column_no")]
        bucketed_df = self.rows.withColumn(
            "range_no", count_below(col("value"), boundaries, max(map(len, self.cuts)))
        )

        range_window = f"PARTITION BY {', '.join(group)} ORDER BY range_no"
        range_offsets_df = (
            bucketed_df.groupBy(*group, "range_no")
            .agg(
                F.min("value").alias("value"),
                *(F.sum(name).alias(name) for name in sum_cols),
            )
            .selectExpr(
                *group,
                "range_no",
                *(
                    f"coalesce(sum({name}) OVER ({range_window} {_PRECEDING_FRAME}), 0) AS {name}_before"
                    for name in sum_cols
                ),
                *(
                    f"sum({name}) OVER ({range_window} {_UNBOUNDED_FRAME}) AS {name}_in_all"
                    for name in sum_cols
                ),
                f"lead(value) OVER ({range_window}) AS value_after",
            )
        )
        value_window = f"PARTITION BY {', '.join(group)}, range_no ORDER BY value"
        local_totals_df = bucketed_df.selectExpr(
            "*",
            *(
                f"sum({name}) OVER ({value_window} {_CUMULATIVE_FRAME}) AS {name}_within"
                for name in sum_cols
            ),
            f"lead(value) OVER ({value_window}) AS next_within",
        )
        return local_totals_df.join(
            range_offsets_df, [*group, "range_no"], "left"
        ).selectExpr(
            *bucketed_df.columns,
            *(f"{name}_before + {name}_within AS {name}_so_far" for name in sum_cols),
            *(f"{name}_in_all" for name in sum_cols),
            "coalesce(next_within, value_after) AS next_value",
        )
