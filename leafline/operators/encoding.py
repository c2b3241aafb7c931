"""Category indices, one-hot encodings and feature vectors, stored as plain columns that any reader can use.

An encoding is fitted on one DataFrame and can then be applied to any other. With k known
categories, unseen values get index k. The indices match those of Spark ML's
``StringIndexer`` and ``VectorIndexer``, but applying them needs no per-row UDF call.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, expr

from leafline.functions.expressions import array_sql, double_sql, quoted
from leafline.operators.lookup import SizedTable, lookup_join
from leafline.operators.numbering import number_in_order
from leafline.operators.profiling import get_lowest_values
from leafline.operators.reshape import stack_columns
from leafline.task import Task

# Number of rows sampled to rule out clearly continuous features before the full scan.
GLIMPSE_ROWS = 1_000


def one_hot_sql(slot: str, width: int) -> str:
    """Build SQL for a one-hot array of length ``width`` with a 1 at index ``slot``, or all zeros if out of range."""
    return f"""if({slot} >= 0 AND {slot} < {width},
                  concat(array_repeat(0D, {slot}), array(1D), array_repeat(0D, {width} - {slot} - 1)),
                  array_repeat(0D, {width}))"""


@dataclass(frozen=True)
class CategoryIndex:
    """Zero-based indices for a column's non-null values, stored as a table to support any cardinality."""

    column: str
    table: SizedTable

    @classmethod
    def by_frequency(cls, rows: DataFrame, column: str) -> CategoryIndex:
        """Index values by descending frequency, breaking ties by ascending value."""
        return cls._learn(rows, column, [desc("n_rows"), asc(column)])

    @classmethod
    def by_value(cls, rows: DataFrame, column: str) -> CategoryIndex:
        """Index values in ascending order."""
        return cls._learn(rows, column, [asc(column)])

    @classmethod
    def _learn(
        cls, rows: DataFrame, column: str, order_by: Sequence[Column]
    ) -> CategoryIndex:
        non_null_df = rows.filter(col(column).isNotNull())
        counts = SizedTable.of(
            non_null_df.groupBy(column).agg(expr("count(*) AS n_rows"))
        )
        indexed_df = number_in_order(counts, order_by, "category_index")
        entries_df = indexed_df.selectExpr(
            quoted(column), "int(category_index) AS category_index", "n_rows"
        )
        return cls(column, replace(counts, rows=entries_df))

    @property
    def size(self) -> int:
        """The number of known categories."""
        return self.table.n_rows

    @property
    def entries(self) -> DataFrame:
        """One row per category, with its ``category_index`` and its frequency in ``n_rows``."""
        return self.table.rows

    def with_index(self, rows: DataFrame, name: str = "category_index") -> DataFrame:
        """Add a category index column. Null and unseen values get index ``size``."""
        lookup_table = replace(
            self.table,
            rows=self.entries.select(self.column, col("category_index").alias(name)),
        )
        joined_df = lookup_join(rows, lookup_table, [self.column])
        return joined_df.selectExpr(
            *map(quoted, rows.columns),
            f"coalesce({quoted(name)}, {self.size}) AS {quoted(name)}",
        )

    def with_one_hot(
        self, rows: DataFrame, name: str, unseen_slot: bool = False
    ) -> DataFrame:
        """Add a one-hot encoded array column with one element per category.

        Null and unseen values encode as all zeros, or as a 1 in an extra trailing element if ``unseen_slot`` is set.
        """
        one_hot = expr(one_hot_sql("_slot", self.size + int(unseen_slot)))
        return self.with_index(rows, "_slot").withColumn(name, one_hot).drop("_slot")


@dataclass(frozen=True)
class CategoricalFeatureIndex:
    """Category indices for numeric features with few enough distinct values to be treated as categorical.

    The value 0, if present, gets index 0 to preserve sparsity. Other values follow in ascending order.
    """

    features: tuple[str, ...]
    codes: Mapping[str, tuple[float, ...]]

    @classmethod
    def learn(
        cls, rows: DataFrame, features: Sequence[str], max_categories: int
    ) -> CategoricalFeatureIndex:
        """Fit the index on all ``rows``. Values in ``features`` must be finite.

        A feature that exceeds ``max_categories`` in a sample also exceeds it in the full table. Excluding it
        from the full scan does not affect the result and avoids shuffling its values.
        """
        if max_categories == 0:
            return cls(tuple(features), {})
        sample_rows = rows.selectExpr(*map(quoted, features)).take(GLIMPSE_ROWS)
        candidates = [
            name
            for name in features
            if len({row[name] for row in sample_rows}) <= max_categories
        ]

        distinct_values: dict[str, Sequence[float]] = dict.fromkeys(candidates, ())
        if candidates:
            lowest_values_df = get_lowest_values(
                stack_columns(rows, candidates).distinct(), max_categories + 1
            )
            distinct_values |= {
                candidates[entry.column_no]: entry.lowest
                for entry in lowest_values_df.collect()
            }
        categories = {
            name: tuple(sorted(values, key=lambda value: (value != 0, value)))
            for name, values in distinct_values.items()
            if len(values) <= max_categories
        }
        return cls(tuple(features), categories)

    def vector(self) -> Column:
        """Assemble all features into an array, replacing categorical values with their indices."""
        feature_exprs = [
            self.number_sql(name) if name in self.codes else quoted(name)
            for name in self.features
        ]
        return expr(array_sql(feature_exprs))

    def n_unseen(self) -> Column:
        """Count the categorical values in each row that were not seen during fitting."""
        unseen_exprs = [
            f"int({self.number_sql(name)} = {len(values)})"
            for name, values in self.codes.items()
        ]
        return expr(" + ".join(["0", *unseen_exprs]))

    def number_sql(self, name: str) -> str:
        """Build SQL that maps a categorical feature's value to its index."""
        values = self.codes[name]
        position = (
            f"array_position({array_sql(map(double_sql, values))}, {quoted(name)})"
        )
        # array_position returns 0 for an unseen value, which pmod wraps to one past the last index.
        return f"double(pmod({position} - 1, {len(values) + 1}))"


def build_labeled_points(rows: DataFrame, task: Task, keep: Sequence[str]) -> DataFrame:
    """Return the task's examples with the ``keep`` columns, a ``label`` and a ``features`` array.

    Each categorical column's one-hot encoding comes first, by descending frequency, followed by the unchanged
    numeric columns. Use ``pyspark.ml.functions.array_to_vector`` to convert the array to an ML vector.
    """
    encoded_df = examples_df = task.examples(rows)
    one_hot_cols = [f"_slots_{position}" for position in range(len(task.categorical))]
    for column, name in zip(task.categorical, one_hot_cols):
        encoded_df = CategoryIndex.by_frequency(examples_df, column).with_one_hot(
            encoded_df, name
        )
    concat_args = ", ".join([*one_hot_cols, array_sql(map(quoted, task.numeric))])
    return encoded_df.selectExpr(
        *map(quoted, keep),
        f"{quoted(task.label)} AS label",
        f"concat({concat_args}) AS features",
    )
