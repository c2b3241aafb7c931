"""Feature vector assembly for training Spark ML trees."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr

from leafline.functions.expressions import (
    array_sql,
    nested_literal,
    count_below_sql,
    quoted,
)
from leafline.operators.encoding import CategoricalFeatureIndex, one_hot_sql
from leafline.task import Task

_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class Slot(NamedTuple):
    """One position in the feature vector: a one-hot indicator, a categorical code index or a bin index."""

    feature: str
    category: str | None = None
    codes: tuple[float, ...] | None = None
    cuts: tuple[float, ...] = ()

    @property
    def n_values(self) -> int:
        """The cardinality of a nominal slot, or 0 if the slot is ordered."""
        return 2 if self.category is not None else len(self.codes or ())

    @property
    def n_bins(self) -> int:
        """The number of distinct values the slot can take, whether nominal or ordered."""
        return self.n_values or len(self.cuts) + 1


@dataclass(frozen=True)
class VectorLayout:
    """One-hot slots for each string feature, followed by the numeric features as code or bin indices.

    Equivalent to a pipeline of ``StringIndexer``, ``OneHotEncoder``, ``Bucketizer``, ``VectorAssembler`` and
    ``VectorIndexer``, but avoids their per-row conversions on every training pass.
    """

    task: Task
    categories: Mapping[str, tuple[str, ...]]
    numbering: CategoricalFeatureIndex
    cuts: Mapping[str, tuple[float, ...]]

    @cached_property
    def slots(self) -> list[Slot]:
        """The slot definitions, in vector order."""
        one_hot_slots = [
            Slot(name, category)
            for name in self.task.categorical
            for category in self.categories[name]
        ]
        codes = self.numbering.codes
        return one_hot_slots + [
            Slot(name, codes=codes.get(name), cuts=self.cuts[name])
            for name in self.task.numeric
        ]

    def numbered(self, df: DataFrame) -> DataFrame:
        """Return ``label`` and a small integer index per feature, which is cheap to cache between passes."""
        category_indices = [
            array_position(
                nested_literal(self.categories[name], "array<string>"),
                col(quoted(name)),
            )
            - 1
            for name in self.task.categorical
        ]
        numeric_indices = [expr(self._number_sql(name)) for name in self.task.numeric]
        columns = (
            index_col.cast("int").alias(f"no_{i}")
            for i, index_col in enumerate(category_indices + numeric_indices)
        )
        return df.select(col(quoted(self.task.label)).alias("label"), *columns)

    def labeled_vectors(self, indexed_df: DataFrame) -> DataFrame:
        """Return ``label`` and ``features`` columns, with Spark ML metadata marking the nominal slots."""
        column_by_feature = dict(zip(self.task.features, indexed_df.columns[1:]))
        one_hot_exprs = [
            one_hot_sql(column_by_feature[name], len(self.categories[name]))
            for name in self.task.categorical
        ]
        feature_array = expr(
            f"concat({', '.join([*one_hot_exprs, array_sql(map(column_by_feature.get, self.task.numeric))])})"
        )

        nominal_attrs = [
            {"idx": i, "num_vals": slot.n_values}
            for i, slot in enumerate(self.slots)
            if slot.n_values
        ]
        attributes = {
            "num_attrs": len(self.slots),
            "attrs": {"nominal": nominal_attrs} if nominal_attrs else {},
        }
        return indexed_df.select(
            col("label").alias(
                "label", metadata=_TWO_CLASSES if self.task.binary else None
            ),
            array_to_vector(feature_array).alias(
                "features", metadata={"ml_attr": attributes}
            ),
        )

    def _number_sql(self, name: str) -> str:
        is_categorical = name in self.numbering.codes
        return (
            self.numbering.number_sql(name)
            if is_categorical
            else count_below_sql(quoted(name), self.cuts[name])
        )
