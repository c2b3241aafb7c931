"""Label and feature column definitions for a prediction task."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from leafline.functions.expressions import quoted
from leafline.functions.values import finite_sql


@dataclass(frozen=True)
class Task:
    """The label and feature columns of a prediction task.

    Attributes:
        label: the double column to predict.
        numeric: double feature columns.
        categorical: string feature columns. Values are compared by exact match.
        binary: true for binary classification (labels 0 or 1); false for regression.
    """

    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    binary: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "numeric", tuple(self.numeric))
        object.__setattr__(self, "categorical", tuple(self.categorical))
        if not self.features:
            raise ValueError("a task needs at least one feature")
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(f"a column can have only one role: {self.columns}")

    @property
    def features(self) -> tuple[str, ...]:
        """The feature columns, in feature vector order."""
        return (*self.categorical, *self.numeric)

    @property
    def columns(self) -> tuple[str, ...]:
        """The feature columns followed by the label column."""
        return (*self.features, self.label)

    def has_features(self) -> Column:
        """Return a non-null predicate that is true when no feature is null and all numeric features are finite."""
        not_null_checks = [f"{quoted(name)} IS NOT NULL" for name in self.features]
        return expr(" AND ".join([*not_null_checks, *map(finite_sql, self.numeric)]))

    def has_label(self) -> Column:
        """Return a non-null predicate that is true when the label is valid for training."""
        is_valid = (
            f"{quoted(self.label)} IN (0D, 1D)"
            if self.binary
            else finite_sql(self.label)
        )
        return expr(f"{quoted(self.label)} IS NOT NULL AND {is_valid}")

    def examples(self, df: DataFrame) -> DataFrame:
        """Filter to the rows that are valid for training and evaluation."""
        return df.filter(self.has_features() & self.has_label())
