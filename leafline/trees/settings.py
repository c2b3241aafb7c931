"""Hyperparameters for decision tree training."""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum

from leafline.task import Task
from leafline.trees.tree import MAX_DEPTH


class Impurity(StrEnum):
    """The node impurity measure that splits are chosen to minimize."""

    VARIANCE = "variance"
    GINI = "gini"
    ENTROPY = "entropy"


class Learner(StrEnum):
    """The algorithm used to train the tree."""

    SPARK_ML = "spark_ml"
    """Spark ML's learner. Uses four bytes per row for each numeric feature and each category."""
    HISTOGRAMS = "histograms"
    """Matches Spark ML's tree using one byte per row and feature and one histogram shuffle per level. For large datasets."""
    AGGREGATES = "aggregates"
    """Runs one query per level over exact bins. Slower, but its cost does not grow with the number of categories."""


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for fitting a tree.

    Attributes:
        impurity: variance for regression; gini or entropy for classification.
        max_depth: the maximum number of splits on a path from the root to a leaf.
        max_bins: the maximum number of approximately equal-frequency bins per numeric feature.
        max_categories: numeric features with at most this many distinct training values are treated
            as categorical. If 0, all numeric features are treated as continuous.
        seed: the random seed for sampling the rows used to estimate bin boundaries.
        learner: the training algorithm. It is never selected automatically.
    """

    impurity: Impurity
    max_depth: int = 10
    max_bins: int = 32
    max_categories: int = 0
    seed: int = 0
    learner: Learner = Learner.SPARK_ML

    def __post_init__(self) -> None:
        object.__setattr__(self, "impurity", Impurity(self.impurity))
        object.__setattr__(self, "learner", Learner(self.learner))
        if self.learner is Learner.AGGREGATES and self.max_categories:
            raise ValueError(
                "a tree grown from aggregates takes all numeric features as ordered"
            )
        if not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"max_depth must be from 0 to {MAX_DEPTH}: {self.max_depth}"
            )
        if self.max_bins < 2:
            raise ValueError(f"max_bins must be at least 2: {self.max_bins}")
        if self.max_categories != 0 and not 2 <= self.max_categories <= self.max_bins:
            raise ValueError(
                f"max_categories must be 0, or from 2 to max_bins: {self.max_categories}"
            )


def check_impurity(impurity: Impurity, task: Task) -> None:
    """Raise ``ValueError`` if the impurity does not match the task type (classification or regression)."""
    if task.binary == (impurity == Impurity.VARIANCE):
        raise ValueError(
            f"{impurity} does not suit a {'class' if task.binary else 'quantity'} as the label"
        )
