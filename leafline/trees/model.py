"""A fitted tree model with its training settings, feature encodings and persistence."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    when,
)

from leafline import storage
from leafline.functions.expressions import nested_literal, quoted
from leafline.task import Task
from leafline.trees.scoring import score, score_by_tree_index
from leafline.trees.settings import TreeSettings
from leafline.trees.tree import Tree


class OnUnseen(StrEnum):
    """How to handle rows with a categorical value (string or numeric) not seen during training."""

    ERROR = "error"
    """Raise an error that reports the unseen value."""
    SET_ASIDE = "set_aside"
    """Keep the row with a null prediction."""
    SCORE = "score"
    """Score the row anyway. The unseen value matches no split condition."""


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree and the feature encodings used to train it.

    Attributes:
        tree: the fitted tree. It reads the task's raw columns, so scoring needs no encoding step.
        settings: the training hyperparameters.
        n_features: the number of one-hot categories and numeric features available during training.
        codes: the values of each numeric feature treated as categorical, in index order.
        categories: the categories of each string feature, in slot order.
    """

    tree: Tree
    settings: TreeSettings
    n_features: int
    codes: Mapping[str, tuple[float, ...]]
    categories: Mapping[str, tuple[str, ...]]

    def cut(self, max_depth: int) -> TreeModel:
        """Return the model truncated to ``max_depth``, equivalent to refitting at that smaller depth."""
        return replace(
            self,
            tree=self.tree.cut(max_depth),
            settings=replace(self.settings, max_depth=max_depth),
        )

    def unseen_value(self) -> Column:
        """Return each row's first categorical value not seen in training as ``feature=value``, or null if none."""
        known_values = {
            name: nested_literal(values, "array<string>")
            for name, values in self.categories.items()
        }
        known_values |= {
            name: nested_literal(values, "array<double>")
            for name, values in self.codes.items()
        }
        unseen = (
            when(
                ~array_contains(values, col(quoted(name))),
                concat(lit(f"{name}="), quoted(name)),
            )
            for name, values in known_values.items()
        )
        return coalesce(*unseen, lit(None).cast("string"))

    def score(self, df: DataFrame, on_unseen: OnUnseen = OnUnseen.ERROR) -> DataFrame:
        """Add prediction columns, handling unseen categorical values according to ``on_unseen``."""
        if on_unseen == OnUnseen.SCORE:
            return score(df, self.tree)
        unseen = self.unseen_value()
        unseen_error = raise_error(concat(lit("no training row had "), unseen))
        should_raise = self.tree.task.has_features() & (on_unseen == OnUnseen.ERROR)
        tree_idx = when(unseen.isNull(), 0).when(should_raise, unseen_error)
        return score_by_tree_index(df, [self.tree], tree_idx)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ``nodes`` table, followed by the ``model.json`` metadata, to a new directory."""
        self.tree.to_table(spark).coalesce(1).write.parquet(f"{path}/nodes")
        metadata = {
            "task": asdict(self.tree.task),
            "settings": asdict(self.settings),
            "n_features": self.n_features,
            "codes": self.codes,
            "categories": self.categories,
        }
        storage.write_text(spark, f"{path}/model.json", json.dumps(metadata, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        """Load a model written by ``save``."""
        metadata = json.loads(storage.read_text(spark, f"{path}/model.json"))
        return cls(
            Tree.from_table(
                spark.read.parquet(f"{path}/nodes"), Task(**metadata["task"])
            ),
            TreeSettings(**metadata["settings"]),
            metadata["n_features"],
            {name: tuple(values) for name, values in metadata["codes"].items()},
            {name: tuple(values) for name, values in metadata["categories"].items()},
        )


def save_and_verify(model: TreeModel, path: str, df: DataFrame) -> TreeModel:
    """Save the model and return the reloaded copy. Raise if their leaves or predictions differ on any row of ``df``."""
    spark = df.sparkSession
    model.save(spark, path)
    loaded = TreeModel.load(spark, path)

    features = [quoted(name) for name in model.tree.task.features]
    scored_df = score(df.selectExpr(*features), model.tree)
    rescored_df = score(
        scored_df.selectExpr(*features, "struct(leaf_no, prediction) AS _before"),
        loaded.tree,
    )
    n_mismatches = rescored_df.filter(
        "NOT struct(leaf_no, prediction) <=> _before"
    ).count()
    if n_mismatches:
        raise RuntimeError(
            f"the model saved in {path} predicts differently for {n_mismatches} rows"
        )
    return loaded
