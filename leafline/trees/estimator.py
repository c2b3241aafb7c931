"""Trees as stages of a Spark ML ``Pipeline``, for use with its transformers, evaluators and tuners.

Both stages can be saved and loaded, on their own or inside a pipeline.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import asdict
from typing import Any, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from leafline.task import Task
from leafline.trees.model import OnUnseen, TreeModel
from leafline.trees.settings import TreeSettings
from leafline.trees.training import fit_tree


class _PersistableStage(Params, MLReadable, MLWritable):
    on_unseen: Param[OnUnseen] = Param(
        Params._dummy(), "on_unseen", "what to do about an unseen category or code"
    )

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)

    @abstractmethod
    def store(self, spark: SparkSession, path: str) -> dict[str, Any]:
        """Write the stage's files under ``path`` and return the additional parameters that ``restore`` needs."""

    @classmethod
    @abstractmethod
    def restore(cls, spark: SparkSession, path: str, params: Mapping[str, Any]) -> Self:
        """Load a stage saved by ``store``."""


class TreeEstimator(Estimator["TreeScorer"], _PersistableStage):
    """Encodes the task's columns and fits a tree to the rows with valid features and labels.

    ``settings`` is a ``Param``, so it can be tuned with a ``ParamGridBuilder``.
    """

    settings: Param[TreeSettings] = Param(
        Params._dummy(), "settings", "how the tree is fitted"
    )

    def __init__(
        self, task: Task, settings: TreeSettings, on_unseen: OnUnseen = OnUnseen.ERROR
    ) -> None:
        super().__init__()
        self.task = task
        self._set(settings=settings, on_unseen=OnUnseen(on_unseen))

    def store(self, spark: SparkSession, path: str) -> dict[str, Any]:
        return {
            "task": asdict(self.task),
            "settings": asdict(self.getOrDefault(self.settings)),
        }

    @classmethod
    def restore(cls, spark: SparkSession, path: str, params: Mapping[str, Any]) -> Self:
        return cls(
            Task(**params["task"]),
            TreeSettings(**params["settings"]),
            params["on_unseen"],
        )

    def _fit(self, dataset: DataFrame) -> TreeScorer:
        model = fit_tree(
            self.task.examples(dataset), self.task, self.getOrDefault(self.settings)
        )
        return TreeScorer(model, self.getOrDefault(self.on_unseen))


class TreeScorer(Model, _PersistableStage):
    """Adds the ``TreeModel.score`` columns and, for classification, the ``rawPrediction`` vector for evaluators."""

    def __init__(self, model: TreeModel, on_unseen: OnUnseen = OnUnseen.ERROR) -> None:
        super().__init__()
        self.model = model
        self._set(on_unseen=OnUnseen(on_unseen))

    def store(self, spark: SparkSession, path: str) -> dict[str, Any]:
        self.model.save(spark, path)
        return {}

    @classmethod
    def restore(cls, spark: SparkSession, path: str, params: Mapping[str, Any]) -> Self:
        return cls(TreeModel.load(spark, path), params["on_unseen"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.model.score(dataset, self.getOrDefault(self.on_unseen))
        if not self.model.tree.task.binary:
            return scored_df
        class_counts = array_to_vector(expr("array(double(raw_neg), double(raw_pos))"))
        return scored_df.withColumn(
            "rawPrediction", when(col("leaf_no").isNotNull(), class_counts)
        )


class _StageWriter(MLWriter):
    def __init__(self, stage: _PersistableStage) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        params = self.stage.store(self.sparkSession, path) | {
            "on_unseen": self.stage.getOrDefault("on_unseen")
        }
        DefaultParamsWriter.saveMetadata(
            self.stage, path, self.sparkSession, paramMap=params
        )


class _StageReader(MLReader):
    def __init__(self, kind: type[_PersistableStage]) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> _PersistableStage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        return self.kind.restore(
            self.sparkSession, path, metadata["paramMap"]
        )._resetUid(metadata["uid"])
