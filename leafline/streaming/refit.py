"""Retrain the demand tree without interrupting scoring.

The trainer and scorer run as separate queries, so slow training never blocks predictions. The scorer
forwards scored messages to the trainer and loads new models from a registry. This guarantees that
no model is trained on a message before that message has been scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from leafline.datasets import DEMAND_TASK
from leafline.feeds import DemandHistory
from leafline.operators.reshape import create_small_dataframe
from leafline.sinks.batch_log import BatchLog
from leafline.sinks.keyed_table import KeyedTable
from leafline.sources.tables import SCHEMAS
from leafline.sources.watch import read_file_stream
from leafline.storage import scratch_scope
from leafline.streaming.feed_job import FeedJob, batch_name
from leafline.trees.model import TreeModel
from leafline.trees.scoring import score
from leafline.trees.settings import TreeSettings
from leafline.trees.training import fit_tree


class ModelRegistry:
    """Registry of published models, versioned from 0. A model becomes visible only after it is fully saved."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.log = BatchLog(spark, path)
        self._loaded: tuple[int, TreeModel] | None = None

    def names(self) -> list[str]:
        """Return the model names in version order."""
        return list(self.log.batches())

    def publish(self, name: str, model: TreeModel) -> None:
        """Save the model under a new name as the latest version."""
        with self.log.writing(name) as folder:
            model.save(self.spark, folder)

    def newest(self) -> tuple[int, TreeModel]:
        """Return the latest version number and model, cached until a newer model is published."""
        folders = list(self.log.batches().values())
        if not folders:
            raise LookupError(f"no model has been published in {self.log.path}")
        if self._loaded is None or self._loaded[0] != len(folders) - 1:
            self._loaded = (len(folders) - 1, TreeModel.load(self.spark, folders[-1]))
        return self._loaded


class DemandTrainer(FeedJob):
    """Upserts the feed into the history and publishes a new tree after every ``refit_after`` labelled hourly records.

    Each model is named after the last history batch included in its training data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: ModelRegistry,
        settings: TreeSettings,
        refit_after: int,
    ) -> None:
        self.history = DemandHistory(spark, f"{folder}/history")
        super().__init__(spark, folder, self.history.log)
        self.registry = registry
        self.settings = settings
        self.refit_after = max(refit_after, 1)

    def begin_with(self, initial_history: DataFrame) -> None:
        """Bootstrap the history table and publish an initial model. This is a no-op on restart."""
        self.history.create(initial_history)
        if not self.registry.names():
            self._fit_and_publish()

    def prepare(self, hour_feed: DataFrame) -> DataFrame:
        return hour_feed

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.history.upsert(batch_name(batch_id), batch_df)

    def refresh(self, batch_id: int) -> None:
        last_trained_batch = next(reversed(self.registry.names()), None)
        if (
            DEMAND_TASK.examples(
                self.history.read_changes(after=last_trained_batch)
            ).count()
            >= self.refit_after
        ):
            self._fit_and_publish()

    def result(self) -> DataFrame:
        return create_small_dataframe(
            self.spark,
            enumerate(self.registry.names()),
            "model_no int, fitted_up_to string",
        )

    def _fit_and_publish(self) -> None:
        with scratch_scope(self.spark):
            model = fit_tree(
                DEMAND_TASK.examples(self.history.read_staged()),
                DEMAND_TASK,
                self.settings,
                is_staged=True,
            )
        self.registry.publish(list(self.log.batches())[-1], model)


class LatestModelScorer(FeedJob):
    """Scores each micro-batch with the latest published model, then forwards its messages downstream.

    A redelivered message keeps its original prediction, since a later model may have been
    trained on it.
    """

    SCHEMA = f"{SCHEMAS['hour_feed']}, leaf_no bigint, prediction double, model_no int"

    def __init__(
        self, spark: SparkSession, folder: str, registry: ModelRegistry
    ) -> None:
        self.predictions = KeyedTable(
            spark, f"{folder}/predictions", self.SCHEMA, ["message_id"], ["-model_no"]
        )
        super().__init__(spark, folder, self.predictions.log)
        self.registry = registry

    def prepare(self, hour_feed: DataFrame) -> DataFrame:
        return hour_feed

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        model_version, model = self.registry.newest()
        scored_df = score(batch_df, model.tree).withColumn(
            "model_no", lit(model_version)
        )
        self.predictions.upsert(batch_name(batch_id), scored_df)

    def refresh(self, batch_id: int) -> None:
        # A replayed batch is forwarded twice, which is safe because the history table deduplicates it.
        self.predictions.read_batch(batch_name(batch_id)).write.mode("append").parquet(
            f"{self.folder}/handed-on"
        )

    def scored_messages(self) -> DataFrame:
        """Return a stream of the messages whose predictions have been committed."""
        return read_file_stream(
            self.spark, f"{self.folder}/handed-on", "parquet", SCHEMAS["hour_feed"]
        )

    def result(self) -> DataFrame:
        return self.predictions.read().select(
            "message_id", "instant", "model_no", "leaf_no", "prediction", "cnt"
        )


@dataclass(frozen=True)
class RefitAndScoreHandle:
    """Handle to the concurrent scoring and training queries. As a context manager, it stops both on exit."""

    scoring: StreamingQuery
    training: StreamingQuery

    def wait_until_caught_up(self) -> None:
        """Block until both queries have processed all available input. Raises if either query has failed."""
        self.scoring.processAllAvailable()
        self.training.processAllAvailable()

    def stop(self) -> None:
        self.scoring.stop()
        self.training.stop()

    def __enter__(self) -> RefitAndScoreHandle:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()


class RefitAndScore:
    """Coordinates a trainer, a scorer and their shared model registry for one feed, under a single directory."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial_history: DataFrame,
        settings: TreeSettings,
        refit_after: int,
    ) -> None:
        self.registry = ModelRegistry(spark, f"{folder}/models")
        self.trainer = DemandTrainer(
            spark, f"{folder}/trainer", self.registry, settings, refit_after
        )
        self.scorer = LatestModelScorer(spark, f"{folder}/scorer", self.registry)
        self.trainer.begin_with(initial_history)

    def start(
        self, hour_feed: DataFrame, every: str = "1 minute"
    ) -> RefitAndScoreHandle:
        """Start or resume both queries. The scorer picks up each new model without a restart."""
        scoring_query = self.scorer.start(hour_feed, every=every)
        return RefitAndScoreHandle(
            scoring_query,
            self.trainer.start(self.scorer.scored_messages(), every=every),
        )
