"""Streaming jobs that run until they have processed all available input in a data directory.

When called again with the same ``output_dir``, each job resumes where it stopped and reads only
new files. To run a job continuously, see ``FeedJob.start``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from leafline.datasets import DEMAND_LAYOUT
from leafline.jobs.presets import CATEGORICAL_DEMAND_TREE
from leafline.plans.in_service import serving_demand_tree, serving_page_tree
from leafline.sources.lines import stream_lines
from leafline.sources.tables import lines_path, read_table, stream_table
from leafline.storage import new_folder
from leafline.streaming.daily_errors import DailyErrors
from leafline.streaming.ingest import FileIngest
from leafline.streaming.refit import RefitAndScore
from leafline.streaming.scorers import DemandScorer, LatestPageScores
from leafline.streaming.unseen_categories import UnseenCategories
from leafline.streaming.weekly_quality import WeeklyQuality

HOURS_BETWEEN_REFITS = 100_000
# Maximum files per micro-batch when scoring a backlog. The model can change between batches.
FILES_PER_BATCH = 1_000


def stream_hour_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new demand files and return loaded and quarantined line counts and total rentals per file."""
    job = FileIngest(
        spark, output_dir or new_folder(spark, "hour-ingest"), DEMAND_LAYOUT
    )
    job.start(
        stream_lines(spark, lines_path(spark, data_dir, "hour_lines"))
    ).awaitTermination()
    return job.tables.account(expr("coalesce(sum(cnt), 0D) AS total_cnt")).filter(
        "n_loaded + n_rejected > 0"
    )


def stream_demand_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each demand message exactly once with the serving tree."""
    job = DemandScorer(
        spark,
        output_dir or new_folder(spark, "demand-scoring"),
        serving_demand_tree(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "hour_feed"))


def stream_page_latest_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the latest fetch of each page in the feed with the serving tree."""
    job = LatestPageScores(
        spark,
        output_dir or new_folder(spark, "page-scoring"),
        serving_page_tree(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "page_feed"))


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the serving demand tree's daily RMSE, using the latest version of each hour in the feed."""
    job = DailyErrors(
        spark,
        output_dir or new_folder(spark, "daily-errors"),
        serving_demand_tree(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "hour_feed"))


def stream_weekly_auc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the serving page tree's weekly confusion matrix and AUC from verdicts within a week of each fetch."""
    job = WeeklyQuality(
        spark,
        output_dir or new_folder(spark, "weekly-quality"),
        serving_page_tree(spark, data_dir),
    )
    return job.catch_up(
        stream_table(spark, data_dir, "page_feed"),
        stream_table(spark, data_dir, "page_verdicts"),
    )


def stream_unseen_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return feed categories missing from the labelled pages, with fetch counts and first and last fetch times."""
    labelled_pages = read_table(spark, data_dir, "web_pages")
    job = UnseenCategories(
        spark, output_dir or new_folder(spark, "unseen-categories"), labelled_pages
    )
    return job.catch_up(stream_table(spark, data_dir, "page_feed"))


def stream_refit_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refit_after: int = HOURS_BETWEEN_REFITS,
) -> DataFrame:
    """Refit periodically from the feed and score each demand message with the latest model available on arrival."""
    history_df = read_table(spark, data_dir, "hourly_demand")
    jobs = RefitAndScore(
        spark,
        output_dir or new_folder(spark, "refit"),
        history_df,
        CATEGORICAL_DEMAND_TREE,
        refit_after,
    )
    with jobs.start(
        stream_table(spark, data_dir, "hour_feed", FILES_PER_BATCH),
        every="100 milliseconds",
    ) as running_jobs:
        running_jobs.wait_until_caught_up()
    return jobs.scorer.result()
