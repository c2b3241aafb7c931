"""Tests for streaming jobs with out-of-order data, duplicate messages, small batches and failures."""

import shutil
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leafline import storage
from leafline.datasets import DEMAND_TASK, PAGE_CATEGORY_COLUMN
from leafline.plans import in_service, streams, streams_sql
from leafline.plans.training_data_sql import MERGED_HISTORY
from leafline.sinks import keyed_table
from leafline.sources.tables import read_table, stream_table, table_path
from leafline.streaming.daily_errors import DailyErrors
from leafline.streaming.feed_job import FeedJob
from leafline.streaming.refit import RefitAndScore
from leafline.streaming.unseen_categories import UnseenCategories
from leafline.streaming.weekly_quality import WeeklyQuality
from leafline.trees.settings import Impurity, TreeSettings
from tests.deliveries import DeliverySimulator, inject_failure
from tests.support import (
    assert_matches_sql,
    index_by_node_no,
    filter_valid_examples,
    is_finite,
    trace_decision_path,
    records,
    run_sql,
    read_table_records,
)

# Maps each query to its source tables, the class that defines its ``refresh``, and the SQL for its expected result.
STREAM_CASES = {
    streams.stream_hour_file_ingest: (
        ["hour_lines"],
        FeedJob,
        streams_sql.HOUR_FILE_LOAD_STATS,
    ),
    streams.stream_demand_scoring: (
        ["hour_feed"],
        FeedJob,
        streams_sql.SCORED_MESSAGES,
    ),
    streams.stream_page_latest_scores: (
        ["page_feed"],
        FeedJob,
        streams_sql.LATEST_PAGE_SCORES,
    ),
    streams.stream_daily_rmse: (["hour_feed"], DailyErrors, streams_sql.DAILY_ERRORS),
    streams.stream_weekly_auc: (
        ["page_feed", "page_verdicts"],
        WeeklyQuality,
        streams_sql.WEEKLY_CONFUSION,
    ),
    streams.stream_unseen_categories: (
        ["page_feed"],
        FeedJob,
        streams_sql.UNSEEN_CATEGORIES,
    ),
}


@pytest.mark.parametrize("query", STREAM_CASES, ids=lambda query: query.__name__)
def test_result_is_unaffected_by_arrival_order_duplicates_and_failures(
    spark, odd_dir, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(keyed_table, "COMPACTION_INTERVAL", 2)
    feeds, job_class, expected_sql = STREAM_CASES[query]
    deliveries = DeliverySimulator(odd_dir, tmp_path / "data", feeds, n_parts=3)
    output_dir = str(tmp_path / "job")

    # The first batch is written but not committed.
    with inject_failure(storage, "write_text"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        query(spark, deliveries.deliver(), output_dir)
    query(spark, deliveries.folder, output_dir)
    # The second batch is committed to the sink but not to Spark's checkpoint, so Spark will replay it.
    with inject_failure(job_class, "refresh"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        query(spark, deliveries.deliver(), output_dir)

    assert_matches_sql(
        query(spark, deliveries.deliver(), output_dir), expected_sql, odd_dir
    )


@pytest.mark.parametrize(
    "query", [streams.stream_demand_scoring, streams.stream_weekly_auc]
)
def test_redelivered_messages_are_deduplicated_after_serving_tree_changes(
    spark, tiny_dir, tmp_path, query
):
    feeds, _, expected_sql = STREAM_CASES[query]
    input_dir = DeliverySimulator(
        tiny_dir, tmp_path / "data", feeds, n_parts=1
    ).deliver()
    query(spark, input_dir, str(tmp_path / "job"))
    for name in feeds:
        shutil.copyfile(
            table_path(tiny_dir, name), f"{table_path(input_dir, name)}/again.parquet"
        )
    with mock.patch.object(in_service, "IN_SERVICE", "previous"):
        assert_matches_sql(
            query(spark, input_dir, str(tmp_path / "job")), expected_sql, tiny_dir
        )


def test_category_is_unseen_only_while_missing_from_training_data(
    spark, tiny_dir, tmp_path
):
    def collect_unseen_categories(known_pages_df):
        job = UnseenCategories(spark, str(tmp_path), known_pages_df)
        return sorted(
            job.catch_up(stream_table(spark, tiny_dir, "page_feed")).collect()
        )

    train_df = read_table(spark, tiny_dir, "web_pages").select(PAGE_CATEGORY_COLUMN)
    first, *others = collect_unseen_categories(train_df)
    assert (
        collect_unseen_categories(train_df.union(spark.sql("SELECT ?", [first[0]])))
        == others
    )
    assert collect_unseen_categories(train_df) == [first, *others]


def test_daily_rmse_recovers_after_extreme_counts_are_corrected(
    spark, tiny_dir, tmp_path
):
    input_dir = DeliverySimulator(
        tiny_dir, tmp_path / "data", ["hour_feed"], n_parts=1
    ).deliver()
    feed = pq.read_table(table_path(tiny_dir, "hour_feed"))
    latest_message = max(
        filter_valid_examples(feed.to_pylist(), DEMAND_TASK),
        key=lambda message: message["sent_at"],
    )
    for version, counts in enumerate(([1e150, 1e200, 1e-160], [None] * 3)):
        # Synthetic hourly records arrive with extreme counts, then are invalidated by updates with null counts.
        rows = [
            latest_message
            | {"instant": -i, "message_id": version * 3 - i - 9, "cnt": cnt}
            for i, cnt in enumerate(counts, 1)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, feed.schema),
            f"{table_path(input_dir, 'hour_feed')}/{version}.parquet",
        )
        result_df = streams.stream_daily_rmse(spark, input_dir, str(tmp_path / "job"))
    assert_matches_sql(result_df, streams_sql.DAILY_ERRORS, tiny_dir)


def test_running_scorer_switches_to_each_refitted_model(spark, odd_dir, tmp_path):
    deliveries = DeliverySimulator(odd_dir, tmp_path / "data", ["hour_feed"], n_parts=3)
    history_df = read_table(spark, odd_dir, "hourly_demand")
    settings = TreeSettings(Impurity.VARIANCE, max_depth=3)
    jobs = RefitAndScore(
        spark, str(tmp_path / "job"), history_df, settings, refit_after=1
    )
    feed_df = stream_table(spark, deliveries.folder, "hour_feed")

    with jobs.start(feed_df, every="100 milliseconds") as running_jobs:
        for _ in range(3):
            deliveries.deliver()
            running_jobs.wait_until_caught_up()

    messages = read_table_records(odd_dir, "hour_feed")
    arrivals = sorted(
        zip(deliveries.part_of_row["hour_feed"], messages),
        key=lambda arrival: -arrival[0],
    )
    first_arrival_by_id = {
        message["message_id"]: (part_no, message) for part_no, message in arrivals
    }
    trees = [
        index_by_node_no(records(spark.read.parquet(nodes_dir)))
        for nodes_dir in jobs.registry.log.parts("nodes")
    ]
    predictions = records(jobs.scorer.result())

    assert sorted(row["message_id"] for row in predictions) == sorted(
        first_arrival_by_id
    )
    for row in predictions:
        part_no, message = first_arrival_by_id[row["message_id"]]
        nodes = trees[part_no]
        has_valid_features = all(
            is_finite(message[name]) for name in DEMAND_TASK.numeric
        )
        assert row["model_no"] == part_no
        assert row["prediction"] == (
            nodes[trace_decision_path(message, nodes)[-1]]["mean_cnt"]
            if has_valid_features
            else None
        )
    assert trees[3][1]["n_rows"] == len(
        filter_valid_examples(run_sql(MERGED_HISTORY, odd_dir).to_pylist(), DEMAND_TASK)
    )


def test_refit_waits_for_labelled_row_threshold_across_restarts(
    spark, tiny_dir, tmp_path
):
    deliveries = DeliverySimulator(
        tiny_dir, tmp_path / "data", ["hour_feed"], n_parts=3
    )
    refit_threshold = len(read_table_records(tiny_dir, "hour_feed")) // 2
    used_models = []
    for _ in range(3):
        scored_df = streams.stream_refit_and_score(
            spark, deliveries.deliver(), str(tmp_path / "job"), refit_threshold
        )
        used_models.append({row.model_no for row in scored_df.collect()})
    assert used_models == [{0}, {0}, {0, 1}]
