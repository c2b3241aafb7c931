"""Test every exact query against its DuckDB reference SQL on regular, edge-case and empty tables."""

import pytest

from leafline.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    files,
    files_sql,
    fitting,
    fitting_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
    training_data,
    training_data_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    files.hour_lines_split: files_sql.HOUR_CELLS,
    files.page_lines_unquote_split: files_sql.UNQUOTED_PAGE_CELLS,
    files.hour_csv_cast_columns: files_sql.HOURS_BY_HEADER,
    files.page_tsv_cast_columns: files_sql.PAGES_BY_HEADER,
    files.hour_csv_typed_load: files_sql.TYPED_HOURS,
    files.page_tsv_typed_load: files_sql.TYPED_PAGES,
    files.page_files_resumable_load: files_sql.PAGE_FILE_LOAD_STATS,
    files.file_header_check: files_sql.HEADER_STATUS,
    files.files_lacking_columns: files_sql.MISSING_COLUMNS,
    files.rejected_line_reasons: files_sql.REJECTED_LINES,
    files.page_parser_differences: files_sql.QUOTING_DIFFERENCES,
    features.demand_labeled_points: features_sql.DEMAND_VECTORS,
    features.page_labeled_points: features_sql.PAGE_VECTORS,
    features.category_dictionary: features_sql.CATEGORY_INDICES,
    features.category_frequency_index: features_sql.TRAINING_CATEGORY_INDICES,
    features.page_feed_vectors: features_sql.FETCH_VECTORS,
    features.demand_one_hot_columns: features_sql.ONE_HOT_CODES,
    features.demand_category_detection: features_sql.FEATURE_CARDINALITIES,
    features.demand_indexed_features: features_sql.INDEXED_DEMAND_VECTORS,
    features.hour_feed_indexed_features: features_sql.INDEXED_FEED_VECTORS,
    training_data.demand_history_upsert: training_data_sql.MERGED_HISTORY,
    training_data.page_key_split: training_data_sql.PAGE_SPLIT_ASSIGNMENTS,
    training_data.training_input_check: training_data_sql.INVALID_VALUE_COUNTS,
    training_data.feed_feature_drift: training_data_sql.FEATURE_DRIFT,
    training_data.page_measure_auc: training_data_sql.MEASURE_AUCS,
    fitting.demand_exact_tree: fitting_sql.EXACT_DEMAND_NODES,
    fitting.page_exact_tree: fitting_sql.EXACT_PAGE_NODES,
    fitting.demand_best_splits: fitting_sql.BEST_DEMAND_THRESHOLDS,
    fitting.demand_best_category_splits: fitting_sql.BEST_DEMAND_VALUE_SETS,
    fitting.page_best_splits: fitting_sql.BEST_PAGE_THRESHOLDS,
    serving.demand_batch_score: serving_sql.SCORED_HOURS,
    serving.page_batch_score: serving_sql.SCORED_PAGES,
    serving.demand_prediction_report: serving_sql.HOUR_REPORT_LINES,
    serving.page_prediction_report: serving_sql.PAGE_REPORT_LINES,
    serving.page_prediction_label_pairs: serving_sql.PREDICTIONS_WITH_VERDICTS,
    evaluation.demand_rmse: evaluation_sql.DEMAND_ERRORS,
    evaluation.demand_rmse_by_depth: evaluation_sql.DEMAND_ERRORS_BY_DEPTH,
    evaluation.demand_feature_importance: evaluation_sql.DEMAND_IMPORTANCES,
    evaluation.demand_error_by_city_hour: evaluation_sql.DEMAND_ERRORS_BY_CITY_AND_HOUR,
    evaluation.page_auc_hard: evaluation_sql.PAGE_CONFUSION,
    evaluation.page_auc_by_depth: evaluation_sql.PAGE_CONFUSION_BY_DEPTH,
    evaluation.page_auc_raw: evaluation_sql.PAGE_SCORE_AUCS,
    evaluation.page_roc_curve: evaluation_sql.PAGE_ROC_POINTS,
    evaluation.page_auc_by_host: evaluation_sql.PAGE_AUCS_BY_HOST,
    evaluation.page_feature_importance: evaluation_sql.PAGE_IMPORTANCES,
    streams.stream_hour_file_ingest: streams_sql.HOUR_FILE_LOAD_STATS,
    streams.stream_demand_scoring: streams_sql.SCORED_MESSAGES,
    streams.stream_page_latest_scores: streams_sql.LATEST_PAGE_SCORES,
    streams.stream_daily_rmse: streams_sql.DAILY_ERRORS,
    streams.stream_weekly_auc: streams_sql.WEEKLY_CONFUSION,
    streams.stream_unseen_categories: streams_sql.UNSEEN_CATEGORIES,
}

# Queries that switch code paths for large lookup tables or high-cardinality columns.
SIZE_DEPENDENT_QUERIES = [
    files.hour_csv_cast_columns,
    files.file_header_check,
    features.category_dictionary,
    features.category_frequency_index,
    features.page_feed_vectors,
    features.demand_one_hot_columns,
    training_data.feed_feature_drift,
    training_data.page_measure_auc,
    fitting.demand_exact_tree,
    fitting.page_exact_tree,
    fitting.demand_best_splits,
    fitting.page_best_splits,
    streams.stream_weekly_auc,
    streams.stream_unseen_categories,
]


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_query_matches_sql(spark, request, tables, query):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, folder), SQL_BY_QUERY[query], folder)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES, ids=name_of)
def test_large_table_code_path_matches_sql(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)
