"""Test the physical plan properties that determine query performance at scale."""

import re

import pytest

from leafline.plans import evaluation, features, files, serving

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture
def explained(spark, tiny_dir, capsys):
    """Yield a function that returns a query's plan with AQE and automatic broadcast joins disabled."""
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }

    def explain(query, mode="formatted"):
        query(spark, tiny_dir).explain(mode)
        return capsys.readouterr().out

    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield explain
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.mark.parametrize(
    "query",
    [
        files.hour_lines_split,
        files.page_tsv_cast_columns,
        files.rejected_line_reasons,
        features.page_labeled_points,
        features.demand_one_hot_columns,
        features.demand_indexed_features,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(explained, query):
    assert not re.search(
        r"\) Exchange|Python|InPandas|InArrow|Cartesian|NestedLoop", explained(query)
    )


def test_scoring_prunes_columns_and_shuffles_only_partial_sums(explained):
    plan = explained(evaluation.page_auc_hard)
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert "boilerplate" not in read_schema and "url:" not in read_schema.replace(
        "_url:", ""
    )
    assert "IsNotNull(alchemy_category)" in re.search(r"PushedFilters: .*", plan)[0]
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "partial_sum" in plan and "Join" not in plan


def test_page_deduplication_uses_partial_aggregation(explained):
    assert explained(serving.page_prediction_label_pairs).count("partial_max_by") == 2


def test_category_detection_limits_values_per_column_before_shuffle(explained):
    assert re.search(
        r"row_number\(\), 24, Partial", explained(features.demand_category_detection)
    )


@pytest.mark.parametrize(
    "query",
    [
        files.hour_csv_cast_columns,
        files.page_tsv_cast_columns,
        files.rejected_line_reasons,
        files.page_parser_differences,
        features.page_feed_vectors,
        evaluation.demand_rmse,
        evaluation.page_auc_raw,
    ],
)
def test_generated_methods_stay_below_jit_size_limit(explained, query):
    sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", explained(query, "codegen"))
    ]
    assert 0 < max(sizes) < MAX_COMPILED_METHOD_BYTES
