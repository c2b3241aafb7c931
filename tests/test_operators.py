"""Test the generic operators against brute-force results and their Spark ML equivalents."""

import random
from collections import Counter

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler, VectorIndexer
from pyspark.sql.functions import lit

from leafline import parallel
from leafline.operators import encoding
from leafline.operators.by_key import get_latest_by_key, take_lowest_keys
from leafline.operators.encoding import CategoryIndex, CategoricalFeatureIndex
from leafline.operators.histogram import Histogram
from leafline.operators.holdout import (
    split_at_random,
    split_by_seeded_hash,
    split_by_key,
)
from leafline.operators.lookup import SizedTable, lookup_join
from leafline.operators.metrics import (
    area_under_roc,
    compute_confusion_matrix,
    count_labels,
    compute_regression_metrics,
)
from leafline.operators.reshape import create_small_dataframe
from leafline.plans.training_data import demand_random_split, page_key_split
from tests.support import (
    assert_same_rows,
    compute_auc,
    group_rows,
    records,
    read_table_records,
)


def test_get_latest_by_key_returns_entire_row_including_nulls(spark):
    rows = [
        (1, 5, 1, "old"),
        (1, 6, 2, None),
        (1, 6, 1, "tied"),
        (2, None, 9, "undated"),
        (2, 0, 1, "dated"),
    ] * 3
    df = create_small_dataframe(spark, rows, "k int, at int, no int, text string")
    assert sorted(map(tuple, get_latest_by_key(df, ["k"], ["at", "no"]).collect())) == [
        (1, 6, 2, None),
        (2, 0, 1, "dated"),
    ]


@pytest.mark.parametrize(
    ("keys", "expected"),
    [
        ([9, 3, 3, 7, 1], [1, 3, 7]),
        ([1] * 700 + [2] * 300 + [8, 5], [1, 2, 5]),
        ([4] * 300, [4]),
        ([], []),
    ],
    ids=["plain", "crowded by copies", "too few", "empty"],
)
def test_take_lowest_keys(spark, keys, expected):
    df = create_small_dataframe(
        spark, ((key, str(key)) for key in keys), "k bigint, text string"
    ).repartition(3)
    assert sorted(map(tuple, take_lowest_keys(df, "k", 3).collect())) == [
        (key, str(key)) for key in expected
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_large_lookup_join_preserves_skewed_unmatched_and_null_keys(spark):
    keys = [7] * 50 + [None] * 5 + list(range(30))
    df = create_small_dataframe(spark, enumerate(keys), "no int, k int")
    table = SizedTable.of(
        create_small_dataframe(
            spark, ((key, -key) for key in range(20)), "k int, found int"
        )
    )
    assert not table.is_small
    expected = [
        {"k": k, "no": i, "found": -k if k in range(20) else None}
        for i, k in enumerate(keys)
    ]
    assert_same_rows(records(lookup_join(df, table, ["k"])), expected)


@pytest.mark.usefixtures("as_if_huge")
def test_running_totals_accumulate_across_range_partitions(spark):
    counts = [
        (column_no, float(value), value % 7 + 1)
        for column_no, n in enumerate((900, 1, 60))
        for value in range(n)
    ]
    histogram = Histogram.of_any_size(
        create_small_dataframe(spark, counts, "column_no int, value double, n bigint")
    )
    totals = records(histogram.running_totals(["column_no"], ["n"]))

    assert len(totals) == len(counts)
    assert (
        max(Counter((row["column_no"], row["range_no"]) for row in totals).values())
        < 100
    )
    for rows in group_rows(totals, "column_no").values():
        rows.sort(key=lambda row: row["value"])
        assert [row["next_value"] for row in rows] == [
            *(row["value"] for row in rows[1:]),
            None,
        ]
        for position, row in enumerate(rows, start=1):
            assert row["n_so_far"] == sum(
                preceding["n"] for preceding in rows[:position]
            )
            assert row["n_in_all"] == rows[-1]["n_so_far"]


def test_category_index_matches_string_indexer(spark):
    words = ["b", "a", "c", "c", "B", "a ", "b", "a", None]
    df = create_small_dataframe(spark, ([word] for word in words), "word string")
    entries = (
        CategoryIndex.by_frequency(df, "word")
        .entries.orderBy("category_index")
        .collect()
    )
    indexer = StringIndexer(inputCol="word", outputCol="no", handleInvalid="keep").fit(
        df
    )
    assert (
        [entry.word for entry in entries]
        == indexer.labels
        == ["a", "b", "c", "B", "a "]
    )


@pytest.mark.parametrize("glimpse_rows", [1, 1_000])
def test_categorical_feature_index_matches_vector_indexer(
    spark, monkeypatch, glimpse_rows
):
    monkeypatch.setattr(encoding, "GLIMPSE_ROWS", glimpse_rows)
    columns = ["signed", "at_limit", "over_limit", "constant"]
    rows = [(i % 3 - 1.0, i % 4 + 0.5, float(i % 5), 2.0) for i in range(60)]
    df = create_small_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    )
    feature_index = CategoricalFeatureIndex.learn(df, columns, max_categories=4)

    assert feature_index.codes == {
        "signed": (0, -1, 1),
        "at_limit": (0.5, 1.5, 2.5, 3.5),
        "constant": (2,),
    }
    assembled_df = VectorAssembler(inputCols=columns, outputCol="assembled").transform(
        df
    )
    indexer = VectorIndexer(
        inputCol="assembled", outputCol="indexed", maxCategories=4
    ).fit(assembled_df)
    for expected, actual in (
        indexer.transform(assembled_df)
        .select("indexed", feature_index.vector())
        .collect()
    ):
        assert expected.toArray().tolist() == actual


def test_metrics_match_spark_ml_evaluators(spark):
    rng = random.Random(0)
    rows = [
        (float(rng.randint(0, 9) + label), label)
        for label in rng.choices([0.0, 1.0], k=300)
    ]
    scored_df = create_small_dataframe(
        spark, rows, "value double, label double"
    ).selectExpr("*", "double(value > 4) AS prediction")

    metrics = compute_regression_metrics(scored_df, "label").first()
    for metric in ("rmse", "mse", "mae", "r2"):
        assert metrics[metric] == pytest.approx(
            RegressionEvaluator(metricName=metric).evaluate(scored_df)
        )

    score_auc_df = area_under_roc(
        Histogram(
            count_labels(scored_df.selectExpr("*", "0 g"), "label", ["g", "value"])
        ),
        ["g"],
    )
    assert score_auc_df.first().auc == pytest.approx(compute_auc(rows))
    for actual_df, column in (
        (score_auc_df, "value"),
        (compute_confusion_matrix(scored_df, "label"), "prediction"),
    ):
        expected = BinaryClassificationEvaluator(
            rawPredictionCol=column, numBins=0
        ).evaluate(scored_df)
        assert actual_df.first().auc == pytest.approx(expected)


def test_random_split_preserves_rows_and_is_unbiased_across_groups(
    spark, data_dir, tmp_path
):
    result_df = demand_random_split(spark, data_dir, str(tmp_path / "split"))
    written = records(spark.read.parquet(str(tmp_path / "split")))

    assert result_df.columns == ["instant", "cnt", "side"]
    without_side = [
        {name: value for name, value in row.items() if name != "side"}
        for row in written
    ]
    assert_same_rows(without_side, read_table_records(data_dir, "hourly_demand"))
    for group in [
        written,
        *group_rows(written, "city_id").values(),
        *group_rows(written, "mnth").values(),
    ]:
        if len(group) >= 100:
            train_fraction = sum(row["side"] == "train" for row in group) / len(group)
            assert train_fraction == pytest.approx(0.7, abs=3 / len(group) ** 0.5)


def test_random_split_assigns_duplicates_independently_and_is_stable_across_actions(
    spark,
):
    holdout = split_at_random(
        spark.range(3_000).selectExpr("1 AS x").repartition(5), weights=(2, 1)
    )
    assert (
        holdout.train.count() == holdout.train.count() == 3_000 - holdout.test.count()
    )
    assert holdout.train.count() == pytest.approx(2_000, abs=150)


def test_hash_split_depends_on_seed_not_partitioning(spark):
    def get_train_ids(n_partitions, seed):
        holdout = split_by_seeded_hash(
            spark.range(0, 500, 1, n_partitions), ["id"], seed=seed
        )
        return {row.id for row in holdout.train.collect()}

    assert (
        get_train_ids(1, seed=1) == get_train_ids(7, seed=1) != get_train_ids(1, seed=2)
    )


def test_key_split_writes_train_and_test_sets_with_all_columns(
    spark, tiny_dir, tmp_path
):
    page_key_split(spark, tiny_dir, str(tmp_path / "sides"))
    written_df = spark.read.parquet(str(tmp_path / "sides"))
    assert_same_rows(
        records(written_df.drop("side")), read_table_records(tiny_dir, "web_pages")
    )


@pytest.mark.parametrize("weights", [(0, 0), (-1, 2), (1, 1, 1), (0.7, 0.3)])
def test_key_split_rejects_invalid_bucket_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        split_by_key(spark.range(1), "id", weights)


def test_rebalance_distributes_duplicate_rows_and_skips_balanced_input(spark):
    cores = spark.sparkContext.defaultParallelism
    n_rows = cores * parallel.MIN_ROWS_PER_TASK
    skewed_df = spark.range(0, n_rows, 1, 1).select(lit(1).alias("x"))
    balanced_df = spark.range(0, n_rows, 1, cores)
    assert (
        parallel.task_sizes(parallel.rebalance(skewed_df))
        == [parallel.MIN_ROWS_PER_TASK] * cores
    )
    assert parallel.rebalance(balanced_df) is balanced_df


def test_coalesce_for_sketching_reduces_partitions_and_caps_splits_per_task(spark):
    def count_tasks(n_splits):
        return parallel.coalesce_for_sketching(
            spark.range(0, 10_000, 1, n_splits)
        ).rdd.getNumPartitions()

    slots = parallel.get_parallelism(spark)
    assert (
        count_tasks(2),
        count_tasks(10 * slots),
        count_tasks(100 * parallel.MAX_SPLITS_PER_SKETCH),
    ) == (2, slots, 100)
