"""Tests that check fitted trees against their training data, exact split search and built-in Spark ML stages."""

import random
from dataclasses import replace
from statistics import fmean, pvariance

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
    VectorIndexer,
)
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql.functions import expr

from leafline.datasets import DEMAND_TASK, PAGE_CATEGORY_COLUMN, PAGE_TASK
from leafline.jobs.presets import CATEGORICAL_DEMAND_TREE, GINI_PAGE_TREE
from leafline.operators.reshape import create_small_dataframe
from leafline.plans.fitting import (
    demand_tree_fit,
    page_retrain_with_verdicts,
    page_tree_fit,
)
from leafline.sources.tables import demand_examples, page_examples, read_table
from leafline.task import Task
from leafline.trees.estimator import TreeEstimator
from leafline.trees.exact import grow_exact_tree
from leafline.trees.model import OnUnseen, TreeModel
from leafline.trees.scoring import score
from leafline.trees.settings import Impurity, Learner, TreeSettings
from leafline.trees.training import fit_tree
from leafline.trees.tree import ClassCounts, RegressionStats, Split, Tree
from leafline.trees.validation import backtest
from tests.support import (
    compute_auc,
    index_by_node_no,
    filter_valid_examples,
    group_rows,
    md5_bucket,
    trace_decision_path,
    records,
    group_rows_by_node,
    read_table_records,
)

SMALL_SCHEMA = "word string, a double, b double, y double"
SMALL_REGRESSION_TASK = Task("y", ("a", "b"), ("word",))
SMALL_CLASSIFICATION_TASK = replace(SMALL_REGRESSION_TASK, binary=True)


def sum_squared_deviations(rows):
    return len(rows) * pvariance([row["cnt"] for row in rows])


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_demand_tree_node_stats_match_training_rows(spark, request, tmp_path, tables):
    input_dir = request.getfixturevalue(tables)
    nodes = index_by_node_no(
        records(demand_tree_fit(spark, input_dir, str(tmp_path / "model")))
    )
    examples = filter_valid_examples(
        read_table_records(input_dir, "hourly_demand"), DEMAND_TASK
    )
    rows_by_node = group_rows_by_node(examples, nodes)
    distinct_values = {
        name: {row[name] for row in examples} for name in DEMAND_TASK.numeric
    }

    assert rows_by_node.keys() == nodes.keys()
    assert max(nodes) < 2**11
    for node_no, node in nodes.items():
        assert node["n_rows"] == len(rows_by_node[node_no])
        assert node["mean_cnt"] == pytest.approx(
            fmean(row["cnt"] for row in rows_by_node[node_no])
        )
        if node["feature"] is not None:
            is_categorical = len(distinct_values[node["feature"]]) <= 24
            assert (node["left_values"] is not None, node["threshold"] is None) == (
                is_categorical,
                is_categorical,
            )
    leaf_sse = sum(
        sum_squared_deviations(rows_by_node[node_no])
        for node_no, node in nodes.items()
        if node["feature"] is None
    )
    assert leaf_sse < sum_squared_deviations(examples) / 4

    codes = TreeModel.load(spark, str(tmp_path / "model")).codes
    assert {name: set(code_values) for name, code_values in codes.items()} == {
        name: values for name, values in distinct_values.items() if len(values) <= 24
    }


@pytest.mark.parametrize("tables", ["odd", "large"])
def test_page_tree_matches_training_class_counts_and_respects_max_bins(
    spark, odd_dir, data_root, tables
):
    input_dir = odd_dir if tables == "odd" else str(data_root / "sf0.1")
    trees = group_rows(records(page_tree_fit(spark, input_dir)), "impurity")
    examples = filter_valid_examples(
        read_table_records(input_dir, "web_pages"), PAGE_TASK
    )
    for impurity, max_bins in (("gini", 14), ("entropy", 200)):
        nodes = index_by_node_no(trees[impurity])
        rows_by_node = group_rows_by_node(examples, nodes)
        assert rows_by_node.keys() == nodes.keys()
        for node_no, node in nodes.items():
            n_pos = sum(row["label"] for row in rows_by_node[node_no])
            assert (node["n_neg"], node["n_pos"]) == (
                len(rows_by_node[node_no]) - n_pos,
                n_pos,
            )

        nodes_by_feature = group_rows(nodes.values(), "feature")
        assert all(
            len({node["threshold"] for node in splits}) < max_bins
            for splits in nodes_by_feature.values()
        )
        assert sum(
            max(leaf["n_neg"], leaf["n_pos"]) for leaf in nodes_by_feature[None]
        ) > 0.78 * len(examples)


@pytest.mark.parametrize("seed", range(4))
def test_deep_tree_thresholds_are_limited_by_max_bins(spark, seed):
    df = spark.range(1, 30_000, 1, 1).selectExpr("double(id) AS x", "double(id) AS y")
    tree = fit_tree(
        df, Task("y", ("x",)), TreeSettings(Impurity.VARIANCE, 4, max_bins=4, seed=seed)
    ).tree
    thresholds = sorted({split.threshold for split in tree.splits.values()})
    assert thresholds == pytest.approx([7_500, 15_000, 22_500], rel=0.1)


@pytest.mark.parametrize("seed", range(1, 4))
def test_page_tree_respects_max_bins_across_seeds(spark, large_dir, seed):
    model = fit_tree(
        page_examples(spark, large_dir), PAGE_TASK, replace(GINI_PAGE_TREE, seed=seed)
    )
    splits = set(model.tree.splits.values())
    assert (
        max(
            sum(split.feature == name for split in splits) for name in PAGE_TASK.numeric
        )
        < GINI_PAGE_TREE.max_bins
    )


def test_demand_tree_predictions_match_spark_ml(spark, tiny_dir):
    examples_df = demand_examples(spark, tiny_dir)
    stages = [
        VectorAssembler(inputCols=list(DEMAND_TASK.numeric), outputCol="assembled"),
        VectorIndexer(inputCol="assembled", outputCol="features", maxCategories=24),
        DecisionTreeRegressor(
            labelCol="cnt", predictionCol="theirs", maxDepth=10, maxBins=100
        ),
    ]
    spark_ml_df = Pipeline(stages=stages).fit(examples_df).transform(examples_df)
    comparison_df = score(
        spark_ml_df, fit_tree(examples_df, DEMAND_TASK, CATEGORICAL_DEMAND_TREE).tree
    )
    assert comparison_df.filter("NOT prediction <=> theirs").count() == 0


def test_page_tree_class_counts_and_predictions_match_spark_ml(spark, tiny_dir):
    # Spark ML's OneHotEncoder cannot use an empty string as a feature name.
    examples_df = page_examples(spark, tiny_dir).filter(f"{PAGE_CATEGORY_COLUMN} != ''")
    stages = [
        StringIndexer(inputCol=PAGE_CATEGORY_COLUMN, outputCol="number"),
        OneHotEncoder(inputCol="number", outputCol="slots", dropLast=False),
        VectorAssembler(inputCols=["slots", *PAGE_TASK.numeric], outputCol="features"),
        DecisionTreeClassifier(
            predictionCol="theirs", probabilityCol="shares", maxDepth=10, maxBins=14
        ),
    ]
    spark_ml_df = Pipeline(stages=stages).fit(examples_df).transform(examples_df)
    for row in score(
        spark_ml_df, fit_tree(examples_df, PAGE_TASK, GINI_PAGE_TREE).tree
    ).collect():
        assert (row.raw_neg, row.raw_pos, row.prediction) == (
            *row.rawPrediction,
            row.theirs,
        )


@pytest.mark.parametrize("impurity", Impurity)
def test_root_split_matches_exact_search_with_enough_bins(spark, impurity):
    rng = random.Random(0)
    feature_rows = [
        (rng.choice("uvw"), float(rng.randrange(20)), float(rng.randrange(-9, 9)))
        for _ in range(400)
    ]
    rows = [(word, a, b, float(b + rng.gauss(0, 3) > 1)) for word, a, b in feature_rows]
    df = create_small_dataframe(spark, rows, SMALL_SCHEMA)
    task = (
        SMALL_REGRESSION_TASK
        if impurity is Impurity.VARIANCE
        else SMALL_CLASSIFICATION_TASK
    )
    assert fit_tree(
        df, task, TreeSettings(impurity, max_depth=1)
    ).tree == grow_exact_tree(df, task, impurity, 1)


def test_fit_is_independent_of_partitioning(spark, data_dir):
    examples_df = demand_examples(spark, data_dir)
    settings = TreeSettings(Impurity.VARIANCE, max_depth=4, max_bins=14)
    assert fit_tree(examples_df, DEMAND_TASK, settings) == fit_tree(
        examples_df.repartition(7), DEMAND_TASK, settings
    )


def test_large_fit_is_independent_of_partitioning_and_backtest_ignores_future_rows(
    spark,
):
    def generate_examples(n_rows, n_partitions):
        # One third of the rows share the same feature value and label.
        ids_df = spark.range(0, n_rows, 1, n_partitions).selectExpr(
            "id", "if(id % 3 = 0, 0, id) AS no"
        )
        return ids_df.selectExpr(
            "id", "double(hash(no)) AS x", "double(hash(no) DIV 1000000 + no % 99) AS y"
        )

    task = Task("y", ("x",))
    settings = TreeSettings(Impurity.VARIANCE, max_depth=3, max_bins=20)
    assert fit_tree(generate_examples(400_001, 4), task, settings) == fit_tree(
        generate_examples(400_001, 7), task, settings
    )
    period = expr("date_from_unix_date(int(greatest(id DIV 50000, 8)))")
    before = backtest(generate_examples(500_000, 4), task, settings, period).collect()
    after = sorted(
        backtest(generate_examples(550_000, 7), task, settings, period).collect()
    )
    assert (len(before), len(after), before[0].n_train) == (1, 2, 450_000)
    assert after[0].rmse == pytest.approx(before[0].rmse, rel=1e-12)


@pytest.mark.parametrize("n_categories", [200, 201, 1_000])
def test_saved_model_preserves_codes_and_categories_at_high_cardinality(
    spark, tmp_path, n_categories
):
    rows = [
        (f"word {i % n_categories}", float(i % 7), 0.0, 10.0 * (i % 7 % 2))
        for i in range(2_000)
    ]
    settings = TreeSettings(Impurity.VARIANCE, max_depth=1, max_categories=7)
    fit_tree(
        create_small_dataframe(spark, rows, SMALL_SCHEMA),
        SMALL_REGRESSION_TASK,
        settings,
    ).save(spark, str(tmp_path))
    model = TreeModel.load(spark, str(tmp_path))
    assert model.tree.splits == {1: Split("a", left_values=(0.0, 2.0, 4.0, 6.0))}
    assert model.codes == {"a": tuple(range(7)), "b": (0.0,)}
    assert sorted(model.categories["word"]) == sorted({row[0] for row in rows})


@pytest.mark.parametrize("learner", Learner)
def test_tree_splits_on_high_cardinality_categorical_feature(spark, learner):
    rows = [(f"rare {i}", 0.0, 0.0, 0.0) for i in range(1_000)] + [
        ("zz telling", 0.0, 0.0, 1.0)
    ]
    model = fit_tree(
        create_small_dataframe(spark, rows, SMALL_SCHEMA),
        SMALL_CLASSIFICATION_TASK,
        replace(GINI_PAGE_TREE, learner=learner),
    )
    assert len(model.categories["word"]) == 1_001
    assert model.n_features == 1_003
    assert model.tree.splits == {1: Split("word", category="zz telling")}
    assert model.tree.nodes == {
        1: ClassCounts(1_000, 1),
        2: ClassCounts(1_000, 0),
        3: ClassCounts(0, 1),
    }


@pytest.mark.parametrize("n_rows", [0, 1, 2, 50])
def test_unsplittable_data_yields_empty_or_root_only_tree(spark, n_rows):
    df = create_small_dataframe(spark, [("w", 0.0, 1.0, 0.0)] * n_rows, SMALL_SCHEMA)
    assert fit_tree(df, SMALL_CLASSIFICATION_TASK, GINI_PAGE_TREE).tree.nodes == (
        {1: ClassCounts(n_rows, 0)} if n_rows else {}
    )
    regression_model = fit_tree(df, Task("y", ("a", "b")), CATEGORICAL_DEMAND_TREE)
    assert regression_model.tree.nodes == (
        {1: RegressionStats(n_rows, 0.0)} if n_rows else {}
    )


def test_exact_tree_distinguishes_small_gain_from_zero_gain(spark):
    rows = [("w", float(i), 0.0, 1e9 + (0.1 if i < 30 else 0.2)) for i in range(70)]
    tree = grow_exact_tree(
        create_small_dataframe(spark, rows, SMALL_SCHEMA),
        SMALL_REGRESSION_TASK,
        Impurity.VARIANCE,
        3,
    )
    assert tree.splits == {1: Split("a", 29.5)}


def test_all_split_types_round_trip_and_score_correctly(spark, tmp_path):
    splits = {
        1: Split("a", 0.1 + 0.2),
        2: Split("b", left_values=(0.0, 7.0)),
        3: Split("word", category="it's \\"),
    }
    counts = {
        1: (5, 5),
        2: (3, 1),
        3: (2, 4),
        4: (2, 0),
        5: (1, 1),
        6: (2, 1),
        7: (0, 3),
    }
    tree = Tree(
        SMALL_CLASSIFICATION_TASK,
        {node_no: ClassCounts(*pair) for node_no, pair in counts.items()},
        splits,
    )
    model = TreeModel(
        tree, GINI_PAGE_TREE, 4, {"b": (0.0, -1.0, 7.0)}, {"word": ("", "it's \\")}
    )
    model.save(spark, str(tmp_path / "model"))
    assert TreeModel.load(spark, str(tmp_path / "model")) == model

    expected_by_input = {
        ("", 0.1 + 0.2, -0.0): (4, 0.0),
        ("", 0.3, 99.0): (5, 0.0),
        ("unseen", 0.4, 0.0): (6, 0.0),
        ("it's \\", 0.4, 0.0): (7, 1.0),
        (None, 0.0, 0.0): (None, None),
        ("", 9.0, float("inf")): (None, None),
    }
    scored_df = score(
        create_small_dataframe(
            spark, expected_by_input, "word string, a double, b double"
        ),
        tree,
    )
    assert [(row.leaf_no, row.prediction) for row in scored_df.collect()] == list(
        expected_by_input.values()
    )


def test_tree_estimator_works_in_pipeline_with_train_validation_split(spark, data_dir):
    estimator = TreeEstimator(PAGE_TASK, GINI_PAGE_TREE, OnUnseen.SCORE)
    preprocessor = SQLTransformer(
        statement="SELECT * EXCEPT (boilerplate) FROM __THIS__"
    )
    grid = ParamGridBuilder().addGrid(
        estimator.settings, [replace(GINI_PAGE_TREE, max_depth=d) for d in (0, 2)]
    )
    tuner = TrainValidationSplit(
        estimator=Pipeline(stages=[preprocessor, estimator]),
        estimatorParamMaps=grid.build(),
        evaluator=BinaryClassificationEvaluator(),
        seed=0,
    )
    best_model = tuner.fit(page_examples(spark, data_dir)).bestModel

    assert best_model.stages[-1].model.settings.max_depth == 2
    for row in best_model.transform(read_table(spark, data_dir, "web_pages")).collect():
        assert (
            row.rawPrediction is None
            if row.leaf_no is None
            else row.rawPrediction[1] == row.raw_pos
        )


def test_retraining_uses_latest_fetch_and_verdict_per_page(spark, odd_dir, tmp_path):
    def get_latest_by_urlid(rows, *order_cols):
        return {
            row["urlid"]: row
            for row in sorted(rows, key=lambda row: [row[name] for name in order_cols])
        }

    fetches = get_latest_by_urlid(
        read_table_records(odd_dir, "page_feed"), "fetched_at", "fetch_id"
    )
    valid_verdicts = [
        row
        for row in read_table_records(odd_dir, "page_verdicts")
        if row["label"] in (0, 1)
    ]
    verdicts = get_latest_by_urlid(valid_verdicts, "judged_at", "verdict_id")
    pages = get_latest_by_urlid(read_table_records(odd_dir, "web_pages"))
    pages |= {
        urlid: fetches[urlid] | verdicts[urlid]
        for urlid in fetches.keys() & verdicts.keys()
    }
    old_nodes = index_by_node_no(
        group_rows(read_table_records(odd_dir, "page_trees"), "tree_name")["current"]
    )

    result = records(page_retrain_with_verdicts(spark, odd_dir, str(tmp_path)))
    new_nodes = index_by_node_no(
        records(spark.read.parquet(str(tmp_path / "model" / "nodes")))
    )

    assert sorted(row["urlid"] for row in result) == sorted(
        row["urlid"] for row in filter_valid_examples(pages.values(), PAGE_TASK)
    )
    for row in result:
        page = pages[row["urlid"]]
        old_leaf = old_nodes[trace_decision_path(page, old_nodes)[-1]]
        assert row["side"] == ("train" if md5_bucket(row["urlid"], 10) < 7 else "test")
        assert (row["label"], row["leaf"]) == (
            page["label"],
            trace_decision_path(page, new_nodes)[-1],
        )
        assert row["old_prediction"] == (old_leaf["n_pos"] > old_leaf["n_neg"])
    for leaf_rows in group_rows(result, "leaf").values():
        majority_class = (
            fmean(row["label"] for row in leaf_rows if row["side"] == "train") > 0.5
        )
        assert {row["new_prediction"] for row in leaf_rows} == {majority_class}

    test_rows = group_rows(result, "side")["test"]
    expected_aucs = {
        name: compute_auc(
            (row[f"{name}_prediction"], row["label"]) for row in test_rows
        )
        for name in ("old", "new")
    }
    comparison = spark.read.parquet(str(tmp_path / "comparison")).collect()
    assert {row.tree_name: row.auc for row in comparison} == pytest.approx(
        expected_aucs
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: Task("y", ("a", "y")),
        lambda: Task("y", ()),
        lambda: TreeSettings("median"),
        lambda: TreeSettings(Impurity.GINI, max_depth=40),
        lambda: TreeSettings(Impurity.GINI, max_bins=14, max_categories=24),
        lambda: TreeSettings(
            Impurity.GINI, max_categories=24, learner=Learner.AGGREGATES
        ),
        lambda: Tree(
            SMALL_CLASSIFICATION_TASK,
            {1: ClassCounts(1, 1), 2: ClassCounts(1, 0)},
            {1: Split("a", 0.0)},
        ),
        lambda: Tree(
            SMALL_CLASSIFICATION_TASK,
            dict.fromkeys((1, 2, 3), ClassCounts(1, 1)),
            {1: Split("y", 0.0)},
        ),
    ],
)
def test_invalid_tasks_settings_and_trees_are_rejected(build):
    with pytest.raises(ValueError):
        build()
