"""Baseline decision trees fitted with built-in Spark ML pipeline stages, independently of this library."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
    VectorIndexer,
)
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame

from leafline.datasets import DEMAND_TASK, PAGE_CATEGORY_COLUMN, PAGE_TASK


def compute_mllib_rmse(
    train_df: DataFrame,
    test_df: DataFrame,
    max_depth: int,
    max_bins: int,
    max_categories: int = 0,
) -> float:
    stages = [
        VectorAssembler(inputCols=list(DEMAND_TASK.numeric), outputCol="assembled")
    ]
    if max_categories:
        indexer = VectorIndexer(
            inputCol="assembled", outputCol="indexed", maxCategories=max_categories
        )
        stages.append(indexer.setHandleInvalid("keep"))
    tree = DecisionTreeRegressor(labelCol="cnt", maxDepth=max_depth, maxBins=max_bins)
    model = Pipeline(
        stages=[*stages, tree.setFeaturesCol(stages[-1].getOutputCol())]
    ).fit(train_df)
    return RegressionEvaluator(labelCol="cnt").evaluate(model.transform(test_df))


def compute_mllib_class_auc(
    train_df: DataFrame,
    test_df: DataFrame,
    impurity: str,
    max_depth: int,
    max_bins: int,
) -> float:
    stages = [
        # Add a prefix because Spark's OneHotEncoder cannot use an empty string as a feature name.
        SQLTransformer(
            statement=f"SELECT *, concat('is ', {PAGE_CATEGORY_COLUMN}) AS named FROM __THIS__"
        ),
        StringIndexer(inputCol="named", outputCol="number", handleInvalid="keep"),
        OneHotEncoder(inputCol="number", outputCol="slots", dropLast=False),
        VectorAssembler(inputCols=["slots", *PAGE_TASK.numeric], outputCol="features"),
        DecisionTreeClassifier(impurity=impurity, maxDepth=max_depth, maxBins=max_bins),
    ]
    predictions_df = Pipeline(stages=stages).fit(train_df).transform(test_df)
    return BinaryClassificationEvaluator(rawPredictionCol="prediction").evaluate(
        predictions_df
    )
