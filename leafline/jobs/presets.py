"""Job presets: three ingestion and model configurations for each of the two datasets."""

from __future__ import annotations

from dataclasses import replace

from leafline.datasets import DEMAND_TASK, DEMAND_LAYOUT, PAGE_LAYOUT, PAGE_TASK
from leafline.jobs.config import JobConfig, Metric, ReportStyle
from leafline.sources.layout import Quoting
from leafline.sources.records import FieldBinding
from leafline.trees.settings import Impurity, Learner, TreeSettings

# Maximum cardinality at which a numeric feature is treated as categorical.
# 24 makes hour of day categorical; Spark ML's default of 20 leaves it continuous.
MAX_CATEGORIES = 24
DEFAULT_MAX_CATEGORIES = 20

DEMAND_TREE = TreeSettings(
    Impurity.VARIANCE, max_depth=10, max_bins=100, learner=Learner.HISTOGRAMS
)
CATEGORICAL_DEMAND_TREE = replace(DEMAND_TREE, max_categories=MAX_CATEGORIES)
ENTROPY_PAGE_TREE = TreeSettings(Impurity.ENTROPY, max_depth=10, max_bins=200)
GINI_PAGE_TREE = TreeSettings(Impurity.GINI, max_depth=10, max_bins=14)

DEMAND_TEXT_LINES = JobConfig(
    DEMAND_LAYOUT,
    FieldBinding.LINES,
    DEMAND_TASK,
    DEMAND_TREE,
    Metric.RMSE,
    report=ReportStyle.FEATURE_LINE,
)
DEMAND_HEADER_CSV = JobConfig(
    DEMAND_LAYOUT,
    FieldBinding.HEADER,
    DEMAND_TASK,
    CATEGORICAL_DEMAND_TREE,
    Metric.RMSE,
)
DEMAND_TYPED_CSV = replace(
    DEMAND_HEADER_CSV,
    binding=FieldBinding.SCHEMA,
    settings=replace(DEMAND_TREE, max_categories=DEFAULT_MAX_CATEGORIES),
    ids=("instant",),
)

PAGE_TEXT_LINES = JobConfig(
    replace(PAGE_LAYOUT, quoting=Quoting.STRIP),
    FieldBinding.LINES,
    PAGE_TASK,
    ENTROPY_PAGE_TREE,
    Metric.AUC_HARD,
    keep=("url",),
    encode_before_split=True,
    report=ReportStyle.URL_LINE,
)
PAGE_HEADER_TSV = JobConfig(
    PAGE_LAYOUT,
    FieldBinding.HEADER,
    PAGE_TASK,
    GINI_PAGE_TREE,
    Metric.AUC_RAW,
    keep=("url",),
    report=ReportStyle.KEPT,
)
PAGE_TYPED_TSV = replace(PAGE_HEADER_TSV, binding=FieldBinding.SCHEMA, ids=("urlid",))

PRESETS = {
    "demand-text-lines": DEMAND_TEXT_LINES,
    "demand-header-csv": DEMAND_HEADER_CSV,
    "demand-typed-csv": DEMAND_TYPED_CSV,
    "page-text-lines": PAGE_TEXT_LINES,
    "page-header-tsv": PAGE_HEADER_TSV,
    "page-typed-tsv": PAGE_TYPED_TSV,
}
