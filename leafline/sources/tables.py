"""Read the Parquet tables in a data directory using explicit schemas.

Table ``name`` is stored as the file or directory ``name.parquet``. Input files may instead be stored as
raw text in an ``hour_lines`` or ``page_lines`` directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafline.datasets import DEMAND_TASK, DEMAND_LAYOUT, PAGE_LAYOUT, PAGE_TASK
from leafline.sources.lines import LINE_SCHEMA
from leafline.sources.watch import read_file_stream
from leafline.storage import exists

_DEMAND_FIELDS = [
    f"{field.name} {field.dataType.simpleString()}" for field in DEMAND_LAYOUT.schema
]
_PAGE_FIELDS = [
    f"{field.name} {field.dataType.simpleString()}" for field in PAGE_LAYOUT.schema
]
_NODE_FIELDS = [
    "tree_name string",
    "node_no bigint",
    "feature string",
    "threshold double",
]

SCHEMAS = {
    "hourly_demand": ", ".join([*_DEMAND_FIELDS, "city_id bigint"]),
    "hour_feed": ", ".join(
        [
            "message_id bigint",
            *_DEMAND_FIELDS,
            "city_id bigint",
            "sent_at timestamp_ntz",
        ]
    ),
    "hour_lines": LINE_SCHEMA,
    "demand_trees": ", ".join(
        [*_NODE_FIELDS, "left_values array<double>", "mean_cnt double"]
    ),
    "web_pages": ", ".join(_PAGE_FIELDS),
    "page_feed": ", ".join(
        ["fetch_id bigint", *_PAGE_FIELDS[:-1], "fetched_at timestamp_ntz"]
    ),
    "page_verdicts": "verdict_id bigint, urlid bigint, label double, judged_at timestamp_ntz",
    "page_lines": LINE_SCHEMA,
    "page_trees": ", ".join(
        [*_NODE_FIELDS, "left_values array<string>", "n_neg bigint", "n_pos bigint"]
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def lines_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the path of the Parquet line table if it exists, falling back to the raw text directory."""
    parquet_path = table_path(data_dir, table_name)
    return (
        parquet_path
        if exists(spark, parquet_path)
        else parquet_path.removesuffix(".parquet")
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream that also picks up files added later."""
    return read_file_stream(
        spark,
        table_path(data_dir, table_name),
        "parquet",
        SCHEMAS[table_name],
        files_per_batch,
    )


def demand_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical hourly records whose 11 features and rental count are finite."""
    return DEMAND_TASK.examples(read_table(spark, data_dir, "hourly_demand"))


def page_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled pages that have a category, 22 finite numeric features and a label of 0 or 1."""
    return PAGE_TASK.examples(read_table(spark, data_dir, "web_pages"))
