"""Result comparison helpers and pure-Python reference implementations of the library's computations."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from leafline.sources.tables import SCHEMAS, table_path
from leafline.task import Task

Record = dict[str, Any]


def records(df: DataFrame) -> list[Record]:
    return df.toArrow().to_pylist()


def read_table_records(data_dir: str, name: str) -> list[Record]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(table_path(data_dir, name)))
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert [_type_name(dtype) for dtype in actual.schema.types] == [
        _type_name(dtype) for dtype in expected.schema.types
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: Sequence[Record], expected: Sequence[Record]) -> None:
    """Assert that the rows match in any order, including duplicates, comparing doubles to nine significant digits."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            list(got.values()), list(wanted.values())
        ), f"{got} != {wanted}"


def group_rows(
    rows: Iterable[Record], key: str | Callable[[Record], Hashable]
) -> dict[Any, list[Record]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key] if isinstance(key, str) else key(row)].append(row)
    return dict(groups)


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def filter_valid_examples(rows: Iterable[Record], task: Task) -> list[Record]:
    return [
        row
        for row in rows
        if all(row[name] is not None for name in task.categorical)
        and all(is_finite(row[name]) for name in task.numeric)
        and (row[task.label] in (0, 1) if task.binary else is_finite(row[task.label]))
    ]


def md5_bucket(key: int, n_buckets: int) -> int:
    return int(hashlib.md5(str(key).encode()).hexdigest()[:8], 16) % n_buckets


def trace_decision_path(row: Record, nodes: Mapping[int, Record]) -> list[int]:
    """Return the node numbers on the row's decision path, from root to leaf."""
    path = [1]
    while (node := nodes[path[-1]])["feature"] is not None:
        value = row[node["feature"]]
        if node.get("category") is not None:
            goes_left = value != node["category"]
        else:
            within_threshold = (
                node["threshold"] is not None and value <= node["threshold"]
            )
            goes_left = within_threshold or value in (node.get("left_values") or ())
        path.append(2 * path[-1] + (not goes_left))
    return path


def group_rows_by_node(
    rows: Iterable[Record], nodes: Mapping[int, Record]
) -> dict[int, list[Record]]:
    """Map each node number to the rows whose decision path includes it."""
    rows_by_node = defaultdict(list)
    for row in rows:
        for node_no in trace_decision_path(row, nodes):
            rows_by_node[node_no].append(row)
    return dict(rows_by_node)


def index_by_node_no(nodes: Iterable[Record]) -> dict[int, Record]:
    return {node["node_no"]: node for node in nodes}


def split_train_test_rows(
    rows: Iterable[Record], key: str
) -> tuple[list[Record], list[Record]]:
    """Split rows 70/30 into training and test sets by hashing the key."""
    splits = group_rows(rows, lambda row: md5_bucket(row[key], 10) < 7)
    return splits.get(True, []), splits.get(False, [])


def compute_rmse(pairs: Iterable[tuple[float, float]]) -> float:
    squared_errors = [(prediction - label) ** 2 for prediction, label in pairs]
    return math.sqrt(sum(squared_errors) / len(squared_errors))


def compute_auc(pairs: Iterable[tuple[float, float]]) -> float | None:
    """Compute ROC AUC from (score, label) pairs by comparing every positive with every negative."""
    pairs = list(pairs)
    positives, negatives = (
        [score for score, label in pairs if label == wanted] for wanted in (1, 0)
    )
    if not positives or not negatives:
        return None
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))


def _type_name(dtype: pa.DataType) -> str:
    return (
        f"list<{_type_name(dtype.value_type)}>"
        if pa.types.is_list(dtype)
        else str(dtype)
    )


def _sort_key(value: Any) -> str:
    if isinstance(value, dict):
        # Sort by non-float columns first so that rounding differences rarely change the row order.
        return _sort_key(
            sorted(value.values(), key=lambda item: isinstance(item, float))
        )
    if isinstance(value, list):
        return "|".join(map(_sort_key, value))
    return f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
