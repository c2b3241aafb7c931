"""Shared fixtures, including the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from leafline.operators import histogram, lookup
from leafline.trees import grouped
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        # Use four cores and retry failed tasks once, to mimic a cluster.
        SparkSession.builder.master("local[4,2]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write_truncated_tables(
        tiny_dir, tmp_path_factory.mktemp("empty"), 0
    )


@pytest.fixture
def as_if_huge(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force small tables onto the code paths for tables too large to broadcast or sort in one task."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(grouped, "MAX_GATHERED_ROWS", 0)
    monkeypatch.setattr(histogram, "MAX_UNCUT_ROWS", 0)
    monkeypatch.setattr(histogram, "RANGES_PER_TASK", 20)
    monkeypatch.setattr(histogram, "PROBES_PER_RANGE", 3)


@pytest.fixture
def dying(tmp_path: Path) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a DataFrame wrapper that fails each task's first attempt after it has emitted all its rows."""
    failure_marker_dir = tmp_path / "deaths"
    failure_marker_dir.mkdir()

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (failure_marker_dir / str(task_context.taskAttemptId())).touch()
            raise ConnectionError("made up for the test")

    yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert any(failure_marker_dir.iterdir())
