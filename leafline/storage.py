"""Shared storage accessible to all executors, and file system utilities.

Intermediate results are materialized as Parquet under ``spark.checkpoint.dir``, which truncates their
lineage and lets them survive executor loss. Existing data is never overwritten, and the only
directories deleted are the scratch directories created by this module.
"""

from __future__ import annotations

import atexit
import hashlib
import logging
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_root()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root for output that has no explicit destination."""
    folder = _unique_path(spark, purpose)
    log.info("writing %s to %s", purpose, folder)
    return folder


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path, deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = _unique_path(spark, "scratch")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    scratch_folders = _scoped_folders.get()
    if scratch_folders is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scratch_folders.append(folder)
    return f"{folder}/data"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit so they do not accumulate in long-running jobs."""
    scratch_folders: list[str] = []
    token = _scoped_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scratch_folders:
            fs, hadoop_path = _get_fs_and_path(spark, folder)
            fs.delete(hadoop_path, True)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it. Fails if ``path`` exists."""
    rows.write.parquet(path)
    return read_folders(rows.sparkSession, [path], rows.schema)


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read zero or more Parquet directories as a single DataFrame."""
    return spark.read.schema(schema).parquet(*folders)


def stage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet so downstream steps avoid recomputation. Defaults to a scratch path."""
    return write_table(rows, path or scratch_path(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` within a ``scratch_scope``. Numeric data takes far less space in Parquet than in a cache."""
    with scratch_scope(rows.sparkSession):
        yield stage(rows)


def stage_and_measure(
    rows: DataFrame, path: str | None = None, /, **metric_exprs: str
) -> tuple[DataFrame, dict[str, int]]:
    """Stage ``rows`` and compute SQL aggregate metrics in the same pass. Metrics are 0 for empty input."""
    observation = Observation()
    staged_df = stage(
        rows.observe(
            observation,
            *(F.expr(expr).alias(name) for name, expr in metric_exprs.items()),
        ),
        path,
    )
    return staged_df, {name: value or 0 for name, value in observation.get.items()}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified URI. Fails if ``path`` exists."""
    if exists(spark, path):
        raise FileExistsError(path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, based on its source files. Very large if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fingerprint_files(spark: SparkSession, files: Sequence[str]) -> str:
    """Return a short hash of the files' paths, sizes and modification times."""
    resolved_paths = (_get_fs_and_path(spark, file) for file in files)
    statuses = (fs.getFileStatus(hadoop_path) for fs, hadoop_path in resolved_paths)
    file_metadata = sorted(
        (file, status.getLen(), status.getModificationTime())
        for file, status in zip(files, statuses)
    )
    return hashlib.sha256(repr(file_metadata).encode()).hexdigest()[:32]


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern, in ascending order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if ``path`` exists."""
    _write_bytes(spark, path, text.encode())


def write_session_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Write a small file that is deleted when the application exits, and return its path."""
    path = _unique_path(spark, "file") + suffix
    _write_bytes(spark, path, content)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return qualify_path(spark, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


@cache
def _local_root() -> str:
    """Return a temporary directory to use as the shared root in local mode. It is deleted on process exit."""
    folder = tempfile.mkdtemp(prefix="leafline-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def _unique_path(spark: SparkSession, purpose: str) -> str:
    return f"{shared_root(spark)}/leafline/{purpose}-{uuid.uuid4().hex}"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, since PySpark has no file system API."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
