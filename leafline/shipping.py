"""Make this package importable in the executors' Python workers."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from leafline.storage import write_session_file

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        # A package imported from an archive was submitted with the application, so the executors already have it.
        if package_dir.is_dir():
            with zipfile.ZipFile(buffer, "w") as archive:
                for source in package_dir.rglob("*.py"):
                    archive.writestr(
                        source.relative_to(package_dir.parent).as_posix(),
                        source.read_bytes(),
                    )
            spark.sparkContext.addPyFile(
                write_session_file(spark, ".zip", buffer.getvalue())
            )
        _shipped_contexts.add(spark.sparkContext)
