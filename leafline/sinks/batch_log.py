"""A directory of named batches, each visible to readers only after it is fully written and committed."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from leafline import storage

COMMIT_MARKER = "_COMMITTED"


class BatchLog:
    """A commit log in which each attempt writes to ``<number>.<name>.<attempt>`` and commits with a marker file.

    Output from an interrupted attempt has no marker and is never read, so retries need no deletes
    or renames, which also makes the log safe on object stores. Supports one writer at a time and
    any number of readers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._seen: dict[str, str] = {}

    def batches(self) -> dict[str, str]:
        """Return a mapping of committed batch names to their folders, oldest first."""
        # Commits are immutable, so after the first call only subsequent batch numbers need to be checked.
        committed = dict(self._seen) or self._committed("*")
        while new_batches := self._committed(_batch_prefix(len(committed))):
            committed |= new_batches
        self._seen = committed
        return dict(committed)

    def parts(self, subpath: str) -> list[str]:
        """Return the full path of ``subpath`` within each committed batch, oldest first."""
        return [f"{folder}/{subpath}" for folder in self.batches().values()]

    def __contains__(self, name: str) -> bool:
        return name in self.batches()

    @contextmanager
    def writing(self, name: str) -> Iterator[str]:
        """Yield a new output folder and commit it as batch ``name`` if the block succeeds."""
        if not re.fullmatch(r"[A-Za-z0-9_-]+", name):
            raise ValueError(
                f"a batch name takes letters, digits, '_' and '-' only: {name!r}"
            )
        existing_batches = self.batches()
        if name in existing_batches:
            raise ValueError(f"batch {name!r} is already in {self.path}")
        folder = f"{self.path}/{_batch_prefix(len(existing_batches))}.{name}.{uuid.uuid4().hex}"
        yield folder
        if self.batches() != existing_batches:
            raise RuntimeError(
                f"another writer has committed to {self.path} while batch {name!r} was written"
            )
        storage.write_text(self.spark, f"{folder}/{COMMIT_MARKER}", "")

    def _committed(self, prefix: str) -> dict[str, str]:
        markers = storage.glob(self.spark, f"{self.path}/{prefix}.*/{COMMIT_MARKER}")
        folders = [marker.rpartition("/")[0] for marker in markers]
        return {folder.rsplit(".", 2)[1]: folder for folder in folders}


def _batch_prefix(batch_number: int) -> str:
    return f"{batch_number:010d}"
