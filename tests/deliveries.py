"""Helpers for simulating incremental data arrival and mid-job failures."""

from __future__ import annotations

import random
import shutil
from collections.abc import Sequence
from contextlib import AbstractContextManager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq

from leafline.sources.tables import SCHEMAS, table_path


class Stopped(Exception):
    """Raised to simulate a crash of the process running a job."""


def inject_failure(target: object, attribute: str) -> AbstractContextManager[object]:
    """Patch a function or method to raise ``Stopped`` when called within the block."""
    return mock.patch.object(target, attribute, side_effect=Stopped)


class DeliverySimulator:
    """Delivers the ``incremental_tables`` from ``source_dir`` to a data directory in out-of-order batches.

    Duplicate messages can land in different batches. Rows with the same ``file_id`` stay in one batch.
    """

    def __init__(
        self,
        source_dir: str,
        target_dir: Path,
        incremental_tables: Sequence[str],
        n_parts: int,
    ) -> None:
        self.folder = str(target_dir)
        self.n_delivered = 0
        self.tables = {
            name: pq.read_table(table_path(source_dir, name))
            for name in incremental_tables
        }
        rng = random.Random(0)
        self.part_of_row = {
            name: [
                row["file_id"] % n_parts if "file_id" in row else rng.randrange(n_parts)
                for row in table.to_pylist()
            ]
            for name, table in self.tables.items()
        }
        for name in incremental_tables:
            Path(table_path(self.folder, name)).mkdir(parents=True)
        for name in SCHEMAS.keys() - incremental_tables:
            shutil.copyfile(table_path(source_dir, name), table_path(self.folder, name))

    def deliver(self) -> str:
        """Write the next batch of each table and return the data directory."""
        for name, table in self.tables.items():
            batch = table.filter(
                [
                    batch_index == self.n_delivered
                    for batch_index in self.part_of_row[name]
                ]
            )
            # Write to a temporary path and rename, so a running stream never sees a partial file.
            temp_path = Path(table_path(self.folder, name), "_unfinished")
            pq.write_table(batch, temp_path)
            temp_path.rename(temp_path.with_name(f"part-{self.n_delivered}.parquet"))
        self.n_delivered += 1
        return self.folder
