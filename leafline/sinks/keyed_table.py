"""A table with one row per key that supports upserts without a full rewrite."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from leafline.operators.by_key import get_latest_by_key
from leafline.operators.lookup import SizedTable
from leafline.sinks.batch_log import BatchLog
from leafline.storage import estimate_size_bytes, read_folders, get_size_bytes, stage

SNAPSHOT_PREFIX = "snapshot-"
# Every COMPACTION_INTERVAL change batches, compact if the changes have reached COMPACTION_RATIO of the
# snapshot's size. Each row is therefore rewritten only a few times, however large the table grows.
COMPACTION_INTERVAL = 16
COMPACTION_RATIO = 0.25
# Maximum number of lookup keys pushed down as an IN list; larger sets use a range filter.
LISTED_KEYS = 1_000
# Maximum compressed bytes per task on the build side of a hash join, because the hash table cannot spill.
HASHED_FILE_BYTES = 8 * 1024 * 1024


class KeyedTable:
    """A merge-on-read table stored as a snapshot plus subsequent change batches.

    The cost of an upsert depends on the batch size, not the table size. For each key, the version with the
    highest ``order`` is kept, so batches may arrive late, out of order or more than once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str],
    ) -> None:
        self.spark = spark
        self.log = BatchLog(spark, path)
        self.schema = schema
        self.key = list(key)
        self.order = list(order)

    def create(self, rows: DataFrame) -> None:
        """Write the initial snapshot. Does nothing if the table already exists."""
        if not self.log.batches():
            self._write(f"{SNAPSHOT_PREFIX}0", self._latest(rows))

    def upsert(self, name: str, rows: DataFrame) -> None:
        """Insert new keys and replace older versions. Does nothing if batch ``name`` is already committed."""
        self.upsert_unique(name, self._latest(rows))

    def upsert_unique(self, name: str, rows: DataFrame) -> None:
        """Upsert rows whose keys are already unique, skipping the deduplication shuffle."""
        if name.startswith(SNAPSHOT_PREFIX):
            raise ValueError(
                f"names that start with {SNAPSHOT_PREFIX!r} are kept for snapshots"
            )
        if name not in self.log:
            self._write(name, rows)
            if self._compaction_is_due():
                self.compact()

    def merge(self, name: str, rows: DataFrame) -> None:
        """Upsert directly into a new snapshot. Use for large batches, so that later reads only need a scan."""
        if f"{SNAPSHOT_PREFIX}{name}" not in self.log:
            self._write(
                f"{SNAPSHOT_PREFIX}{name}",
                self._newer_of(self.read(), self._latest(rows)),
            )

    def compact(self) -> None:
        """Compact the changes into a new snapshot, so ``read`` no longer needs the earlier folders."""
        self._write(f"{SNAPSHOT_PREFIX}{len(self.log.batches())}", self.read())

    def read(self) -> DataFrame:
        """Return the latest row per key. The snapshot is scanned once, and shuffled only if there are changes."""
        snapshot, changes = self._current_folders()
        if len(snapshot + changes) <= 1:
            return self._read(snapshot + changes)
        updates_df = self._latest(self._read(changes))
        return (
            self._newer_of(self._read(snapshot), updates_df) if snapshot else updates_df
        )

    def read_staged(self) -> DataFrame:
        """Like ``read``, but staged for reuse. If few snapshot keys changed, unchanged rows are read in place."""
        snapshot, changes = self._current_folders()
        if not changes:
            return self.read()
        snapshot_df = self._read(snapshot)
        changes_df = self._read(changes)
        changed_keys = SizedTable.of(
            snapshot_df.select(*self.key).join(changes_df, self.key, "left_semi")
        )
        if not changed_keys.is_small:
            return stage(self.read())
        flagged_df = snapshot_df.join(
            broadcast(changed_keys.rows.withColumn("_touched", lit(True))),
            self.key,
            "left",
        )
        is_unchanged = expr(
            " AND ".join(
                ["_touched IS NULL", *(f"{name} IS NOT NULL" for name in self.key)]
            )
        )
        merged_df = stage(
            self._newer_of(
                flagged_df.filter(~is_unchanged).select(*snapshot_df.columns),
                self._latest(changes_df),
            )
        )
        return (
            flagged_df.filter(is_unchanged)
            .select(*snapshot_df.columns)
            .unionByName(merged_df)
        )

    def read_matching(self, lookup_keys: SizedTable, before: str) -> DataFrame:
        """Return the rows matching ``lookup_keys`` on its integer key columns, as they were prior to batch ``before``.

        Files are sorted by key, so the scan can skip Parquet pages that contain none of the keys.
        """
        key_columns = lookup_keys.rows.columns
        if lookup_keys.n_rows <= LISTED_KEYS:
            key_rows = lookup_keys.rows.collect()
            predicates = [
                f"{name} IN ({', '.join({str(row[name]) for row in key_rows}) or 'NULL'})"
                for name in key_columns
            ]
        else:
            key_ranges = lookup_keys.rows.selectExpr(
                *(f"concat(min({name}), ' AND ', max({name}))" for name in key_columns)
            ).first()
            predicates = [
                f"{name} BETWEEN {bounds}" if bounds else "false"
                for name, bounds in zip(key_columns, key_ranges)
            ]
        snapshot, changes = self._current_folders(before)
        candidates = self._read(snapshot + changes).filter(" AND ".join(predicates))
        return self._latest(
            candidates.join(
                (
                    broadcast(lookup_keys.rows)
                    if lookup_keys.is_small
                    else lookup_keys.rows
                ),
                key_columns,
                "left_semi",
            )
        )

    def read_batch(self, name: str) -> DataFrame:
        """Return the rows written by one upsert, including any that have since been superseded."""
        return self._read([self.log.batches()[name]])

    def read_changes(self, after: str | None) -> DataFrame:
        """Return the rows of all upserts since batch ``after``, or since the beginning if it is None."""
        batches = self.log.batches()
        later_batches = list(batches)[
            0 if after is None else list(batches).index(after) + 1 :
        ]
        return self._read(
            [
                batches[name]
                for name in later_batches
                if not name.startswith(SNAPSHOT_PREFIX)
            ]
        )

    def _current_folders(
        self, before: str | None = None
    ) -> tuple[list[str], list[str]]:
        """Return the folders of the latest snapshot (if any) and later changes, optionally prior to batch ``before``."""
        snapshot: list[str] = []
        changes: list[str] = []
        for name, folder in self.log.batches().items():
            if name == before:
                break
            if name.startswith(SNAPSHOT_PREFIX):
                snapshot, changes = [folder], []
            else:
                changes.append(folder)
        return snapshot, changes

    def _compaction_is_due(self) -> bool:
        snapshot, changes = self._current_folders()
        if len(changes) % COMPACTION_INTERVAL:
            return False
        return self._size(changes) >= COMPACTION_RATIO * self._size(snapshot)

    def _size(self, folders: Sequence[str]) -> int:
        return sum(get_size_bytes(self.spark, folder) for folder in folders)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return get_latest_by_key(rows, self.key, self.order)

    def _newer_of(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge two tables with unique keys in one join, using sort-merge only if ``updates_df`` won't fit in memory."""
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        join_strategy = (
            "shuffle_hash"
            if estimate_size_bytes(updates_df) <= n_partitions * HASHED_FILE_BYTES
            else "merge"
        )
        struct_exprs = (
            f"struct({', '.join(base_df.columns)}) AS _row",
            f"struct({', '.join(self.order)}) AS _order",
        )
        old_df, new_df = (
            df.selectExpr(*self.key, *struct_exprs).alias(name)
            for name, df in (("old", base_df), ("new", updates_df))
        )
        join_condition = expr(
            " AND ".join(f"old.{name} <=> new.{name}" for name in self.key)
        )
        latest_row_expr = "if(new._row IS NULL OR old._order > new._order, old._row, new._row) AS _row"
        return (
            old_df.join(new_df.hint(join_strategy), join_condition, "full")
            .selectExpr(latest_row_expr)
            .select("_row.*")
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return read_folders(self.spark, folders, self.schema)

    def _write(self, name: str, rows: DataFrame) -> None:
        with self.log.writing(name) as folder:
            rows.sortWithinPartitions(*self.key).write.parquet(folder)
