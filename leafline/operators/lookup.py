"""Left joins that choose a join strategy from the measured size of the lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit

from leafline.functions.expressions import quoted
from leafline.storage import stage, stage_and_measure

BROADCAST_BYTES = 64 * 1024 * 1024
MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class SizedTable:
    """A materialized table with its row count, total size and largest row size, in bytes of JSON."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    largest_row_bytes: int

    @classmethod
    def of(cls, rows: DataFrame, path: str | None = None) -> SizedTable:
        """Materialize ``rows`` to ``path`` or a staging table, collecting size metrics in the same pass."""
        row_bytes = "octet_length(to_json(struct(*)))"
        staged_df, metrics = stage_and_measure(
            rows,
            path,
            n_rows="count(*)",
            n_bytes=f"sum({row_bytes})",
            largest_row_bytes=f"max({row_bytes})",
        )
        return cls(staged_df, **metrics)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= BROADCAST_BYTES


def lookup_join(rows: DataFrame, lookup: SizedTable, key: Sequence[str]) -> DataFrame:
    """Left join ``rows`` to ``lookup``, which must have one row per join key.

    A small lookup table is broadcast. For a large one, only the entries for the most frequent keys in
    ``rows`` are broadcast, up to the size limit. The remaining rows use a shuffle join without hot-key skew.
    """
    key = list(key)
    if lookup.is_small:
        return rows.join(broadcast(lookup.rows), key, "left")

    n_hot_keys = max(1, min(MAX_HOT_KEYS, BROADCAST_BYTES // lookup.largest_row_bytes))
    hot_keys = (
        rows.groupBy(*key).count().orderBy(desc("count")).limit(n_hot_keys).select(*key)
    )
    hot_entries = stage(
        hot_keys.join(lookup.rows, key, "left").withColumn("_is_hot", lit(True))
    )
    joined_df = rows.join(broadcast(hot_entries), key, "left")
    is_hot_or_null = expr(
        " OR ".join(
            ["_is_hot IS NOT NULL", *(f"{quoted(name)} IS NULL" for name in key)]
        )
    )
    remaining_df = joined_df.filter(~is_hot_or_null).select(*map(quoted, rows.columns))
    return (
        joined_df.filter(is_hot_or_null)
        .drop("_is_hot")
        .unionByName(remaining_df.join(lookup.rows, key, "left"))
    )
