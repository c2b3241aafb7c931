"""Batched shuffle for large numbers of small entries.

Per-row overhead would dominate if each entry of a few numbers were shuffled as its own row. Instead, each batch sends
one row of arrays, a packet, to each partition. A partition receives all its index entries first and can then stream
the probes against them, which keeps memory usage low no matter how many probes share a key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leafline.llm.support.ragged import RaggedArray, find_run_offsets
from leafline.llm.support.tasks import Columns, map_partitions

Entries = dict[str, np.ndarray]
# The batches a partition receives, as (is_probe, entries) pairs.
PacketStream = Iterator[tuple[bool, Entries]]


def packet_schema(**field_types: str) -> str:
    """Return the DDL schema for packets whose entries have the given fields."""
    return ", ".join(
        [
            "bucket int",
            "is_probe boolean",
            *(f"{name} array<{data_type}>" for name, data_type in field_types.items()),
        ]
    )


def pack_entries(
    entries: Entries, hashes: np.ndarray, n_buckets: int, is_probe: bool = False
) -> Columns:
    """Pack entries into one packet per bucket, bucketing on the upper 32 bits of their unsigned 64-bit hashes."""
    buckets = ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    offsets = find_run_offsets(buckets)
    list_columns = {
        name: RaggedArray(values[order], offsets).to_lists()
        for name, values in entries.items()
    }
    return {
        "bucket": buckets[offsets[:-1]],
        "is_probe": np.full(len(offsets) - 1, is_probe),
        **list_columns,
    }


def deliver(
    packets: DataFrame,
    n_buckets: int,
    process_partition: Callable[[PacketStream], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Shuffle packets into one partition per bucket and convert their entries to rows with ``process_partition``."""
    partitioned = (
        packets.repartitionById(n_buckets, "bucket")
        .sortWithinPartitions("is_probe")
        .drop("bucket")
    )
    return map_partitions(
        partitioned, lambda batches: process_partition(_unpack_packets(batches)), schema
    )


def select(entries: Entries, indexer: np.ndarray) -> Entries:
    return {name: values[indexer] for name, values in entries.items()}


def concat_entries(batches: list[Entries]) -> Entries:
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }


def _unpack_packets(batches: Iterator[pa.RecordBatch]) -> PacketStream:
    for batch in batches:
        n_index_packets = batch["is_probe"].false_count
        list_columns = batch.drop_columns("is_probe")
        for is_probe, packets in (
            (False, list_columns[:n_index_packets]),
            (True, list_columns[n_index_packets:]),
        ):
            if len(packets):
                yield is_probe, {
                    name: np.asarray(packets[name].flatten())
                    for name in packets.column_names
                }
