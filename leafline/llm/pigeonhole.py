"""Connect all 64-bit fingerprints within a given Hamming distance, using the general pigeonhole principle.

The bits are split into m parts. If thresholds t_1 ... t_m, each at least -1, sum to d - m + 1, two fingerprints within
distance d are within t_i on some part i (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Each fingerprint
is indexed by its value on each part and assigned the thresholds that minimize its estimated candidate count. All values
within those thresholds are then probed and the candidates verified. The estimates affect only cost, never recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, lit

from leafline.llm.components import EDGE_SCHEMA, to_star_edges
from leafline.llm.support.hashing import mix64
from leafline.llm.support.packets import (
    PacketStream,
    concat_entries,
    deliver,
    pack_entries,
    packet_schema,
    select,
)
from leafline.llm.support.ragged import split_by_size_budget, concat_ranges
from leafline.llm.support.tasks import Columns, map_batches, map_partitions
from leafline.operators.lookup import SizedTable
from leafline.parallel import get_parallelism

# Approximate cost of shuffling one probe, measured in candidate verifications.
PROBE_COST = 30
MIN_PART_BITS = 20
HISTOGRAM_BITS = 11
# A part value is hot if more than this many fingerprints share it. The hottest values get finer keys to reduce skew.
CROWDED_FINGERPRINTS = 4_096
MAX_FREQUENT_VALUES = 30_000
FINER_KEY_BLOCKS = 5
ENTRIES_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class DistanceHistogram:
    """``shares[value, d]`` is the fraction of fingerprints at Hamming distance d from ``value`` on a few ``bits``."""

    bits: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(
        cls,
        bits: np.ndarray,
        masked_values: np.ndarray,
        counts: np.ndarray,
        max_distance: int,
    ) -> DistanceHistogram:
        values = np.arange(2 ** len(bits))
        frequencies = np.bincount(
            _gather_bits(masked_values, bits), counts / counts.sum(), len(values)
        )
        flip_masks = [
            values[np.bitwise_count(values) == distance]
            for distance in range(max_distance + 1)
        ]
        return cls(
            bits,
            np.column_stack(
                [
                    frequencies[values[:, None] ^ masks].sum(axis=1)
                    for masks in flip_masks
                ]
            ),
        )


@dataclass(frozen=True)
class BitPartition:
    """A subset of the 64 bits, with statistics on the fingerprints' values for those bits."""

    bits: np.ndarray
    max_distance: int
    n_fingerprints: int
    histograms: Sequence[DistanceHistogram]
    crowded: np.ndarray

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the cost, in candidates, of each threshold from -1 up. Assumes the histograms are independent."""
        n_distances = self.max_distance + 1
        distance_probs = np.eye(1, n_distances)
        for histogram in self.histograms:
            shares = histogram.shares[_gather_bits(fingerprints, histogram.bits)]
            products = (
                distance_probs[:, : distance + 1] * shares[:, distance::-1]
                for distance in range(n_distances)
            )
            distance_probs = np.column_stack(
                [product.sum(axis=1) for product in products]
            )
        n_probes = np.array(
            [math.comb(len(self.bits), distance) for distance in range(n_distances)]
        )
        marginal_costs = self.n_fingerprints * distance_probs + PROBE_COST * n_probes
        return np.cumulative_sum(marginal_costs, axis=1, include_initial=True)

    def keys(
        self, fingerprints: np.ndarray, threshold: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield keys and their source fingerprints for all part values within ``threshold`` of each fingerprint.

        A hot value gets several finer keys, each of which also covers the bits outside the part except for a few
        blocks. Two fingerprints within ``max_distance`` differ in few enough blocks to share at least one such key.
        """
        mask = _build_bit_mask(self.bits)
        flip_masks = np.array(
            [
                _build_bit_mask(subset)
                for size in range(threshold + 1)
                for subset in combinations(self.bits, size)
            ]
        )
        outside_blocks = np.array_split(
            np.setdiff1d(np.arange(64), self.bits), self.max_distance + FINER_KEY_BLOCKS
        )
        finer_masks = np.array(
            [
                ~_build_bit_mask(chain(*excluded))
                for excluded in combinations(outside_blocks, self.max_distance)
            ]
        )
        for batch in split_by_size_budget(
            np.full(len(fingerprints), len(flip_masks)), ENTRIES_PER_BATCH
        ):
            values = (fingerprints[batch, None] ^ flip_masks).ravel()
            sources = np.repeat(fingerprints[batch], len(flip_masks))
            is_hot = np.isin(values & mask, self.crowded)
            yield _hash_masked_values(values[~is_hot], np.array([mask])), sources[
                ~is_hot
            ]
            hot_idx = np.flatnonzero(is_hot)
            for hot_batch in split_by_size_budget(
                np.full(len(hot_idx), len(finer_masks)), ENTRIES_PER_BATCH
            ):
                yield _hash_masked_values(
                    values[hot_idx[hot_batch]], finer_masks
                ), np.repeat(sources[hot_idx[hot_batch]], len(finer_masks))


def find_hamming_edges(fingerprints: SizedTable, max_distance: int) -> DataFrame:
    """Return (``node``, ``root``) edges that connect all distinct ``fingerprint`` values within ``max_distance``.

    Edges are reduced to stars as they are found, so their count does not grow quadratically with cluster size.
    """
    rows = fingerprints.rows.select("fingerprint")
    spark = rows.sparkSession
    # Safe to broadcast at any corpus size: the parts hold a few thousand histogram cells and a capped list of values.
    parts = spark.sparkContext.broadcast(
        fit_bit_partitions(rows, fingerprints.n_rows, max_distance)
    )
    n_buckets = max(
        get_parallelism(spark), 4 * fingerprints.n_rows // ENTRIES_PER_BATCH
    )
    schema = packet_schema(key="int", fingerprint="bigint")
    packets = map_batches(
        rows,
        lambda batch: _build_packets(
            _to_uint64(batch["fingerprint"]), parts.value, n_buckets
        ),
        schema,
    )
    return deliver(
        packets,
        n_buckets,
        partial(_verify_candidates, max_distance=max_distance),
        EDGE_SCHEMA,
    )


def fit_bit_partitions(
    rows: DataFrame, n_rows: int, max_distance: int
) -> list[BitPartition]:
    """Split the bits into parts and compute each part's histograms and hot values over all fingerprints."""
    bit_groups = group_correlated_bits(
        _compute_bit_correlations(rows, n_rows),
        _choose_bit_partition_count(n_rows, max_distance),
    )
    blocks = [
        np.array_split(bits, math.ceil(len(bits) / HISTOGRAM_BITS))
        for bits in bit_groups
    ]
    block_counts = _count_masked_values(
        rows, [block for part_blocks in blocks for block in part_blocks]
    ).toArrow()
    hot_values = _count_masked_values(rows, bit_groups).filter(
        col("count") > CROWDED_FINGERPRINTS
    )
    hot_values = hot_values.orderBy(desc("count")).limit(MAX_FREQUENT_VALUES).toArrow()

    def get_value_counts(
        table: pa.Table, bits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        matches_mask = _to_uint64(table["mask"]) == _build_bit_mask(bits)
        return (
            _to_uint64(table["value"])[matches_mask],
            table["count"].to_numpy()[matches_mask],
        )

    def build_part(bits: np.ndarray, part_blocks: list[np.ndarray]) -> BitPartition:
        histograms = [
            DistanceHistogram.of(
                block, *get_value_counts(block_counts, block), max_distance
            )
            for block in part_blocks
        ]
        # Probes from a hot value also skew the values one bit away, so treat those as hot too.
        flip_masks = np.array(
            [_build_bit_mask([]), *(_build_bit_mask([bit]) for bit in bits)]
        )
        return BitPartition(
            bits,
            max_distance,
            n_rows,
            histograms,
            np.unique(get_value_counts(hot_values, bits)[0][:, None] ^ flip_masks),
        )

    return list(map(build_part, bit_groups, blocks))


def group_correlated_bits(correlations: np.ndarray, n_parts: int) -> list[np.ndarray]:
    """Greedily group correlated bits into parts of nearly equal size, seeding each with the most correlated free bit.

    Correlated bits have poor selectivity. Grouping them confines that to one part, which the thresholds can then avoid.
    """
    abs_corr = np.abs(correlations)
    free_bits = list(range(len(correlations)))
    parts = []
    for size in map(len, np.array_split(free_bits, n_parts)):
        part: list[int] = []
        while len(part) < size:
            part.append(
                free_bits.pop(
                    abs_corr[np.ix_(free_bits, part or free_bits)].sum(axis=1).argmax()
                )
            )
        parts.append(np.array(part))
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the cheapest valid threshold per part and fingerprint, given ``costs[part, fingerprint, threshold + 1]``."""
    n_parts, n_rows, n_choices = costs.shape
    # Dynamic programming: min_costs[:, s] is the minimum cost of the parts so far when sum(threshold + 1) == s.
    min_costs, choices = costs[0], [np.tile(np.arange(n_choices), (n_rows, 1))]
    for part_costs in costs[1:]:
        options = [
            part_costs[:, : total + 1] + min_costs[:, total::-1]
            for total in range(n_choices)
        ]
        min_costs = np.column_stack([option.min(axis=1) for option in options])
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
    allocation = np.empty((n_parts, n_rows), np.int64)
    remaining = np.full(n_rows, n_choices - 1)
    for part_idx in reversed(range(n_parts)):
        allocation[part_idx] = choices[part_idx][np.arange(n_rows), remaining]
        remaining -= allocation[part_idx]
    return allocation - 1


def _choose_bit_partition_count(n_rows: int, max_distance: int) -> int:
    """Choose the part count. Narrow parts need fewer probes, but a probe's chance matches should not exceed its cost."""
    part_width = max(MIN_PART_BITS, math.log2(max(1, n_rows) / PROBE_COST))
    return max(2, min(max_distance + 1, int(64 // part_width)))


def _compute_bit_correlations(rows: DataFrame, n_rows: int) -> np.ndarray:
    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        cooccurrences = np.zeros((64, 64), np.int64)
        for batch in batches:
            bits = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(64) & 1
            ).astype(float)
            cooccurrences += (bits.T @ bits).astype(np.int64)
        yield {"pair": np.arange(cooccurrences.size), "n": cooccurrences.ravel()}

    counts = (
        map_partitions(rows, count_bit_pairs, "pair int, n bigint")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    joint_probs = np.bincount(
        counts["pair"].to_numpy(), counts["n"].to_numpy(), 64 * 64
    ).reshape(64, 64) / max(1, n_rows)
    covariances = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_devs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
    return covariances / np.outer(std_devs, std_devs)


def _count_masked_values(rows: DataFrame, bit_sets: Sequence[np.ndarray]) -> DataFrame:
    masks = array(
        *(
            lit(int(_build_bit_mask(bits).view(np.int64))).cast("bigint")
            for bits in bit_sets
        )
    )
    return (
        rows.withColumn("mask", explode(masks))
        .groupBy("mask", expr("fingerprint & mask AS value"))
        .count()
    )


def _build_packets(
    fingerprints: np.ndarray, parts: Sequence[BitPartition], n_buckets: int
) -> Iterator[Columns]:
    def build_part_packets(
        part: BitPartition, sources: np.ndarray, threshold: int, is_probe: bool
    ) -> Iterator[Columns]:
        for keys, key_sources in part.keys(sources, threshold):
            yield pack_entries(
                {
                    "key": keys.astype(np.int32),
                    "fingerprint": key_sources.view(np.int64),
                },
                keys,
                n_buckets,
                is_probe,
            )

    for part, thresholds in zip(
        parts,
        allocate_thresholds(np.stack([part.costs(fingerprints) for part in parts])),
    ):
        yield from build_part_packets(part, fingerprints, 0, is_probe=False)
        for threshold in np.unique(thresholds[thresholds >= 0]).tolist():
            yield from build_part_packets(
                part, fingerprints[thresholds == threshold], threshold, is_probe=True
            )


def _verify_candidates(arrivals: PacketStream, max_distance: int) -> Iterator[Columns]:
    index_batches, index = [], None
    for is_probe, entries in arrivals:
        if not is_probe:
            index_batches.append(entries)
        elif index_batches:
            if index is None:
                index = concat_entries(index_batches)
                index = select(index, np.argsort(index["key"]))
            starts = np.searchsorted(index["key"], entries["key"])
            counts = np.searchsorted(index["key"], entries["key"], "right") - starts
            for batch in split_by_size_budget(counts, ENTRIES_PER_BATCH):
                probes = np.repeat(entries["fingerprint"][batch], counts[batch])
                candidates = index["fingerprint"][
                    concat_ranges(starts[batch], counts[batch])
                ]
                is_match = (candidates < probes) & (
                    np.bitwise_count((probes ^ candidates).view(np.uint64))
                    <= max_distance
                )
                yield to_star_edges(probes[is_match], candidates[is_match])


def _hash_masked_values(values: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Hash each value under each mask. Hash collisions only add extra candidates."""
    return mix64(mix64(values[:, None] & masks) + masks).ravel()


def _build_bit_mask(bits: Iterable[int]) -> np.uint64:
    return np.uint64(sum(1 << int(bit) for bit in bits))


def _gather_bits(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Extract the given bits from each value and pack them into the low bits of an integer."""
    return (values.view(np.int64)[:, None] >> bits & 1) @ (1 << np.arange(len(bits)))


def _to_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)
