"""Check near-duplicate grouping and its individual steps against brute force on synthetic data."""

import random
from itertools import product

import numpy as np
import pytest

from leafline.llm.components import connected_components
from leafline.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
    fit_bit_partitions,
)
from leafline.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from leafline.operators.lookup import SizedTable
from leafline.operators.reshape import create_small_dataframe
from tests.llm.brute_force import fingerprint_of, reached
from tests.llm.corpora import collect_in_input_order


def signed(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def create_fingerprint_df(spark, fingerprints):
    return create_small_dataframe(
        spark,
        ([signed(fingerprint)] for fingerprint in fingerprints),
        "fingerprint bigint",
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.cumulative_sum(
        np.random.default_rng(0).random((3, 50, 4)), axis=2, include_initial=True
    )
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for row, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), row, np.add(allocation, 1)].sum(),
        )


def test_correlated_bits_share_a_partition():
    correlations = np.fromfunction(
        lambda i, j: (i % 4 == j % 4) * (-0.5) ** (i != j), (64, 64)
    )
    assert sorted(
        sorted(partition)
        for partition in map(list, group_correlated_bits(correlations, 4))
    ) == [list(range(first_bit, 64, 4)) for first_bit in range(4)]


def test_non_selective_bit_partition_is_not_probed(spark):
    rng = random.Random(0)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 3))
    fingerprints = [
        rng.getrandbits(64) & ~correlated_mask | rng.choice([0, correlated_mask])
        for _ in range(4_000)
    ]
    partitions = fit_bit_partitions(
        create_fingerprint_df(spark, fingerprints), len(fingerprints), 3
    )
    thresholds = allocate_thresholds(
        np.stack(
            [
                partition.costs(np.array(fingerprints, np.uint64))
                for partition in partitions
            ]
        )
    )
    assert sorted(partitions[0].bits) == list(range(0, 64, 3))
    assert set(map(tuple, thresholds.T)) == {(-1, 1, 1)}


@pytest.mark.usefixtures("either_size")
def test_hamming_edge_components_match_pairwise_comparison(spark):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(20)] + [0, 2**64 - 1]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = sorted(set(fingerprints), key=signed)

    roots_df = connected_components(
        find_hamming_edges(SizedTable.of(create_fingerprint_df(spark, fingerprints)), 3)
    )
    expected_roots = [
        fingerprints[min(component)] for component in reached(fingerprints)
    ]
    expected = [
        (signed(fingerprint), signed(root))
        for fingerprint, root in zip(fingerprints, expected_roots)
        if fingerprint != root
    ]
    assert sorted(roots_df.collect()) == expected


@pytest.mark.usefixtures("either_size")
def test_edge_case_rows_are_assigned_min_doc_id_of_their_component(odd_rows, odd_docs):
    fingerprints = [fingerprint_of(doc.text) for doc in odd_rows]
    expected = [
        (
            doc.doc_id,
            signed(fingerprint),
            min({odd_rows[i].doc_id for i in component} - {None}, default=None),
        )
        for doc, fingerprint, component in zip(
            odd_rows, fingerprints, reached(fingerprints)
        )
    ]
    result = find_near_duplicate_groups(odd_docs).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(expected, key=repr)


def test_deduplication_keeps_exactly_one_row_per_component(odd_rows, odd_docs):
    deduplicated_rows = collect_in_input_order(drop_near_duplicates(odd_docs))
    for component in reached([fingerprint_of(doc.text) for doc in odd_rows]):
        min_doc_id = min({odd_rows[i].doc_id for i in component} - {None}, default=None)
        assert [
            row["doc_id"] for row in deduplicated_rows if row["no"] in component
        ] == [min_doc_id]
