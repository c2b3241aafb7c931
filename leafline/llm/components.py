"""Distributed connected components for graphs of any size.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
turn each component into a star. Between rounds, each partition is contracted locally, which eliminates most rounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, xxhash64

from leafline.llm.support.joins import salted_join
from leafline.llm.support.tasks import Columns, map_partitions
from leafline.operators.lookup import SizedTable
from leafline.storage import stage

EDGE_SCHEMA = "node bigint, root bigint"
LINKS_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, map each non-root node to its root, the smallest node in its component."""
    while True:
        sized_edges = SizedTable.of(edges)
        n_tasks = max(1, math.ceil(sized_edges.n_rows / LINKS_PER_TASK))
        stars = stage(
            map_partitions(
                sized_edges.rows.repartition(n_tasks, "node", "root"),
                _contract_partition,
                EDGE_SCHEMA,
            )
        )
        if n_tasks == 1 or _are_stars_disjoint(stars):
            return stars
        edges = _small_star(stage(_large_star(stars)))


def to_star_edges(left: np.ndarray, right: np.ndarray) -> Columns:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(parents != np.arange(len(nodes)))
    return {"node": nodes[children], "root": nodes[parents[children]]}


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        yield to_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a child and a root."""
    return (
        _aggregate_neighbourhoods(stars).filter("least < end AND n_rows > 1").isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    return (
        _with_min_neighbour(edges, "root")
        .selectExpr("node", "least AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    edges_with_min = _with_min_neighbour(edges, "node")
    return edges_with_min.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _with_min_neighbour(edges: DataFrame, end: str) -> DataFrame:
    min_neighbours = SizedTable.of(
        _aggregate_neighbourhoods(edges).withColumnRenamed("end", end)
    )
    return salted_join(edges, min_neighbours, end, xxhash64("node", "root"))


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node (``end``) with its degree and the minimum of itself and its neighbours."""
    endpoints = edges.select(explode(array("node", "root")).alias("end"), "root")
    return endpoints.groupBy("end").agg(
        F.min("root").alias("least"), count("*").alias("n_rows")
    )
