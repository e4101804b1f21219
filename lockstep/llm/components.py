"""Distributed connected components for graphs of any size.

Each task first contracts the edges in its own partition. Large-star and small-star steps then
converge in a logarithmic number of iterations (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014). Every iteration is materialized to shared storage, so losing an executor only
requires retrying its task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm.batches import Columns, map_partitions
from lockstep.llm.documents import materialize
from lockstep.operators.skew import salted_join


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``edges`` must have two non-null 64-bit columns and is read twice. Self-loops and duplicate edges are allowed.
    """
    edges = edges.toDF("node", "root")
    num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
    contract = partial(_contract_in_chunks, limit=edges_per_task)
    forest = materialize(
        map_partitions(
            edges.coalesce(num_partitions), contract, "node bigint, root bigint"
        )
    )
    while not _is_star_forest(forest):
        forest = materialize(_small_star(materialize(_large_star(forest))))
    return forest


def _contract_in_chunks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[Columns]:
    buffer = []
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]))
        if sum(edges.shape[1] for edges in buffer) >= limit:
            yield _contract_edges(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _contract_edges(np.hstack(buffer))


def _contract_edges(edges: np.ndarray) -> Columns:
    """Contract the edges into one star per component, using hooking and pointer jumping."""
    nodes, edges = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        edges = parent[edges]
    roots = nodes[parent]
    return {"node": nodes[nodes != roots], "root": roots[nodes != roots]}


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether every leaf has exactly one root and no root is also a leaf."""
    endpoints = forest.selectExpr(
        "stack(2, node, true, root, false) as (node, is_leaf)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_leaf) and count(*) > 1 as tangled"))
        .filter("tangled")
        .count()
        == 0
    )


def _min_neighbours(forest: DataFrame) -> DataFrame:
    return forest.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(forest: DataFrame) -> DataFrame:
    min_neighbours = _min_neighbours(forest).withColumnRenamed("node", "root")
    joined = salted_join(forest, min_neighbours, ["root"], ["node"], "left")
    return joined.selectExpr("node", "coalesce(lowest, root) as root").distinct()


def _small_star(forest: DataFrame) -> DataFrame:
    joined = salted_join(forest, _min_neighbours(forest), ["node"], ["root"])
    return joined.selectExpr(
        "if(root = lowest, node, root) as node", "lowest as root"
    ).distinct()
