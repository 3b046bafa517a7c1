"""Distributed connected components, computed without collecting the edges on one machine.

Each task reduces its edges to *memberships*, which map each node to the smallest node in its local
component. When tasks assign different roots to a node, those roots are connected by an edge, and
the much smaller graph of roots is solved recursively (based on Lulli et al. 2017).
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    size,
    struct,
)

from fluxweave.session import group_row_limit
from fluxweave.workspace import materialize

MEMBERSHIP_SCHEMA = "node bigint, root bigint"


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union index pairs in place, so ``roots`` maps each index to its component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def compute_memberships(
    nodes: np.ndarray, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Return ``MEMBERSHIP_SCHEMA`` rows for sorted, distinct ``nodes``, omitting isolated ones."""
    roots = np.arange(len(nodes))
    for left, right in edges:
        union_roots(roots, nodes.searchsorted(left), nodes.searchsorted(right))
    is_connected = np.bincount(roots, minlength=len(nodes))[roots] > 1
    return pa.table({"node": nodes[is_connected], "root": nodes[roots[is_connected]]})


def connected_components(memberships_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    The input must match ``MEMBERSHIP_SCHEMA``. Each recursive pass has fewer nodes, because the
    largest node in a component is never a root.
    """
    roots_df = materialize(
        memberships_df.groupBy("node").agg(collect_set("root").alias("roots")), "roots"
    )
    min_root = array_min("roots")
    conflicts_df = roots_df.where(size("roots") > 1).select(
        min_root.alias("a"), explode(array_remove("roots", min_root)).alias("b")
    )
    n_edges = conflicts_df.count()
    if not n_edges:
        return roots_df.select("node", min_root.alias("component"))

    reversed_edge = struct(col("b").alias("a"), col("a").alias("b"))
    edges_df = conflicts_df.select(
        inline(array(struct("a", "b"), reversed_edge))
    ).distinct()
    # Range partitioning colocates a node's edges but can still split those of a high-degree node.
    n_partitions = math.ceil(2 * n_edges / group_row_limit(memberships_df.sparkSession))
    contracted_df = edges_df.repartitionByRange(n_partitions, "a", "b").mapInArrow(
        _contract_edges, MEMBERSHIP_SCHEMA
    )
    root_components_df = connected_components(contracted_df).withColumnRenamed(
        "node", "root"
    )
    joined_df = roots_df.select("node", min_root.alias("root")).join(
        root_components_df, "root", "left"
    )
    return joined_df.select("node", coalesce("component", "root").alias("component"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        left, right = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
        )
        yield from compute_memberships(
            np.union1d(left, right), [(left, right)]
        ).to_batches()
