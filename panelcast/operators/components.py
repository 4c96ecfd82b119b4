"""Connected components for graphs of any size and diameter.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), which need a polylogarithmic number of iterations and
never collect a whole component in one task. Before each iteration, edges in the same Arrow
batch are merged locally, which resolves most short chains immediately.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from panelcast.operators.joins import join_on
from panelcast.sources.scratch import materialize

# Pickle `_merge_batches` by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) rows mapping each connected node to the smallest node in its component.

    `edges` must have two non-null columns of the same type. The roots themselves get no row.
    """
    endpoint_cols = edges.columns
    root_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    while True:
        # The merged edges depend on row order, so materialize them before any shuffle. Otherwise
        # a retried task could send some of them to partitions that have already completed.
        root_edges = materialize(
            root_edges.mapInArrow(_merge_batches, root_edges.schema), "links"
        ).distinct()
        if _has_converged(root_edges):
            return root_edges
        # Reading the edges back packs small partitions into shared batches, so more merge locally.
        root_edges = materialize(_small_star(_large_star(root_edges)), "links")


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with the smallest node that the root points to, if any."""
    next_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    joined = join_on(edges, next_roots, ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all of its other roots, to its smallest root."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join_on(edges, _get_min_roots(edges), ["node"])
    return joined.select(node.alias("node"), col("lowest").alias("root"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_node", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("is_node").alias("is_node"), count("*").alias("links")
    )
    return degrees.where((col("is_node") == 1) & (col("links") > 1)).isEmpty()


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's edges with edges to the smallest node of each batch-local component."""
    for batch in batches:
        nodes = pc.unique(pa.concat_arrays(batch.columns)).sort()
        endpoints = np.stack(
            [pc.index_in(column, nodes).to_numpy() for column in batch.columns]
        )
        roots = label_components(endpoints, len(nodes))
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            [nodes.filter(is_non_root), nodes.take(roots[is_non_root])],
            schema=batch.schema,
        )


def label_components(endpoints: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the smallest node in its component, by union-find with path compression."""
    roots = np.arange(n_nodes)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return roots
