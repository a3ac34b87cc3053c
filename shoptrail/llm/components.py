"""Distributed connected components, computed without collecting the graph to the driver."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.documents import stored
from shoptrail.operators.skew import skew_join

EDGES_PER_TASK = 500_000
EDGES = "node long, label long"


def connected_components(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Return each non-root ``node`` with its component's root (minimum node) as ``label``.

    ``edges`` has two node columns. Each task contracts its local edges, then large-star and
    small-star steps (Kiveris et al., 2014) merge the partial components in a few iterations, even
    for long paths. Every iteration is materialized in ``scratch_dir``.
    """
    edges = edges.toDF("node", "label")
    while True:
        edges = stored(edges, scratch_dir)
        n_partitions = max(1, ceil(edges.count() / EDGES_PER_TASK))
        edges = stored(
            edges.coalesce(n_partitions).mapInArrow(_contract_edges, EDGES), scratch_dir
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(stored(_large_star(edges), scratch_dir))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every labelled node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "label")).alias("is_label", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("is_label").alias("only_label"), F.count("*").alias("n")
    )
    return degrees.filter("only_label = 0 AND n > 1").count() == 0


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("label"), "node").alias("least")
    )
    return skew_join(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    symmetric_edges = edges.union(edges.select("label", "node"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter("label > node")
    return larger_neighbours.select("label", "least").toDF("node", "label").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    relabelled = _with_min_neighbour(edges).select(
        F.explode(F.array("node", "label")), "least"
    )
    return relabelled.toDF("node", "label").filter("node != label").distinct()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_TASK:
            yield _union_find(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _union_find(pa.concat_batches(buffer))


def _union_find(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Run vectorized union-find: link each root to a smaller one, then compress paths."""
    nodes, (left, right) = np.unique(np.array(edges.columns), return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "label": nodes[roots][is_non_root]}
    )
