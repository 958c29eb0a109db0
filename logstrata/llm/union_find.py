"""Connected components using union-find."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstrata.llm.arrays import Batches
from logstrata.operators.graph import connected_components
from logstrata.operators.lookup import lookup_join
from logstrata.sources.scratch import Scratch

# Approximate maximum number of edges a task buffers in memory.
LINKS_PER_TASK = 500_000


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each given pair and return every element's root, the smallest element in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def find_connected_components(scratch: Scratch, edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a (``source``, ``target``) edge list with its ``component``, the smallest reachable node.

    Each task reduces its edges to star graphs using union-find. If there are too many edges for a single task, the
    stars are then merged by distributed graph contraction.
    """
    edges, n_edges = scratch.store_counted(edges.select("source", "target").distinct())
    max_edges = LINKS_PER_TASK

    def reduce_to_stars(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            if sum(map(len, buffer)) > max_edges:
                yield _to_star_edges(pa.concat_batches(buffer))
                buffer = []
            buffer.append(batch)
        if buffer:
            yield _to_star_edges(pa.concat_batches(buffer))

    if n_edges <= max_edges:
        return scratch.store(
            edges.coalesce(1)
            .mapInArrow(reduce_to_stars, edges.schema)
            .toDF("node", "component")
        )
    components = connected_components(
        edges.mapInArrow(reduce_to_stars, edges.schema).filter("source != target")
    )
    min_nodes = scratch.store(
        components.groupBy("component").agg(F.min("node").alias("lowest"))
    )
    return scratch.store(
        lookup_join(components, min_nodes, ["component"]).select(
            "node", F.col("lowest").alias("component")
        )
    )


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.stack([edges["source"], edges["target"]]), return_inverse=True
    )
    roots = union_pairs(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    return pa.record_batch({"source": nodes, "target": nodes[roots]})
