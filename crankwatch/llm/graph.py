"""Connected components of the near-duplicate graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankwatch.operators.lookup import left_join_dimension
from crankwatch.sources.scratch import ScratchFolder, materialize, shared_folder

_MAX_IN_MEMORY_EDGES = 1_000_000


def find_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the minimum node of their connected component."""
    parents = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        left, right = parents[left], parents[right]
    return parents


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with an edge from each node to its local component's minimum."""

    def build_star_edges(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[side].to_numpy() for side in (0, 1) for batch in edges]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_local_components(len(nodes), *indices.reshape(2, -1))]
        return pa.record_batch(
            {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
        )

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_IN_MEMORY_EDGES:
            yield build_star_edges(buffer)
            buffer = []
    if buffer:
        yield build_star_edges(buffer)


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its connected component.

    ``input_edges`` has two columns of non-null longs. Each iteration connects every node's larger
    neighbours, then its smaller ones, to the minimum of its neighbourhood (the large-star and
    small-star steps of Kiveris et al., 2014), until only stars remain. The steps use aggregations
    and joins and never collect adjacency lists, so components can have any size and shape.
    """
    shared = shared_folder(input_edges.sparkSession)
    folder = ScratchFolder(shared)
    edges = folder.store(
        input_edges.mapInArrow(_contract_to_stars, "node long, root long")
    )
    while not _is_star_forest(edges):
        previous_folder = folder
        folder = ScratchFolder(shared)
        edges = folder.store(_small_star(_large_star(edges)))
        previous_folder.discard()
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return left_join_dimension(edges, min_roots, "root").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = left_join_dimension(edges, _min_root_per_node(edges), "node")
    return joined.select(source.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.filter("side = 0 AND edges > 1").count() == 0


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's ``root`` and ``component_id`` (min ``first_id``)."""
    rooted = left_join_dimension(
        nodes.select("node", "first_id"), find_component_roots(edges), "node"
    )
    rooted = materialize(rooted.withColumn("root", F.coalesce("root", "node")))
    component_ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return materialize(
        left_join_dimension(rooted, component_ids, "root").select(
            "node", "root", "component_id"
        )
    )
