"""Find near-duplicate embeddings: pairs in one group whose cosine similarity meets a threshold.

1. Identical vectors are deduplicated into one node, which is quantized (see `binary_codes`).
2. Each node is assigned to the cell of its nearest pivot (the build side, flagged ``resident``) and
   probes every cell whose boundary is within half the distance threshold. In any matching pair, at
   least one node therefore probes the other's cell.
3. The probe side carries only binary codes. Cosine estimates and their bounds give candidate pairs.
4. Full vectors are fetched, and exact cosines computed, only for the candidate pairs.

Large cells are split into tiles. A tile returns link counts and a spanning forest, never all pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crankwatch.llm.binary_codes import (
    estimate_cosines,
    compute_lower_bounds,
    quantize,
    rotate,
)
from crankwatch.llm.graph import assign_component_ids, find_local_components
from crankwatch.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_int_list_array,
    lengths_to_offsets,
    slices,
)
from crankwatch.llm.tiles import assign_tiles
from crankwatch.operators.lookup import left_join_dimension
from crankwatch.sources.scratch import materialize

MIN_COSINE = 0.98

# Pivots more similar than this would only make members of one cluster probe each other's cells.
_MAX_PIVOT_COSINE = 0.9
_MAX_PIVOT_ELEMENTS = 2**22
_PRODUCTS_PER_BATCH = 2**21
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CosineSearch:
    """Similarity threshold and search settings for linking near-duplicate vectors.

    Pairs below ``min_cosine`` are never linked. A pair at or above it is missed with probability at
    most ``miss_probability``. The pivots are a sample of at most ``max_cells`` vectors; they and
    ``tile_side`` affect only how the work is partitioned, never the result.
    """

    min_cosine: float = MIN_COSINE
    miss_probability: float = 1e-9
    max_cells: int = 4096
    tile_side: int = 1500
    seed: int = 0

    def place(self, vectors: np.ndarray, pivots: np.ndarray) -> dict[str, pa.Array]:
        """Compute each unit vector's code, correction factor, home cell and cells to probe."""
        codes, factors = quantize(rotate(vectors, self.seed))
        cosines = vectors @ pivots.T
        home_cells = cosines.argmax(axis=1)
        # The distance to a cell boundary is (difference in cosine) / (distance between pivots).
        pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots[home_cells] @ pivots.T, 0))
        margin = (
            math.sqrt(2 - 2 * self.min_cosine) / 2 * pivot_distances
            + _ROUNDING_TOLERANCE
        )
        probe_mask = cosines.max(axis=1, keepdims=True) - cosines <= margin
        return {
            "code": to_binary_array(
                codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
            ),
            "factor": pa.array(factors),
            "home": pa.array(home_cells, pa.int32()),
            "cells": to_int_list_array(
                np.nonzero(probe_mask)[1], lengths_to_offsets(probe_mask.sum(axis=1))
            ),
        }

    def screen(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the entries in a candidate pair, based on their binary codes."""
        probe, build = _split_probe_and_build(tile)
        is_candidate = self._in_doubt(probe, build)
        sides = [
            probe.filter(is_candidate.any(axis=1)),
            build.filter(is_candidate.any(axis=0)),
        ]
        return pa.concat_tables(sides).select(["node", "resident", "cell", "tile"])

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return the linked row count and local component root of each entry in a screened tile."""
        probe, build = _split_probe_and_build(tile)
        entries = pa.concat_tables([probe, build])
        left, right = np.nonzero(self._links(probe, build))
        right = right + len(probe)
        copies = entries["copies"].to_numpy()
        links = np.bincount(
            np.r_[left, right], np.r_[copies[right], copies[left]], len(entries)
        )
        nodes, indices = np.unique(entries["node"].to_numpy(), return_inverse=True)
        root_indices = find_local_components(len(nodes), indices[left], indices[right])
        roots = nodes[root_indices[indices]]
        return pa.table(
            {"node": entries["node"], "other": roots, "links": links.astype(np.int64)}
        )

    def _in_doubt(self, probe: pa.Table, build: pa.Table) -> np.ndarray:
        is_distinct = probe["node"].to_numpy()[:, None] != build["node"].to_numpy()
        if not is_distinct.any():
            return is_distinct
        codes = flatten_bytes(probe["code"].combine_chunks())[0].reshape(len(probe), -1)
        factors = probe["factor"].to_numpy()
        rotated = rotate(
            _normalize_vectors(build["vector"].combine_chunks()), self.seed
        )
        lower_bounds = compute_lower_bounds(
            factors, rotated.shape[1], self.min_cosine, self.miss_probability
        )
        return is_distinct & (
            estimate_cosines(codes, factors, rotated)
            >= lower_bounds[:, None] - _ROUNDING_TOLERANCE
        )

    def _links(self, probe: pa.Table, build: pa.Table) -> np.ndarray:
        """Check candidate pairs against their exact cosine similarity.

        If two nodes probe each other's cells, only the probe from the smaller node id counts.
        """
        linked = self._in_doubt(probe, build)
        probe_vectors, build_vectors = (
            _normalize_vectors(side["vector"].combine_chunks())
            for side in (probe, build)
        )
        build_nodes = build["node"].to_numpy()
        cells, offsets = flatten_lists(build["cells"].combine_chunks())
        probe_nodes, home_cells = (probe[name].to_numpy() for name in ("node", "home"))
        for mask, vector, node, home_cell in zip(
            linked, probe_vectors, probe_nodes, home_cells
        ):
            mask &= (node < build_nodes) | ~np.logical_or.reduceat(
                cells == home_cell, offsets[:-1]
            )
            mask[mask] = (
                np.einsum("ij,j->i", build_vectors[mask], vector) >= self.min_cosine
            )
        return linked


def cluster_embeddings(
    embeddings: DataFrame,
    within: Column | str | None = None,
    search: CosineSearch = CosineSearch(),
) -> DataFrame:
    """Cluster near-duplicate rows by the double-precision cosine similarity of ``embedding``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows directly
    linked to it), ``component_id`` (the minimum id in its connected component) and ``kept``
    (whether that minimum is its own id).

    Only rows with equal, non-null ``within`` and vectors of equal length are compared. A vector
    that is null, empty or zero, or has a null or non-finite element, is never linked.
    Duplicate rows link to each other and each get an output row. Other columns are ignored.
    """
    vector = F.col("embedding")
    group = (
        F.lit(0)
        if within is None
        else F.col(within) if isinstance(within, str) else within
    )
    is_valid = (
        group.isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
        & F.exists(vector, lambda x: x != 0)
    )
    # Use three differently seeded hashes as the join key to avoid shuffling the vector again.
    vector_key = F.array(*(F.xxhash64(F.lit(seed), group, vector) for seed in range(3)))
    keyed = embeddings.select(
        "vec_id",
        F.when(is_valid, vector_key).alias("identity"),
        F.struct(group.alias("group"), F.size(vector).alias("dimensions")).alias(
            "space"
        ),
        vector.alias("vector"),
    )
    nodes = _deduplicate_vectors(keyed.filter("identity IS NOT NULL"))
    verified = materialize(_find_verified_links(_build_index(nodes, search), search))

    components = assign_component_ids(
        nodes, verified.filter("node != other").select("node", "other")
    )
    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    results = (
        nodes.join(components, "node")
        .join(link_counts, "node", "left")
        .selectExpr(
            "identity", "zeroifnull(links) + copies - 1 AS n_links", "component_id"
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    return left_join_dimension(
        keyed.select("vec_id", "identity"), materialize(results), "identity"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    deduplicated = df.groupBy("identity", "space").agg(
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    return materialize(deduplicated.withColumn("node", F.monotonically_increasing_id()))


def _build_index(nodes: DataFrame, search: CosineSearch) -> DataFrame:
    """Materialize an index of each node's binary code, correction factor and cells."""
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(
        _sample_pivots(nodes, search)
    )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, dimensions in _split_by_dimension(batches):
            pivots = broadcast_pivots.value.get(dimensions, np.eye(1, dimensions))
            for chunk in slices(
                np.arange(len(batch) + 1) * max(pivots.shape), _PRODUCTS_PER_BATCH
            ):
                indexed = search.place(
                    _normalize_vectors(batch["vector"][chunk]), pivots
                )
                yield pa.record_batch(
                    dict(zip(batch.column_names, batch[chunk].columns)) | indexed
                )

    vectors = nodes.select("node", "space", "copies", "vector")
    schema = f"{vectors.schema.toDDL()}, code binary, factor double, home int, cells array<int>"
    return materialize(vectors.mapInArrow(index_batches, schema))


def _sample_pivots(nodes: DataFrame, search: CosineSearch) -> dict[int, np.ndarray]:
    """Sample about sqrt(largest group size) unit vectors as pivots, keyed by dimension."""
    space_counts = nodes.groupBy("space").count()
    max_size, max_dims = space_counts.agg(
        F.max("count"), F.max("space.dimensions")
    ).first()
    count = min(
        math.isqrt(max_size or 0),
        search.max_cells,
        _MAX_PIVOT_ELEMENTS // (max_dims or 1),
    )
    sample_keys = nodes.select("identity").orderBy("identity").limit(count)
    sample = nodes.join(F.broadcast(sample_keys), "identity").select("vector").toArrow()
    pivots = {}
    for batch, dimensions in _split_by_dimension(sample.combine_chunks().to_batches()):
        vectors = _normalize_vectors(batch["vector"])
        is_separated = [
            (vectors[:i] @ v < _MAX_PIVOT_COSINE).all() for i, v in enumerate(vectors)
        ]
        pivots[dimensions] = vectors[is_separated]
    return pivots


def _find_verified_links(index: DataFrame, search: CosineSearch) -> DataFrame:
    build = index.selectExpr(
        "node", "space", "home AS cell", "true AS resident", "vector"
    )
    probe = index.selectExpr(
        "node", "space", "explode(cells) AS cell", "false AS resident", "code", "factor"
    )
    entries = build.unionByName(probe, allowMissingColumns=True)
    tiles = assign_tiles(
        entries.withColumn("bucket", F.struct("space", "cell")), search.tile_side
    )

    def screen(tile: pa.Table) -> pa.Table:
        return search.screen(tile)

    def verify(tile: pa.Table) -> pa.Table:
        return search.verify(tile)

    candidates = tiles.groupBy("bucket", "tile").applyInArrow(
        screen, "node long, resident boolean, cell int, tile long"
    )
    grouped = left_join_dimension(candidates, index, "node").groupBy(
        "space", "cell", "tile"
    )
    return grouped.applyInArrow(verify, "node long, other long, links long")


def _split_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, int]]:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for length in lengths.unique():
            yield batch.filter(pc.equal(lengths, length)), length.as_py()


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize equal-length vectors into a matrix. Prescaling avoids overflow and underflow."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_probe_and_build(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    return tile.filter(pc.invert(tile["resident"])), tile.filter(tile["resident"])
