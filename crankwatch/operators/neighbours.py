"""Exact k-nearest-neighbour search for low-dimensional points, without comparing all pairs.

1. Points with identical coordinates are limited to the few that can be returned as neighbours.
2. A k-d tree built on a sample partitions space into balanced cells, one Spark group each.
3. Each point gets an upper bound on its search radius, computed within its own cell.
4. Every cell within that radius is searched, and the nearest candidates overall are kept.

Each task also builds a local k-d tree, so a point is only compared with a few small blocks.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankwatch.operators.ranking import top_n_per_group
from crankwatch.session import parallelism
from crankwatch.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_CELLS = 32_768
_PREFERRED_CELL_POINTS = 200_000
_SAMPLES_PER_CELL = 16
_BLOCK_POINTS = 256
_QUERY_BATCH_SIZE = 20_000


class _KDTree:
    """A k-d tree whose leaves hold at most ``leaf_size`` points, unless those are all identical."""

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        nodes, splits = [points], []
        for node_points in nodes:
            axis, threshold = (
                _find_best_split(node_points)
                if len(node_points) > leaf_size
                else (0, None)
            )
            splits.append(
                (0, 0.0, 0) if threshold is None else (axis, threshold, len(nodes))
            )
            if threshold is not None:
                nodes += [
                    node_points[node_points[:, axis] <= threshold],
                    node_points[node_points[:, axis] > threshold],
                ]
        self.axis, self.cut, self.lower_half = map(np.array, zip(*splits))

    def holding(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf containing each point."""
        node_ids = np.zeros(len(points), dtype=int)
        while (active := np.flatnonzero(self.lower_half[node_ids])).size:
            parents = node_ids[active]
            node_ids[active] = self.lower_half[parents] + (
                points[active, self.axis[parents]] > self.cut[parents]
            )
        return node_ids

    def touching(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired query indices and leaf IDs for the leaves within each query's radius."""
        query_ids = np.arange(len(centres))
        node_ids = np.zeros_like(query_ids)
        gaps = np.zeros_like(centres)
        matches = [(query_ids[:0], node_ids[:0])]
        while query_ids.size:
            is_leaf = self.lower_half[node_ids] == 0
            matches.append((query_ids[is_leaf], node_ids[is_leaf]))
            query_ids = query_ids[~is_leaf]
            node_ids = node_ids[~is_leaf]
            gaps = gaps[~is_leaf]
            offset = centres[query_ids, self.axis[node_ids]] - self.cut[node_ids]
            far_gaps = gaps.copy()
            far_gaps[np.arange(query_ids.size), self.axis[node_ids]] = offset
            crosses = np.linalg.norm(far_gaps, axis=1) <= radii[query_ids]
            near = self.lower_half[node_ids] + (offset > 0)
            far = self.lower_half[node_ids] + (offset <= 0)
            query_ids = np.concatenate([query_ids, query_ids[crosses]])
            node_ids = np.concatenate([near, far[crosses]])
            gaps = np.concatenate([gaps, far_gaps[crosses]])
        return tuple(map(np.concatenate, zip(*matches)))


def _find_best_split(points: np.ndarray) -> tuple[int, float | None]:
    """Choose a split between distinct values, preferring balanced halves on a high-variance axis."""
    sorted_coords = np.sort(points, axis=0)
    left_sizes = np.arange(1, len(points))
    balance = np.minimum(left_sizes, left_sizes[::-1])[:, None] * (
        sorted_coords[1:] > sorted_coords[:-1]
    )
    if not balance.any():
        return 0, None
    best_balance = balance.max(axis=0)
    axis = int(
        np.argmax(
            np.where(2 * best_balance >= best_balance.max(), points.std(axis=0), -1)
        )
    )
    return axis, sorted_coords[balance[:, axis].argmax(), axis]


def _group_indices_by_cell(cell_ids: np.ndarray) -> dict[int, np.ndarray]:
    return pd.Series(cell_ids).groupby(cell_ids).indices


def _pairwise_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((a[:, None] - b) ** 2 for a, b in zip(queries.T, points.T)))


def _kth_smallest(distances: np.ndarray, k: int) -> np.ndarray:
    if distances.shape[1] < k:
        return np.full(len(distances), np.inf)
    return np.partition(distances, k - 1, axis=1)[:, k - 1]


def _knn_radius_upper_bounds(points: np.ndarray, k: int) -> np.ndarray:
    """Return a radius per point that contains at least ``k`` points, padded for rounding error."""
    radii = np.empty(len(points))
    for block in _group_indices_by_cell(
        _KDTree(points, _BLOCK_POINTS).holding(points)
    ).values():
        radii[block] = _kth_smallest(
            _pairwise_distances(points[block], points[block]), k
        )
    return radii * (1 + 1e-9)


def _search_knn(
    queries: np.ndarray, radii: np.ndarray, points: np.ndarray, k: int
) -> Iterator[pd.DataFrame]:
    """Yield up to ``k`` nearest points within each query's radius, breaking ties by point index."""
    tree = _KDTree(points, _BLOCK_POINTS)
    blocks = _group_indices_by_cell(tree.holding(points))
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        batch_query_ids, leaf_ids = tree.touching(queries[batch], radii[batch])
        candidates = []
        for leaf_id, pair_indices in _group_indices_by_cell(leaf_ids).items():
            query_ids = start + batch_query_ids[pair_indices]
            block = blocks[leaf_id]
            distances = _pairwise_distances(queries[query_ids], points[block])
            max_distances = np.minimum(radii[query_ids], _kth_smallest(distances, k))
            row, column = np.nonzero(distances <= max_distances[:, None])
            candidates.append((query_ids[row], distances[row, column], block[column]))
        column_names = ["query", "distance", "point"]
        candidates_pdf = pd.DataFrame(
            dict(zip(column_names, map(np.concatenate, zip(*candidates))))
        )
        yield candidates_pdf.sort_values(column_names).groupby("query").head(k)


def nearest_neighbours(
    points: DataFrame,
    id_col: str,
    axes: Sequence[str],
    num_neighbours: int,
    min_cell_points: int = 1_000,
) -> DataFrame:
    """Find the ``num_neighbours`` nearest neighbours of each point, excluding the point itself.

    Each row has the point's ID, the rank (``place``), ``neighbour`` and Euclidean ``distance``.
    IDs must be unique strings and are used to break ties. ``points`` is read more than once.
    """
    axes, k = list(axes), num_neighbours + 1
    pruned_points = materialize(top_n_per_group(points, axes, [id_col], k, "copy"))
    partitioner = _build_spatial_partitioner(
        pruned_points.where("copy = 1").select(*axes), min_cell_points
    )
    coords_ddl = ", ".join(f"{axis} DOUBLE" for axis in axes)

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=partitioner.holding(batch[axes].to_numpy()))

    def route_queries(cell: pd.DataFrame) -> pd.DataFrame:
        queries = cell.assign(
            radius=_knn_radius_upper_bounds(cell[axes].to_numpy(), k)
        ).query("copy == 1")
        query_ids, cell_ids = partitioner.touching(
            queries[axes].to_numpy(), queries.radius.to_numpy()
        )
        return queries[[*axes, "radius"]].iloc[query_ids].assign(visited=cell_ids)

    def search_cell(queries: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(id_col)
        centres_and_radii = queries[axes].to_numpy(), queries.radius.to_numpy()
        matches = pd.concat(_search_knn(*centres_and_radii, cell[axes].to_numpy(), k))
        return (
            queries[axes]
            .iloc[matches["query"]]
            .assign(
                distance=matches.distance.to_numpy(),
                neighbour=cell[id_col].to_numpy()[matches.point],
            )
        )

    points_with_cell = pruned_points.select(id_col, *axes, "copy").mapInPandas(
        assign_cells, f"{id_col} STRING, {coords_ddl}, copy INT, cell BIGINT"
    )
    routed_queries = points_with_cell.groupBy("cell").applyInPandas(
        route_queries, f"{coords_ddl}, radius DOUBLE, visited BIGINT"
    )
    candidates = (
        routed_queries.groupBy("visited")
        .cogroup(points_with_cell.groupBy("cell"))
        .applyInPandas(search_cell, f"{coords_ddl}, distance DOUBLE, neighbour STRING")
    )
    nearest = (
        top_n_per_group(candidates, axes, ["distance", "neighbour"], k, "_place")
        .groupBy(*axes)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias(
                "_near"
            )
        )
    )
    neighbours_expr = (
        f"slice(filter(_near, near -> near.neighbour != {id_col}), 1, {num_neighbours})"
    )
    return (
        points.join(nearest, axes)
        .selectExpr(id_col, f"posexplode({neighbours_expr})")
        .selectExpr(id_col, "pos + 1 AS place", "col.neighbour", "col.distance")
    )


def _build_spatial_partitioner(
    distinct_points: DataFrame, min_cell_points: int
) -> _KDTree:
    """Build a k-d tree from a sample of at most `_MAX_CELLS` times `_SAMPLES_PER_CELL` points."""
    num_points = distinct_points.count()
    points_per_task = min(
        num_points // parallelism(distinct_points.sparkSession), _PREFERRED_CELL_POINTS
    )
    points_per_cell = max(
        points_per_task, min_cell_points, num_points // _MAX_CELLS, _SAMPLES_PER_CELL
    )
    sample = distinct_points.sample(
        _SAMPLES_PER_CELL / points_per_cell, seed=1
    ).collect()
    return _KDTree(
        np.array(sample).reshape(-1, len(distinct_points.columns)), _SAMPLES_PER_CELL
    )
