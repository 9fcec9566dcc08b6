"""Task-local nearest neighbour search using a k-d tree (Bentley, 1975).

The same tree structure partitions all points into cells, one per Spark group, and each cell into leaves within a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NEIGHBOURS_SCHEMA = "id bigint, neighbour_ids array<bigint>, distances array<double>"

LEAF_SIZE = 128
_QUERY_BATCH_SIZE = 8192
_PAIR_BATCH_SIZE = 2048
_AXIS_SAMPLE_SIZE = 256
_ROUNDING_MARGIN = 1 + 1e-9


@dataclass
class KDTree:
    """A complete binary tree of axis-aligned splits. Node 1 is the root, and node n has children 2n and 2n + 1.

    A point goes right if its (coordinate, id) is greater than the node's (cut, tie_id). Breaking ties by id
    keeps splits balanced when many points share a coordinate.
    """

    axis: np.ndarray
    cut: np.ndarray
    tie_id: np.ndarray

    @classmethod
    def blank(cls, depth: int) -> KDTree:
        """Create an unfitted tree that assigns every point to its first leaf."""
        return cls(
            np.zeros(2**depth, np.int32),
            np.full(2**depth, np.inf),
            np.zeros(2**depth, np.int64),
        )

    @classmethod
    def fit(cls, ids: np.ndarray, points: np.ndarray, depth: int) -> KDTree:
        """Build ``depth`` levels of median splits, each along the axis with the widest sampled interquartile range."""
        tree = cls.blank(depth)
        rows_by_node = {1: np.arange(len(ids))}
        for node in range(1, 2**depth):
            rows = rows_by_node.pop(node)
            mid = (len(rows) + 1) // 2
            if len(rows):
                tree.axis[node] = axis = _select_split_axis(
                    points[rows[:: len(rows) // _AXIS_SAMPLE_SIZE + 1]]
                )
                rows = rows[np.lexsort((ids[rows], points[rows, axis]))]
                tree.cut[node], tree.tie_id[node] = (
                    points[rows[mid - 1], axis],
                    ids[rows[mid - 1]],
                )
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = rows[:mid], rows[mid:]
        return tree

    @property
    def depth(self) -> int:
        return len(self.axis).bit_length() - 1

    def arrays(self) -> dict[str, np.ndarray]:
        """Return the tree's arrays in field order, each with one entry per node."""
        return {"axis": self.axis, "cut": self.cut, "tie_id": self.tie_id}

    def locate(self, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each point."""
        nodes = np.ones(len(ids), np.int64)
        rows = np.arange(len(ids))
        for _ in range(self.depth):
            split_offset = points[rows, self.axis[nodes]] - self.cut[nodes]
            nodes = 2 * nodes + (
                (split_offset > 0) | ((split_offset == 0) & (ids > self.tie_id[nodes]))
            )
        return nodes

    def reach(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, leaf) pairs where the distance to the leaf's bounding box is within the row's radius.

        Crossing a split changes the distance to the box only along the split axis (Arya and Mount, 1993).
        """
        low, high = self._extents
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        sq_dist = np.zeros(len(points))
        max_sq_dist = np.square(radius) * _ROUNDING_MARGIN
        for _ in range(self.depth):
            coordinate = points[rows, self.axis[nodes]]
            split_offset = coordinate - self.cut[nodes]
            box_offset = coordinate - np.clip(coordinate, low[nodes], high[nodes])
            far_sq_dist = sq_dist - np.square(box_offset) + np.square(split_offset)
            crosses_split = far_sq_dist <= max_sq_dist[rows]
            near_child = 2 * nodes + (split_offset > 0)
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            sq_dist = np.concatenate([sq_dist, far_sq_dist[crosses_split]])
        return rows, nodes

    @cached_property
    def _extents(self) -> tuple[np.ndarray, np.ndarray]:
        """The lower and upper bounds of each node's bounding box along its split axis."""
        low = np.full(len(self.cut), -np.inf)
        high = np.full(len(self.cut), np.inf)
        child = np.arange(len(self.cut))
        for _ in range(self.depth):
            parent = child // 2
            same_axis = (parent > 0) & (self.axis[parent] == self.axis)
            low = np.where(
                same_axis & (child % 2 == 1), np.maximum(low, self.cut[parent]), low
            )
            high = np.where(
                same_axis & (child % 2 == 0), np.minimum(high, self.cut[parent]), high
            )
            child = parent
        return low, high


def to_numpy_arrays(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``id`` column as a vector and the ``point`` column as a matrix."""
    coordinates = pc.list_flatten(rows["point"]).to_numpy()
    return rows["id"].to_numpy(), coordinates.reshape(len(rows), -1 if len(rows) else 0)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def compute_tree_depth(num_points: int, leaf_size: int) -> int:
    """Return the minimum depth at which no leaf holds more than ``leaf_size`` points."""
    return max(math.ceil(num_points / leaf_size) - 1, 0).bit_length()


def find_nearest_neighbours(
    ids: np.ndarray,
    points: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    radius: np.ndarray,
    k: int,
    slack: float,
) -> pa.Table:
    """Return the ids and distances of each query's ``k`` nearest neighbours within its radius.

    Ties go to the smaller id, and self-matches are excluded. Unfilled slots have an infinite distance.
    """
    tree = KDTree.fit(ids, points, compute_tree_depth(len(ids), max(LEAF_SIZE, 4 * k)))
    rows_by_leaf = dict(_group_by_label(tree.locate(ids, points), np.arange(len(ids))))
    query_leaves = tree.locate(query_ids, queries)
    best_ids = np.zeros((len(queries), k), np.int64)
    best_distances = np.full((len(queries), k), np.inf)

    def search_leaf(leaf: int, rows: np.ndarray) -> None:
        leaf_rows = rows_by_leaf[leaf]
        max_distance = np.minimum(radius[rows], best_distances[rows, -1])
        query_points = queries[rows]
        leaf_points = points[leaf_rows]
        # Request k + 1 candidates because a query may match itself.
        distances = _distances(
            query_points,
            leaf_points,
            _compute_candidate_mask(query_points, leaf_points, max_distance, k + 1),
        )
        out_of_range = distances > max_distance[:, None]
        distances[out_of_range | (query_ids[rows, None] == ids[leaf_rows])] = np.inf
        has_candidates = np.isfinite(distances).any(axis=1)
        rows = rows[has_candidates]
        distances = distances[has_candidates]
        candidate_ids = np.hstack(
            [best_ids[rows], np.broadcast_to(ids[leaf_rows], distances.shape)]
        )
        distances = np.hstack([best_distances[rows], distances])
        order = np.lexsort((candidate_ids, distances))[:, :k]
        best_ids[rows], best_distances[rows] = np.take_along_axis(
            candidate_ids, order, 1
        ), np.take_along_axis(distances, order, 1)

    query_order = np.argsort(query_leaves, kind="stable")
    for start in range(0, len(queries) if rows_by_leaf else 0, _QUERY_BATCH_SIZE):
        batch = query_order[start : start + _QUERY_BATCH_SIZE]
        for leaf, rows in _group_by_label(query_leaves[batch], batch):
            search_leaf(leaf, rows)
        rows, candidate_leaves = tree.reach(
            queries[batch],
            np.minimum(radius[batch], best_distances[batch, -1]) / (1 + slack),
        )
        is_other_leaf = candidate_leaves != query_leaves[batch[rows]]
        for leaf, query_rows in _group_by_label(
            candidate_leaves[is_other_leaf], batch[rows[is_other_leaf]]
        ):
            search_leaf(leaf, query_rows)
    return pa.table(
        {
            "id": query_ids,
            "neighbour_ids": to_list_array(best_ids),
            "distances": to_list_array(best_distances),
        }
    )


def _select_split_axis(sample: np.ndarray) -> int:
    ordered = np.sort(sample, axis=0)
    quartile_index = len(ordered) // 4
    return int(
        np.lexsort(
            (
                ordered[-1] - ordered[0],
                ordered[-1 - quartile_index] - ordered[quartile_index],
            )
        )[-1]
    )


def _compute_candidate_mask(
    queries: np.ndarray, points: np.ndarray, max_distance: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the points that may be within ``max_distance`` of each query and among its ``k`` nearest.

    A matrix product computes all squared distances at once but loses precision, so a point is pruned
    only if it exceeds the bound by more than the rounding error.
    """
    queries = queries - points[0]
    points = points - points[0]
    sq_norm_sums = np.einsum("qw,qw->q", queries, queries)[:, None] + np.einsum(
        "pw,pw->p", points, points
    )
    sq_dist = sq_norm_sums - 2 * (queries @ points.T)
    error = sq_norm_sums * (_ROUNDING_MARGIN - 1) + np.finfo(float).tiny
    kth = min(k, len(points)) - 1
    bound = np.minimum(
        np.square(max_distance), np.partition(sq_dist + error, kth, axis=1)[:, kth]
    )
    return ~(sq_dist - error > bound[:, None])


def _distances(
    queries: np.ndarray, points: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Return Euclidean distances for the pairs in the ``wanted`` mask, and infinity elsewhere.

    Axes are summed in a fixed order so that results do not depend on batching.
    """
    distances = np.full(wanted.shape, np.inf)
    pairs = np.argwhere(wanted)
    for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
        rows, columns = pairs[start : start + _PAIR_BATCH_SIZE].T
        distances[rows, columns] = np.sqrt(
            np.square(queries[rows] - points[columns]).cumsum(axis=1)[:, -1]
        )
    return distances


def _group_by_label(
    labels: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(values[order], starts[1:]))
