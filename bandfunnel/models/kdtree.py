"""A NumPy k-d tree, used to partition the KPI space into cells for Spark and to search one cell within a task."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np

_LEAF = -1
_SEARCH_LEAF_SIZE = 128


class KdTree:
    """A median-split k-d tree whose leaves hold from ``min_leaf_size`` to about ``max_leaf_size`` points."""

    def __init__(
        self, points: np.ndarray, min_leaf_size: int, max_leaf_size: int
    ) -> None:
        nodes, queue = [], deque([points])
        while queue:
            node_points = queue.popleft()
            axis, threshold = (
                _find_best_split(node_points, min_leaf_size)
                if len(node_points) > max_leaf_size
                else (_LEAF, 0.0)
            )
            nodes.append((axis, threshold, len(nodes) + len(queue) + 1))
            if axis != _LEAF:
                queue += [
                    node_points[node_points[:, axis] <= threshold],
                    node_points[node_points[:, axis] > threshold],
                ]
        self.axis, self.cut, self.first_child = map(np.array, zip(*nodes, strict=True))

    def home_leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each point."""
        nodes = np.zeros(len(points), dtype=np.int64)
        while len(rows := np.flatnonzero(self.axis[nodes] != _LEAF)):
            current = nodes[rows]
            nodes[rows] = self.first_child[current] + (
                points[rows, self.axis[current]] > self.cut[current]
            )
        return nodes

    def other_leaves(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted point indices paired with the leaves within each point's radius, excluding its own leaf."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        box_offsets = np.zeros_like(points)
        matches = [np.empty((2, 0), dtype=np.int64)]
        while len(rows):
            is_internal = self.axis[nodes] != _LEAF
            matches.append(np.stack([rows[~is_internal], nodes[~is_internal]]))
            rows = rows[is_internal]
            nodes = nodes[is_internal]
            box_offsets = box_offsets[is_internal]

            split_offsets = points[rows, self.axis[nodes]] - self.cut[nodes]
            far_offsets = box_offsets.copy()
            far_offsets[np.arange(len(rows)), self.axis[nodes]] = split_offsets
            in_radius = np.linalg.norm(far_offsets, axis=1) <= radii[rows] * (1 + 1e-12)
            near = self.first_child[nodes] + (split_offsets > 0)
            far = self.first_child[nodes] + (split_offsets <= 0)
            rows = np.r_[rows, rows[in_radius]]
            nodes = np.r_[near, far[in_radius]]
            box_offsets = np.r_[box_offsets, far_offsets[in_radius]]

        rows, leaves = np.hstack(matches)
        other_indices = np.flatnonzero(leaves != self.home_leaves(points)[rows])
        other_indices = other_indices[np.argsort(rows[other_indices])]
        return rows[other_indices], leaves[other_indices]


def find_k_nearest(
    queries: np.ndarray, radii: np.ndarray, points: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Find each query's ``count`` nearest points within its radius.

    Returns query indices, point indices and distances, sorted by query and distance. Ties go to the earlier point.
    """
    tree = KdTree(points, count, max(_SEARCH_LEAF_SIZE, 2 * count))
    indices_by_leaf = dict(
        _group_by_leaf(np.arange(len(points)), tree.home_leaves(points))
    )
    radii, matches = radii.copy(), []

    def search_leaves(query_rows: np.ndarray, leaves: np.ndarray) -> None:
        for leaf, rows in _group_by_leaf(query_rows, leaves):
            columns = zip(queries[rows].T, points[indices_by_leaf[leaf]].T, strict=True)
            distances = np.sqrt(
                sum(np.subtract.outer(left, right) ** 2 for left, right in columns)
            )
            if distances.shape[1] >= count:
                radii[rows] = np.minimum(
                    radii[rows], np.partition(distances, count - 1)[:, count - 1]
                )
            row, column = np.nonzero(distances <= radii[rows, None])
            matches.append(
                (rows[row], indices_by_leaf[leaf][column], distances[row, column])
            )

    search_leaves(np.arange(len(queries)), tree.home_leaves(queries))
    search_leaves(*tree.other_leaves(queries, radii))

    query_indices, point_indices, match_distances = map(
        np.concatenate, zip(*matches, strict=True)
    )
    order = np.lexsort((point_indices, match_distances, query_indices))
    top_k = order[
        np.arange(len(order))
        - np.searchsorted(query_indices[order], query_indices[order])
        < count
    ]
    return query_indices[top_k], point_indices[top_k], match_distances[top_k]


def _find_best_split(points: np.ndarray, min_leaf_size: int) -> tuple[int, float]:
    medians = np.median(points, axis=0)
    thresholds = np.where(
        medians < points.max(axis=0), medians, np.nextafter(medians, -np.inf)
    )
    left_sizes = (points <= thresholds).sum(axis=0)
    min_child_sizes = np.minimum(left_sizes, len(points) - left_sizes)
    scores = np.where(
        min_child_sizes >= min_leaf_size, min_child_sizes * points.std(axis=0), 0
    )
    return (
        (scores.argmax(), thresholds[scores.argmax()]) if scores.any() else (_LEAF, 0.0)
    )


def _group_by_leaf(
    rows: np.ndarray, leaves: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(leaves, kind="stable")
    unique_leaves, start_indices = np.unique(leaves[order], return_index=True)
    return zip(unique_leaves, np.split(rows[order], start_indices)[1:], strict=True)
