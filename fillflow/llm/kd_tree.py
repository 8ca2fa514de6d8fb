"""A kd-tree for incremental nearest-neighbour search, lazily yielding points by distance."""

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np


class KdTree:
    """A balanced kd-tree in which node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    def __init__(self, points: np.ndarray, leaf_points: int = 64):
        num_leaves = 1 << ((len(points) - 1) // leaf_points).bit_length()
        self._points = points
        self._first_leaf = num_leaves - 1
        node_rows = [np.arange(len(points))]
        lower_bounds = []
        upper_bounds = []
        for node in range(2 * num_leaves - 1):
            node_points = points[node_rows[node]]
            lower_bounds.append(node_points.min(axis=0))
            upper_bounds.append(node_points.max(axis=0))
            if node < self._first_leaf:
                split_axis = np.argmax(upper_bounds[-1] - lower_bounds[-1])
                mid = len(node_points) // 2
                node_rows += np.split(
                    node_rows[node][np.argpartition(node_points[:, split_axis], mid)],
                    [mid],
                )
        self._leaves = node_rows[self._first_leaf :]
        self._lows = np.array(lower_bounds)
        self._highs = np.array(upper_bounds)

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices and squared distances, in ascending distance order.

        Nodes are visited best-first by bounding box distance, doubling the number of leaves for
        each batch. A point is yielded once no unvisited node can contain a closer one.
        """
        box_deltas = np.clip(query, self._lows, self._highs) - query
        box_distances = np.einsum("ij,ij->i", box_deltas, box_deltas).tolist()
        heap, leaves_per_batch = [(0.0, 0)], 1
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        while heap:
            leaves = []
            while heap and len(leaves) < leaves_per_batch:
                _, node = heappop(heap)
                if node >= self._first_leaf:
                    leaves.append(self._leaves[node - self._first_leaf])
                else:
                    for child in (2 * node + 1, 2 * node + 2):
                        heappush(heap, (box_distances[child], child))
            new_rows = np.concatenate(leaves)
            deltas = self._points[new_rows] - query
            rows = np.append(rows, new_rows)
            distances = np.append(distances, np.einsum("ij,ij->i", deltas, deltas))
            is_pending = distances > (heap[0][0] if heap else np.inf)
            ready = np.flatnonzero(~is_pending)
            ready = ready[np.argsort(distances[ready])]
            yield rows[ready], distances[ready]
            rows = rows[is_pending]
            distances = distances[is_pending]
            leaves_per_batch *= 2
