"""A task-local k-d tree for incremental nearest-neighbor search."""

from collections.abc import Iterator

import numpy as np

_LEAF_SIZE = 64
_POINTS_PER_STEP = 512


class KdTree:
    """A k-d tree that recursively splits points at the median of their widest axis into leaves with bounding boxes."""

    def __init__(self, points: np.ndarray) -> None:
        self._points = points
        self._leaves: list[np.ndarray] = []
        stack = [np.arange(len(points))]
        while stack:
            indices = stack.pop()
            if len(indices) <= _LEAF_SIZE:
                self._leaves.append(indices)
                continue
            axis = np.ptp(points[indices], axis=0).argmax()
            mid = len(indices) // 2
            indices = indices[np.argpartition(points[indices, axis], mid)]
            stack += [indices[:mid], indices[mid:]]
        self._lows = np.stack([points[leaf].min(axis=0) for leaf in self._leaves])
        self._highs = np.stack([points[leaf].max(axis=0) for leaf in self._leaves])

    def nearest_first(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Yield all point indices in batches by increasing distance, along with each batch's maximum squared distance.

        Leaves are visited in order of bounding-box distance, and a point is yielded only once no unvisited leaf
        can contain a closer one. Computing all box distances in one vectorized operation is faster than tree traversal.
        """
        lower_bounds = _squared_norms(np.clip(query, self._lows, self._highs) - query)
        unvisited = np.argsort(lower_bounds)
        indices, distances, leaves_to_visit = np.empty(0, np.intp), np.empty(0), 4
        while len(unvisited):
            new_indices = np.concatenate(
                [self._leaves[leaf] for leaf in unvisited[:leaves_to_visit]]
            )
            unvisited, leaves_to_visit = (
                unvisited[leaves_to_visit:],
                4 * leaves_to_visit,
            )
            indices = np.concatenate([indices, new_indices])
            distances = np.concatenate(
                [
                    distances,
                    _squared_norms(self._points.take(new_indices, axis=0) - query),
                ]
            )

            is_ready = distances <= (
                lower_bounds[unvisited[0]] if len(unvisited) else np.inf
            )
            ready = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            for start in range(0, len(ready), _POINTS_PER_STEP):
                batch = ready[start : start + _POINTS_PER_STEP]
                yield indices[batch], distances[batch[-1]]
            indices = indices[~is_ready]
            distances = distances[~is_ready]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
