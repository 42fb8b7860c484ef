"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

_NUM_ITERATIONS = 10


class KMeansTree:
    """Partition a vector space by recursively splitting a sample with k-means until the clusters are small.

    Leaves are numbered depth-first from ``first_leaf``, so adjacent IDs correspond to nearby cells.
    In an internal node's child list, leaf ``n`` is encoded as ``~n``.
    """

    def __init__(
        self,
        sample: np.ndarray,
        leaf_size: int,
        branching: int = 16,
        seed: int = 0,
        first_leaf: int = 0,
    ):
        self.first_leaf, self.n_leaves = first_leaf, 0
        self._centres: list[np.ndarray] = []
        self._children: list[list[int]] = []
        self._root = self._grow(
            sample, leaf_size, branching, np.random.default_rng(seed)
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at each level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(self._root, np.arange(len(vectors)))]
        while stack:
            node, row_indices = stack.pop()
            if node < 0:
                leaf_ids[row_indices] = ~node
            elif len(row_indices):
                nearest = _distances(vectors[row_indices], self._centres[node]).argmin(
                    axis=-1
                )
                stack += [
                    (child, row_indices[nearest == i])
                    for i, child in enumerate(self._children[node])
                ]
        return leaf_ids

    def best_bins(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, always expanding the queued branch with the nearest centroid."""
        queue = [(0.0, self._root)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield ~node
            else:
                for branch in zip(
                    _distances(vector, self._centres[node]).tolist(),
                    self._children[node],
                ):
                    heapq.heappush(queue, branch)

    def _grow(
        self,
        points: np.ndarray,
        leaf_size: int,
        branching: int,
        rng: np.random.Generator,
    ) -> int:
        n_clusters = min(branching, round(len(points) / leaf_size))
        centroids, labels = (
            _kmeans(points, n_clusters, rng) if n_clusters > 1 else ((), None)
        )
        if len(centroids) < 2:
            self.n_leaves += 1
            return ~(self.first_leaf + self.n_leaves - 1)
        children = [
            self._grow(points[labels == i], leaf_size, branching, rng)
            for i in range(len(centroids))
        ]
        self._centres.append(centroids)
        self._children.append(children)
        return len(self._children) - 1


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances to the centroids, minus each vector's own squared norm."""
    return (centroids * centroids).sum(axis=1) - 2 * (vectors @ centroids.T)


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the centroids and labels. Empty clusters are dropped."""
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(_NUM_ITERATIONS):
        nonempty_clusters, labels = np.unique(
            _distances(points, centroids).argmin(axis=1), return_inverse=True
        )
        membership = labels == np.arange(len(nonempty_clusters))[:, None]
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return centroids, labels
