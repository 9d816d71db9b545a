"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009) for inner product search."""

import heapq
import math
from collections.abc import Iterator

import numpy as np

_LLOYD_STEPS = 10


class KMeansTree:
    """A k-means tree with nodes numbered depth-first, so leaves with nearby ids are close in vector space."""

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_rows: int, seed: int
    ) -> None:
        rng = np.random.default_rng(seed)
        self.children: list[list[int]] = []
        centroids = []
        bonuses = []
        stack = [([], np.arange(len(sample)))]
        while stack:
            siblings, members = stack.pop()
            siblings.append(len(centroids))
            points = sample[members]
            centroids.append(points.mean(axis=0))
            # Estimate how far the largest of n inner products with a unit query exceeds the centroid's.
            bonuses.append(
                math.sqrt(2 * math.log(len(points)) * points.var(axis=0).mean())
            )
            self.children.append([])
            labels = _kmeans(
                points, min(branching, math.ceil(len(points) / leaf_rows)), rng
            )
            if labels.max() > 0:
                stack += [
                    (self.children[-1], members[labels == label])
                    for label in range(labels.max() + 1)
                ]
        self._centres = np.array(centroids)
        self._bonuses = np.array(bonuses)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by following the nearest centroid at every level."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, members = stack.pop()
            leaves[members] = node
            if len(members) and (children := self.children[node]):
                nearest = _nearest_centroid(points[members], self._centres[children])
                stack += [
                    (child, members[nearest == child_idx])
                    for child_idx, child in enumerate(children)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaves, always expanding the queued node with the highest estimated inner product."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                estimated_scores = (
                    self._centres[children] @ query
                    + query_norm * self._bonuses[children]
                )
                for entry in zip((-estimated_scores).tolist(), children):
                    heapq.heappush(queue, entry)
            else:
                yield node


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - 0.5 * (centroids**2).sum(axis=1)).argmax(axis=1)


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ initialization and return contiguous cluster labels.

    Identical points are always assigned to the same cluster.
    """
    initial_centroids = [points[rng.integers(len(points))]]
    sq_distances = np.full(len(points), np.inf)
    while len(initial_centroids) < n_clusters:
        sq_distances = np.minimum(
            sq_distances, ((points - initial_centroids[-1]) ** 2).sum(axis=1)
        )
        if not sq_distances.any():
            break
        initial_centroids.append(
            points[rng.choice(len(points), p=sq_distances / sq_distances.sum())]
        )

    centroids = np.array(initial_centroids)
    for _ in range(_LLOYD_STEPS):
        _, labels, sizes = np.unique(
            _nearest_centroid(points, centroids),
            return_inverse=True,
            return_counts=True,
        )
        centroids = (labels == np.arange(len(sizes))[:, None]) @ points / sizes[:, None]
    return labels
