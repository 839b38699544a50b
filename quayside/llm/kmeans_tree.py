"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009), for inner product search."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_ITERATIONS = 8


@dataclass(frozen=True)
class KMeansTree:
    """Node ``n`` has centre ``centres[n]`` and ``child_count[n]`` consecutive children from ``first_child[n]``."""

    centres: np.ndarray
    first_child: list[int]
    child_count: list[int]

    @classmethod
    def fit(
        cls, points: np.ndarray, leaf_points: float, branching: int = 16, seed: int = 0
    ) -> "KMeansTree":
        """Recursively cluster the points until each node has about ``leaf_points`` or cannot be split further."""
        rng = np.random.default_rng(seed)
        centres = [points.mean(axis=0)]
        members = [np.arange(len(points))]
        first_child = []
        child_count = []
        for indices in members:
            n_clusters = min(branching, math.ceil(len(indices) / leaf_points))
            children = (
                _kmeans(points[indices], n_clusters, rng) if n_clusters > 1 else []
            )
            children = children if len(children) > 1 else []
            first_child.append(len(centres))
            child_count.append(len(children))
            centres += [centre for centre, _ in children]
            members += [indices[mask] for _, mask in children]
        return cls(np.array(centres), first_child, child_count)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by following the nearest centre at each level."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if self.child_count[node]:
                nearest = _nearest_centres(points[indices], self._child_centres(node))
                stack += [
                    (self.first_child[node] + child, indices[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent follows the centre with the largest inner product and pushes its siblings onto a priority
        queue. The next descent starts from the best branch in the queue.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while self.child_count[node]:
                products = (self._child_centres(node) @ query).tolist()
                branches = [
                    (-product, child)
                    for child, product in enumerate(products, self.first_child[node])
                ]
                (_, node), *siblings = sorted(branches)
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield node

    def _child_centres(self, node: int) -> np.ndarray:
        return self.centres[
            self.first_child[node] : self.first_child[node] + self.child_count[node]
        ]


def _nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres * centres).sum(axis=1) / 2).argmax(axis=1)


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run k-means and return the centre and membership mask of each non-empty cluster."""
    centres = rng.choice(points, n_clusters, replace=False)
    for _ in range(LLOYD_ITERATIONS):
        membership = (
            _nearest_centres(points, centres) == np.arange(len(centres))[:, None]
        )
        membership = membership[membership.any(axis=1)]
        centres = (
            membership.astype(float) @ points / membership.sum(axis=1, keepdims=True)
        )
    nearest = _nearest_centres(points, centres)
    return [(centres[cluster], nearest == cluster) for cluster in np.unique(nearest)]
