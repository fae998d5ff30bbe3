"""A hierarchical k-means tree over unit vectors, with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
import math
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 10

# Unexplored nodes are ranked as if they had a leaf this many standard deviations closer than their centroid.
_EXPLORATION_FACTOR = 2.5


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. Each node has a unit centroid and a range of ``children``, empty for a leaf.

    ``spreads`` holds, per node, the standard deviation of the difference between a query's cosine similarity to the
    node's leaves and to its centroid.
    """

    centres: np.ndarray
    spreads: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, vectors: np.ndarray, branching: int, leaf_size: int) -> "KMeansTree":
        """Split nodes up to ``branching`` ways until each has about ``leaf_size`` vectors or cannot be split."""
        centroids = [vectors[0]]
        children = []
        node_rows = [np.arange(len(vectors))]
        for parent_rows in node_rows:
            clusters = _spherical_kmeans(
                vectors[parent_rows],
                _balanced_fan_out(len(parent_rows) // leaf_size, branching),
            )
            clusters = clusters if len(clusters) > 1 else []
            children.append(range(len(centroids), len(centroids) + len(clusters)))
            centroids += [centroid for centroid, _ in clusters]
            node_rows += [parent_rows[rows] for _, rows in clusters]
        centroids, variances = np.array(centroids), np.zeros(len(centroids))
        for node, child_ids in reversed(list(enumerate(children))):
            if child_ids:
                variances[node] = (
                    np.mean((centroids[child_ids] - centroids[node]) ** 2)
                    + variances[child_ids].mean()
                )
        return cls(centroids, np.sqrt(variances), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        queue = [(0, np.arange(len(vectors)))]
        for node, rows in queue:
            if children := self.children[node]:
                leaves[rows] = children.start + (
                    vectors[rows] @ self.centres[children].T
                ).argmax(axis=1)
                queue += [
                    (child, rows[leaves[rows] == child])
                    for child in np.unique(leaves[rows])
                ]
        return leaves

    def best_bins(self, query: np.ndarray, num_probes: int) -> list[int]:
        """Return up to ``num_probes`` leaves in best-bin-first order, always expanding the most promising node."""
        queue = [(0.0, 0)]
        leaves = []
        query = query / np.linalg.norm(query)
        while queue and len(leaves) < num_probes:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                child_slice = slice(children.start, children.stop)
                distances = (
                    -(self.centres[child_slice] @ query)
                    - _EXPLORATION_FACTOR * self.spreads[child_slice]
                )
                for entry in zip(distances.tolist(), children, strict=True):
                    heapq.heappush(queue, entry)
            else:
                leaves.append(node)
        return leaves


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length. Zero vectors are unchanged."""
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _balanced_fan_out(num_leaves: int, branching: int) -> int:
    """Return a uniform fan-out across the levels needed for ``num_leaves``, so that no level is underused."""
    if num_leaves < 2:
        return 1
    return min(
        branching,
        math.ceil(num_leaves ** (1 / math.ceil(math.log(num_leaves, branching)))),
    )


def _spherical_kmeans(
    vectors: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the centroid and row indices of up to ``k`` clusters. Assumes the vectors are in random order."""
    centroids = vectors[:k]
    for _ in range(_KMEANS_ITERATIONS if k > 1 else 1):
        is_member = (vectors @ centroids.T).argmax(axis=1) == np.arange(len(centroids))[
            :, None
        ]
        is_member = is_member[is_member.any(axis=1)]
        centroids = l2_normalize(is_member @ vectors)
    return [
        (centroid, np.flatnonzero(mask))
        for centroid, mask in zip(centroids, is_member, strict=True)
    ]
