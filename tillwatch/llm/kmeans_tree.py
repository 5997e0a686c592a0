"""A hierarchical k-means tree and its best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

LLOYD_STEPS = 8


@dataclass(frozen=True)
class KMeansTree:
    """K-means tree in which node ``n`` has centroid ``centres[n]`` and children ``children[n]``.

    Node 0 is the root. Vector dimensions beyond those of the centroids are ignored, since they
    contribute equally to the distance to every centroid.
    """

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ) -> Self:
        """Split the sample recursively until each leaf has at most ``leaf_size`` distinct rows."""
        rng = np.random.default_rng(seed)
        centres = [np.zeros(sample.shape[1])]
        children = [range(0)]
        stack = [(0, np.unique(sample, axis=0))]
        while stack:
            node, points = stack.pop()
            if len(points) <= leaf_size:
                continue
            centroids = _fit_kmeans(
                points, min(branching, math.ceil(len(points) / leaf_size)), rng
            )
            labels = _nearest(points, centroids)
            if len(used_labels := np.unique(labels)) > 1:
                children[node] = range(len(centres), len(centres) + len(used_labels))
                centres.extend(centroids[used_labels])
                children.extend([range(0)] * len(used_labels))
                stack.extend(
                    zip(
                        children[node],
                        (points[labels == label] for label in used_labels),
                    )
                )
        return cls(np.array(centres), children)

    @property
    def width(self) -> int:
        """The number of vector dimensions used by the tree."""
        return self.centres.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if len(indices) and (children := self.children[node]):
                labels = _nearest(
                    vectors[indices, : self.width], self.centres[children]
                )
                stack.extend(
                    (child, indices[labels == i]) for i, child in enumerate(children)
                )
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, backtracking to the nearest queued branch."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                diffs = (
                    self.centres[children.start : children.stop] - query[: self.width]
                )
                (_, node), *siblings = sorted(
                    zip(np.square(diffs).sum(axis=1).tolist(), children)
                )
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield node


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin(np.square(centres).sum(axis=1) - 2 * (points @ centres.T), axis=1)


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.choice(points, num_clusters, replace=False)
    for _ in range(LLOYD_STEPS):
        membership = np.arange(len(centroids))[:, None] == _nearest(points, centroids)
        membership = membership[membership.any(axis=1)]
        centroids = (
            membership.astype(points.dtype)
            @ points
            / membership.sum(axis=1, keepdims=True)
        )
    return centroids
