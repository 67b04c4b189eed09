"""Product quantiser for an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is split into two subvectors, and each is assigned to the nearest centroid in its codebook. The centroid
pair identifies the vector's cell. For inner product search, the query-to-centroid distance is the negative inner
product, and the distance to a cell is the sum over both subvectors.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_MIN_IMPROVEMENT = 1e-3


def _halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, initialising from distinct points and stopping when the error converges."""
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[
        :num_centroids
    ]
    prev_error = np.inf
    while True:
        labels = _find_nearest_centroids(points, centroids)
        error = ((points - centroids[labels]) ** 2).sum()
        if not error < prev_error * (1 - _MIN_IMPROVEMENT):
            return centroids
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
        prev_error = error


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the two subspaces. Cell ``i * len(second) + j`` corresponds to ``(first[i], second[j])``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        return cls(
            *(_fit_kmeans(subvectors, num_centroids) for subvectors in _halves(sample))
        )

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        first_half, second_half = _halves(vectors)
        return _find_nearest_centroids(first_half, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second_half, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids by increasing total distance. The heap holds only the frontier of ranked centroid pairs."""
        first_half, second_half = _halves(query)
        (row_distances, rows), (column_distances, columns) = _rank_centroids(
            self.first, first_half
        ), _rank_centroids(self.second, second_half)
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )


def _rank_centroids(
    centroids: np.ndarray, subvector: np.ndarray
) -> tuple[list[float], list[int]]:
    distances = -(centroids @ subvector)
    order = distances.argsort(kind="stable")
    return distances[order].tolist(), order.tolist()
