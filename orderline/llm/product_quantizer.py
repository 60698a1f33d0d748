"""Inverted file index with product quantisation (IVF-PQ; Jégou, Douze and Schmid, 2011).

List pruning and distance approximation both use conservative bounds, so a radius search has no
false negatives.
"""

from dataclasses import dataclass

import numpy as np

# Margin for float32 rounding error in every distance bound.
_DISTANCE_TOLERANCE = 2e-3
_CODEBOOK_SIZE = 256


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = np.square(points).sum(axis=-1)[..., None] + np.square(
        centroids
    ).sum(axis=-1)
    return squared_norms - 2 * points @ centroids.T


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    batches = np.array_split(points, 1 + len(points) * len(centroids) // (1 << 18))
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, k: int, n_iterations: int = 8) -> np.ndarray:
    centroids = points[:k].copy()
    for _ in range(n_iterations):
        labels = _find_nearest_centroids(points, centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T], axis=1
        )
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


@dataclass(frozen=True)
class ProductQuantizer:
    """An IVF-PQ model with one centroid per inverted list and one residual codebook per subspace."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, n_subspaces: int
    ) -> "ProductQuantizer":
        """Fit the centroids and codebooks on a shuffled sample of unit vectors."""
        points = np.pad(sample, [(0, 0), (0, -sample.shape[1] % n_subspaces)]).astype(
            np.float32
        )
        centroids = _k_means(points, n_lists)
        residuals = points - centroids[_find_nearest_centroids(points, centroids)]
        subspaces = np.split(residuals, n_subspaces, axis=1)
        return cls(
            centroids,
            np.stack(
                [_k_means(subspace.copy(), _CODEBOOK_SIZE) for subspace in subspaces]
            ),
        )

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Zero-pad or truncate vectors to the index dimension. This never increases distances."""
        n_dims = self.centroids.shape[1]
        truncated = unit_vectors[:, :n_dims].astype(np.float32)
        return np.pad(truncated, [(0, 0), (0, n_dims - truncated.shape[1])])

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's inverted list id, residual PQ codes and quantisation error."""
        list_ids = _find_nearest_centroids(points, self.centroids)
        residuals = np.split(
            points - self.centroids[list_ids], len(self.codebooks), axis=1
        )
        codes = [
            _find_nearest_centroids(residual, codebook)
            for residual, codebook in zip(residuals, self.codebooks)
        ]
        error_vectors = [
            residual - codebook[subspace_codes]
            for residual, codebook, subspace_codes in zip(
                residuals, self.codebooks, codes
            )
        ]
        errors = np.linalg.norm(np.hstack(error_vectors), axis=1)
        return list_ids, np.stack(codes, axis=1).astype(np.uint8), errors

    def probes(
        self, points: np.ndarray, list_ids: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return a (point, list) mask of the inverted lists that each point must probe.

        Two neighbours in different lists lie on opposite sides of the hyperplane midway between
        their centroids, so at least one is within half the radius of it. That point probes the
        other's list.
        """
        centroids = self.centroids.astype(float)
        distances = _squared_distances(points.astype(float), centroids)
        excess_distances = distances - distances[np.arange(len(points)), list_ids, None]
        centroid_distances = _squared_distances(centroids[list_ids], centroids)
        return (
            excess_distances
            <= radius * np.sqrt(centroid_distances.clip(min=0))
            + _DISTANCE_TOLERANCE / 100
        )

    def distance_tables(self, queries: np.ndarray, list_id: int) -> np.ndarray:
        """Return squared residual-to-codeword distances, indexed by (subspace, code, query)."""
        residuals = np.split(
            queries - self.centroids[list_id], len(self.codebooks), axis=1
        )
        return np.stack(
            [
                _squared_distances(codebook, residual)
                for residual, codebook in zip(residuals, self.codebooks)
            ]
        )


def compute_candidate_mask(
    tables: np.ndarray, codes: np.ndarray, errors: np.ndarray, radius: float
) -> np.ndarray:
    """Return a mask of the (encoded vector, query) pairs that may be within ``radius``.

    The asymmetric distance is computed by summing lookup table entries. It differs from the true
    distance by at most the vector's quantisation error.
    """
    estimates = sum(
        table[subspace_codes] for table, subspace_codes in zip(tables, codes.T)
    )
    return estimates <= np.square(errors + radius + _DISTANCE_TOLERANCE)[:, None]
