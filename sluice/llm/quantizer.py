"""Inverted lists with product-quantized residuals (IVF-PQ; Jégou et al., 2011) for unit vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sluice.llm.support import arrays

SUBSPACE_DIMENSIONS = 8
CODEWORDS = 256
KMEANS_STEPS = 8
DISTANCE_BATCH_SIZE = 1 << 21


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances from each point to each centroid; leading axes are batch axes."""
    distances = points @ (-2 * centroids.swapaxes(-1, -2))
    distances += np.square(centroids).sum(axis=-1)[..., None, :]
    distances += np.square(points).sum(axis=-1)[..., None]
    return distances


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    slices = arrays.slice_by_weight(
        np.full(len(points), len(centroids)), DISTANCE_BATCH_SIZE
    )
    return np.concatenate(
        [_squared_distances(points[s], centroids).argmin(axis=1) for s in slices]
    )


def _fit_kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(KMEANS_STEPS):
        cluster_ids = _find_nearest_centroids(points, centroids)
        counts = np.bincount(cluster_ids, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(cluster_ids, column, len(centroids)) for column in points.T],
            axis=1,
        )
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    """Split vectors into an array indexed by (subspace, vector, component)."""
    return vectors.reshape(len(vectors), -1, SUBSPACE_DIMENSIONS).swapaxes(0, 1)


def pad_or_truncate(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``dim`` dimensions. Pairwise distances never increase."""
    resized = np.zeros((len(vectors), dim), np.float32)
    resized[:, : vectors.shape[1]] = vectors[:, :dim]
    return resized


@dataclass(frozen=True)
class ProductQuantizer:
    """Coarse centroids for the inverted lists, and one residual codebook per subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, seed: int) -> ProductQuantizer:
        """Train the coarse centroids and residual codebooks with k-means."""
        rng = np.random.default_rng(seed)
        sample = pad_or_truncate(
            sample, sample.shape[1] + -sample.shape[1] % SUBSPACE_DIMENSIONS
        )
        centroids = _fit_kmeans(sample, lists, rng)
        residuals = _split_subspaces(
            sample - centroids[_find_nearest_centroids(sample, centroids)]
        )
        return cls(
            centroids,
            np.stack(
                [_fit_kmeans(subvectors, CODEWORDS, rng) for subvectors in residuals]
            ),
        )

    @property
    def width(self) -> int:
        """The vector dimension that the other methods expect."""
        return self.centres.shape[1]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's list id, code (one byte per subspace) and reconstruction error."""
        list_ids = _find_nearest_centroids(vectors, self.centres)
        residuals = _split_subspaces(vectors - self.centres[list_ids])
        codes = np.stack(
            [_find_nearest_centroids(*pair) for pair in zip(residuals, self.codebooks)]
        )
        reconstructed = np.take_along_axis(self.codebooks, codes[:, :, None], axis=1)
        errors = np.sqrt(np.square(residuals - reconstructed).sum(axis=(0, 2)))
        return list_ids, np.ascontiguousarray(codes.T, np.uint8), errors

    def lists_within(
        self, vectors: np.ndarray, list_ids: np.ndarray, margin: float
    ) -> np.ndarray:
        """Return a mask of the lists whose boundary is within ``margin`` of each vector.

        The boundary is the hyperplane halfway between a list's centroid and the centroid of the
        vector's assigned list.
        """
        distances = _squared_distances(vectors, self.centres)
        distance_deltas = distances - np.take_along_axis(
            distances, list_ids[:, None], axis=1
        )
        centroid_distances = np.sqrt(
            _squared_distances(self.centres[list_ids], self.centres).clip(min=0)
        )
        return distance_deltas <= 2 * margin * centroid_distances + 1e-5

    def code_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from a list's codes to unquantized queries via lookup tables."""
        tables = _squared_distances(
            self.codebooks, _split_subspaces(queries - self.centres[list_id])
        )
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for table, subspace_codes in zip(tables, codes.T):
            distances += table[subspace_codes]
        return distances
