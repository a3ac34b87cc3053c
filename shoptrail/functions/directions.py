"""Vector clustering by cosine similarity."""

import numpy as np

from shoptrail.functions.blocks import in_steps, normalize_rows

SAMPLES_PER_CENTROID = 16
_KMEANS_ITERATIONS = 3


def fit_centroids(vectors: np.ndarray, count: int) -> np.ndarray:
    """Fit ``count`` unit-norm centroids with spherical k-means on an evenly spaced sample.

    Uses farthest-first initialization so that no cluster is missed.
    """
    sample = np.float32(
        normalize_rows(
            vectors[:: max(1, len(vectors) // (SAMPLES_PER_CENTROID * count))]
        )
    )
    centroids = np.zeros((count, sample.shape[1]), np.float32)
    max_similarity = np.where(sample.any(1), -1, 1)
    for centroid in centroids:
        centroid[:] = sample[max_similarity.argmin()]
        max_similarity = np.maximum(max_similarity, sample @ centroid)
    for _ in range(_KMEANS_ITERATIONS):
        np.add.at(centroids, nearest_centroid(sample, centroids), sample)
        centroids = normalize_rows(centroids)
    return normalize_rows(centroids.astype(float))


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the centroid with the largest inner product for each vector."""
    return in_steps(
        lambda rows: (vectors[rows] @ centroids.T).argmax(axis=1),
        len(vectors),
        len(centroids),
    )
