"""Dense clusters: large groups of vectors within half the threshold angle of a common center.

By the triangle inequality, any two members of a dense cluster meet the similarity threshold. Their
edges can therefore be counted without pairwise comparisons, however much of the corpus they cover.
"""

import numpy as np

NO_DENSE_CLUSTER = -1

# Sample size for detecting dense clusters, and the minimum number of sampled members per cluster.
SAMPLE_ROWS = 2048
MIN_SAMPLED_MEMBERS = 4

# Prevents rounding error from admitting a vector just outside the cluster radius.
ROUNDING_MARGIN = 1e-9


def find_dense_clusters(
    sample: np.ndarray, min_cosine: float, min_fraction: float
) -> np.ndarray:
    """Return the centers of clusters with roughly ``min_fraction`` or more of the unit vectors."""
    sample, centers = sample[:SAMPLE_ROWS], []
    is_similar = sample @ sample.T >= min_cosine
    min_size = max(min_fraction * len(sample), MIN_SAMPLED_MEMBERS)
    while (sizes := is_similar.sum(axis=1)).max(initial=0) >= min_size:
        members = np.flatnonzero(is_similar[sizes.argmax()])
        vector_sum = sample[members].sum(axis=0)
        centers.append(vector_sum / np.linalg.norm(vector_sum))
        is_similar[members] = is_similar[:, members] = False
    return np.reshape(centers, (len(centers), sample.shape[1]))


def assign_dense_clusters(
    vectors: np.ndarray, centers: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return each unit vector's dense cluster index, or ``NO_DENSE_CLUSTER`` if it has none."""
    half_angle_cosine = np.full(
        (len(vectors), 1), np.sqrt((1 + min_cosine) / 2) + ROUNDING_MARGIN
    )
    return NO_DENSE_CLUSTER + np.hstack(
        [half_angle_cosine, vectors @ centers.T]
    ).argmax(axis=1)
