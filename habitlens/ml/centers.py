"""NumPy routines for k-means on a single block of vectors.

Centers are dense: the numeric coordinates, followed by the fraction of members at each one-hot
index. Points stay sparse, so the cost per point does not grow with the number of one-hot dimensions.
"""

import numpy as np

from habitlens.operators.points import Block


def squared_distances(points: Block, centers: np.ndarray) -> np.ndarray:
    """Return all squared point-to-center distances. Equal points get bit-identical results."""
    category_fractions = centers[:, points.coordinates.shape[1] :].T
    sq_distances = np.tile(
        (category_fractions**2).sum(axis=0) + points.categories.shape[1],
        (len(points), 1),
    )
    for category_indices in points.categories.T:
        sq_distances -= 2 * category_fractions[category_indices]
    for point_values, center_values in zip(points.coordinates.T, centers.T):
        sq_distances += (point_values[:, None] - center_values) ** 2
    return sq_distances.clip(0)


def compute_cluster_sums(
    points: Block, labels: np.ndarray, centers: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's total weight and the sums that ``update_centers`` needs.

    Coordinates are summed as offsets from the previous center, so duplicates of a point average
    to exactly that point.
    """
    num_numeric = points.coordinates.shape[1]
    flat_indices = labels[:, None] * centers.shape[1] + num_numeric + points.categories
    category_weights = np.repeat(weights, points.categories.shape[1])
    sums = (
        np.bincount(flat_indices.ravel(), category_weights, centers.size)
        .reshape(centers.shape)
        .astype(float)
    )
    for axis, values in enumerate(points.coordinates.T):
        offsets = weights * (values - centers[labels, axis])
        sums[:, axis] = np.bincount(labels, offsets, len(centers))
    return np.bincount(labels, weights, len(centers)), sums


def update_centers(
    centers: np.ndarray, sizes: np.ndarray, sums: np.ndarray, candidates: Block
) -> np.ndarray:
    """Return new centers, reseeding empty clusters at the candidate farthest from other centers."""
    num_numeric = candidates.coordinates.shape[1]
    new_centers = sums / np.maximum(sizes, 1)[:, None]
    new_centers[:, :num_numeric] += centers[:, :num_numeric]
    for empty_cluster in np.flatnonzero(sizes == 0):
        farthest = (
            squared_distances(candidates, np.delete(new_centers, empty_cluster, axis=0))
            .min(axis=1)
            .argmax()
        )
        new_centers[empty_cluster] = to_dense_centers(
            candidates[[farthest]], centers.shape[1]
        )[0]
    return new_centers


def to_dense_centers(points: Block, num_features: int) -> np.ndarray:
    """Convert the points to dense vectors of length ``num_features``."""
    num_numeric = points.coordinates.shape[1]
    dense = np.zeros((len(points), num_features))
    dense[:, :num_numeric] = points.coordinates
    np.put_along_axis(dense, num_numeric + points.categories, 1.0, axis=1)
    return dense


def sample_kmeans_plus_plus(
    points: Block, weights: np.ndarray, num_samples: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to ``num_samples`` distinct points using k-means++ seeding.

    Return their indices and the total weight of the points nearest to each. Fewer are returned
    only if there are not enough distinct points.
    """
    indices: list[int] = []
    nearest = np.zeros(len(points), int)
    min_sq_distances = np.full(len(points), np.inf)
    cumulative_weights = np.cumsum(weights)
    while len(indices) < num_samples and cumulative_weights[-1] > 0:
        indices.append(
            int(
                np.searchsorted(
                    cumulative_weights,
                    rng.random() * cumulative_weights[-1],
                    side="right",
                )
            )
        )
        sq_distances = points.paired_squares(points[indices[-1:]])
        nearest[sq_distances < min_sq_distances] = len(indices) - 1
        min_sq_distances = np.minimum(min_sq_distances, sq_distances)
        cumulative_weights = np.cumsum(weights * min_sq_distances)
    return np.array(indices), np.bincount(nearest, weights)
