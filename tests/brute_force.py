"""Brute-force NumPy reference implementations of the library's distributed algorithms."""

import numpy as np


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distances between the rows of ``left`` and ``right``."""
    return np.array([np.sqrt(((right - row) ** 2).sum(axis=1)) for row in left])


def find_nearest_neighbors(
    queries: np.ndarray, items: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's k nearest items, breaking ties by lowest index."""
    return np.argsort(distances(queries, items).round(9), axis=1, kind="stable")[:, :k]


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Return ROC AUC: the fraction of correctly ranked positive-negative pairs (ties count 0.5)."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    return (
        float(np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, c: float
) -> np.ndarray:
    """Minimise the L2-regularised log loss by Newton's method; return weights, intercept last."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1 / c] * features.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probs * (1 - probs)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + penalty @ weights
        )
    return weights


def predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the positive-class probabilities of a logistic regression model."""
    return 1 / (1 + np.exp(-(features @ weights[:-1] + weights[-1])))


def svm_objective_lower_bound(
    features: np.ndarray, labels: np.ndarray, c: float
) -> float:
    """Return a lower bound on the SVM objective by running SMO on the dual problem."""
    signs = 2.0 * labels - 1
    lower = np.minimum(0, signs * c)
    upper = np.maximum(0, signs * c)
    dual_coefs = np.zeros(len(signs))
    weights = np.zeros(features.shape[1])
    for _ in range(20_000):
        gradient = signs - features @ weights
        i = np.where(dual_coefs < upper, gradient, -np.inf).argmax()
        sq_dists = ((features - features[i]) ** 2).sum(axis=1) + 1e-12
        violations = np.where(dual_coefs > lower, gradient[i] - gradient, 0).clip(0)
        if violations.max() < 1e-2:
            break
        j = (violations**2 / sq_dists).argmax()
        step = min(
            violations[j] / sq_dists[j],
            upper[i] - dual_coefs[i],
            dual_coefs[j] - lower[j],
        )
        dual_coefs[[i, j]] += step, -step
        weights += step * (features[i] - features[j])
    return float(dual_coefs @ signs - weights @ weights / 2)


def silhouettes(vectors: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette coefficient directly from the definition."""
    result = np.zeros(len(vectors))
    for i, (cluster, dists) in enumerate(zip(clusters, distances(vectors, vectors))):
        inter_dists = [
            dists[clusters == other].mean() for other in set(clusters) - {cluster}
        ]
        if inter_dists and (clusters == cluster).sum() > 1:
            intra_dist = dists[clusters == cluster].sum() / (
                (clusters == cluster).sum() - 1
            )
            result[i] = (min(inter_dists) - intra_dist) / max(
                min(inter_dists), intra_dist
            )
    return result


def best_kmeans_cost(vectors: np.ndarray, k: int, restarts: int = 10) -> float:
    """Return the sum of distances to the nearest center for the lowest-SSE k-means++ run."""
    rng, run_costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centers = vectors[[rng.integers(len(vectors))]]
        while (
            len(centers) < k
            and (sq_dists := distances(centers, vectors).min(axis=0) ** 2).any()
        ):
            centers = np.vstack(
                [centers, rng.choice(vectors, p=sq_dists / sq_dists.sum())]
            )
        for _ in range(10):
            labels = distances(centers, vectors).argmin(axis=0)
            centers = np.array(
                [vectors[labels == label].mean(axis=0) for label in set(labels)]
            )
        min_dists = distances(centers, vectors).min(axis=0)
        run_costs.append(((min_dists**2).sum(), min_dists.sum()))
    return float(min(run_costs)[1])


def kmeans_sse_lower_bound(vectors: np.ndarray, k: int) -> float:
    """Return a lower bound on k-means SSE: the exact optimum on the first principal component."""
    centered = vectors - vectors.mean(axis=0)
    projected = np.sort(centered @ np.linalg.svd(centered, full_matrices=False)[2][0])
    sums, sq_sums = (
        np.concatenate([[0], np.cumsum(values)]) for values in (projected, projected**2)
    )
    sse = np.concatenate([[0], np.full(len(projected), np.inf)])
    for _ in range(k):
        for end in range(len(projected), 0, -1):
            correction = (sums[end] - sums[:end]) ** 2 / (end - np.arange(end))
            sse[end] = min(
                sse[end], (sse[:end] + sq_sums[end] - sq_sums[:end] - correction).min()
            )
    return float(sse[-1])
