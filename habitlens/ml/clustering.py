"""k-means for several values of k at once, with k selected by the elbow method.

MLlib fits one k at a time from a single random initialization, which takes dozens of passes per k
and often converges to a poor local optimum on heavy-tailed data. Here Spark first reduces the
vectors to a small weighted coreset, on which restarts are cheap. The best initialization for each k
is then refined on the full data by Lloyd iterations shared across all k; a few usually suffice.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from habitlens.ml import SEED
from habitlens.ml.centers import (
    to_dense_centers,
    update_centers,
    compute_cluster_sums,
    sample_kmeans_plus_plus,
    squared_distances,
)
from habitlens.ml.sums import sum_over_batches
from habitlens.ml.vectors import Vectors
from habitlens.operators.points import Block
from habitlens.plans.parallel import compute_task_count

CORESET_SIZE = 256
BUCKET_ROWS = 4096
NUM_RESTARTS = 10
MAX_PASSES = 100

# A clustering has converged once at most this fraction of the points would be reassigned.
STRAY_SHARE = 0.005


@dataclass(frozen=True)
class Clustering:
    """A k-means model. Points go to the nearest of ``anchors``; ``centers`` are the cluster means.

    ``cost`` is the sum of the unsquared distances from the points to their centers.
    """

    anchors: np.ndarray
    centers: np.ndarray
    sizes: np.ndarray
    cost: float = 0.0

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's ``cluster`` and its ``distance`` to that cluster's center."""

        def assign_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block = Block.of(batch)
                labels = squared_distances(block, self.anchors).argmin(axis=1)
                sq_distances = squared_distances(block, self.centers)[
                    np.arange(len(block)), labels
                ]
                labeled_batch = batch.append_column(
                    "cluster", pa.array(labels, pa.int32())
                )
                yield labeled_batch.append_column(
                    "distance", pa.array(np.sqrt(sq_distances))
                )

        schema = (
            StructType(list(points.schema))
            .add("cluster", "integer")
            .add("distance", "double")
        )
        return points.mapInArrow(assign_partition, schema)


def fit_kmeans(
    vectors: Vectors, k_values: Iterable[int], seed: int = SEED
) -> dict[int, Clustering]:
    """Fit a clustering for each k, with no empty clusters and at most one per distinct vector."""
    k_values, num_features = list(k_values), len(vectors.names)
    if min(k_values, default=0) < 1:
        raise ValueError("at least one cluster is needed")
    if not vectors.count:
        empty_centers = np.empty((0, num_features))
        return dict.fromkeys(
            k_values, Clustering(empty_centers, empty_centers, np.empty(0, int))
        )
    coreset, weights = _build_coreset(vectors, max(CORESET_SIZE, *k_values), seed)
    cluster_counts = sorted({min(k, len(coreset)) for k in k_values})
    initial_centers = [
        _select_initial_centers(coreset, weights, count, num_features, seed)
        for count in cluster_counts
    ]
    clusterings = _run_lloyd(vectors, initial_centers, coreset)
    return {k: clusterings[min(k, len(coreset))] for k in k_values}


def elbow_ratios(costs: Sequence[float]) -> list[float | None]:
    """Given the costs for k = 1, 2, ..., return the cost drop after each k over the drop before it.

    The cost after the last k is taken as 0. The ratio is None for k = 1 and after a zero drop.
    """
    drops = np.abs(np.diff([*costs, 0.0]))
    return [None, *(float(b / a) if a else None for a, b in zip(drops, drops[1:]))]


def find_elbow(costs: Sequence[float]) -> int:
    """Return the k after which the cost curve flattens most: the smallest on ties, 1 if it is flat."""
    ratios = enumerate(elbow_ratios(costs), start=1)
    return min(
        ((ratio, k) for k, ratio in ratios if ratio is not None), default=(0, 1)
    )[1]


def fit_elbow_kmeans(vectors: Vectors, max_k: int, seed: int = SEED) -> Clustering:
    """Fit k from 1 to ``max_k`` and return the clustering selected by ``find_elbow``."""
    clusterings = fit_kmeans(vectors, range(1, max_k + 1), seed)
    return clusterings[
        find_elbow([clustering.cost for clustering in clusterings.values()])
    ]


def _build_coreset(vectors: Vectors, size: int, seed: int) -> tuple[Block, np.ndarray]:
    """Return at most ``size`` distinct vectors, weighted by how many vectors each represents.

    Hash buckets are sampled independently and the samples are rebucketed until one bucket remains.
    Bucket assignment and row order depend only on the ids, so partitioning cannot affect the result.
    """

    def sample_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        rng = np.random.default_rng(seed)
        indices, weights = sample_kmeans_plus_plus(
            Block.of(table), table["weight"].to_numpy(), size, rng
        )
        sampled = table.drop_columns(["weight", "bucket"]).take(indices)
        return sampled.append_column("weight", pa.array(weights))

    weighted_df = vectors.points.withColumn("weight", lit(1.0))
    schema = weighted_df.schema.toNullable()
    num_rows = vectors.count
    while True:
        num_buckets = math.ceil(num_rows / max(BUCKET_ROWS, 4 * size))
        weighted_df = (
            weighted_df.withColumn("bucket", pmod(xxhash64("id"), lit(num_buckets)))
            .repartition(
                compute_task_count(weighted_df.sparkSession, num_buckets, 1, 256),
                "bucket",
            )
            .groupBy("bucket")
            .applyInArrow(sample_bucket, schema)
        )
        if num_buckets == 1:
            coreset = weighted_df.toArrow()
            return Block.of(coreset), coreset["weight"].to_numpy()
        num_rows = num_buckets * size


def _select_initial_centers(
    coreset: Block, weights: np.ndarray, k: int, num_features: int, seed: int
) -> np.ndarray:
    """Return the centers with the lowest squared error on the coreset across random restarts."""
    rng = np.random.default_rng([seed, k])
    results = []
    for _ in range(NUM_RESTARTS):
        centers = to_dense_centers(
            coreset[sample_kmeans_plus_plus(coreset, weights, k, rng)[0]], num_features
        )
        previous_labels = None
        for _ in range(MAX_PASSES):
            sq_distances = squared_distances(coreset, centers)
            labels = sq_distances.argmin(axis=1)
            if np.array_equal(labels, previous_labels):
                break
            centers = update_centers(
                centers,
                *compute_cluster_sums(coreset, labels, centers, weights),
                coreset,
            )
            previous_labels = labels
        results.append((weights @ sq_distances.min(axis=1), centers))
    return min(results, key=lambda result: result[0])[1]


def _run_lloyd(
    vectors: Vectors, initial_centers: list[np.ndarray], candidates: Block
) -> dict[int, Clustering]:
    """Run Lloyd iterations on the full data until all clusterings converge; return them keyed by k."""
    pending = [
        Clustering(centers, centers, np.zeros(len(centers), int))
        for centers in initial_centers
    ]
    converged = {}
    for _ in range(MAX_PASSES):
        results = zip(pending, _run_lloyd_iteration(vectors, pending))
        pending = []
        for current, ((num_reassigned, cost), sizes, sums) in results:
            if num_reassigned <= STRAY_SHARE * vectors.count and current.sizes.all():
                converged[len(sizes)] = replace(current, cost=float(cost))
            else:
                new_centers = update_centers(current.centers, sizes, sums, candidates)
                pending.append(
                    Clustering(current.centers, new_centers, sizes.astype(int))
                )
        if not pending:
            return converged
    raise RuntimeError(f"k-means has not settled after {MAX_PASSES} passes")


def _run_lloyd_iteration(
    vectors: Vectors, clusterings: list[Clustering]
) -> list[list[np.ndarray]]:
    """Return each clustering's reassignment count and cost, then its updated sizes and sums."""

    def compute_batch_stats(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        points = Block.of(batch)
        for clustering in clusterings:
            labels = squared_distances(points, clustering.anchors).argmin(axis=1)
            sq_distances = squared_distances(points, clustering.centers)
            new_labels = sq_distances.argmin(axis=1)
            cost = np.sqrt(sq_distances[np.arange(len(points)), labels]).sum()
            yield np.array([np.count_nonzero(labels != new_labels), cost])
            yield from compute_cluster_sums(
                points, new_labels, clustering.centers, np.ones(len(points))
            )

    shapes = [
        shape for c in clusterings for shape in ((2,), c.sizes.shape, c.centers.shape)
    ]
    totals = sum_over_batches(vectors.points, compute_batch_stats, shapes)
    return [totals[start : start + 3] for start in range(0, len(totals), 3)]
