from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from habitlens.basket import embeddings, queries
from habitlens.ml import sums
from habitlens.ml.clustering import (
    find_elbow,
    fit_elbow_kmeans,
    elbow_ratios,
    fit_kmeans,
)
from habitlens.ml.projection import Projection
from habitlens.ml.vectors import Vectors
from tests import brute_force


def collect_sorted_by_product(df):
    return df.orderBy("product_id").toArrow().to_pandas()


def dense(vectors):
    return np.stack(collect_sorted_by_product(embeddings.index_vectors(vectors)).vector)


def compute_centroids(points, clusters):
    return pd.DataFrame(points).groupby(clusters).mean().to_numpy()


def make_1d_vectors(spark, coordinates):
    rows = [
        (point_id, float(coordinate), "same")
        for point_id, coordinate in enumerate(coordinates)
    ]
    df = spark.createDataFrame(rows, "id bigint, place double, kind string")
    return Vectors.encode(df, "id", ["place"], ["kind"])


@pytest.fixture(scope="module", params=["awkward_dir", "medium_dir"])
def vectors(spark, request):
    features = queries.product_features(spark, request.getfixturevalue(request.param))
    return embeddings.build_product_vectors(features)


@pytest.fixture(scope="module")
def many_vectors(spark, large_dir):
    return embeddings.build_product_vectors(queries.product_features(spark, large_dir))


def test_cluster_assignments_are_consistent_with_centroids(vectors):
    assignments = collect_sorted_by_product(
        embeddings.get_cluster_assignments(vectors, fit_kmeans(vectors, [6])[6])
    )
    points = dense(vectors)
    clusters = assignments.cluster.to_numpy()
    centers = compute_centroids(points, clusters)
    distances = brute_force.distances(points, centers)
    assert set(clusters) == set(range(6))
    assert list(assignments.cluster_size) == list(np.bincount(clusters)[clusters])
    assigned_distances = distances[range(len(points)), clusters]
    assert list(assignments.distance) == pytest.approx(assigned_distances, abs=1e-7)
    assert assignments.filter(like="center_").to_numpy() == pytest.approx(
        centers[clusters, :4]
    )
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.99


def test_clustering_is_near_optimal_on_heavy_tailed_data(many_vectors):
    assignments = collect_sorted_by_product(
        embeddings.get_cluster_assignments(
            many_vectors, fit_kmeans(many_vectors, [6])[6]
        )
    )
    points = dense(many_vectors)
    clusters = assignments.cluster.to_numpy()
    nearest = brute_force.distances(points, compute_centroids(points, clusters)).argmin(
        axis=1
    )
    assert (nearest == clusters).mean() >= 0.99
    assert (assignments.distance**2).sum() <= 2 * brute_force.kmeans_sse_lower_bound(
        points, 6
    )


def test_clusters_do_not_depend_on_partitioning(many_vectors, monkeypatch):
    expected = fit_kmeans(many_vectors, [6])[6]
    monkeypatch.setattr(sums, "MAX_FETCHED_VALUES", 0)
    repartitioned = replace(many_vectors, points=many_vectors.points.repartition(5))
    assert fit_kmeans(repartitioned, [3, 6])[6].centers == pytest.approx(
        expected.centers
    )


def test_cost_curve_is_exact_for_one_cluster_and_marks_elbow(vectors):
    curve = embeddings.compute_cost_curve(vectors).orderBy("k").toPandas()
    points = dense(vectors)
    assert list(curve.k) == list(range(1, 11))
    assert curve.cost[0] == pytest.approx(
        np.linalg.norm(points - points.mean(0), axis=1).sum()
    )
    assert list(curve.index[curve.chosen]) == [curve.ratio.idxmin()]


def test_cost_curve_is_close_to_best_of_multiple_restarts(vectors):
    curve = embeddings.compute_cost_curve(vectors).orderBy("k").toPandas()
    points = dense(vectors)
    for k, cost in zip(curve.k, curve.cost):
        assert cost <= 1.5 * brute_force.best_kmeans_cost(points, k) + 1e-6


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("habitlens.ml.clustering.MAX_PASSES", 2)
    monkeypatch.setattr("habitlens.ml.clustering.STRAY_SHARE", -1)
    with pytest.raises(RuntimeError, match="not settled"):
        fit_kmeans(make_1d_vectors(spark, range(20)), [3])


def test_elbow_minimizes_ratio_of_successive_cost_decreases():
    costs = [100, 60, 30, 27, 25]
    assert elbow_ratios(costs) == pytest.approx([None, 0.75, 0.1, 2 / 3, 12.5])
    assert find_elbow(costs) == 3
    assert find_elbow([0, 0, 0]) == 1


def test_cluster_count_is_capped_at_distinct_vector_count(spark):
    clusterings = fit_kmeans(
        make_1d_vectors(spark, [0.1] * 7 + [5.3] * 3 + [90]), range(1, 6)
    )
    assert [len(clustering.sizes) for clustering in clusterings.values()] == [
        1,
        2,
        3,
        3,
        3,
    ]
    assert [clustering.cost for clustering in clusterings.values()][2:] == [0, 0, 0]


def test_embeddings_append_one_hot_cluster_and_export_named_columns(
    spark, vectors, tmp_path
):
    clustering = fit_elbow_kmeans(vectors, 10)
    rows = collect_sorted_by_product(
        embeddings.export_embeddings(vectors, clustering, str(tmp_path / "out"))
    )
    expected = np.hstack([dense(vectors), np.eye(rows.cluster_count[0])[rows.cluster]])
    assert np.array_equal(np.stack(rows.embedding), expected)
    exported = pd.concat(map(pd.read_csv, tmp_path.glob("out/*.csv"))).sort_values(
        "indx"
    )
    assert list(exported.indx) == list(range(len(rows)))
    assert {"n_users", "aisle_id_2", "cluster_0"} <= set(exported.columns)
    assert exported.iloc[:, 2:].to_numpy() == pytest.approx(expected)


def test_projection_matches_reference_pca(vectors):
    projection = Projection.fit(vectors)
    clustering = fit_kmeans(vectors, [6])[6]
    projected = collect_sorted_by_product(
        embeddings.project_products(vectors, projection)
    )[["x", "y"]].to_numpy()
    centered = dense(vectors) - dense(vectors).mean(axis=0)
    components = np.linalg.svd(centered, full_matrices=False)[2][:2]
    components *= np.sign(components[(0, 1), np.abs(components).argmax(axis=1)])[
        :, None
    ]
    assert projected == pytest.approx(centered @ components.T, abs=1e-6)
    clusters = collect_sorted_by_product(
        embeddings.get_cluster_assignments(vectors, clustering)
    ).cluster.to_numpy()
    centers = (
        embeddings.project_cluster_centers(vectors, projection, clustering)
        .orderBy("cluster")
        .toPandas()
    )
    assert centers[["x", "y"]].to_numpy() == pytest.approx(
        compute_centroids(projected, clusters), abs=1e-6
    )


@pytest.mark.parametrize(
    ("places", "expected"),
    [([], []), ([4], [0]), ([4, 4], [0, 0]), ([1, 2, 6], [-2, -1, 3])],
)
def test_zero_variance_component_projects_to_zero(spark, places, expected):
    vectors = make_1d_vectors(spark, places)
    rows = collect_sorted_by_product(
        embeddings.project_products(vectors, Projection.fit(vectors))
    )
    assert list(rows.x) == pytest.approx(expected, abs=1e-9)
    assert list(rows.y) == pytest.approx([0] * len(places), abs=1e-9)
