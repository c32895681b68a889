"""Product vectors, embeddings, clustering and 2D PCA projection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, get, lit, zeroifnull

from habitlens.basket.features import ORDER_GAP_COLUMN
from habitlens.basket.history import CATEGORY_COLUMNS
from habitlens.functions.arrays import typed_lit, one_hot
from habitlens.functions.numbers import finite_or_null
from habitlens.ml import silhouette
from habitlens.ml.clustering import Clustering, find_elbow, elbow_ratios, fit_kmeans
from habitlens.ml.projection import Projection
from habitlens.ml.vectors import Vectors
from habitlens.operators.ranking import rank_rows
from habitlens.operators.reshaping import create_small_table
from habitlens.plans.staging import materialize
from habitlens.sources.csv import write_csv

NUMERIC_FEATURES = (
    "n_users",
    ORDER_GAP_COLUMN,
    "median_cart_position",
    "total_reordered",
)
CATEGORICAL_FEATURES = (*CATEGORY_COLUMNS, "median_dow", "median_hour_of_day")
CENTER_COLUMNS = (
    "center_users",
    "center_days",
    "center_cart_position",
    "center_reordered",
)

NUM_CLUSTERS = 6
MAX_CLUSTERS = 10
COLD_START_CLUSTER = -1

_CENTER_SCHEMA = ", ".join(
    ["cluster_size bigint", *(f"{name} double" for name in CENTER_COLUMNS)]
)


def build_product_points(features: DataFrame) -> DataFrame:
    """Return products with complete features as a points table, enough to compute distances."""
    return _drop_incomplete_products(features).select(
        col("product_id").alias("id"),
        array(*NUMERIC_FEATURES).alias("coordinates"),
        array(*CATEGORICAL_FEATURES).alias("categories"),
    )


def build_product_vectors(features: DataFrame) -> Vectors:
    """Vectorize products with complete features, one-hot encoding the categorical ones."""
    return Vectors.encode(
        materialize(_drop_incomplete_products(features)),
        "product_id",
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
    )


def index_vectors(vectors: Vectors) -> DataFrame:
    """Return each product's dense ``vector`` and its zero-based ``indx`` in id order."""
    return _add_product_index(vectors.points).select(
        "product_id", "indx", vectors.dense().alias("vector")
    )


def build_embeddings(vectors: Vectors, clustering: Clustering) -> DataFrame:
    """Like ``index_vectors``, but append the one-hot cluster to form the ``embedding``."""
    num_clusters = len(clustering.centers)
    return materialize(_add_product_index(clustering.assign(vectors.points))).select(
        "product_id",
        "indx",
        lit(num_clusters).alias("cluster_count"),
        "cluster",
        concat(vectors.dense(), one_hot(col("cluster"), num_clusters)).alias(
            "embedding"
        ),
    )


def build_cold_start_embeddings(points: DataFrame) -> DataFrame:
    """Build the ``embedding`` of each point of a clustered model that keeps cold-start products.

    Index 0 of the one-hot cluster encoding corresponds to ``COLD_START_CLUSTER``.
    """
    numeric_cols = (
        col("coordinates")[index].alias(name)
        for index, name in enumerate(NUMERIC_FEATURES)
    )
    categorical_cols = (
        col("categories")[index].alias(name)
        for index, name in enumerate(CATEGORICAL_FEATURES)
    )
    vectors = Vectors.encode(
        points.select("id", *numeric_cols, *categorical_cols),
        "id",
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
    )
    cluster_index = col("cluster") - COLD_START_CLUSTER
    (max_index,) = points.agg(zeroifnull(F.max(cluster_index))).first()
    embedding = concat(vectors.dense(), one_hot(cluster_index, max_index + 1)).alias(
        "embedding"
    )
    clustered = vectors.points.join(points.select("id", "cluster"), "id")
    return clustered.select(col("id").alias("product_id"), "cluster", embedding)


def export_embeddings(vectors: Vectors, clustering: Clustering, path: str) -> DataFrame:
    """Write the embeddings as CSV with one named column per dimension, and return them."""
    embeddings = build_embeddings(vectors, clustering)
    column_names = [
        *vectors.names,
        *(f"cluster_{cluster}" for cluster in range(len(clustering.centers))),
    ]
    dimension_exprs = (
        f"embedding[{index}] AS `{name}`" for index, name in enumerate(column_names)
    )
    write_csv(embeddings.selectExpr("indx", "product_id", *dimension_exprs), path)
    return embeddings


def get_cluster_assignments(vectors: Vectors, clustering: Clustering) -> DataFrame:
    """Return each product's cluster and centroid distance, with the cluster's size and centroid."""
    centers = typed_lit(
        _build_center_rows(clustering), f"array<struct<{_CENTER_SCHEMA}>>"
    )
    assigned = clustering.assign(vectors.points).withColumn(
        "center", get(centers, "cluster")
    )
    return assigned.select(
        col("id").alias("product_id"), "cluster", "distance", "center.*"
    )


def compute_cost_curve(vectors: Vectors, max_k: int = MAX_CLUSTERS) -> DataFrame:
    """Return the k-means cost and elbow ratio for each k, flagging the elbow as ``chosen``."""
    costs = [
        clustering.cost
        for clustering in fit_kmeans(vectors, range(1, max_k + 1)).values()
    ]
    rows = [
        {"k": k, "cost": cost, "ratio": ratio, "chosen": k == find_elbow(costs)}
        for k, (cost, ratio) in enumerate(zip(costs, elbow_ratios(costs)), start=1)
    ]
    schema = "k int, cost double, ratio double, chosen boolean"
    return create_small_table(vectors.points.sparkSession, rows, schema)


def silhouettes(vectors: Vectors, clustering: Clustering) -> DataFrame:
    """Return each product's silhouette score and the mean over all products."""
    assigned = materialize(clustering.assign(vectors.points))
    scores = materialize(silhouette.silhouettes(assigned, clustering.sizes.tolist()))
    mean_score = scores.agg(avg("silhouette")).scalar()
    return scores.withColumnRenamed("id", "product_id").withColumn(
        "mean_silhouette", mean_score
    )


def estimate_silhouettes(vectors: Vectors, clustering: Clustering) -> DataFrame:
    """Return each product with the estimated mean silhouette of its cluster and of all products."""
    assigned = materialize(clustering.assign(vectors.points))
    sizes = clustering.sizes.tolist()
    estimates = silhouette.cluster_estimates(assigned, sizes)
    mean_score = sum(size * score for size, score in zip(sizes, estimates)) / max(
        vectors.count, 1
    )
    return assigned.select(
        col("id").alias("product_id"),
        "cluster",
        get(typed_lit(estimates, "array<double>"), "cluster").alias(
            "cluster_silhouette"
        ),
        lit(mean_score).alias("mean_silhouette"),
    )


def project_products(vectors: Vectors, projection: Projection) -> DataFrame:
    """Project each product onto the two principal components."""
    return vectors.points.select(col("id").alias("product_id"), *projection.of_points())


def project_cluster_centers(
    vectors: Vectors, projection: Projection, clustering: Clustering
) -> DataFrame:
    """Return each cluster's size, centroid, and centroid coordinates in the product projection."""
    projected_centers = projection.of_centers(clustering.centers).tolist()
    rows = [
        {"cluster": cluster, **center, "x": x, "y": y}
        for cluster, (center, (x, y)) in enumerate(
            zip(_build_center_rows(clustering), projected_centers)
        )
    ]
    schema = f"cluster int, {_CENTER_SCHEMA}, x double, y double"
    return create_small_table(vectors.points.sparkSession, rows, schema)


def _drop_incomplete_products(features: DataFrame) -> DataFrame:
    """Drop products with a missing feature. A median weekday of 2.5 is truncated to category 2."""
    return features.select(
        "product_id",
        *(finite_or_null(col(name)).alias(name) for name in NUMERIC_FEATURES),
        *(col(name).cast("bigint") for name in CATEGORICAL_FEATURES),
    ).dropna()


def _add_product_index(points: DataFrame) -> DataFrame:
    ranked = rank_rows(points, [], ["id"])
    return ranked.withColumns({"product_id": col("id"), "indx": col("rank") - 1})


def _build_center_rows(clustering: Clustering) -> list[dict[str, float]]:
    return [
        {"cluster_size": size, **dict(zip(CENTER_COLUMNS, center))}
        for size, center in zip(clustering.sizes.tolist(), clustering.centers.tolist())
    ]
