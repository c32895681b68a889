"""Recommender and product analytics queries, run with default settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from habitlens.basket import (
    DEFAULT_TOP_K,
    embeddings,
    evaluation,
    features,
    history,
    jobs,
    lists,
)
from habitlens.basket.model import TrainingMode, Recommender, TrainingConfig
from habitlens.ml.clustering import Clustering, fit_elbow_kmeans, fit_kmeans
from habitlens.ml.projection import Projection
from habitlens.ml.splits import get_holdout_rows, get_train_rows
from habitlens.ml.vectors import Vectors
from habitlens.operators.neighbors import NeighborSearch
from habitlens.operators.reshaping import union_all
from habitlens.plans.staging import materialize, new_scratch_path
from habitlens.sources.parquet import read_table, read_tables
from habitlens.store.tables import Store

# Keep cells small so the few cells probed per product contain mostly its true neighbors.
APPROXIMATE_SEARCH = NeighborSearch(DEFAULT_TOP_K, recall=0.95, cell_rows=128)


def basket_prepare_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export catalog-matched order lines with their train/test split to CSV and read them back."""
    workspace = _create_workspace(spark)
    workspace.prepare(*_read_order_tables(spark, tables_dir))
    workspace.export_prepared()
    return workspace.read_exported()


def user_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each user's 10 most frequently purchased products."""
    return history.top_products(
        history.compute_purchase_weights(*_read_order_tables(spark, tables_dir))
    )


def product_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact purchase statistics per product."""
    return features.compute_product_features(*_read_order_tables(spark, tables_dir))


def product_features_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate purchase statistics per product using sketches."""
    return features.compute_approx_features(*_read_order_tables(spark, tables_dir))


def product_cold_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each product's mean days between orders, imputed for cold-start products."""
    reorder_features = features.compute_reorder_features(
        *_read_order_tables(spark, tables_dir)
    )
    return features.impute_cold_start_features(reorder_features).select(
        "product_id", "is_cold", features.ORDER_GAP_COLUMN
    )


def product_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return an indexed feature vector for each product with no missing features."""
    return embeddings.index_vectors(_vectors(spark, tables_dir))


def product_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each product to one of six k-means clusters."""
    return embeddings.get_cluster_assignments(*_fit_product_clusters(spark, tables_dir))


def product_cluster_elbow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the k-means cost curve for 1 to 10 clusters and identify its elbow."""
    return embeddings.compute_cost_curve(_vectors(spark, tables_dir))


def product_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export and return product vectors with their cluster appended, choosing k by the elbow method."""
    vectors = _vectors(spark, tables_dir)
    clustering = fit_elbow_kmeans(vectors, embeddings.MAX_CLUSTERS)
    return embeddings.export_embeddings(
        vectors, clustering, new_scratch_path(spark, "embeddings")
    )


def product_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact silhouette scores for the six clusters."""
    return embeddings.silhouettes(*_fit_product_clusters(spark, tables_dir))


def product_silhouette_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate silhouette scores for the six clusters."""
    return embeddings.estimate_silhouettes(*_fit_product_clusters(spark, tables_dir))


def product_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project the product vectors onto their first two principal components."""
    vectors = _vectors(spark, tables_dir)
    return embeddings.project_products(vectors, Projection.fit(vectors))


def product_cluster_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project the six cluster centers onto the products' first two principal components."""
    vectors, clustering = _fit_product_clusters(spark, tables_dir)
    return embeddings.project_cluster_centers(
        vectors, Projection.fit(vectors), clustering
    )


def product_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the persisted table of each product's 10 nearest neighbors."""
    return _train_recommender(spark, tables_dir).neighbors()


def product_neighbors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbors per product, probing only a few cells."""
    points = materialize(
        embeddings.build_product_points(product_features(spark, tables_dir))
    )
    graph = APPROXIMATE_SEARCH.graph(points)
    return graph.select(
        col("id").alias("product_id"), "rank", "neighbor_id", "distance"
    )


def basket_recommend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 recommendations for each user."""
    model = _train_recommender(spark, tables_dir)
    return lists.flag_previous_purchases(model.recommend(), model.weights())


def basket_recommend_for_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the saved model and recommend five products for each user in the update files."""
    reloaded_model = Recommender(spark, _train_recommender(spark, tables_dir).folder)
    return lists.collect_recommendation_lists(
        reloaded_model.recommend(read_table(spark, tables_dir, "store_updates"), k=5)
    )


def basket_retrain_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train in two separate runs, then return the nearest neighbors for k=5 and k=15."""
    model_dir = new_scratch_path(spark, "model")
    order_tables = _read_order_tables(spark, tables_dir)
    Recommender(spark, model_dir).train_vectors(*order_tables)
    Recommender(spark, model_dir).train(*order_tables, full=False)
    model = Recommender(spark, model_dir)
    return union_all(model.neighbors(k).select(lit(k).alias("k"), "*") for k in (5, 15))


def basket_holdout_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute precision@k on each user's last order for a model trained without clustering."""
    return evaluation.compute_precision_at_k(*_train_holdout_model(spark, tables_dir))


def basket_baseline_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the holdout model with the popularity and purchase-history baselines."""
    return evaluation.compare_with_baselines(*_train_holdout_model(spark, tables_dir))


def basket_evaluation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute precision@k on each user's last order for the full model."""
    return jobs.evaluate(
        _create_workspace(spark), *_read_order_tables(spark, tables_dir)
    )


def basket_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the update files, retrain, and return each user's recommendation list."""
    store = Store(spark, new_scratch_path(spark, "store"), tables_dir)
    updates = read_table(spark, tables_dir, "store_updates")
    return jobs.refresh(_create_workspace(spark), store, updates)


def basket_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest on each user's last three orders and report precision by fold and day of week."""
    return jobs.backtest(
        _create_workspace(spark), *_read_order_tables(spark, tables_dir)
    )


def basket_cold_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train with cold-start products included and return each product's cluster, neighbors and reach."""
    return jobs.train_with_cold_start(
        _create_workspace(spark), *_read_order_tables(spark, tables_dir)
    )


def _read_order_tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return read_tables(spark, tables_dir, "purchases", "products")


def _create_workspace(spark: SparkSession) -> jobs.Workspace:
    return jobs.Workspace(spark, new_scratch_path(spark, "basket"))


def _vectors(spark: SparkSession, tables_dir: str) -> Vectors:
    return embeddings.build_product_vectors(product_features(spark, tables_dir))


def _fit_product_clusters(
    spark: SparkSession, tables_dir: str
) -> tuple[Vectors, Clustering]:
    vectors = _vectors(spark, tables_dir)
    return (
        vectors,
        fit_kmeans(vectors, [embeddings.NUM_CLUSTERS])[embeddings.NUM_CLUSTERS],
    )


def _train_recommender(spark: SparkSession, tables_dir: str) -> Recommender:
    return Recommender(spark, new_scratch_path(spark, "model")).train(
        *_read_order_tables(spark, tables_dir)
    )


def _train_holdout_model(
    spark: SparkSession, tables_dir: str
) -> tuple[Recommender, DataFrame]:
    purchases, products = _read_order_tables(spark, tables_dir)
    order_lines = materialize(history.prepare_order_lines(purchases, products))
    model = Recommender(spark, new_scratch_path(spark, "model"))
    return model.train(
        get_train_rows(order_lines), products, TrainingConfig(TrainingMode.HOLDOUT)
    ), get_holdout_rows(order_lines)
