"""The recommender model, persisted in three stages: weights, product vectors and neighbours.

Each stage records its settings and the version of the upstream stage it was built from. This lets
interrupted training resume and allows stale stages to be detected.
"""

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from enum import StrEnum
from numbers import Integral
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, col

from habitlens.basket import DEFAULT_TOP_K, embeddings, features
from habitlens.basket.history import compute_purchase_weights, top_products
from habitlens.basket.lists import rank_candidates
from habitlens.errors import ModelStateError
from habitlens.ml.clustering import fit_elbow_kmeans
from habitlens.operators.neighbors import NeighborSearch
from habitlens.plans.staging import materialize
from habitlens.sources.files import join_path
from habitlens.sources.stored import StoredTable, TableVersion

UserSelection = int | Iterable[int] | DataFrame | None


class TrainingMode(StrEnum):
    """Which orders a model is trained on."""

    ALL_ORDERS = "all_orders"
    HOLDOUT = "holdout"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for a model.

    With ``max_clusters``, the elbow method selects a clustering and the cluster becomes a feature.
    With ``keep_cold``, cold-start products (seen only in first orders) are kept and imputed with
    the median order gap; they form a separate cluster and do not affect the other clusters.
    """

    mode: TrainingMode = TrainingMode.ALL_ORDERS
    max_clusters: int | None = None
    keep_cold: bool = False


class Recommender:
    """A model persisted in a directory. A new instance on the same directory reloads it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._weights = StoredTable(spark, join_path(folder, "weights"))
        self._vectors = StoredTable(spark, join_path(folder, "vectors"))
        self._neighbors = StoredTable(spark, join_path(folder, "neighbors"))

    def train(
        self,
        lines: DataFrame,
        products: DataFrame,
        config: TrainingConfig = TrainingConfig(),
        k: int = DEFAULT_TOP_K,
        full: bool = True,
    ) -> "Recommender":
        """Build every stage, or only the missing and stale ones if ``full`` is false."""
        self.train_vectors(lines, products, config, k, full)
        self.neighbors(k)
        return self

    def train_vectors(
        self,
        lines: DataFrame,
        products: DataFrame,
        config: TrainingConfig = TrainingConfig(),
        k: int = DEFAULT_TOP_K,
        full: bool = True,
    ) -> None:
        """Build the weights and vectors from the order history; both are reusable for any ``k``."""
        if full or not _has_properties(self._weights.version(), mode=config.mode):
            self._weights.replace(
                compute_purchase_weights(lines, products), mode=config.mode
            )
        settings = {**asdict(config), "built_from": self._weights.version().number}
        if not _has_properties(self._vectors.version(), **settings):
            product_features = features.compute_product_features(
                lines, products, self.weights()
            )
            self._vectors.replace(
                _build_training_points(product_features, config), k=k, **settings
            )

    def require_mode(self, mode: TrainingMode, purpose: str) -> None:
        """Raise ``ModelStateError`` naming ``purpose`` unless the model was trained in ``mode``."""
        trained_mode = self._current_vectors().properties["mode"]
        if trained_mode != mode:
            raise ModelStateError(
                f"{purpose} needs a {mode} model, but {self.folder} is {trained_mode}"
            )

    def weights(self) -> DataFrame:
        """Return the purchase count per user and product in the training orders."""
        return self._weights.read()

    def vectors(self) -> DataFrame:
        """Return the products as a points table, including ``cluster`` for a clustered model."""
        return self._vectors.read(self._current_vectors().number)

    def neighbors(self, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return each product's ``k`` nearest neighbours, starting with the product itself.

        The search runs only if the stored neighbours are missing, stale or built for a smaller k.
        """
        vectors_version = self._current_vectors()
        neighbors_version = self._neighbors.version()
        if (
            not _has_properties(neighbors_version, built_from=vectors_version.number)
            or neighbors_version.properties["k"] < k
        ):
            graph = NeighborSearch(k).graph(self._vectors.read(vectors_version.number))
            self._neighbors.replace(
                graph.select(
                    col("id").alias("product_id"), "rank", "neighbor_id", "distance"
                ),
                mode=vectors_version.properties["mode"],
                k=k,
                built_from=vectors_version.number,
            )
        return self._neighbors.read().filter(col("rank") <= k)

    def recommend(
        self, users: UserSelection = None, k: int = DEFAULT_TOP_K, distinct: bool = True
    ) -> DataFrame:
        """Return up to ``k`` ranked products for each known user.

        ``users`` is an id, an iterable of ids, a DataFrame with a ``user_id`` column, or ``None``
        for all users.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        neighbors = self.neighbors(k)
        seeds = top_products(_filter_by_users(self.weights(), users), k)
        return rank_candidates(seeds, neighbors, k, distinct)

    def _current_vectors(self) -> TableVersion:
        weights_version = self._weights.version()
        vectors_version = self._vectors.version()
        if weights_version is None or not _has_properties(
            vectors_version, built_from=weights_version.number
        ):
            raise ModelStateError(
                f"the model in {self.folder} has not finished training"
            )
        return vectors_version


def _has_properties(version: TableVersion | None, **properties: Any) -> bool:
    return version is not None and properties.items() <= version.properties.items()


def _build_training_points(
    product_features: DataFrame, config: TrainingConfig
) -> DataFrame:
    if config.keep_cold:
        product_features = features.impute_cold_start_features(product_features)
    if config.max_clusters is None:
        return embeddings.build_product_points(product_features)
    warm_features = (
        product_features.filter(~col("is_cold"))
        if config.keep_cold
        else product_features
    )
    vectors = embeddings.build_product_vectors(warm_features)
    assigned = fit_elbow_kmeans(vectors, config.max_clusters).assign(vectors.points)
    if config.keep_cold:
        all_points = embeddings.build_product_points(product_features)
        assigned = all_points.join(assigned.select("id", "cluster"), "id", "left")
        assigned = assigned.fillna({"cluster": embeddings.COLD_START_CLUSTER})
    categories_with_cluster = array_append("categories", col("cluster").cast("bigint"))
    return assigned.withColumn("categories", categories_with_cluster).drop("distance")


def _filter_by_users(weights: DataFrame, users: UserSelection) -> DataFrame:
    if users is None:
        return weights
    if isinstance(users, DataFrame):
        return weights.join(
            materialize(users.select("user_id").distinct()), "user_id", "left_semi"
        )
    user_ids = [users] if isinstance(users, Integral) else users
    return weights.filter(col("user_id").isin([int(user_id) for user_id in user_ids]))
