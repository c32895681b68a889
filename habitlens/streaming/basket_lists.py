"""Incrementally update user recommendations between retraining runs as order files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit, when

from habitlens.basket import DEFAULT_TOP_K
from habitlens.basket.history import compute_purchase_weights, top_products
from habitlens.basket.lists import (
    collect_recommendation_lists,
    build_neighbor_lists,
    rank_from_neighbor_lists,
)
from habitlens.basket.model import TrainingMode, Recommender
from habitlens.operators import merge
from habitlens.operators.key_filter import apply_bloom_filter
from habitlens.operators.ranking import top_k_within
from habitlens.plans.staging import materialize
from habitlens.sources.files import join_path
from habitlens.sources.parquet import read_tables
from habitlens.sources.stored import StoredTable
from habitlens.store.updates import PURCHASES
from habitlens.streaming.folded import MergeOnReadTable
from habitlens.streaming.store_updates import StoreUpdatesJob


class BasketListsJob(StoreUpdatesJob):
    """Merge order files like ``StoreUpdatesJob`` and re-rank products for affected users only.

    The model in ``model_dir`` must have been trained on the tables in ``initial_dir``. Its
    neighbours and the catalogue are not updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial_dir: str,
        model_dir: str,
        k: int = DEFAULT_TOP_K,
    ) -> None:
        super().__init__(spark, folder, initial_dir)
        model = Recommender(spark, model_dir)
        model.require_mode(TrainingMode.ALL_ORDERS, "serving lists")
        self._k = k
        self._reach = build_neighbor_lists(model.neighbors(k))
        self._history, self._products = read_tables(
            spark, initial_dir, "purchases", "products"
        )
        self._first_lists = StoredTable(spark, join_path(folder, "first_lists"))
        if self._first_lists.version() is None:
            self._first_lists.replace(
                collect_recommendation_lists(model.recommend(k=k))
            )
        self._new_lists = MergeOnReadTable(
            StoredTable(spark, join_path(folder, "new_lists")),
            "user_id bigint, products array<bigint>, batch_id bigint",
            _get_latest_lists,
        )

    def result(self) -> DataFrame:
        """Return each user's recommendations and whether they have ``changed`` since training."""
        initial_lists = self._first_lists.read().withColumnRenamed("products", "first")
        current = when(isnull("batch_id"), col("first")).otherwise(col("products"))
        changed = ~current.eqNullSafe(col("first"))
        lists = initial_lists.join(self._new_lists.read(), "user_id", "full")
        return lists.select(
            "user_id", current.alias("products"), changed.alias("changed")
        ).dropna()

    def _take_in(self, updates: DataFrame, batch_id: int) -> None:
        self._apply(updates, batch_id, PURCHASES)
        affected_users = materialize(
            PURCHASES.rows_in(updates).select("user_id").dropna().distinct()
        )
        non_key_columns = set(PURCHASES.columns) - set(PURCHASES.key)
        # Bloom filter false positives are removed by the final join with the affected users.
        history = materialize(
            apply_bloom_filter(self._history.drop(*non_key_columns), affected_users)
        )
        changes = (
            self.changes(PURCHASES.name)
            .read()
            .join(affected_users, "user_id", "left_semi")
        )
        merged = merge.upsert(history, changes.drop(*non_key_columns), PURCHASES.key)
        order_lines = materialize(merged.select("user_id", "product_id"))
        weights = compute_purchase_weights(order_lines, self._products)
        ranked = rank_from_neighbor_lists(
            top_products(weights, self._k), self._reach, self._k
        )
        # Users with no candidates get a null list, which acts as a tombstone for their old one.
        lists = affected_users.join(
            collect_recommendation_lists(ranked), "user_id", "left"
        )
        self._new_lists.add(
            lists.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )


def _get_latest_lists(lists: DataFrame) -> DataFrame:
    return top_k_within(lists, ["user_id"], [desc("batch_id")], 1).drop("rank")
