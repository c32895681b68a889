"""Incremental top products per customer from a stream of order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from habitlens.basket import DEFAULT_TOP_K
from habitlens.basket.history import compute_purchase_weights, top_products
from habitlens.plans.parallel import compute_task_count
from habitlens.sources import schemas
from habitlens.sources.files import join_path
from habitlens.sources.stored import StoredTable
from habitlens.streaming.folded import MergeOnReadTable
from habitlens.streaming.job import StreamingJob, foreach_batch_with_cleanup

# Minimum and maximum rows per task when aggregating the stored weights.
TASK_ROWS = (50_000, 500_000)


class TopProductsJob(StreamingJob):
    """Store the weight of every user-product pair, so that a product can re-enter the top k."""

    schema = schemas.PURCHASES

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame) -> None:
        super().__init__(spark, folder)
        self._products = products
        self.weights = MergeOnReadTable(
            StoredTable(spark, join_path(folder, "weights")),
            "user_id bigint, product_id bigint, weight bigint",
            _sum_weights,
        )

    def result(self, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return each user's top ``k`` products by weight."""
        return top_products(self.weights.read(), k)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return foreach_batch_with_cleanup(stream, self._count)

    def _count(self, order_lines: DataFrame, batch_id: int) -> None:
        self.weights.add(
            compute_purchase_weights(order_lines, self._products), batch_id
        )


def _sum_weights(weights: DataFrame) -> DataFrame:
    """Sum weights per user and product; keys are unique per batch, so map-side aggregation saves little."""
    group_keys = ("user_id", "product_id")
    num_partitions = compute_task_count(
        weights.sparkSession, weights.count(), *TASK_ROWS
    )
    return (
        weights.repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(F.sum("weight").alias("weight"))
    )
