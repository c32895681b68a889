"""Order-line preparation: catalogue joins, last-order holdout splits and purchase counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, count, desc, when

from habitlens.basket import DEFAULT_TOP_K
from habitlens.operators.bundles import count_in_bundles
from habitlens.operators.key_filter import filter_known_keys
from habitlens.operators.lookup import join_lookup
from habitlens.operators.ranking import top_k_within
from habitlens.plans.parallel import run_jobs
from habitlens.plans.staging import materialize_lookup
from habitlens.sources import schemas

CATEGORY_COLUMNS = ("aisle_id", "department_id")

# Skew threshold: the weights of a user with more order lines than this are spread across all tasks.
SHARED_ACCOUNT_LINES = 50_000


def filter_known_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Keep the order lines of known products, avoiding the shuffle a category join may need."""
    return filter_known_keys(lines, products.select("product_id"))


def join_product_categories(
    purchases: DataFrame, products: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the order lines of known products with aisle, department, then ``extra_columns``."""
    categories = products.select("product_id", *CATEGORY_COLUMNS).dropna(
        subset="product_id"
    )
    joined = join_lookup(
        purchases.select(*schemas.PURCHASES.names, *extra_columns),
        categories,
        "product_id",
    )
    return joined.select(*schemas.PURCHASES.names, *CATEGORY_COLUMNS, *extra_columns)


def prepare_order_lines(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return the order lines of known products with their categories, ``last_order`` and ``split``.

    Categories are joined last: if the catalogue is too large to broadcast, the join scatters each
    order's lines across partitions, which makes any later shuffle much larger.
    """
    known_lines = filter_known_products(
        purchases.select(*schemas.PURCHASES.names), products
    )
    return join_product_categories(
        hold_out_last_orders(known_lines), products, "last_order", "split"
    )


def hold_out_last_orders(lines: DataFrame) -> DataFrame:
    """Add each user's ``last_order``, and ``split``: ``test`` for that order, else ``train``.

    The last orders are aggregated and joined back to avoid skew, because a window would send all
    lines of a shared account to one task.
    """
    last_orders = lines.groupBy("user_id").agg(
        F.max("order_number").alias("last_order")
    )
    split = when(col("order_number") == col("last_order"), "test").otherwise("train")
    return join_lookup(
        lines, last_orders.dropna(subset="user_id"), "user_id"
    ).withColumn("split", split)


def with_recency(lines: DataFrame, depth: int) -> DataFrame:
    """Add ``recency``: 1 for a user's last order, 2 for the one before, capped at ``depth + 1``."""
    orders = lines.select("user_id", "order_number").distinct()
    latest_orders = top_k_within(orders, ["user_id"], [desc("order_number")], depth)
    pivot_names = [f"_latest_{rank}" for rank in range(1, depth + 1)]
    pivot_exprs = (
        F.max(when(col("rank") == rank, col("order_number"))).alias(name)
        for rank, name in enumerate(pivot_names, start=1)
    )
    # Joining on user_id alone keeps a user's lines co-located, so repeat purchases can be
    # pre-aggregated before a shuffle.
    joined = join_lookup(
        lines, latest_orders.groupBy("user_id").agg(*pivot_exprs), "user_id"
    )
    position = array_position(array(*pivot_names), col("order_number")).cast("int")
    recency = when(col("user_id").isNotNull() & (position > 0), position).otherwise(
        depth + 1
    )
    return joined.select(*lines.columns, recency.alias("recency"))


def compute_purchase_weights(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Count the stored order lines per user and known product as ``weight``.

    A user's weights are co-located in the output unless the account exceeds the skew threshold.
    """
    group_keys = ["user_id", "product_id"]
    user_line_counts = lines.groupBy("user_id").agg(count("*").alias("lines"))
    line_count, known_lines, skewed_users = run_jobs(
        lines.sparkSession,
        lines.count,
        lambda: filter_known_products(lines.select(*group_keys), products),
        lambda: materialize_lookup(
            user_line_counts.filter(col("lines") > SHARED_ACCOUNT_LINES)
        ),
    )
    partition_keys = ["user_id", when(col("lines").isNotNull(), col("product_id"))]
    counts = count_in_bundles(
        known_lines.join(skewed_users, "user_id", "left"),
        line_count,
        partition_keys,
        [group_keys],
    )
    return counts.select(*group_keys, col("count").alias("weight"))


def top_products(weights: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each user's top ``k`` products by weight, breaking ties by the smaller id."""
    ranked = top_k_within(weights, ["user_id"], [desc("weight"), "product_id"], k)
    return ranked.select("user_id", "rank", "product_id", "weight")
